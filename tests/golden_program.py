"""A small COBOL program, invented for the tests, with its expected extraction rows.

Fixed layout, 77 lines numbered 0-76; lines 0, 1 and 28 carry sequence numbers.
It exercises every extractor: file control, FD and working-storage items,
host variables, EXEC blocks in DATA and PROCEDURE, nested EVALUATEs, PERFORM
THRU, and every arithmetic and I/O verb.
"""

PAYROLL = """\
000100 IDENTIFICATION DIVISION.
000200 PROGRAM-ID. PAY-ROLL.
      * ADD NOTES ON THE DATA DIVISION. HERE
       ENVIRONMENT DIVISION.
       INPUT-OUTPUT SECTION.
       FILE-CONTROL.
           SELECT EMP-FILE ASSIGN TO EMPDD
               ORGANIZATION IS INDEXED
               ACCESS MODE IS DYNAMIC
               RECORD KEY   IS EMP-ID
               FILE STATUS IS WS-FS.
           SELECT RPT-FILE ASSIGN TO RPTDD
               ORGANIZATION IS LINE SEQUENTIAL.
       DATA DIVISION.
       FILE SECTION.
       FD  EMP-FILE.
       01  EMP-REC.
           05 EMP-ID       PIC 9(5).
           05 EMP-COMPANY  PIC A(20).
           05 EMP-PAY      PIC S9(7)V99 COMP-3.
       FD  RPT-FILE.
       01  RPT-REC PIC ZZ9.99.
       WORKING-STORAGE SECTION.
       01  WS-FS           PIC XX.
       01  WS-TITLE        PIC X(30) VALUE 'Pay run'.
       01  WS-TOTAL        PIC 9(9) COMP VALUE 0.
       01  WS-RATE         COMP-2.
       01  WS-TABLE.
           05 WS-SLOT PIC 999 OCCURS 12 TIMES INDEXED BY IX.            00290001
           EXEC SQL INCLUDE SQLCA END-EXEC.
           EXEC SQL BEGIN DECLARE SECTION
           END-EXEC.
       01  HV-ID           PIC S9(9) COMP.
       01  HV-NAME         PIC X(20) VALUE SPACES.
           EXEC SQL END DECLARE SECTION END-EXEC.
           EXEC SQL
               DECLARE EMP-CUR CURSOR FOR
               SELECT ID, NAME FROM EMP
           END-EXEC.
       LINKAGE SECTION.
       01  LK-ARG          PIC X.
       PROCEDURE DIVISION USING LK-ARG.
       MAIN-PARA.
           OPEN I-O EMP-FILE OUTPUT RPT-FILE.
           READ EMP-FILE NEXT INTO WS-TITLE.
           PERFORM CALC-PARA THRU CALC-EXIT.
           PERFORM SQL-PARA.
           DISPLAY 'ADD DONE, CLOSE NEXT'.
           EVALUATE WS-FS
               WHEN '00'
                   EVALUATE LK-ARG
                       WHEN 'U' REWRITE EMP-REC
                       WHEN 'D' DELETE EMP-FILE
                   END-EVALUATE
               WHEN OTHER WRITE RPT-REC
           END-EVALUATE.
           CLOSE EMP-FILE RPT-FILE.
           GOBACK.
       CALC-PARA.
           ADD EMP-PAY TO WS-TOTAL.
           SUBTRACT 1 FROM EMP-PAY GIVING WS-TOTAL.
           MULTIPLY 2 BY WS-TOTAL.
           DIVIDE 4 INTO EMP-PAY GIVING WS-RATE.
           PERFORM UNTIL WS-TOTAL > 9
               COMPUTE WS-TOTAL ROUNDED = WS-TOTAL + 1.5
           END-PERFORM.
       CALC-EXIT.
           EXIT.
       SQL-PARA.
           EXEC SQL OPEN EMP-CUR END-EXEC.
           EXEC SQL
               FETCH EMP-CUR INTO :HV-ID,
                   :HV-NAME
           END-EXEC.
           EXEC SQL
               UPDATE EMP SET NAME = :HV-NAME
           END-EXEC.
"""
