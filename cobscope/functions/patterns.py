"""Regular expressions that recognise COBOL constructs in normalized statement text.

All patterns are Java regular expressions, applied by Spark's built-in regex
functions.  Most of them match ``stmt``: the line's program text with literals
masked, inline comments removed, blanks collapsed and upper-cased.  The few that
need the original spelling (``VALUE_CLAUSE``, ``EXEC_STRIP``) match ``code``.

Hyphens belong to COBOL words, so ``\\b`` is the wrong word boundary; the
patterns use ``(?:^| )`` in front and ``(?:[ .]|$)`` behind instead.
"""

# A quoted literal: single or double quotes, no nesting.
LITERAL = "'[^']*'|\"[^\"]*\""

# Inline comments removed when building stmt: '*>' to the end, ' -- ' to the
# end, or a whole line starting with '--'.
INLINE_NOTE = r"\*>.*$| -- .*$|^--.*$"

# Several spaces in a row.
SPACES = r"  +"

# Line terminators: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"

# Division header; group 1 is the division word (ID stands for IDENTIFICATION).
DIVISION = r"^(IDENTIFICATION|ID|ENVIRONMENT|DATA|PROCEDURE) DIVISION(?:[ .]|$)"

# Section header; group 1 is the section name.
SECTION = r"^([\w-]+) SECTION ?\."

# Embedded-SQL declare section marker; group 1 is BEGIN or END.
DECLARE_MARKER = r"(?:^| )(BEGIN|END) DECLARE SECTION(?:[ .]|$)"

# PROGRAM-ID paragraph; group 1 is the program name.
PROGRAM_ID = r"(?:^| )PROGRAM-ID[. ] ?([\w-]+)"

# File-control clauses.  Group 1 is the value of each.
SELECT = r"(?:^| )SELECT (?:OPTIONAL )?([\w-]+)"
ORGANIZATION = r"(?:^| )ORGANIZATION (?:IS )?(LINE SEQUENTIAL|[\w-]+)"
ACCESS_MODE = r"(?:^| )ACCESS (?:MODE )?(?:IS )?([\w-]+)"
FILE_STATUS = r"(?:^| )FILE STATUS (?:IS )?([\w-]+)"
RECORD_KEY = r"(?:^| )RECORD KEY (?:IS )?([\w-]+)"
ALTERNATE_WORD = r"(?:^|[^\w-])ALTERNATE(?:[^\w-]|$)"

# A data item: group 1 is the level number, group 2 the first word after it.
ITEM = r"^(\d{1,2}) ([\w-]+)"
# First words that mean the item has no name of its own (reported as FILLER).
UNNAMED_WORD = r"^(?:PIC|PICTURE|OCCURS|REDEFINES|USAGE|VALUES?|COMP(?:UTATIONAL)?(?:-[1-5])?)$"
# PICTURE clause; group 1 is the picture string (a final period is dropped later).
PICTURE = r"(?:^| )PIC(?:TURE)? (?:IS )?(\S+)"
# USAGE as a binary form; group 1 is the COMP word.
USAGE = r"(?:^| )(COMP(?:UTATIONAL)?(?:-[1-5])?)(?:[ .]|$)"
# VALUE clause on code (any case); group 1 is the literal or token.
VALUE_CLAUSE = (
    r"(?i)(?:^|[ \t])VALUES?[ \t]+(?:(?:IS|ARE)[ \t]+)?"
    r"((?:ALL[ \t]+)?(?:\w?(?:'[^']*')+|\w?(?:\"[^\"]*\")+|\S+?))\.?(?:[ \t]|$)"
)
# The VALUE keyword in stmt, which confirms that the clause is program text.
VALUE_WORD = r"(?:^| )VALUES?(?: |$)"
# OCCURS count (the upper bound of 'n TO m') and INDEXED BY name.
OCCURS = r"(?:^| )OCCURS (?:\d+ TO )?(\d+)"
INDEXED_BY = r"(?:^| )INDEXED (?:BY )?([\w-]+)"

# Statement tails dropped before reading operands.
ARITHMETIC_TAIL = r"(?: END-(?:ADD|SUBTRACT|MULTIPLY|DIVIDE|COMPUTE)\.?|\.)$"
IO_TAIL = (
    r"(?: END-(?:ADD|SUBTRACT|MULTIPLY|DIVIDE|COMPUTE|EXEC|READ|WRITE|REWRITE|DELETE)\.?|\.)$"
)

# Arithmetic verbs and the connective words dropped from their operands.
ARITHMETIC_VERBS = {
    "ADD": ["TO"],
    "SUBTRACT": ["FROM"],
    "MULTIPLY": ["BY"],
    "DIVIDE": ["BY", "INTO"],
    "COMPUTE": ["ROUNDED"],
}
# File and SQL I/O verbs.
IO_VERBS = ["OPEN", "CLOSE", "READ", "WRITE", "REWRITE", "DELETE", "UPDATE"]


def verb_pattern(verb: str) -> str:
    """The verb after the start or a space, then a space; group 1 is the rest."""
    return rf"(?:^| ){verb} (.+)$"


# READ operands: group 1 is the file, group 2 the INTO target.
READ_OPERANDS = r"^([\w-]+)(?:.*? INTO ([\w-]+))?"

# PERFORM of a paragraph: group 1 target, group 2 a TIMES word right after it,
# group 3 the THRU end paragraph.
PERFORM = r"(?:^| )PERFORM ([\w-]+)( TIMES(?:[ .]|$))?(?: (?:THRU|THROUGH) ([\w-]+))?"
# Words after PERFORM that start an inline loop rather than name a paragraph.
PERFORM_LOOP_WORDS = ["UNTIL", "VARYING", "WITH", "TEST"]

# Block openers and closers.
EXEC_OPEN = r"(?:^| )EXEC(?: |$)"
EXEC_CLOSE = r"(?:^| )END-EXEC(?:[ .]|$)"
EVALUATE_OPEN = r"(?:^| )EVALUATE(?: |$)"
EVALUATE_CLOSE = r"(?:^| )END-EVALUATE(?:[ .]|$)"
SENTENCE_END = r"\.$"

# EXEC and END-EXEC markers removed from code to leave the SQL text.
EXEC_STRIP = r"(?i)^(?:.*?[ \t])?EXEC(?:[ \t]+\w+|$)|(?:^|[ \t])END-EXEC(?:[ \t.].*)?$"

# Embedded-SQL names.
SQL_DECLARATION = r"(?:^| )(INCLUDE|DECLARE) ([\w-]+(?:\.[\w-]+)*)"
CURSOR_DECLARATION = r"(?:^| )DECLARE ([\w-]+) CURSOR(?: |$)"
INTO_TARGETS = r"(?:^| )INTO (:[\w.:-]+(?:(?: ?, ?| INDICATOR | ):[\w.:-]+)*|[\w.-]+)"
TABLE_REFERENCE = (
    r"(?:^| )(DELETE FROM|INSERT INTO|UPDATE|FROM|JOIN) ([\w-]+(?:\.[\w-]+)*)"
)

# Paragraph and section headers of the PROCEDURE division.
PARAGRAPH_HEADER = r"^([\w-]+)\.$"
SECTION_HEADER = r"^([\w-]+) SECTION\.$"
# Words that look like a header on their own line but are statements.
STATEMENT_WORDS = r"^(?:EXIT|GOBACK|CONTINUE|ELSE|END-.*)$"
# Statements that stop fall-through into the next paragraph.
RUN_STOP = r"(?:^|[^\w-])(?:GOBACK|STOP RUN|EXIT PROGRAM)(?:[^\w-]|$)"

# A GO that another word may follow; with its line number behind U+0001 it can be found again in joined lines.
GO = r"(^| )GO(?= |$)"
# A marked jump: group 0 is GO, its target or the list before DEPENDING, and the name DEPENDING ON.
_JUMP_START = r"(?:^| )GO\x01\d+(?: TO(?![\w-]))?+ "
_OTHER_TARGETS = r"(?:[ ,]++(?!(?:GO|DEPENDING)(?![\w-]))[\w-]++)*+"
_DEPENDING = r"[ ,]++DEPENDING(?![\w-])(?: ON(?![\w-]))?+(?: [\w-]++(?!\x01))?"
JUMP = rf"{_JUMP_START}[\w-]++(?:{_OTHER_TARGETS}{_DEPENDING})?"
# Parts of a marked jump: group 1 is the line number, 2 the targets, 3 the name DEPENDING ON.
JUMP_PARTS = r"GO\x01(\d+)(?: TO(?![\w-]))?+ (.*?)(?:[ ,]+DEPENDING(?![\w-])(?: ON(?![\w-]))?+(?: ([\w-]+))?)?$"

# CALL right before a literal: at the start of a line, or later in it.
CALL_FIRST = r"(?:^| )CALL $"
CALL_LATER = r" CALL $"

# The first line of an online command, and a note at the end of a line of code; group 1 is what stands before it.
EXEC_CICS = r"(?:^| )EXEC CICS(?: |$)"
CODE_NOTE = r"""^((?:'[^']*'|"[^"]*"|[^*]|\*(?!>))*+)\*>.*$"""

# Lines that bring in another source; group 1 is its name.  INCLUDE counts inside EXEC blocks only.
COPY = r"(?:^| )COPY ([\w-]+)"
INCLUDE = r"(?:^| )INCLUDE ([\w-]+)"
# What follows REPLACING on such a line of code, and one pair of pseudo-texts in it.
REPLACING_WORD = r" REPLACING(?: |$)"
REPLACING = r"(?i)[ \t]REPLACING[ \t]+(.*)$"
REPLACED_PAIR = r"(?i)==((?:(?!==).)*+)==[ \t]+BY[ \t]+==((?:(?!==).)*+)=="

# The data item that a REDEFINES clause overlays.
REDEFINES = r" REDEFINES ([\w-]+)"
# Storage of an item; group 1 is the word.
STORAGE = r" (COMP(?:UTATIONAL)?(?:-[1-5])?|BINARY|PACKED-DECIMAL|DISPLAY)(?:[ .]|$)"
# Both bounds of OCCURS: group 1 is the lower one of 'n TO m', group 2 the other.
OCCURS_BOUNDS = r"(?:^| )OCCURS (?:(\d+) TO )?(\d+)"

# A statement that moves values between data items: from its verb to the next such verb or the end of the line.
_FLOW_VERB = r"(?<![\w-])(?:MOVE|ADD|SUBTRACT|MULTIPLY|DIVIDE|COMPUTE)(?![\w-])"
FLOW_STATEMENT = rf"{_FLOW_VERB}(?:(?!{_FLOW_VERB}).)*+"
# The words between what such a statement uses and what it sets.
GIVING_WORD = r"(?<![\w-])GIVING(?![\w-])"
FLOW_WORD = r"(?<![\w-])(?:TO|FROM|BY|INTO)(?![\w-])"
# The first host variable of an INTO target; group 1 is its name.
HOST_VARIABLE = r"^:([\w-]+)"
# The start of a file's description in the FILE section; group 1 is the file.
FILE_DESCRIPTION = r"^FD ([\w-]+)"
