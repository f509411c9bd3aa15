"""Reference SQL (DuckDB dialect) for the queries it can state, by query name.

Each statement runs over the input tables registered as views under their
own names (``source_files``, ``source_records``, ``program_labels``).
"""
from cobscope.sources.landing import QUARANTINE_REPORT_SQL, SOURCE_VERSIONS_SQL
from cobscope.sources.records import RECORD_GAPS_SQL, RECORDS_TO_SOURCES_SQL

ORACLE_SQL: dict[str, str] = {
    "records_to_sources": RECORDS_TO_SOURCES_SQL,
    "record_gaps": RECORD_GAPS_SQL,
    "source_versions": SOURCE_VERSIONS_SQL,
    "quarantine_report": QUARANTINE_REPORT_SQL,
}
