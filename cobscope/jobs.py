"""Runnable jobs: each takes a session and the folder holding the estate's tables.

Every job reads ``source_files`` and/or ``source_records`` (plus
``range_requests``, ``search_markers`` or ``program_labels`` where named),
builds the corpus and line table lazily, and returns one DataFrame.  Jobs that
write datasets put them in a fresh folder under the session's shared
checkpoint folder and return what reads back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobscope import tables
from cobscope.operators import (
    blocks,
    catalogs,
    control_flow,
    copybooks,
    duplicates,
    embedded_sql,
    fields,
    impact,
    labels,
    layouts,
    lineage,
    metrics,
    online,
    quality,
    segments,
    statements,
    transfers,
)
from cobscope.plans import incremental, reports
from cobscope.session import cut_lineage, work_dir
from cobscope.sources import landing, records
from cobscope.sources.corpus import corpus_sources

# File-name pattern of the source-scan job: COBOL programs in lower case.
SCAN_GLOB = "*.cbl"
# From when on sources count as changed, unless the caller says otherwise.
CHANGED_SINCE = datetime(2026, 7, 1, tzinfo=timezone.utc)


def _plain(spark: SparkSession, base_dir: str, keep_layout: bool = False) -> DataFrame:
    """Numbered lines of the corpus, for jobs that need no labels."""
    return tables.corpus_lines(spark, base_dir, keep_layout=keep_layout)


def _lines(spark: SparkSession, base_dir: str, keep_layout: bool = False, often: bool = False) -> DataFrame:
    """Numbered and labelled lines of the corpus, written once for all that the job does with them."""
    return blocks.store_labelled(_plain(spark, base_dir, keep_layout), often)


# Sources -------------------------------------------------------------------

def source_ingest_job(spark, base_dir):
    """Write the sources table, and the rejected deliveries with their reasons beside it."""
    out = work_dir(spark, "source-ingest")
    landing.write_sources(tables.listing(spark, base_dir), f"{out}/sources", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/sources")


def quarantine_report_job(spark, base_dir):
    return landing.quarantine_report(tables.listing(spark, base_dir))


def source_scan_job(spark, base_dir):
    return landing.source_scan(tables.listing(spark, base_dir), SCAN_GLOB)


def source_versions_job(spark, base_dir):
    return landing.source_versions(tables.listing(spark, base_dir))


def source_diff_lines_job(spark, base_dir):
    return landing.source_diff_lines(tables.listing(spark, base_dir))


def records_to_sources_job(spark, base_dir):
    out = work_dir(spark, "member-sources")
    records.records_to_sources(tables.records(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def record_gaps_job(spark, base_dir):
    return records.record_gaps(tables.records(spark, base_dir))


def corpus_sources_job(spark, base_dir):
    return corpus_sources(tables.listing(spark, base_dir), tables.records(spark, base_dir))


def source_lines_job(spark, base_dir):
    return _plain(spark, base_dir)


# Segments and blocks --------------------------------------------------------

def marker_lines_job(spark, base_dir):
    return segments.marker_lines(_plain(spark, base_dir), tables.table(spark, base_dir, "search_markers"))


def line_ranges_job(spark, base_dir):
    return segments.line_ranges(_plain(spark, base_dir), tables.table(spark, base_dir, "range_requests"))


def division_spans_job(spark, base_dir):
    return segments.division_spans(_lines(spark, base_dir))


def data_section_spans_job(spark, base_dir):
    return segments.data_section_spans(_lines(spark, base_dir))


def division_line_counts_job(spark, base_dir):
    return segments.division_line_counts(_lines(spark, base_dir, keep_layout=True))


def declare_section_lines_job(spark, base_dir):
    return blocks.declare_section_lines(_lines(spark, base_dir))


def exec_blocks_job(spark, base_dir):
    return blocks.exec_blocks(_lines(spark, base_dir))


def evaluate_blocks_job(spark, base_dir):
    return blocks.evaluate_blocks(_lines(spark, base_dir))


def unclosed_blocks_job(spark, base_dir):
    return blocks.unclosed_blocks(_lines(spark, base_dir))


# Catalogs and fields ------------------------------------------------------

def program_catalog_job(spark, base_dir):
    return catalogs.program_catalog(_lines(spark, base_dir))


def file_catalog_job(spark, base_dir):
    return catalogs.file_catalog(_lines(spark, base_dir))


def duplicate_program_ids_job(spark, base_dir):
    return catalogs.duplicate_program_ids(_lines(spark, base_dir))


def program_id_mismatch_job(spark, base_dir):
    return catalogs.program_id_mismatch(_lines(spark, base_dir), tables.corpus(spark, base_dir))


def file_fields_job(spark, base_dir):
    return fields.file_fields(_lines(spark, base_dir))


def working_storage_fields_job(spark, base_dir):
    return fields.working_storage_fields(_lines(spark, base_dir))


def host_variables_job(spark, base_dir):
    return fields.host_variables(_lines(spark, base_dir))


def occurs_tables_job(spark, base_dir):
    return fields.occurs_tables(_lines(spark, base_dir))


def data_dictionary_job(spark, base_dir):
    return fields.data_dictionary(_lines(spark, base_dir))


def field_hierarchy_job(spark, base_dir):
    return fields.field_hierarchy(_lines(spark, base_dir))


def field_references_job(spark, base_dir):
    return fields.field_references(_lines(spark, base_dir))


def unused_fields_job(spark, base_dir):
    return fields.unused_fields(_lines(spark, base_dir))


def picture_profile_job(spark, base_dir):
    return fields.picture_profile(_lines(spark, base_dir))


# Statements -----------------------------------------------------------------

def arithmetic_statements_job(spark, base_dir):
    return statements.arithmetic_statements(_lines(spark, base_dir))


def io_statements_job(spark, base_dir):
    return statements.io_statements(_lines(spark, base_dir))


def perform_targets_job(spark, base_dir):
    return statements.perform_targets(_plain(spark, base_dir))


def procedure_summary_job(spark, base_dir):
    return statements.procedure_summary(_lines(spark, base_dir))


def corpus_verb_frequency_job(spark, base_dir):
    return statements.corpus_verb_frequency(_lines(spark, base_dir))


def top_performed_paragraphs_job(spark, base_dir):
    return statements.top_performed_paragraphs(_plain(spark, base_dir))


def file_open_modes_job(spark, base_dir):
    return statements.file_open_modes(_lines(spark, base_dir))


def unused_files_job(spark, base_dir):
    return statements.unused_files(_lines(spark, base_dir))


def undeclared_file_io_job(spark, base_dir):
    return statements.undeclared_file_io(_lines(spark, base_dir))


def file_io_crossref_job(spark, base_dir):
    return statements.file_io_crossref(_lines(spark, base_dir, often=True))


# Embedded SQL -----------------------------------------------------------------

def sql_declarations_job(spark, base_dir):
    return embedded_sql.sql_declarations(_lines(spark, base_dir))


def sql_cursors_job(spark, base_dir):
    return embedded_sql.sql_cursors(_lines(spark, base_dir))


def sql_statements_job(spark, base_dir):
    return embedded_sql.sql_statements(_lines(spark, base_dir))


def sql_into_targets_job(spark, base_dir):
    return embedded_sql.sql_into_targets(_lines(spark, base_dir))


def exec_summary_job(spark, base_dir):
    return embedded_sql.exec_summary(_lines(spark, base_dir))


def sql_table_references_job(spark, base_dir):
    return embedded_sql.sql_table_references(_lines(spark, base_dir))


def cursor_usage_job(spark, base_dir):
    return embedded_sql.cursor_usage(_lines(spark, base_dir))


def host_variable_usage_job(spark, base_dir):
    return embedded_sql.host_variable_usage(_lines(spark, base_dir))


def copybook_usage_job(spark, base_dir):
    return embedded_sql.copybook_usage(_lines(spark, base_dir), tables.corpus(spark, base_dir))


# Control flow -------------------------------------------------------------------

def paragraph_catalog_job(spark, base_dir):
    return control_flow.paragraph_catalog(_lines(spark, base_dir))


def perform_graph_edges_job(spark, base_dir):
    return control_flow.perform_graph_edges(_lines(spark, base_dir))


def paragraph_reachability_job(spark, base_dir):
    return control_flow.paragraph_reachability(_lines(spark, base_dir))


def dead_paragraphs_job(spark, base_dir):
    return control_flow.dead_paragraphs(_lines(spark, base_dir))


def perform_cycles_job(spark, base_dir):
    return control_flow.perform_cycles(_lines(spark, base_dir))


# The online estate --------------------------------------------------------------

def _online(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks.store_labelled(tables.online_corpus_lines(spark, base_dir))


def goto_targets_job(spark, base_dir):
    return transfers.goto_targets(_online(spark, base_dir))


def call_graph_job(spark, base_dir):
    return transfers.call_graph(_online(spark, base_dir))


def cics_commands_job(spark, base_dir):
    return online.cics_commands(_online(spark, base_dir))


# Programs with their copy members --------------------------------------------------

def copybook_expansion_job(spark, base_dir):
    return copybooks.copybook_expansion(_online(spark, base_dir), tables.online_corpus_names(spark, base_dir))


def _expanded(spark: SparkSession, base_dir: str) -> DataFrame:
    return blocks.store_labelled(copybooks.as_lines(copybook_expansion_job(spark, base_dir)), often=True)


def record_layouts_job(spark, base_dir):
    return layouts.record_layouts(_expanded(spark, base_dir))


def redefines_overlays_job(spark, base_dir):
    return layouts.redefines_overlays(_expanded(spark, base_dir))


def field_lineage_job(spark, base_dir):
    return lineage.field_lineage(_expanded(spark, base_dir))


def change_impact_job(spark, base_dir, since=CHANGED_SINCE):
    """Everything to rebuild or retest because of sources that changed at or after ``since``."""
    changed = impact.changed_sources(tables.listing(spark, base_dir), tables.all_records(spark, base_dir), since)
    return impact.change_impact(changed, _online(spark, base_dir), tables.online_corpus_names(spark, base_dir))


# Quality, metrics, duplicates ---------------------------------------------------

def malformed_sources_job(spark, base_dir):
    return quality.malformed_sources(tables.corpus(spark, base_dir), _lines(spark, base_dir))


def long_line_check_job(spark, base_dir):
    return quality.long_line_check(_plain(spark, base_dir, keep_layout=True))


def sequence_number_check_job(spark, base_dir):
    return quality.sequence_number_check(_plain(spark, base_dir, keep_layout=True))


def program_metrics_job(spark, base_dir):
    return metrics.program_metrics(tables.corpus(spark, base_dir), _lines(spark, base_dir, keep_layout=True, often=True))


def approx_program_size_quantiles_job(spark, base_dir):
    return metrics.approx_program_size_quantiles(tables.corpus(spark, base_dir))


def approx_distinct_names_job(spark, base_dir):
    return metrics.approx_distinct_names(tables.corpus(spark, base_dir), _lines(spark, base_dir))


def exact_duplicate_sources_job(spark, base_dir):
    return duplicates.exact_duplicate_sources(_plain(spark, base_dir))


def near_duplicate_programs_job(spark, base_dir):
    return duplicates.near_duplicate_programs(_plain(spark, base_dir))


# Labels and inventory -----------------------------------------------------------

def _resolved(spark, base_dir):
    return labels.label_resolution(tables.table(spark, base_dir, "program_labels"), tables.corpus_names(spark, base_dir))


def label_resolution_job(spark, base_dir):
    return _resolved(spark, base_dir)


def program_application_prediction_job(spark, base_dir):
    """Train on the resolved labels, record the held-out accuracy, write and return predictions."""
    import logging

    lines, corpus, resolved = _lines(spark, base_dir), tables.corpus_names(spark, base_dir), cut_lineage(_resolved(spark, base_dir))
    out = work_dir(spark, "application-prediction")
    features = cut_lineage(labels.program_features(lines, corpus))
    # Once the words are known, only the lines that may name a program are needed.
    lines = cut_lineage(lines.where(F.col("stmt").contains("PROGRAM-ID")))
    accuracy = labels.heldout_accuracy(lines, corpus, resolved, features)
    spark.createDataFrame([(accuracy,)], "heldout_accuracy double").write.parquet(f"{out}/quality")
    logging.getLogger("cobscope").info("application prediction held-out accuracy %.3f", accuracy)
    labels.program_application_prediction(lines, corpus, resolved, features).write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")


def program_inventory_job(spark, base_dir):
    return metrics.program_inventory(tables.corpus(spark, base_dir), _lines(spark, base_dir, often=True), _resolved(spark, base_dir))


def application_inventory_job(spark, base_dir):
    return metrics.application_inventory(program_inventory_job(spark, base_dir))


# Reports -------------------------------------------------------------------------

def inventory_reports_job(spark, base_dir):
    out = work_dir(spark, "inventory-reports")
    landing.quarantine_report(tables.listing(spark, base_dir)).write.mode("overwrite").parquet(f"{out}/quarantine")
    return reports.inventory_reports(_lines(spark, base_dir, often=True), out)


def report_export_job(spark, base_dir):
    return reports.report_export(_lines(spark, base_dir, often=True), work_dir(spark, "report-export"))


def control_flow_report_job(spark, base_dir):
    return reports.control_flow_report(_lines(spark, base_dir))


def line_attributes_job(spark, base_dir):
    return reports.line_attributes(_plain(spark, base_dir))


# Incremental maintenance ---------------------------------------------------------

def source_upsert_job(spark, base_dir):
    return incremental.source_upsert(tables.listing(spark, base_dir), work_dir(spark, "source-upsert"))


def incremental_inventory_refresh_job(spark, base_dir):
    return incremental.incremental_inventory_refresh(
        tables.listing(spark, base_dir), tables.records(spark, base_dir), work_dir(spark, "inventory-refresh")
    )
