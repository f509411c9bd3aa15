"""Physical plans: everything runs in the JVM, and line numbering needs no shuffle."""

from __future__ import annotations

import pytest

from cobscope import jobs

LAZY_JOBS = [
    "source_ingest", "quarantine_report", "source_scan", "source_versions", "source_diff_lines",
    "records_to_sources", "record_gaps", "corpus_sources", "source_lines", "marker_lines", "line_ranges",
    "division_spans", "data_section_spans", "division_line_counts", "declare_section_lines", "exec_blocks",
    "evaluate_blocks", "unclosed_blocks", "program_catalog", "file_catalog", "duplicate_program_ids",
    "program_id_mismatch", "file_fields", "working_storage_fields", "host_variables", "occurs_tables",
    "data_dictionary", "field_hierarchy", "field_references", "unused_fields", "picture_profile",
    "arithmetic_statements", "io_statements", "perform_targets", "procedure_summary", "corpus_verb_frequency",
    "top_performed_paragraphs", "file_open_modes", "unused_files", "undeclared_file_io", "file_io_crossref",
    "sql_declarations", "sql_cursors", "sql_statements", "sql_into_targets", "exec_summary",
    "sql_table_references", "cursor_usage", "host_variable_usage", "copybook_usage", "paragraph_catalog",
    "perform_graph_edges", "malformed_sources", "long_line_check", "sequence_number_check", "program_metrics",
    "approx_program_size_quantiles", "approx_distinct_names", "exact_duplicate_sources",
    "near_duplicate_programs", "label_resolution", "program_inventory", "application_inventory",
    "control_flow_report", "line_attributes",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_line_numbering_needs_no_extra_shuffle(spark, data_dir):
    from cobscope import tables
    from cobscope.sources.lines import source_lines

    corpus = tables.corpus(spark, f"{data_dir}/sf0.001")
    corpus_plan, lines_plan = _plan(corpus), _plan(source_lines(corpus))
    assert lines_plan.count("Exchange") == corpus_plan.count("Exchange")
