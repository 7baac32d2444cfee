"""Audit queries for the manually edited sheet, covering individual rules and the full audit."""

from pyspark.sql import DataFrame, SparkSession

from proofsheet.curation import (
    findings,
    group_rules,
    reports,
    row_rules,
    sheet,
    suggestions,
)
from proofsheet.curation.reconcile import CHANGE_COLUMNS
from proofsheet.plans import sheet_jobs
from proofsheet.queries.running import get_job_table
from proofsheet.sources.tables import Tables


def full_curation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings for each of the sixteen rules and flag the rule that stops the run."""
    return get_job_table(sheet_jobs.curate, spark, data_dir)


def curation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of every finding across all sixteen rules."""
    return findings.all_findings(
        sheet_jobs.load_curation_input(Tables(spark, data_dir))
    ).drop(*CHANGE_COLUMNS)


def audit_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all findings from the row and numbering rules."""
    return get_job_table(sheet_jobs.audit_sheet, spark, data_dir)


def positioned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's completed rows with their positions cast to integers."""
    tables = Tables(spark, data_dir)
    return sheet.positioned_rows(tables["curated"])


def count_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with an incomplete position and the rows in each curation state."""
    tables = Tables(spark, data_dir)
    return sheet.count_states(tables["curated"])


def check_marked_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that are marked as duplicate or error but have no baseline id."""
    tables = Tables(spark, data_dir)
    return row_rules.marked_without_id(tables["curated"], tables.get("waivers"))


def check_partial_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose position columns are only partially populated."""
    tables = Tables(spark, data_dir)
    return row_rules.find_partial_positions(tables["curated"])


def check_space_in_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose reference code contains a space."""
    tables = Tables(spark, data_dir)
    return row_rules.find_references_with_spaces(tables["curated"])


def check_non_numeric_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position cells with non-numeric values."""
    tables = Tables(spark, data_dir)
    return row_rules.find_non_numeric_positions(tables["curated"])


def check_column_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose page column is neither left nor right."""
    tables = Tables(spark, data_dir)
    return row_rules.find_invalid_page_columns(tables["curated"])


def check_duplicate_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positioned rows that duplicate the id of an earlier positioned row."""
    tables = Tables(spark, data_dir)
    return group_rules.rank_duplicate_ids(sheet.positioned_rows(tables["curated"]))


def check_inconsistent_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return printed tables with conflicting publication, enzyme class or reaction values."""
    tables = Tables(spark, data_dir)
    return group_rules.find_inconsistent_tables(
        sheet.positioned_rows(tables["curated"])
    )


def table_minority_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells to correct in each inconsistent printed table, suggesting the table's most frequent value."""
    tables = Tables(spark, data_dir)
    return suggestions.find_minority_cells(sheet.positioned_rows(tables["curated"]))


def check_entry_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return printed tables whose entries are not numbered 1 to n."""
    tables = Tables(spark, data_dir)
    return group_rules.find_invalid_entry_sequences(
        sheet.positioned_rows(tables["curated"])
    )


def check_table_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page columns whose tables are not numbered 1 to n, unless waived."""
    tables = Tables(spark, data_dir)
    return group_rules.find_invalid_table_sequences(
        sheet.positioned_rows(tables["curated"]), tables.get("waivers")
    )


def check_missing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages within a part's page range that have no positioned rows, unless waived."""
    tables = Tables(spark, data_dir)
    return group_rules.find_missing_pages(
        sheet.positioned_rows(tables["curated"]), tables.get("waivers")
    )


def check_inconsistent_baseline_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline table codes with conflicting values in table-level columns."""
    tables = Tables(spark, data_dir)
    return group_rules.inconsistent_baseline_tables(tables["baseline"])


def check_duplicate_side_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the code and comment tables that duplicate an earlier row's printed table key."""
    tables = Tables(spark, data_dir)
    return group_rules.find_duplicate_side_table_keys(
        manual_codes=tables["manual_codes"], table_comments=tables["table_comments"]
    )


def waiver_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the findings suppressed by each waiver."""
    tables = Tables(spark, data_dir)
    return reports.waiver_usage(
        tables["waivers"], tables["curated"], tables["baseline"]
    )


def curator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rows and open findings per curator."""
    tables = Tables(spark, data_dir)
    return reports.curator_scorecard(
        tables["curated"], tables["baseline"], tables.get("waivers")
    )
