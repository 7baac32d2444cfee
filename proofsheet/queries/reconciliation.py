"""Queries that reconcile the sheet with its baseline and detect duplicates within the sheet."""

from pyspark.sql import DataFrame, SparkSession

from proofsheet.curation import duplicates, reconcile, reports, sheet
from proofsheet.plans import sheet_jobs
from proofsheet.queries.running import get_job_table
from proofsheet.sources.tables import Tables


def reconcile_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deleted, duplicated, changed and re-entered rows as findings."""
    return get_job_table(sheet_jobs.reconcile_sheet, spark, data_dir)


def restore_protected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet with protected columns restored to their baseline values."""
    return get_job_table(sheet_jobs.restore_sheet, spark, data_dir)


def check_deleted_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find baseline measurements whose ID is missing from the sheet."""
    tables = Tables(spark, data_dir)
    return reconcile.find_deleted_ids(tables["curated"], tables["baseline"])


def check_not_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that prevent a one-to-one join between the sheet and the baseline."""
    tables = Tables(spark, data_dir)
    return reconcile.find_ambiguous_ids(tables["curated"], tables["baseline"])


def check_changed_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changed protected cells with their baseline and current values."""
    tables = Tables(spark, data_dir)
    return reconcile.find_changed_values(tables["curated"], tables["baseline"])


def check_reentered_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-entered rows that match a baseline row on the natural key, excluding waived matches."""
    tables = Tables(spark, data_dir)
    return reconcile.find_reentered_rows(
        tables["curated"], tables["baseline"], tables.get("waivers")
    )


def near_reentered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find added rows that differ from a baseline row in exactly one numeric column."""
    tables = Tables(spark, data_dir)
    return reconcile.near_reentered_rows(tables["curated"], tables["baseline"])


def added_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positioned rows added by curators, flagging those whose entire printed table is new."""
    tables = Tables(spark, data_dir)
    return reconcile.added_measurements(sheet.positioned_rows(tables["curated"]))


def natural_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sheet rows to the baseline on the natural key to recover missing or incorrect IDs."""
    tables = Tables(spark, data_dir)
    return reconcile.match_by_natural_key(tables["curated"], tables["baseline"])


def baseline_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positioned, marked, open and deleted baseline measurements per publication."""
    tables = Tables(spark, data_dir)
    return reports.baseline_coverage(tables["curated"], tables["baseline"])


def verify_duplicate_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each row marked as a duplicate to unmarked rows with the same values."""
    tables = Tables(spark, data_dir)
    return duplicates.match_marked_duplicates(tables["curated"])


def unmarked_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements that duplicate an earlier row and are not marked yet."""
    tables = Tables(spark, data_dir)
    return duplicates.unmarked_duplicates(tables["curated"])


def reprinted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find printed tables whose entire contents duplicate an earlier table."""
    tables = Tables(spark, data_dir)
    return duplicates.reprinted_tables(sheet.positioned_rows(tables["curated"]))
