"""Queries that validate, load and curate downloaded files."""

from pyspark.sql import DataFrame, SparkSession

from proofsheet.plans import intake_jobs, review_file_jobs, snapshot_jobs
from proofsheet.queries.running import get_job_table


def workbook_curation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook snapshot's first failed rule, or its warning and worklist counts if none failed."""
    return get_job_table(snapshot_jobs.curate_workbooks, spark, data_dir)


def csv_curation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV snapshot's first failed rule, or its warning and worklist counts if none failed."""
    return get_job_table(snapshot_jobs.curate_csv_snapshots, spark, data_dir)


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's validation status, its row count and the file it duplicates, if any."""
    return get_job_table(intake_jobs.inspect_downloads, spark, data_dir)


def read_workbook_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed measurement sheet rows from all valid workbooks."""
    return get_job_table(intake_jobs.load_workbook_sheets, spark, data_dir)


def read_csv_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed measurement sheet rows from all valid CSV downloads."""
    return get_job_table(intake_jobs.load_csv_sheets, spark, data_dir)


def read_baseline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed rows and their table codes from all valid baseline files."""
    return get_job_table(intake_jobs.load_baseline_files, spark, data_dir)


def load_side_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all code and comment sheets from workbooks and CSV files."""
    return get_job_table(intake_jobs.load_side_sheets, spark, data_dir)


def ingest_search_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed hits from all valid search exports, each with its source search."""
    return get_job_table(intake_jobs.load_search_exports, spark, data_dir)


def ingest_tagged_search_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid tagged search exports as article rows, each with its source file and search."""
    return get_job_table(review_file_jobs.load_tagged_records, spark, data_dir)


def load_review_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the screeners' rating and term sheets from spreadsheets and CSV files."""
    return get_job_table(review_file_jobs.load_review_sheets, spark, data_dir)


def snapshot_finding_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot cell that caused a fatal finding, with its value and, if changed, the original."""
    return get_job_table(snapshot_jobs.explain_snapshots, spark, data_dir)
