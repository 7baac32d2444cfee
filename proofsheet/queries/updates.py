"""Queries over incremental updates: sheet revisions, search exports and ratings."""

from pyspark.sql import DataFrame, SparkSession

from proofsheet.curation import revisions
from proofsheet.plans import sheet_jobs
from proofsheet.queries.running import get_stream_table, get_job_table
from proofsheet.sources.tables import Tables
from proofsheet.streaming import literature_feeds, sheet_feeds


def sheet_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added, removed or changed by revisions since the sheet was downloaded."""
    tables = Tables(spark, data_dir)
    return revisions.compute_sheet_changes(tables["curated"], tables["sheet_revisions"])


def reaudit_after_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare audit findings before and after the revisions, labelling each as fixed, remaining or new."""
    return get_job_table(sheet_jobs.reaudit_sheet, spark, data_dir)


def stream_sheet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet after upserting the revision stream."""
    return get_stream_table(sheet_feeds.current_sheet, spark, data_dir)


def stream_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for revisions that violate a row-level rule or change a protected value."""
    return get_stream_table(sheet_feeds.revision_alerts, spark, data_dir)


def stream_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integrity status of each printed table after applying the revision stream."""
    return get_stream_table(sheet_feeds.table_status, spark, data_dir)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate curation activity by day and curator, including late-arriving revisions."""
    return get_stream_table(sheet_feeds.daily_activity, spark, data_dir)


def stream_new_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles in the search results that have not been rated or cited."""
    return get_stream_table(literature_feeds.search_inbox, spark, data_dir)


def stream_screening_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's screening status after applying the ratings stream."""
    return get_stream_table(literature_feeds.article_status, spark, data_dir)
