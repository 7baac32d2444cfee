"""Streaming jobs that maintain tables from search hits and ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from proofsheet.literature.hits import get_first_seen
from proofsheet.literature.screening import get_latest_ratings, screening_status
from proofsheet.operators.joins import drop_listed, filter_by_keys
from proofsheet.operators.reshape import union_all
from proofsheet.sinks.stored_table import StoredTable
from proofsheet.sources.tables import Tables
from proofsheet.streaming.feed import StreamingJob, StagingArea, create_bucketed_copy


def search_inbox(tables: Tables, output: str) -> StreamingJob:
    """Maintain one row per article in the search hits that has not been rated or cited."""
    inbox = StoredTable(tables.spark, f"{output}/search_inbox", ["pmid"])
    pmids = union_all(
        tables["ratings"].select("pmid"), tables["identifier_map"].select("pmid")
    )
    known_pmids = create_bucketed_copy(pmids.dropna().distinct(), ["pmid"])
    staging = StagingArea(tables.spark)

    def upsert_new_articles(batch: DataFrame, version: int) -> None:
        hits = staging.hold(batch)
        inbox.upsert(
            drop_listed(
                hits,
                filter_by_keys(known_pmids.read_buckets_of(hits), hits, ["pmid"]),
                ["pmid"],
            ),
            version,
        )

    return StreamingJob(
        get_first_seen(tables.stream("search_hits")), inbox, upsert_new_articles
    )


def article_status(tables: Tables, output: str) -> StreamingJob:
    """Maintain the screening status of every rated article."""
    status = StoredTable(tables.spark, f"{output}/article_status", ["pmid"])
    latest_ratings = get_latest_ratings(tables.stream("ratings"))
    updates = latest_ratings.select(
        "pmid", screening_status(), col("row_ord").alias("rating_row"), "n_ratings"
    )
    return StreamingJob(updates, status, status.upsert)
