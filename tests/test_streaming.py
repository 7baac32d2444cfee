"""The feeds end up with the batch result, however their input is ordered, divided and interrupted."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from proofsheet.queries import updates_sql
from proofsheet.sinks.stored_table import StoredTable
from proofsheet.sources.tables import Tables
from proofsheet.streaming import literature_feeds, sheet_feeds
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import (
    append_parquet_file,
    build_arrow_table,
    to_multiset,
    run_sql,
    write_tables,
)

FEEDS = {
    sheet_feeds.current_sheet: ("sheet_revisions", updates_sql.STREAM_SHEET_UPSERT),
    sheet_feeds.revision_alerts: ("sheet_revisions", updates_sql.STREAM_REVISION_AUDIT),
    sheet_feeds.table_status: ("sheet_revisions", updates_sql.STREAM_TABLE_INTEGRITY),
    sheet_feeds.daily_activity: ("sheet_revisions", updates_sql.STREAM_DAILY_ACTIVITY),
    literature_feeds.search_inbox: ("search_hits", updates_sql.STREAM_NEW_SEARCH_HITS),
    literature_feeds.article_status: ("ratings", updates_sql.STREAM_SCREENING_STATUS),
}


def prepare_micro_batches(spark, folder, streamed, n_deliveries):
    """Tables that hold the first of several shuffled shares of the streamed one, and the other shares."""
    rows = generate_edge_case_tables(seed=2)
    shuffled = [{"row_ord": at, **row} for at, row in enumerate(rows[streamed])]
    random.Random(0).shuffle(shuffled)
    first, *later = (shuffled[start::n_deliveries] for start in range(n_deliveries))
    return (
        Tables(
            spark, write_tables(folder, **rows | {streamed: first}), files_per_batch=1
        ),
        later,
    )


@pytest.mark.parametrize("make_feed", FEEDS, ids=lambda make_feed: make_feed.__name__)
def test_a_feed_survives_a_stop_between_writing_and_committing(
    spark, configure, tmp_path, make_feed
):
    configure({"spark.sql.shuffle.partitions": "2"})
    streamed, sql = FEEDS[make_feed]
    tables, (second, third) = prepare_micro_batches(
        spark, tmp_path / "input", streamed, 3
    )
    append_parquet_file(tables.folder, streamed, second)
    feed = make_feed(tables, str(tmp_path))

    def stop_after_second_batch(batch, version):
        feed.write(batch, version)
        if version == 2:
            raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(feed, write=stop_after_second_batch).drain()

    append_parquet_file(tables.folder, streamed, third)
    resumed = make_feed(tables, str(tmp_path))
    assert to_multiset(resumed.drain().collect()) == to_multiset(
        run_sql(sql, tables.folder)[1]
    )
    assert resumed.table.last_version() == 3


def test_table_status_survives_a_stop_between_its_writes(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "2"})
    tables, (second,) = prepare_micro_batches(
        spark, tmp_path / "input", "sheet_revisions", 2
    )
    upsert = StoredTable.upsert

    def stop_after_upsert(*arguments):
        upsert(*arguments)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StoredTable, "upsert", stop_after_upsert)
        sheet_feeds.table_status(tables, str(tmp_path)).drain()

    append_parquet_file(tables.folder, "sheet_revisions", second)
    status = sheet_feeds.table_status(tables, str(tmp_path)).drain()
    assert to_multiset(status.collect()) == to_multiset(
        run_sql(updates_sql.STREAM_TABLE_INTEGRITY, tables.folder)[1]
    )


@pytest.mark.parametrize("make_feed", FEEDS, ids=lambda make_feed: make_feed.__name__)
def test_a_feed_starts_on_an_empty_folder_and_reads_partitions(
    spark, configure, tmp_path, make_feed
):
    configure({"spark.sql.shuffle.partitions": "2"})
    streamed, sql = FEEDS[make_feed]
    rows = generate_edge_case_tables(seed=3)
    folder = tmp_path / "input"
    for name in rows.keys() - {streamed}:
        append_parquet_file(folder, name, rows[name])
    (folder / f"{streamed}.parquet").mkdir()

    def matches_sql(name, streamed_rows):
        expected = run_sql(
            sql, write_tables(tmp_path / name, **rows | {streamed: streamed_rows})
        )[1]
        return to_multiset(
            make_feed(Tables(spark, str(folder)), str(tmp_path)).drain().collect()
        ) == to_multiset(expected)

    assert matches_sql("nothing", [])
    partition = {
        "sheet_revisions": "deleted",
        "search_hits": "publication_year",
        "ratings": "title_rating",
    }[streamed]
    pq.write_to_dataset(
        build_arrow_table(streamed, rows[streamed]),
        folder / f"{streamed}.parquet/month=3",
        [partition],
    )
    assert matches_sql("everything", rows[streamed])


def test_a_followed_feed_picks_up_new_files(spark, tmp_path):
    folder = write_tables(
        tmp_path / "input", ratings=[{"row_ord": 2, "pmid": 7, "title_rating": 1}]
    )
    feed = literature_feeds.article_status(Tables(spark, folder), str(tmp_path))
    query = feed.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        append_parquet_file(
            folder,
            "ratings",
            [{"row_ord": 1, "pmid": 7, "title_rating": 1, "abstract_rating": 1}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert feed.table.read().collect() == [(7, "pending_abstract", 2, 2)]


def test_a_mistyped_input_folder_is_an_error_and_not_a_quiet_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ratings.parquet"):
        literature_feeds.article_status(
            Tables(spark, str(tmp_path / "nowhere")), str(tmp_path)
        )
