"""Streaming jobs that maintain tables from saved sheet edits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, create_map, explode, expr, isnull, lit

from proofsheet.curation.group_rules import check_table_integrity
from proofsheet.curation.reconcile import find_changed_rows
from proofsheet.curation.revisions import get_latest_revisions
from proofsheet.curation.row_rules import find_row_rule_violations
from proofsheet.curation.sheet import is_positioned, position_cell, positioned_rows
from proofsheet.functions.cells import folded, position_number
from proofsheet.model import (
    POSITION_COLUMNS,
    PROTECTED_COLUMNS,
    SHEET_COLUMNS,
    TABLE_CONSTANT_COLUMNS,
    TABLE_KEY,
)
from proofsheet.operators.joins import drop_listed, filter_by_keys
from proofsheet.operators.reshape import union_all
from proofsheet.sinks.stored_table import REMOVED, StoredTable
from proofsheet.sources.tables import Tables
from proofsheet.streaming.feed import StreamingJob, StagingArea, create_bucketed_copy

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def current_sheet(tables: Tables, output: str) -> StreamingJob:
    """Maintain an up-to-date copy of the sheet. ``revision_id`` identifies the edit that produced a row, if any.

    The state holds each edited row's latest revision, including deletions, so late-arriving older ones have no effect.
    """
    sheet = StoredTable(tables.spark, f"{output}/current_sheet", ["row_ord"])
    if not sheet.exists():
        sheet.replace(
            tables["curated"].withColumn("revision_id", lit(None).cast("bigint"))
        )
    latest = get_latest_revisions(tables.stream("sheet_revisions"))
    updates = latest.select(
        "row_ord", *SHEET_COLUMNS, "revision_id", col("deleted").alias(REMOVED)
    )
    return StreamingJob(updates, sheet, sheet.upsert)


def revision_alerts(tables: Tables, output: str) -> StreamingJob:
    """Append an alert for each row rule that a saved edit violates, including changes to protected values.

    The stream is stateless. A redelivered edit is revalidated, and its alerts are deduplicated against stored ones.
    """
    alerts = StoredTable(
        tables.spark,
        f"{output}/revision_alerts",
        ["revision_id", "rule"],
        bucket_by=["revision_id"],
    )
    baseline = create_bucketed_copy(
        tables["baseline"].select("id", *PROTECTED_COLUMNS).dropna(subset="id"), ["id"]
    )
    waivers = tables.get("waivers")
    staging = StagingArea(tables.spark)
    detail_columns = ["row_ord", "saved_at", "curator"]

    def append_alerts(batch: DataFrame, version: int) -> None:
        edits = staging.hold(batch)
        baseline_rows = filter_by_keys(baseline.read_buckets_of(edits), edits, ["id"])
        violations = union_all(
            find_row_rule_violations(edits, waivers, ["revision_id", *detail_columns]),
            find_changed_rows(edits, baseline_rows).withColumn(
                "rule", lit("changed_value")
            ),
        )
        new_alerts = violations.select(*alerts.keys, *detail_columns).distinct()
        if alerts.exists():
            existing_alerts = filter_by_keys(
                alerts.read_buckets_of(edits), edits, ["revision_id"]
            )
            new_alerts = drop_listed(new_alerts, existing_alerts, alerts.keys)
        alerts.append(new_alerts, version)

    return StreamingJob(
        tables.stream("sheet_revisions").filter(~col("deleted")), alerts, append_alerts
    )


def table_status(tables: Tables, output: str) -> StreamingJob:
    """Maintain the integrity status of every printed table, revalidating only the old and new tables of edited rows.

    Positioned rows are stored twice: bucketed by row to look up their previous table, and by table for revalidation.
    """
    columns = ["row_ord", *POSITION_COLUMNS, *TABLE_CONSTANT_COLUMNS]
    row_table_key = ["row_ord", *TABLE_KEY]
    status = StoredTable(tables.spark, f"{output}/table_status", TABLE_KEY)
    by_row = StoredTable(
        tables.spark, f"{status.path}/by_row", ["row_ord"], bucket_by=["row_ord"]
    )
    by_table = StoredTable(
        tables.spark, f"{status.path}/by_table", row_table_key, bucket_by=TABLE_KEY
    )
    if not status.exists():
        positioned = by_table.replace(
            positioned_rows(tables["curated"]).select(*columns), version=0
        )
        by_row.replace(positioned.select(*row_table_key), version=0)
        status.replace(_check_table_integrity(positioned))
    edit_staging = StagingArea(tables.spark)
    change_staging = StagingArea(tables.spark)

    def update_status(batch: DataFrame, version: int) -> None:
        edits = edit_staging.hold(batch)
        upserts = edits.filter(~col(REMOVED))
        # Read the snapshot before this version, so that a replay is idempotent if the job stops between the writes.
        previous_keys = by_row.read_buckets_of(edits, before=version).join(
            edits, "row_ord", "left_semi"
        )
        deletes = previous_keys.join(upserts, row_table_key, "left_anti").withColumn(
            REMOVED, lit(True)
        )
        changes = change_staging.hold(union_all(upserts, deletes))
        existing_rows = filter_by_keys(
            by_table.read_buckets_of(changes, before=version), changes, TABLE_KEY
        )
        check_results = _check_table_integrity(
            union_all(existing_rows.join(edits, "row_ord", "left_anti"), upserts)
        )
        status_updates = (
            changes.select(*TABLE_KEY)
            .distinct()
            .join(check_results, list(TABLE_KEY), "left")
        )
        by_row.upsert(edits.select(*row_table_key, REMOVED), version)
        by_table.upsert(changes, version)
        status.upsert(status_updates.withColumn(REMOVED, isnull("n_rows")), version)

    latest = get_latest_revisions(
        tables.stream("sheet_revisions"), [*POSITION_COLUMNS, *TABLE_CONSTANT_COLUMNS]
    )
    parsed_positions = {
        name: position_number(position_cell(name)) for name in POSITION_COLUMNS
    }
    updates = latest.withColumns(
        {REMOVED: col("deleted") | ~is_positioned(), **parsed_positions}
    )
    return StreamingJob(updates.select(*columns, REMOVED), status, update_status)


def daily_activity(tables: Tables, output: str) -> StreamingJob:
    """Maintain counts of edits, edited rows, deletions and late arrivals per day and curator.

    Streaming does not support distinct counts, and a set of rows per curator would not scale. Each edit is therefore
    exploded into two events, one for the edit and one for its row, which are deduplicated before counting.
    """
    keys = ["day", "curator"]
    activity = StoredTable(tables.spark, f"{output}/daily_activity", keys)
    events = tables.stream("sheet_revisions").select(
        col("saved_at").cast("date").alias("day"),
        folded(col("curator")).alias("curator"),
        "deleted",
        (col("received_at") > col("saved_at") + expr(LATENESS_THRESHOLD)).alias("late"),
        explode(create_map(lit("edit"), "revision_id", lit("row"), "row_ord")).alias(
            "event", "event_id"
        ),
    )
    is_edit = col("event") == "edit"
    counts = (
        events.dropDuplicates([*keys, "event", "event_id"])
        .groupBy(*keys)
        .agg(
            count_if(is_edit).alias("n_revisions"),
            count_if(~is_edit).alias("n_rows"),
            count_if(is_edit & col("deleted")).alias("n_deletions"),
            count_if(is_edit & col("late")).alias("n_late"),
        )
    )
    return StreamingJob(counts, activity, activity.upsert)


def _check_table_integrity(positioned: DataFrame) -> DataFrame:
    return check_table_integrity(positioned).select(
        *TABLE_KEY, "n_rows", "entries_ok", "consistent"
    )
