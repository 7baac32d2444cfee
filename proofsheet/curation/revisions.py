"""Apply edits saved after the sheet was downloaded. Each revision is a full-row upsert or a delete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from proofsheet.curation.findings import sheet_findings
from proofsheet.functions.predicates import is_distinct_from, true_condition_names
from proofsheet.model import SHEET_COLUMNS
from proofsheet.operators.reshape import union_all


def get_latest_revisions(
    revisions: DataFrame, columns: Sequence[str] = SHEET_COLUMNS
) -> DataFrame:
    """Return ``columns`` from each row's latest revision by save time, not arrival order. Also supports streaming."""
    revision = struct("revision_id", "deleted", *columns)
    latest = max_by(revision, struct("saved_at", "revision_id"))
    return (
        revisions.groupBy("row_ord")
        .agg(latest.alias("latest"))
        .select("row_ord", "latest.*")
    )


def revised_sheet(sheet: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the sheet with all revisions applied."""
    latest = get_latest_revisions(revisions)
    upserts = latest.filter(~col("deleted")).select("row_ord", *SHEET_COLUMNS)
    return union_all(sheet.join(latest, "row_ord", "left_anti"), upserts)


def compute_sheet_changes(sheet: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the net row additions, removals and changes from the revisions, with the changed column names."""
    before = sheet.select("row_ord", struct(*SHEET_COLUMNS).alias("before"))
    exists_before = isnotnull("before")
    exists_after = ~col("deleted")
    after = when(exists_after, struct(*SHEET_COLUMNS))
    changed_columns = true_condition_names(
        {
            name: is_distinct_from(col(name), col("before")[name])
            for name in sorted(SHEET_COLUMNS)
        }
    )
    joined = get_latest_revisions(revisions).join(before, "row_ord", "left")
    return joined.filter(is_distinct_from(col("before"), after)).select(
        "row_ord",
        when(~exists_before, "added")
        .when(exists_after, "changed")
        .otherwise("removed")
        .alias("change"),
        when(exists_before & exists_after, changed_columns)
        .otherwise(array())
        .alias("changed_columns"),
    )


def compare_findings(
    before: DataFrame, after: DataFrame, waivers: DataFrame | None = None
) -> DataFrame:
    """Audit two sheet snapshots in one query plan and set each finding's ``state`` to fixed, remaining or new."""
    snapshots = union_all(
        before.withColumn("is_after", lit(False)),
        after.withColumn("is_after", lit(True)),
    )
    findings = sheet_findings(snapshots, waivers, scope=["is_after"])
    state = (
        when(~bool_or("is_after"), "fixed")
        .when(bool_and("is_after"), "new")
        .otherwise("remaining")
    )
    return findings.groupBy(*findings.drop("is_after").columns).agg(
        state.alias("state")
    )
