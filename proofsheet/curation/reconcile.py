"""Reconcile the sheet with the baseline it was copied from. Covers all rows, including marked and unworked ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from proofsheet.curation.suspects import (
    BY_ID,
    BY_VALUES,
    MismatchCandidates,
    find_mismatch_candidates,
)
from proofsheet.curation.waivers import drop_waived
from proofsheet.functions.predicates import is_distinct_from
from proofsheet.model import (
    MEASUREMENT_COLUMNS,
    NATURAL_KEY,
    PROTECTED_COLUMNS,
    TABLE_KEY,
)
from proofsheet.operators.groups import first_per_key
from proofsheet.operators.joins import (
    attach,
    drop_listed,
    join_null_safe,
    filter_by_keys,
)
from proofsheet.operators.neighbours import find_pairs_differing_in_one_column
from proofsheet.operators.reshape import row_case, explode_cases, union_all
from proofsheet.workspace import store

# Expected and actual values of a changed cell. Separate text and numeric columns preserve the data types.
CHANGE_COLUMNS = ("expected_text", "actual_text", "expected_number", "actual_number")


def count_id_occurrences(
    sheet: DataFrame, baseline: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count each id's rows in both tables and flag ids that are ``deleted`` from the sheet or ``ambiguous``.

    Added sheet rows have a null id and are excluded. Baseline rows with a null id cannot be matched and are ambiguous.
    """
    occurrences = union_all(
        baseline.select(*scope, "id", lit(True).alias("in_baseline")),
        sheet.filter(isnotnull("id")).select(
            *scope, "id", lit(False).alias("in_baseline")
        ),
    )
    counts = occurrences.groupBy(*scope, "id").agg(
        count_if("in_baseline").alias("n_baseline"),
        count_if(~col("in_baseline")).alias("n_sheet"),
    )
    return counts.withColumns(
        {
            "deleted": isnotnull("id") & (col("n_sheet") == 0),
            "ambiguous": isnull("id") | (greatest("n_baseline", "n_sheet") > 1),
        }
    )


def find_deleted_ids(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return baseline ids that are missing from the sheet, each with its first baseline row."""
    with_id = baseline.filter(isnotnull("id")).select(
        "id", col("row_ord").alias("baseline_row"), "reference"
    )
    return first_per_key(drop_listed(with_id, sheet, ["id"]), ["id"], "baseline_row")


def find_ambiguous_ids(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return ids that prevent a one-to-one match between the sheet and the baseline."""
    return (
        count_id_occurrences(sheet, baseline)
        .filter("ambiguous")
        .select("id", "n_baseline", "n_sheet")
    )


def find_changed_values(
    sheet: DataFrame, baseline: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per protected cell that differs between a sheet row and a baseline row with the same id."""
    return find_changes_in_candidates(
        *find_mismatch_candidates(sheet, baseline, BY_ID, scope=scope), scope
    )


def find_changes_in_candidates(
    candidates: MismatchCandidates, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the result of ``find_changed_values`` from ``BY_ID`` candidates shared with other rules."""
    values = struct(*PROTECTED_COLUMNS)
    pairs = candidates.pairs(
        [*scope, "id", values.alias("actual")], [values.alias("expected")]
    )
    cells = explode_cases(
        pairs,
        [*scope, "id", "sheet_row", "baseline_row"],
        _cell_changes("expected", "actual"),
    )
    return cells.select(
        *scope, "sheet_row", "baseline_row", "column_name", "id", *CHANGE_COLUMNS
    )


def find_changed_rows(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each sheet row reported by ``find_changed_values`` once, without a many-to-many join.

    A row equals every baseline row with its id if and only if it equals both their minimum and their maximum.
    """
    values = struct(*PROTECTED_COLUMNS)
    bounds = baseline.groupBy("id").agg(
        F.min(values).alias("_lowest"), F.max(values).alias("_highest")
    )
    is_changed = (values != col("_lowest")) | (values != col("_highest"))
    return (
        attach(sheet, bounds, ["id"], "inner").filter(is_changed).select(*sheet.columns)
    )


def restore_protected_values(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Restore protected values from the baseline for sheet rows whose id matches exactly one baseline row.

    ``n_restored`` counts the replaced cells in each row. If it is nonzero, ``overwritten`` holds the previous values.
    """
    candidates = baseline.select(
        "id", "row_ord", struct(*PROTECTED_COLUMNS).alias("_original")
    )
    originals = first_per_key(
        candidates, ["id"], "row_ord", count("*").alias("n_rows")
    ).filter(col("n_rows") == 1)
    rows = attach(sheet, originals.select("id", "_original"), ["id"]).withColumns(
        {
            "_old": struct(*PROTECTED_COLUMNS),
            "_new": coalesce("_original", struct(*PROTECTED_COLUMNS)),
        }
    )
    n_restored = sum(
        is_distinct_from(col("_old")[name], col("_new")[name]).cast("int")
        for name in PROTECTED_COLUMNS
    )
    restored = rows.withColumns(
        {
            **{name: col("_new")[name] for name in PROTECTED_COLUMNS},
            "n_restored": n_restored,
        }
    )
    overwritten = when(col("n_restored") > 0, col("_old"))
    return restored.select(
        *sheet.columns, "n_restored", overwritten.alias("overwritten")
    )


def restored_cells(restored: DataFrame) -> DataFrame:
    """Explode ``restore_protected_values`` output into one row per replaced cell, with its old and new values."""
    changed_rows = restored.filter(col("n_restored") > 0)
    versions = changed_rows.withColumns(
        {"old": col("overwritten"), "new": struct(*PROTECTED_COLUMNS)}
    )
    return explode_cases(versions, ["row_ord", "id"], _cell_changes("old", "new"))


def find_reentered_rows(
    sheet: DataFrame,
    baseline: DataFrame,
    waivers: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return pairs of sheet and baseline rows that share a natural key and have at least one null id.

    These usually mean that a curator re-entered a row instead of correcting the existing one.
    """
    return find_reentries_in_candidates(
        *find_mismatch_candidates(sheet, baseline, BY_VALUES, scope=scope),
        waivers,
        scope,
    )


def find_reentries_in_candidates(
    candidates: MismatchCandidates,
    waivers: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the result of ``find_reentered_rows`` from precomputed ``BY_VALUES`` candidates."""
    unwaived = MismatchCandidates(
        candidates.sheet, drop_waived(candidates.baseline, waivers, "reentered_row")
    )
    pairs = unwaived.pairs(
        [*scope, "reference", col("id").alias("sheet_id")],
        [col("id").alias("baseline_id")],
    )
    return pairs.select(
        *scope, "sheet_row", "baseline_row", "sheet_id", "baseline_id", "reference"
    )


def near_reentered_rows(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Pair added rows with baseline rows that share a publication and reaction but differ in one measurement."""
    join_keys = ["reference", "description"]
    added = sheet.filter(isnull("id")).dropna(subset=join_keys)
    candidates = store(
        filter_by_keys(
            baseline.select("row_ord", *join_keys, *MEASUREMENT_COLUMNS),
            added.hint("shuffle_hash"),
            join_keys,
        )
    )
    pairs = find_pairs_differing_in_one_column(
        added, candidates, join_keys, MEASUREMENT_COLUMNS
    )
    return pairs.toDF(
        "sheet_row", "baseline_row", "column_name", "sheet_value", "baseline_value"
    )


def added_measurements(positioned: DataFrame) -> DataFrame:
    """Return rows added by curators that have not yet been merged into the baseline.

    ``in_new_table`` is true if no row in the printed table has an id, meaning the baseline is missing the whole table.
    """
    table_flags = positioned.groupBy(*TABLE_KEY).agg(
        bool_and(isnull("id")).alias("in_new_table"),
        bool_or(isnull("id")).alias("has_added"),
    )
    added = positioned.filter(isnull("id")).drop("id")
    return attach(added, table_flags.filter("has_added").drop("has_added"), TABLE_KEY)


def match_by_natural_key(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Count each sheet row's baseline matches on the natural key and flag whether any of them has the same id.

    If none does and the matches have exactly one distinct non-null id, it is returned as ``suggested_id``.
    """
    id_counts = baseline.groupBy(*NATURAL_KEY, "id").agg(count("*").alias("n_with_id"))
    matches = id_counts.groupBy(*NATURAL_KEY).agg(
        F.sum("n_with_id").alias("n_matches"),
        when(count("id") == 1, F.min("id")).alias("only_id"),
    )
    rows = join_null_safe(sheet, id_counts, [*NATURAL_KEY, "id"], "left")
    is_confirmed = isnotnull("id") & isnotnull("n_with_id")
    return join_null_safe(rows, matches, NATURAL_KEY, "left").select(
        "row_ord",
        zeroifnull("n_matches").alias("n_matches"),
        is_confirmed.alias("id_confirmed"),
        when(~is_confirmed, col("only_id")).alias("suggested_id"),
    )


def _cell_changes(before: str, after: str) -> list[Column]:
    """Build a row case for each protected field that differs between two struct columns, preserving data types."""

    def build_value_columns(name: str) -> dict[str, Column]:
        is_numeric = name in MEASUREMENT_COLUMNS
        null_string = lit(None).cast("string")
        null_double = lit(None).cast("double")
        text_cols = {
            f"{side}_text": null_string if is_numeric else col(side)[name]
            for side in (before, after)
        }
        numeric_cols = {
            f"{side}_number": col(side)[name] if is_numeric else null_double
            for side in (before, after)
        }
        return text_cols | numeric_cols

    return [
        row_case(
            is_distinct_from(col(before)[name], col(after)[name]),
            column_name=name,
            **build_value_columns(name),
        )
        for name in PROTECTED_COLUMNS
    ]
