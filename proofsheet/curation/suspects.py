"""Prefilter the sheet and the baseline to the few rows that could violate a reconciliation rule.

Each rule joins rows on a key and ignores *equivalent* pairs. With ``BY_ID``, rows are equivalent if their protected
values are equal. With ``BY_VALUES``, which joins on the natural key, they are equivalent if both have an id. The first
pass shuffles only hashes to find keys with a mismatched pair, and the second pass fetches the rows for those keys.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    when,
    xxhash64,
    zeroifnull,
)

from proofsheet.model import NATURAL_KEY, PROTECTED_COLUMNS
from proofsheet.operators.joins import grid_join
from proofsheet.operators.reshape import row_case, explode_cases, union_all
from proofsheet.workspace import store

BY_ID, BY_VALUES = "id", "values"

# The two halves of a key's 128-bit hash.
_KEY_COLUMNS = ["key_low", "key_high"]


class MismatchCandidates(NamedTuple):
    """All rows for the candidate keys. ``is_common`` flags each key's largest group of equivalent rows."""

    sheet: DataFrame
    baseline: DataFrame

    def pairs(
        self,
        sheet_columns: Sequence[Column | str],
        baseline_columns: Sequence[Column | str],
    ) -> DataFrame:
        """Join both sides on the key and return ``sheet_row``, ``baseline_row`` and the given columns.

        Pairs where both rows are ``is_common`` are skipped. This keeps every mismatched pair and at most as many
        others, so the cost of an id that is heavily duplicated in both tables is bounded by its mismatches.
        """

        def prepare_join_side(
            df: DataFrame, row_alias: str, columns: Sequence[Column | str]
        ) -> DataFrame:
            is_common = col("is_common")
            n_sheet = col("n_sheet")
            n_baseline = col("n_baseline")
            n_left = when(is_common, col("n_common_sheet")).otherwise(
                n_sheet - col("n_common_sheet")
            )
            n_right = when(is_common, n_baseline - col("n_common_baseline")).otherwise(
                n_baseline
            )
            sizes = n_left.alias("n_left"), n_right.alias("n_right")
            return df.select(
                *_KEY_COLUMNS,
                "is_common",
                *sizes,
                col("row_ord").alias(row_alias),
                *columns,
            )

        # From here on, a baseline row's is_common is a join key that selects which sheet rows it is paired with.
        join_flags = when(col("is_common"), lit([False])).otherwise(lit([False, True]))
        baseline_side = prepare_join_side(
            self.baseline.withColumn("is_common", explode(join_flags)),
            "baseline_row",
            baseline_columns,
        )
        return grid_join(
            prepare_join_side(self.sheet, "sheet_row", sheet_columns),
            baseline_side,
            [*_KEY_COLUMNS, "is_common"],
        )


def find_mismatch_candidates(
    sheet: DataFrame,
    baseline: DataFrame,
    *match_modes: str,
    scope: Sequence[str] = (),
    keep: Sequence[Column] = (),
) -> list[MismatchCandidates]:
    """Return the mismatch candidates for each of ``match_modes``, including the ``keep`` columns on the sheet side.

    Deleted ids, duplicate ids and baseline rows with a null id are also candidates.
    """
    columns = [*scope, "row_ord", "id", *PROTECTED_COLUMNS]
    in_baseline = col("in_baseline")
    rows = union_all(
        sheet.select(*columns, *keep, lit(False).alias("in_baseline")),
        baseline.select(*columns, lit(True).alias("in_baseline")),
    )
    keyed = explode_cases(
        rows,
        rows.columns,
        (_key_and_variant(match_mode, scope) for match_mode in match_modes),
    )
    is_common = coalesce(col("variant") == col("common_variant"), lit(False))
    # BY_VALUES only needs the reference, so set the other protected columns to null to reduce the shuffle size.
    masked_columns = {
        name: when(col("screen") == BY_ID, col(name))
        for name in PROTECTED_COLUMNS
        if name != "reference"
    }
    matched = keyed.withColumns(masked_columns).join(
        store(_find_candidate_keys(keyed)), _KEY_COLUMNS
    )
    candidates = store(
        matched.withColumn("is_common", is_common).drop("variant", "common_variant")
    )
    candidates_by_mode = (
        candidates.filter(col("screen") == match_mode) for match_mode in match_modes
    )
    return [
        MismatchCandidates(df.filter(~in_baseline), df.filter(in_baseline))
        for df in candidates_by_mode
    ]


def _key_and_variant(match_mode: str, scope: Sequence[str]) -> Column:
    """Build a row's hashed key for a match mode and its ``variant``, which is non-null and equal in equivalent rows."""
    has_id = isnotnull("id")
    if match_mode == BY_ID:
        condition = col("in_baseline") | has_id
        key = ["id"]
        variant = xxhash64(*_with_null_flags(PROTECTED_COLUMNS))
    else:
        condition = lit(True)
        key = NATURAL_KEY
        variant = when(has_id, 0).cast("bigint")
    hash_inputs = _with_null_flags([*scope, *key])
    key_hashes = {
        name: xxhash64(lit(f"{match_mode} {name}"), *hash_inputs)
        for name in _KEY_COLUMNS
    }
    return row_case(condition, screen=match_mode, variant=variant, **key_hashes)


def _with_null_flags(columns: Sequence[str]) -> list[Column]:
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the flags.
    values = [col(name) for name in columns]
    return values + [value.isNull() for value in values]


def _find_candidate_keys(keyed: DataFrame) -> DataFrame:
    """Return candidate keys with their sheet and baseline row counts, in total and for the most common variant."""
    n_sheet = col("n_sheet")
    n_baseline = col("n_baseline")
    variant_counts = keyed.groupBy("screen", *_KEY_COLUMNS, "variant").agg(
        count_if(~col("in_baseline")).alias("n_sheet"),
        count_if("in_baseline").alias("n_baseline"),
    )
    # Ties in size can be broken arbitrarily, and all three max_by calls select the same variant.
    variant_size = when(isnotnull("variant"), n_sheet + n_baseline)
    key_counts = variant_counts.groupBy("screen", *_KEY_COLUMNS).agg(
        F.sum(n_sheet).alias("n_sheet"),
        F.sum(n_baseline).alias("n_baseline"),
        max_by("variant", variant_size).alias("common_variant"),
        zeroifnull(max_by(n_sheet, variant_size)).alias("n_common_sheet"),
        zeroifnull(max_by(n_baseline, variant_size)).alias("n_common_baseline"),
    )
    has_mismatch = n_sheet + n_baseline > col("n_common_sheet") + col(
        "n_common_baseline"
    )
    is_unmatched_id = (col("screen") == BY_ID) & ((n_sheet != 1) | (n_baseline > 1))
    return key_counts.filter(
        (has_mismatch & (n_sheet > 0) & (n_baseline > 0)) | is_unmatched_id
    ).drop("screen")
