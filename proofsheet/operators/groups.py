"""Per-key deduplication, aggregation and consistency checks. Null is treated as a regular key value.

All operators use aggregates rather than windows, so skewed groups are partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from proofsheet.operators.joins import join_null_safe
from proofsheet.operators.reshape import row_case, explode_cases


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any ``extra_aggs`` over the group.

    ``order_by`` must not be null, and rows that tie on it within a key must be exact duplicates.
    """
    first_values = [
        min_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*first_values, *extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_by``."""
    last_values = [
        max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*last_values, *extra_aggs)


def most_common(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the mode of ``value_cols`` per key, breaking ties by the lowest value.

    ``n_support`` is the mode's row count and ``n_candidates`` is the number of distinct values for the key.
    """
    value_counts = df.groupBy(*keys, *value_cols).agg(count("*").alias("n_support"))
    return first_per_key(
        value_counts,
        keys,
        struct(-col("n_support"), *value_cols),
        count("*").alias("n_candidates"),
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return all rows with a duplicate key, adding the group's ``n_rows``, ``first_row_ord`` and any ``extra_aggs``."""
    groups = df.groupBy(*keys).agg(
        count("*").alias("n_rows"), F.min("row_ord").alias("first_row_ord"), *extra_aggs
    )
    return join_null_safe(df, groups.filter(col("n_rows") > 1), keys)


def find_duplicates_after_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``find_duplicate_rows``, but exclude the first row of each key."""
    return find_duplicate_rows(df, keys).filter(col("row_ord") != col("first_row_ord"))


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check each of ``columns`` independently for uniqueness, in a single pass.

    Returns each row once per ``column_name`` in which it has a duplicate non-null value, with that value's aggregates.
    """
    cases = (
        row_case(isnotnull(name), column_name=name, _value=col(name).cast("string"))
        for name in columns
    )
    return find_duplicate_rows(
        explode_cases(df, df.columns, cases), ["column_name", "_value"]
    ).drop("_value")


def find_inconsistent_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``column_name`` that has multiple distinct values, counting null as a value.

    All ``columns`` must have the same type. ``n_values`` is the distinct count and ``n_rows`` is the group size.
    """
    variants = df.groupBy(*keys, *columns).agg(count("*").alias("n_rows"))
    groups = variants.groupBy(*keys).agg(
        (F.sum("n_rows") > F.max("n_rows")).alias("is_mixed")
    )
    return (
        join_null_safe(variants, groups.filter("is_mixed"), keys)
        .unpivot([*keys, "n_rows"], list(columns), "column_name", "value")
        .groupBy(*keys, "column_name")
        .agg(
            count_distinct(struct("value")).alias("n_values"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter(col("n_values") > 1)
    )


def compute_content_digests(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``n_rows`` and a 128-bit multiset ``digest`` of ``columns`` for each key.

    The digest is a sum of row hashes, so it is order-independent, counts duplicates and supports partial aggregation.
    """
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    hash_inputs = [*columns, *(isnull(name) for name in columns)]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(28, 0)")).alias(seed)
        for seed in ("low", "high")
    ]
    return df.groupBy(*keys).agg(
        count("*").alias("n_rows"), struct(*hash_sums).alias("digest")
    )
