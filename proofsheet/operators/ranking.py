"""Exact distributed ranking that avoids windows that would sort a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from proofsheet.operators.joins import join_null_safe
from proofsheet.workspace import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number over all rows sorted by ``order_by``.

    Rows are range-sorted, numbered within each partition and checkpointed, which pins the sampled partition bounds.
    Only the partition sizes are collected to the driver, to compute each partition's offset.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    offset = _partition_offset(sorted_df, partition_id, lit(1))
    return sorted_df.withColumn(
        output_col, offset + col(output_col).bitwiseAND((1 << _ROW_BITS) - 1) + 1
    )


def add_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the bigint sum of the integer ``value_col`` over all preceding rows in ``order_by`` order."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    local_prefix_sum = F.sum(value_col).over(
        Window.partitionBy(partition_id).orderBy(output_col)
    ) - col(value_col)
    return sorted_df.withColumn(
        output_col,
        _partition_offset(sorted_df, partition_id, col(value_col)) + local_prefix_sum,
    )


def _partition_offset(
    sorted_df: DataFrame, partition_id: Column, value: Column
) -> Column:
    totals = dict(sorted_df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``group_size`` and ``output_col``, a 1-based row number within each key, sorted by ``order_by``."""
    numbered = add_global_row_number(df, [*keys, *order_by], output_col)
    groups = numbered.groupBy(*keys).agg(
        F.min(output_col).alias("_start"), count("*").alias("group_size")
    )
    return (
        join_null_safe(numbered, groups, keys)
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact lower ``median`` per key: the value at rank ceil(n / 2) among its n non-null values."""
    ranked = add_group_row_number(
        df.select(*keys, value_col).filter(isnotnull(value_col)),
        keys,
        [value_col],
        "_place",
    )
    median_rows = ranked.filter(col("_place") == shiftright(col("group_size") + 1, 1))
    return median_rows.select(*keys, col(value_col).alias("median"))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the ROC AUC for 0/1 labels, counting tied scores as half, or None if either class is missing."""
    ranked = add_global_row_number(
        df.select(score_col, label_col).filter(isnotnull(label_col)),
        [score_col],
        "_place",
    )
    score_groups = ranked.groupBy(score_col).agg(
        avg("_place").alias("mean_place"),
        F.sum(label_col).alias("n_positive"),
        count("*").alias("n_rows"),
    )
    rank_sum, n_positive, n_rows = score_groups.agg(
        F.sum(col("mean_place") * col("n_positive")),
        F.sum("n_positive"),
        F.sum("n_rows"),
    ).first()
    if not n_positive or n_positive == n_rows:
        return None
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (n_rows - n_positive)
    )
