"""Checks on integer sequences within groups. Ranges are split into blocks, so no group has to fit in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
)

from proofsheet.functions.predicates import true_condition_names
from proofsheet.operators.reshape import get_shuffle_partitions, union_all

_MASK_BITS = 6
_GAP_BLOCK_BITS = 12


def summarise_numbering(
    df: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    constant_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute per-group statistics for the non-null int column ``sequence_col``.

    Returns ``n_rows``, ``n_distinct``, ``lowest`` and ``highest``; ``gapless``, true if the distinct values are exactly
    1 to n; and ``varying``, the names of the ``constant_cols`` that have more than one value, including null.

    Distinct values are counted with 64-bit bitmasks, so a typical group shuffles a single row, whereas
    ``count_distinct`` would shuffle one row per value.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(sequence_col, lit(1 << _MASK_BITS))
    )
    blocks = df.groupBy(*keys, shiftright(sequence_col, _MASK_BITS)).agg(
        count("*").alias("n_rows"),
        bit_or(bit).alias("mask"),
        F.min(sequence_col).alias("lowest"),
        F.max(sequence_col).alias("highest"),
        *(F.min(name).alias(f"min_{name}") for name in constant_cols),
        *(F.max(name).alias(f"max_{name}") for name in constant_cols),
        *(bool_or(isnull(name)).alias(f"null_{name}") for name in constant_cols),
    )
    groups = blocks.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(bit_count("mask")).alias("n_distinct"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
        true_condition_names(
            {name: _has_multiple_values(name) for name in constant_cols}
        ).alias("varying"),
    )
    return groups.withColumn(
        "gapless", (col("lowest") == 1) & (col("highest") == col("n_distinct"))
    )


def _has_multiple_values(name: str) -> Column:
    min_value = F.min(f"min_{name}")
    max_value = F.max(f"max_{name}")
    return min_value.isNotNull() & ((min_value != max_value) | bool_or(f"null_{name}"))


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return every missing integer between each group's minimum and maximum ``sequence_col``.

    Blocks are repartitioned across all tasks before they are exploded, so even a gap of a billion caused by a typo
    is enumerated in parallel, and no array grows beyond one block.
    """
    block_keys = [*keys, "_block"]
    observed = df.groupBy(
        *keys, shiftright(sequence_col, _GAP_BLOCK_BITS).alias("_block")
    ).agg(collect_set(sequence_col).alias("_present"))
    ranges = observed.groupBy(*keys).agg(
        F.min(array_min("_present")).alias("_lowest"),
        F.max(array_max("_present")).alias("_highest"),
    )
    block_ids = sequence(
        shiftright("_lowest", _GAP_BLOCK_BITS), shiftright("_highest", _GAP_BLOCK_BITS)
    )
    blocks = (
        union_all(ranges.withColumn("_block", explode(block_ids)), observed)
        .repartition(get_shuffle_partitions(df), *block_keys)
        .groupBy(*block_keys)
        .agg(*(F.max(name).alias(name) for name in ("_lowest", "_highest", "_present")))
    )

    start = shiftleft("_block", _GAP_BLOCK_BITS)
    expected = sequence(
        greatest(start, "_lowest"),
        least(start + ((1 << _GAP_BLOCK_BITS) - 1), "_highest"),
    )
    missing = array_except(expected, coalesce("_present", array()))
    return blocks.select(*keys, explode(missing).alias(sequence_col))
