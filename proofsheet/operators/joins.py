"""Skew-tolerant equi-joins. A plain join is cheaper when the join key is unique on both sides.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both inputs come directly from
a shuffle. An input that was just aggregated or joined on the same key does not: Spark reuses its partitioning, and all
rows of a hot key end up in one task. These joins also compare a hash of the key, seeded per join. No existing
partitioning satisfies that condition, so AQE can split each of them. A side is broadcast only if Spark finds it below
``spark.sql.autoBroadcastJoinThreshold``, or if ``broadcast_ids_if_small`` or ``broadcast_if_small`` has measured it.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    equal_null,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from proofsheet.functions.predicates import all_not_null
from proofsheet.operators.reshape import get_shuffle_partitions, union_all
from proofsheet.workspace import materialize, store

# A hash table of this many bigint ids takes about 100 MB.
MAX_BROADCAST_IDS = 1_000_000
MAX_BROADCAST_BYTES = 32 << 20

# Target rows per block when splitting each side of a key in a many-to-many join.
_PAIR_BLOCK_ROWS = 250


def splittable_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys``, which must have the same types on both sides. The result keeps the key columns of ``left``."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"Join keys differ in type between the two sides: {', '.join(mismatched)}"
        )

    aliases = {key: f"_right_{key}" for key in keys}
    seed = lit(zlib.crc32(f"{how} {left.columns} {right.columns}".encode()))
    # Null is often the hottest key. Null-key rows that are kept but never match can be salted across partitions.
    keeps_unmatched_nulls = how in ("left", "left_anti") and not match_nulls
    salt = (
        [when(~all_not_null(keys), col("row_ord"))]
        if keeps_unmatched_nulls and "row_ord" in left_types
        else []
    )
    condition = [xxhash64(seed, *keys, *salt) == xxhash64(seed, *aliases.values())]
    for key, alias in aliases.items():
        condition.append(
            equal_null(key, alias) if match_nulls else col(key) == col(alias)
        )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    return splittable_join(left, right, keys, how, match_nulls=True)


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe, many-to-many inner join on ``keys``. Each input is read twice."""
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")), right.select(
        *keys, lit(False).alias("_is_left")
    )
    count_exprs = count_if("_is_left").alias("n_left"), count_if(
        ~col("_is_left")
    ).alias("n_right")
    key_counts = (
        union_all(*tagged_keys)
        .groupBy(*keys)
        .agg(*count_exprs)
        .filter(least("n_left", "n_right") > 0)
    )
    grids = store(key_counts.withColumn("_grid", monotonically_increasing_id()))
    return grid_join(
        join_null_safe(left, grids, keys),
        join_null_safe(right, grids, keys).drop(*keys),
        ["_grid"],
    )


def grid_join(left: DataFrame, right: DataFrame, grid_keys: Sequence[str]) -> DataFrame:
    """Cross join rows sharing non-null, non-float ``grid_keys``. Rows need their key's ``n_left`` and ``n_right``.

    AQE detects skew by input size, so a key with a small input produces all its pairs in one task. This splits both
    sides into blocks and uses each pair of blocks as a separate join key. The partition count is fixed to stop AQE
    from coalescing the small partitions.
    """
    block_keys = [*grid_keys, "_left_block", "_right_block"]

    def partition_into_blocks(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            ceil(col(f"n_{name}") / _PAIR_BLOCK_ROWS) for name in (side, other_side)
        )
        return (
            rows.withColumn(f"_{side}_block", pmod(xxhash64(*rows.columns), n_blocks))
            .withColumn(
                f"_{other_side}_block",
                explode(when(n_other_blocks > 0, sequence(lit(0), n_other_blocks - 1))),
            )
            .drop("n_left", "n_right")
            .repartition(get_shuffle_partitions(rows), *block_keys)
        )

    return (
        partition_into_blocks(left, "left", "right")
        .join(partition_into_blocks(right, "right", "left"), block_keys)
        .drop(*block_keys)
    )


def attach(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have one row per key. Keys containing a null never match."""
    return splittable_join(rows, lookup, keys, how)


def filter_by_keys(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key appears in ``listed`` (left semi join)."""
    return attach(rows, listed.select(*keys).distinct(), keys, "left_semi")


def drop_listed(rows: DataFrame, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key appears in ``listed`` (left anti join). Rows with a null in their key are always kept."""
    return attach(rows, listed.select(*keys).distinct(), keys, "left_anti")


def flag_matching_keys(
    rows: DataFrame, listed: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, indicating whether the row's key appears in ``listed``."""
    lookup = listed.select(*keys).distinct().withColumn(flag_col, lit(True))
    return attach(rows, lookup, keys).withColumn(flag_col, isnotnull(flag_col))


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Materialize distinct bigint ids and add a broadcast hint if there are at most ``MAX_BROADCAST_IDS``.

    Use this before joining to very wide rows, such as whole files. Without the hint, Spark would start shuffling those
    rows before it knows that the other side is small.
    """
    materialized_ids = materialize(ids)
    return (
        broadcast(materialized_ids)
        if materialized_ids.count() <= MAX_BROADCAST_IDS
        else materialized_ids
    )


def broadcast_if_small(lookup: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Like ``broadcast_ids_if_small``, for any rows of in-memory size ``row_bytes``. Larger lookups are shuffled."""
    stored = store(lookup)
    n_bytes = stored.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(stored) if n_bytes <= MAX_BROADCAST_BYTES else stored
