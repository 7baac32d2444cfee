"""Helpers for unioning DataFrames and exploding rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnotnull, lit, struct, when


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    return spark.createDataFrame(pa.table(columns))


def row_case(condition: Column, **fields: Column | str) -> Column:
    """Build a struct of ``fields`` for ``explode_cases``, null unless ``condition`` holds. Strings are literals."""
    return when(
        condition, struct(*(lit(value).alias(name) for name, value in fields.items()))
    )


def explode_cases(
    df: DataFrame, keep_cols: Sequence[str], cases: Iterable[Column]
) -> DataFrame:
    """Return one row per input row and matching case, evaluating all cases in a single pass."""
    exploded = df.select(*keep_cols, explode(array(*cases)).alias("_case"))
    return exploded.filter(isnotnull("_case")).select(*keep_cols, "_case.*")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for small but expensive stages that must not be coalesced."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
