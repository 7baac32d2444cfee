"""Result tables that are fully refreshed on each run."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from proofsheet.concurrency import run_concurrently
from proofsheet.sinks.stored_table import StoredTable


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame over the written data."""
    return StoredTable(rows.sparkSession, path).replace(rows, partition_by=partition_by)


def write_tables(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, rows, f"{folder}/{name}") for name, rows in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of a table written by a batch or streaming job."""
    return StoredTable(spark, path).read()
