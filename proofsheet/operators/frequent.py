"""Approximate frequent-item counts with bounded error, using lossy counting (Manku and Motwani, 2002)."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lossy_counts(df: DataFrame, items_col: str, error: float) -> DataFrame:
    """Estimate how many rows contain each ``item`` in ``items_col``, an array of distinct strings.

    Each batch prunes items that occur in at most a fraction ``error`` of its rows. This keeps the long tail of rare
    items out of the shuffle, and ``n_rows`` undercounts by at most ``error`` times the total row count.
    """

    def count_batch_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = pc.value_counts(batch.column(0).flatten()).flatten()
            yield pa.record_batch({"item": values, "n_rows": counts}).filter(
                pc.greater(counts, error * batch.num_rows)
            )

    partial_counts = df.select(items_col).mapInArrow(
        count_batch_items, "item string, n_rows bigint"
    )
    return partial_counts.groupBy("item").agg(F.sum("n_rows").alias("n_rows"))
