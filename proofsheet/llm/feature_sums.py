"""Corpus feature counts, and per-text sums of values from a feature table.

Feature tables grow with the corpus and the join keys are skewed: a few features occur in nearly every text. The most
frequent features are therefore broadcast, up to a size limit, and looked up during the scan. Only occurrences of the
remaining rare features go through a join. The sums do not depend on the broadcast cutoff.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from proofsheet.llm.blocks import Columns, to_list_array, map_blocks, map_texts
from proofsheet.shipping import register_module_by_value
from proofsheet.workspace import store

register_module_by_value(__name__)

MAX_BROADCAST_BYTES = 32 << 20
# The cost per block depends on the number of distinct features, so larger blocks are more efficient.
_BLOCK_BYTES = 3 << 20

FeatureExtractor = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class FeatureTable:
    """A feature extractor and its table of per-feature values.

    ``extract`` must return at least one feature per text. ``rows`` has ``feature``, ``n_train`` and double columns.
    """

    extract: FeatureExtractor
    rows: DataFrame

    @property
    def value_names(self) -> list[str]:
        return self.rows.drop("feature", "n_train").columns


def count_features(
    texts: DataFrame, extractor: FeatureExtractor, feature_type: str
) -> DataFrame:
    """Return a materialized table of every ``feature`` in ``text``, with its count in ``is_training`` rows, ``n_train``."""

    def count_block(block: pa.RecordBatch) -> Columns:
        features = extractor(block["text"])
        encoded = features.flatten().dictionary_encode()
        is_train = np.repeat(
            block["is_training"].to_numpy(zero_copy_only=False),
            features.value_lengths(),
        )
        return encoded.dictionary, np.bincount(
            encoded.indices.to_numpy()[is_train], minlength=len(encoded.dictionary)
        )

    schema = StructType.fromDDL(f"feature {feature_type}, n_train bigint")
    partial_counts = map_blocks(
        texts.select("text", "is_training"), count_block, schema, _BLOCK_BYTES
    )
    return store(
        partial_counts.groupBy("feature").agg(F.sum("n_train").alias("n_train"))
    )


def sum_feature_values(
    texts: DataFrame, tables: list[FeatureTable], max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Replace ``text`` with each table's value columns, summed over the text's features.

    At most ``max_bytes`` of each table are broadcast.
    """
    sc = texts.sparkSession.sparkContext
    broadcast_filters = [_fits_in_broadcast(table, max_bytes) for table in tables]
    lookups = [
        (
            table.extract,
            sc.broadcast(
                table.rows.filter(is_broadcast)
                .drop("n_train")
                .toArrow()
                .combine_chunks()
            ),
        )
        for table, is_broadcast in zip(tables, broadcast_filters)
    ]

    def sum_block(block: pa.Array) -> Columns:
        return [
            column
            for extract, lookup in lookups
            for column in _sum_broadcast_features(extract(block), lookup.value)
        ]

    added_fields = []
    for table_idx, table in enumerate(tables):
        added_fields.append(
            f"rare_{table_idx} array<{dict(table.rows.dtypes)['feature']}>"
        )
        added_fields.extend(f"{name} double" for name in table.value_names)
    partial_sums = map_texts(texts, sum_block, ", ".join(added_fields), _BLOCK_BYTES)
    sums = partial_sums = store(
        partial_sums.withColumn("row_id", monotonically_increasing_id())
    )

    for table_idx, (table, is_broadcast) in enumerate(zip(tables, broadcast_filters)):
        rare_sums = (
            partial_sums.select("row_id", explode(f"rare_{table_idx}").alias("feature"))
            .join(table.rows.filter(~is_broadcast), "feature")
            .groupBy("row_id")
            .agg(
                struct(*(F.sum(name).alias(name) for name in table.value_names)).alias(
                    "rest"
                )
            )
        )
        totals = {
            name: col(name) + coalesce(col("rest")[name], lit(0.0))
            for name in table.value_names
        }
        sums = (
            sums.drop(f"rare_{table_idx}")
            .join(rare_sums, "row_id", "left")
            .withColumns(totals)
            .drop("rest")
        )
    return sums.drop("row_id")


def _fits_in_broadcast(table: FeatureTable, remaining_bytes: int) -> Column:
    """Return a filter for the most frequent features that fit the byte limit, using a histogram of up to 256 buckets."""
    bucket = floor(4 * log2(col("n_train") + 1))
    is_string = dict(table.rows.dtypes)["feature"] == "string"
    row_bytes = (octet_length("feature") + 4 if is_string else lit(8)) + 8 * len(
        table.value_names
    )
    for bucket_id, n_bytes in sorted(
        table.rows.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return bucket > bucket_id
    return lit(True)


def _sum_broadcast_features(features: pa.ListArray, lookup: pa.Table) -> Columns:
    """Return each text's features missing from ``lookup``, then each value column summed over the matched features."""
    encoded = features.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = features.offsets.to_numpy()[:-1]
    # Build the hash table on the block's distinct features, the smaller side, and probe it with the lookup.
    lookup_codes = pc.index_in(lookup["feature"], encoded.dictionary)
    matched = lookup.filter(lookup_codes.is_valid())
    matched_codes = lookup_codes.drop_null().to_numpy()

    is_rare = np.ones(len(encoded.dictionary), bool)
    is_rare[matched_codes] = False
    rare_idx = np.flatnonzero(is_rare[codes])
    columns = [
        to_list_array(
            features.flatten().take(rare_idx),
            np.diff(np.searchsorted(rare_idx, features.offsets)),
        )
    ]
    for column in matched.drop_columns("feature").columns:
        values = np.zeros(len(encoded.dictionary))
        values[matched_codes] = column.to_numpy()
        columns.append(np.add.reduceat(values[codes], starts))
    return columns
