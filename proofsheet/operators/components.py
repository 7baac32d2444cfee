"""Connected components for clustering rows that are transitively linked by shared values.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), which shorten paths geometrically and never increase the edge count. Between steps, each task also runs
union-find on its own partition, which eliminates most iterations in practice.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, count, posexplode, when

from proofsheet.operators.groups import find_duplicates_after_first
from proofsheet.operators.joins import attach
from proofsheet.operators.reshape import union_all
from proofsheet.shipping import register_module_by_value
from proofsheet.workspace import materialize

register_module_by_value(__name__)

# Bounds memory per task, assuming Spark's default of 10,000 rows per Arrow batch.
EDGES_PER_MERGE = 2_000_000
_BATCHES_PER_MERGE = EDGES_PER_MERGE // 10_000


def cluster_rows(
    df: DataFrame, key_sets: Sequence[Sequence[str]], output_col: str
) -> DataFrame:
    """Add ``output_col``, the minimum ``row_ord`` in each row's connected component.

    Two rows are linked if they share a fully non-null key for any column list in ``key_sets``. Each row gets an edge
    only to the first row of its key, so the edge count stays linear even for a hot key.
    """
    edges = union_all(
        *(
            find_duplicates_after_first(
                df.select("row_ord", *keys).dropna(), keys
            ).select("row_ord", "first_row_ord")
            for keys in key_sets
        )
    )
    roots = connected_components(edges.hint("rebalance", "first_row_ord")).toDF(
        "row_ord", output_col
    )
    return df.join(roots, "row_ord", "left").withColumn(
        output_col, coalesce(output_col, "row_ord")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a bigint edge list to ``parent``, the root (minimum node) of its component.

    Edges are first merged within each partition, so co-locating related edges improves performance.
    """
    edges = _merge_within_partitions(input_edges.toDF("node", "parent"))
    while not _is_star_forest(edges):
        # Unlike repartition, rebalance splits the skewed partition of a parent with very many children.
        edges = _merge_within_partitions(
            _small_star(materialize(_large_star(edges))).hint("rebalance", "parent")
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent. Edges always point from the higher node to the lower."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    with_grandparents = attach(edges, min_parents, ["parent"])
    return with_grandparents.select(
        "node", coalesce("grandparent", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and make its other parents children of that minimum."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        attach(edges, min_parents, ["node"])
        .select(child, "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("degree"), bool_or(col("side") == 0).alias("has_parent")
    )
    return degrees.filter(col("has_parent") & (col("degree") > 1)).isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInArrow(_merge_batches, "node bigint, parent bigint"))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of batches, emit one edge from every non-root node to the minimum node of its local component."""
    for chunk in batched(batches, _BATCHES_PER_MERGE):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        parents = nodes[_union_find_roots(len(nodes), *np.split(indices, 2))]
        is_child = parents != nodes
        yield pa.record_batch({"node": nodes[is_child], "parent": parents[is_child]})


def _union_find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the root of each node from 0 to ``n_nodes`` - 1, using vectorised union-find."""
    roots = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
