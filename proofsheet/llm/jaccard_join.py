"""Exact near-duplicate clustering by Jaccard similarity of word shingle sets.

Edges are found by T-occurrence search over inverted lists, see ``divide_skip``. The preceding steps only decide which
sets each task has to index, and none of them introduces false negatives:

1. Exact deduplication: identical sets are linked to the first of them, which becomes their representative.
2. Pruning: a set with too many shingles that occur in no other set cannot have a match. A fixed fraction of all
   shingles, sampled by hash, is enough to prove that for most sets.
3. Prefix filtering: with shingles ordered rarest first, similar sets share a shingle in their prefixes. A set joins one
   *candidate group* per prefix shingle, identified by its ``hub``, the first set that contains the shingle.
4. Tiling: a large group is split into tiles, and adjacent tiles are searched together with its most central set. This
   connects a cluster of any size with linear work, whether its members match each other or only a common original.
5. Outlier search: the sets of a large group that are still outside its largest component are searched against all of
   its tiles.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from proofsheet.llm.blocks import Columns, map_groups, map_texts, is_run_start
from proofsheet.llm.corpus import (
    KEY_BYTES,
    document_key,
    document_text,
    first_document,
    row_struct,
)
from proofsheet.llm.divide_skip import find_spanning_edges
from proofsheet.llm.words import ngram_hashes, word_hashes
from proofsheet.operators.components import EDGES_PER_MERGE, connected_components
from proofsheet.operators.joins import attach, broadcast_if_small
from proofsheet.shipping import register_module_by_value
from proofsheet.workspace import store

register_module_by_value(__name__)

# Sampling rate for step 2, as a multiple of the largest fraction of unshared shingles that a matching set can have.
_SAMPLE_FACTOR = 1.6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their ``shingle_words``-word shingles have Jaccard similarity of at least ``min_percent``.

    A tile holds about ``tile_sets`` sets or ``tile_shingles`` shingles, whichever limit is reached first. The tile
    settings do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    tile_sets: int = 64
    tile_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100.")


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    A cluster is a connected component of the similarity graph, identified by its lowest id, or null if all its ids are
    null. Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle yields a single
    shingle of all its words; a text that is null or has no words yields none and matches nothing. Duplicate rows with
    words are clustered like any other duplicates. Shingles are compared by 64-bit hashes.
    """
    members = _assign_components(docs, similarity)
    clusters = members.groupBy("root").agg(
        F.min("doc.doc_id").alias("component_id"), count("*").alias("component_size")
    )
    labelled = attach(members, clusters, ["root"], "inner")
    return labelled.select("doc.doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster found by ``find_near_duplicate_clusters``."""
    members = _assign_components(docs, similarity).filter(col("n_shingles") > 0)
    doc_counts = members.groupBy("root", "doc").agg(count("*").alias("n_rows"))
    first_docs = members.groupBy("root").agg(first_document())
    flagged = attach(doc_counts, first_docs, ["root"], "inner").withColumn(
        "stays", col("doc") == col("first")
    )
    needs_dedup = ~col("stays") | (col("n_rows") > 1)
    affected = broadcast_if_small(
        flagged.filter(needs_dedup).select("doc", "stays"), KEY_BYTES
    )

    rows = docs.select(document_key(), row_struct())
    deduped = rows.join(affected, "doc", "left_anti")
    if not (duplicate_keys := affected.filter("stays")).isEmpty():
        first_row = min_by("row", col("row").cast("string")).alias("row")
        deduped = deduped.unionByName(
            rows.join(duplicate_keys, "doc", "left_semi").groupBy("doc").agg(first_row)
        )
    return deduped.select("row.*")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and the ``root`` node that identifies its component."""
    texts = docs.select(document_key(), document_text())
    summarise = partial(_summarise_sets, similarity=similarity)
    summaries = map_texts(
        texts, summarise, "n_shingles bigint, digest binary, sample array<bigint>"
    )
    summaries = store(summaries.withColumn("node", monotonically_increasing_id()))

    non_empty = summaries.filter(col("n_shingles") > 0)
    duplicates = broadcast_if_small(_link_identical_sets(non_empty), KEY_BYTES)
    candidates = broadcast_if_small(
        _filter_candidate_sets(
            non_empty.join(duplicates, "node", "left_anti"), similarity
        ),
        KEY_BYTES,
    )
    roots = _cluster_similar_sets(
        _materialise_shingle_sets(texts, candidates, similarity), similarity
    )
    canonical = summaries.join(duplicates, "node", "left").withColumn(
        "node", coalesce("other", "node")
    )
    return attach(canonical, roots, ["node"]).select(
        "doc", "n_shingles", coalesce("parent", "node").alias("root")
    )


def _materialise_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute and materialise the full set of ``shingles`` for each candidate ``node``."""
    selected = texts.join(candidates, "doc").drop("doc")
    sets = store(
        map_texts(
            selected,
            lambda batch: [_compute_shingle_sets(batch, similarity)],
            "shingles array<bigint>",
        )
    )
    has_duplicate_rows = sets.count() > candidates.count()
    return store(sets.dropDuplicates(["node"])) if has_duplicate_rows else sets


def _compute_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    hashes, sizes = ngram_hashes(*word_hashes(texts), similarity.shingle_words)
    sorted_shingles = map(
        np.sort, np.split(hashes.view(np.int64), np.cumsum(sizes)[:-1])
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_shingles]


def _summarise_sets(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    sets = _compute_shingle_sets(texts, similarity)
    sample_fraction = _SAMPLE_FACTOR * (100 - similarity.min_percent) / 100
    hash_threshold = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63
    samples = [
        shingles[: np.searchsorted(shingles, hash_threshold)] for shingles in sets
    ]
    return (
        [len(shingles) for shingles in sets],
        [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        samples,
    )


def _link_identical_sets(summaries: DataFrame) -> DataFrame:
    groups = summaries.groupBy("digest").agg(
        F.min("node").alias("other"), count("*").alias("n_rows")
    )
    members = attach(
        summaries.select("node", "digest"),
        groups.filter(col("n_rows") > 1),
        ["digest"],
        "inner",
    )
    return members.filter(col("node") != col("other")).select("node", "other")


def _filter_candidate_sets(
    summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets with too many unshared shingles in their sample to reach the similarity threshold."""
    unshared_counts = (
        summaries.select("node", explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n_sets"))
        .filter(col("n_sets") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_unshared"))
    )
    max_overlap = col("n_shingles") - coalesce("n_unshared", lit(0))
    with_counts = summaries.select("node", "doc", "n_shingles").join(
        unshared_counts, "node", "left"
    )
    return with_counts.filter(
        100 * max_overlap >= similarity.min_percent * col("n_shingles")
    ).drop("n_unshared")


def _build_candidate_groups(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``hub`` and ``node`` pairs such that any two similar sets share a hub.

    ``largest_partner`` is the size of the largest set that the node could match through that hub.
    """
    percent = similarity.min_percent
    size = col("n_shingles")
    postings = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), F.min("node").alias("hub")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_sets"), desc("hub"))
    # The overlap of two sets is bounded by the shingles either has left from the hub of their rarest shared shingle on.
    prefixes = store(
        attach(postings, shingle_stats.filter(col("n_sets") > 1), ["shingle"], "inner")
        .groupBy("node", "n_shingles", "n_sets", "hub")
        .count()
        .withColumn("n_left", F.sum("count").over(frequency_window))
        .filter(100 * col("n_left") >= percent * size)
        .groupBy("node", "n_shingles", "hub")
        .agg(
            (floor(F.max("n_left") * (100 + percent) / percent) - size).alias(
                "largest_partner"
            )
        )
    )
    size_bounds = prefixes.groupBy("hub").agg(
        F.min(size).alias("smallest"), F.max("largest_partner").alias("largest")
    )
    within_bounds = (col("largest_partner") >= col("smallest")) & (
        size <= col("largest")
    )
    return (
        attach(prefixes, size_bounds, ["hub"], "inner")
        .filter(within_bounds)
        .drop("smallest", "largest")
    )


def _cluster_similar_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the lowest node in its component."""
    members = _build_candidate_groups(sets, similarity)
    hub_stats = members.groupBy("hub").agg(
        count("*").alias("n_sets"),
        _n_tiles(similarity).alias("n_tiles"),
        max_by("node", "largest_partner").alias("centre"),
    )
    tiled = attach(members, hub_stats.filter(col("n_sets") > 1), ["hub"], "inner")
    tiled = store(tiled.withColumn("tile", _tile_index("n_tiles")))

    # Pair n consists of tiles n and n + 1.
    last_pair = greatest(col("n_tiles") - 2, lit(0))
    pairs = sequence(greatest(col("tile") - 1, lit(0)), least("tile", last_pair))
    adjacent = tiled.select("hub", "node", "centre", explode(pairs).alias("pair"))
    cells = adjacent.select(
        xxhash64("hub", "pair").alias("cell"),
        explode(array("node", "centre")).alias("node"),
    )
    roots = _find_component_roots(
        _find_edges_in_cells(
            cells.distinct().withColumn("root", col("node")), sets, similarity
        )
    )

    large_groups = tiled.filter(col("n_tiles") > 2)
    if large_groups.isEmpty():
        return roots
    with_roots = store(
        large_groups.join(roots, "node", "left").withColumn(
            "root", coalesce("parent", "node")
        )
    )
    component_sizes = with_roots.groupBy("hub", "root").count()
    largest_components = component_sizes.groupBy("hub").agg(
        max_by("root", struct("count", "root")).alias("root")
    )
    outliers = store(
        attach(with_roots, largest_components, ["hub", "root"], "left_anti")
    )
    if outliers.isEmpty():
        return roots
    return _find_component_roots(
        _find_edges_in_cells(
            _cells_of_outsiders(outliers, with_roots, similarity), sets, similarity
        ).union(roots)
    )


def _find_component_roots(edges: DataFrame) -> DataFrame:
    """Compute connected components on fewer partitions, since edges are far smaller than the sets they come from."""
    return connected_components(edges.coalesce(1 + edges.count() // EDGES_PER_MERGE))


def _cells_of_outsiders(
    outliers: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build cells that compare each of the ``outliers`` with all ``members`` of its hub."""
    batches = outliers.groupBy("hub").agg(_n_tiles(similarity).alias("n_batches"))

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    queries = attach(outliers, batches, ["hub"], "inner").withColumn(
        "batch", _tile_index("n_batches")
    )
    indexed = attach(members, batches, ["hub"], "inner")
    combined = queries.withColumn("tile", explode_range("n_tiles")).unionByName(
        indexed.withColumn("batch", explode_range("n_batches"))
    )
    return combined.select(
        xxhash64("hub", "batch", "tile").alias("cell"), "node", "root"
    ).distinct()


def _n_tiles(similarity: SimilarityConfig) -> Column:
    return ceil(
        greatest(
            count("*") / similarity.tile_sets,
            F.sum("n_shingles") / similarity.tile_shingles,
        )
    )


def _tile_index(count_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(count_col))


def _find_edges_in_cells(
    cells: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges within each ``cell``, treating sets with the same ``root`` as already connected."""

    def find_edges(cell: pa.RecordBatch) -> Columns:
        shingles = cell["shingles"].flatten().to_numpy()
        sizes = cell["n_shingles"].to_numpy()
        edges = find_spanning_edges(
            shingles, sizes, cell["root"].to_numpy(), similarity.min_percent
        )
        return list(
            cell["node"].to_numpy()[np.array(list(edges), np.int64).reshape(-1, 2)].T
        )

    return store(
        map_groups(
            attach(cells, sets, ["node"], "inner"),
            "cell",
            find_edges,
            "node bigint, other bigint",
            1,
        )
    )
