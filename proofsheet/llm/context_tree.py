"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each of the 255 possible decisions, identified by its bit prefix,
has a context tree over the preceding bytes, most recent first. A node mixes the Krichevsky-Trofimov estimate from its
counts with its child's prediction, weighted by the likelihood each assigns to the training texts.

The model is derived from n-gram counts, where an n-gram is a full-depth context plus the next byte, packed into one
integer with the oldest byte least significant. Subtrees below two bytes of context are computed in separate tasks; each
has at most 256 ** (depth - 1) n-grams, regardless of corpus size. The levels above them have at most 65,535 nodes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from proofsheet.llm.blocks import (
    Columns,
    from_binary_array,
    eight_byte_windows,
    to_list_array,
    map_groups,
)
from proofsheet.llm.feature_sums import FeatureTable, count_features
from proofsheet.shipping import register_module_by_value
from proofsheet.workspace import store

register_module_by_value(__name__)

_SUBTREE_DEPTH = 2
_MAX_DEPTH = 4
# This byte never occurs in UTF-8. It pads the context before a text and marks the end of the text.
_BOUNDARY = b"\xff"
_NGRAMS_PER_BLOCK = 100_000


def fit_context_tree(texts: DataFrame, depth: int = _MAX_DEPTH) -> FeatureTable:
    """Fit on ``text`` where ``is_training`` is true, and assign the n-grams of all texts a log10 probability ``score``."""
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes.")
    extractor = partial(_extract_ngrams, depth=depth)
    subtree_key = shiftright("feature", 8 * (depth - _SUBTREE_DEPTH)).bitwiseAND(
        (1 << 8 * _SUBTREE_DEPTH) - 1
    )
    ngrams = count_features(texts, extractor, "bigint").withColumn(
        "subtree", subtree_key
    )

    schema = "node bigint, zeros double, ones double, log_children double"
    totals = (
        map_groups(
            ngrams,
            "subtree",
            partial(_compute_parent_contributions, depth=depth),
            schema,
            _NGRAMS_PER_BLOCK,
        )
        .groupBy("node")
        .sum("zeros", "ones", "log_children")
    )
    first_level = _Level(
        *(column.to_numpy() for column in totals.toArrow().sort_by("node").columns)
    )
    predict = partial(_predict, depth=depth, top=[first_level, first_level.parents()])
    scored = map_groups(
        ngrams,
        "subtree",
        predict,
        "feature bigint, n_train bigint, score double",
        _NGRAMS_PER_BLOCK,
    )
    return FeatureTable(extractor, store(scored))


def _extract_ngrams(texts: pa.Array, depth: int) -> pa.ListArray:
    """Return one n-gram per byte of each text, plus one for the end-of-text marker."""
    padded = pc.binary_join_element_wise(
        _BOUNDARY * depth, texts.cast(pa.binary()), _BOUNDARY, b""
    )
    data, sizes = from_binary_array(padded)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[np.cumsum(sizes)[:, None] - np.arange(1, depth + 1)] = False
    ngrams = eight_byte_windows(data, "<i8")[is_valid_start]
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return to_list_array(ngrams, sizes - depth)


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth in ascending order, with their counts and the log weighted probability of their children.

    A node id encodes its decision followed by its context, so dropping the lowest byte gives the parent id.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None = None

    @classmethod
    def summed(cls, nodes: np.ndarray, *values: np.ndarray) -> "_Level":
        unique_nodes, inverse = np.unique(nodes, return_inverse=True)
        return cls(unique_nodes, *(np.bincount(inverse, column) for column in values))

    def parents(self) -> "_Level":
        log_weighted = self._log_estimate()
        if self.log_children is not None:
            log_weighted = np.logaddexp(log_weighted, self.log_children) - math.log(2)
        return _Level.summed(self.nodes >> 8, self.zeros, self.ones, log_weighted)

    def predict(
        self,
        nodes: np.ndarray,
        bits: np.ndarray,
        child_probabilities: np.ndarray | None,
    ) -> np.ndarray:
        """Return the probability of each bit at its node, mixed with the child level's prediction."""
        indices = np.searchsorted(self.nodes, nodes)
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        if self.log_children is None:
            return estimate
        weight = np.exp(-np.logaddexp(0, self.log_children - self._log_estimate()))[
            indices
        ]
        return weight * estimate + (1 - weight) * child_probabilities

    def _log_estimate(self) -> np.ndarray:
        """Return the log Krichevsky-Trofimov probability of the bits observed at each node."""
        log_numerator = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        return (
            log_numerator - _log_gamma(self.zeros + self.ones + 1) - math.log(math.pi)
        )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]


def _iter_subtrees(
    block: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[_Level]]]:
    """For each of the eight bit positions, yield every n-gram's leaf and bit, and the tree levels bottom-up."""
    ngrams = block["feature"].to_numpy()
    counts = block["n_train"].to_numpy()
    bytes_with_sentinel = (ngrams >> 8 * depth) | 256
    contexts = ngrams & ((1 << 8 * depth) - 1)
    for bit_position in range(8):
        leaves = (bytes_with_sentinel >> (bit_position + 1)) << 8 * depth | contexts
        bits = (bytes_with_sentinel >> bit_position) & 1
        levels = [_Level.summed(leaves, counts * (1 - bits), counts * bits)]
        for _ in range(depth - _SUBTREE_DEPTH):
            levels.append(levels[-1].parents())
        yield leaves, bits, levels


def _compute_parent_contributions(block: pa.RecordBatch, depth: int) -> Columns:
    """Compute partial aggregates from the subtrees in ``block`` for the nodes with one byte of context."""
    parents = [levels[-1].parents() for _, _, levels in _iter_subtrees(block, depth)]
    columns = zip(
        *(
            (level.nodes, level.zeros, level.ones, level.log_children)
            for level in parents
        )
    )
    return [np.concatenate(parts) for parts in columns]


def _predict(block: pa.RecordBatch, depth: int, top: list[_Level]) -> Columns:
    scores = np.zeros(len(block))
    for leaves, bits, levels in _iter_subtrees(block, depth):
        probabilities = None
        for height, level in enumerate(levels + top):
            probabilities = level.predict(leaves >> 8 * height, bits, probabilities)
        scores += np.log10(probabilities)
    return block["feature"], block["n_train"], scores
