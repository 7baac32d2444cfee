"""Select documents that resemble a target dataset using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The target and raw corpora
are each modelled as a bag of hashed unigrams and bigrams. A document's weight is its likelihood ratio under the two
models. Taking the top k by log weight plus Gumbel noise gives a weighted sample without replacement.

Word frequencies are bursty, and one text repeating a word a thousand times should not penalise that word. Only an
n-gram's first occurrence in a text counts towards its bucket. Later ones count as *repetition features*, by density.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from proofsheet.llm.blocks import Columns, map_texts, run_bounds, iter_text_blocks
from proofsheet.llm.corpus import document_key, document_text
from proofsheet.llm.words import mix64, ngram_hashes, word_hashes
from proofsheet.operators.ranking import add_global_row_number
from proofsheet.shipping import register_module_by_value
from proofsheet.workspace import store

register_module_by_value(__name__)

# Significance threshold, in standard errors, for the difference between a bucket's target and raw counts.
_STANDARD_ERRORS = 3
# Occurrence counts are capped at this value, beyond which repetition features differ only by density.
_MANY_OCCURRENCES = 8
# Per-task count vectors are split into this many chunks and summed in parallel.
_N_PARTS = 64


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray


def fit_importance(
    raw_df: DataFrame,
    target_df: DataFrame,
    n_buckets: int = 1 << 20,
    least_factor: float = 2,
) -> ImportanceModel:
    """Fit an importance model on the ``text`` column of both DataFrames, including duplicate rows.

    Bucket ratios are estimated from document frequencies. The target model is the raw model, adjusted only in buckets
    with a statistically significant difference and then renormalised. Otherwise noise from many common words would
    overwhelm the few informative ones. If either DataFrame is empty, all documents get the same weight.

    A bucket's two rates must also differ by a factor above ``least_factor``, so that many small shifts do not outweigh
    a few discriminative words. Use 1 to keep every significant difference when the target has only moderate shifts.
    """
    if n_buckets < 2:
        raise ValueError("n_buckets must be at least 2.")
    if least_factor < 1:
        raise ValueError("least_factor must be at least 1.")
    return _estimate_importance_model(
        _count_buckets(raw_df, n_buckets),
        _count_buckets(target_df, n_buckets),
        least_factor,
    )


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Sample the fraction ``share`` of all rows by importance weight, rounded to a whole number of rows.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``log_weight`` (natural log), ``gumbel_key``, the
    1-based ``rank`` by that key, and a ``selected`` flag. The noise is a hash of ``seed``, id and text, so task retries
    are deterministic. Ties go to the lower id, and duplicate rows get consecutive ranks. A text that is null or has no
    words gets log weight 0 and a null key, ranks last, and is never selected.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be from 0 to 1.")
    log_ratios = docs.sparkSession.sparkContext.broadcast(model.log_ratios)

    def compute_log_weights(texts: pa.Array) -> Columns:
        words, n_words = word_hashes(texts)
        text_indices, buckets, counts = _extract_features(
            words, n_words, len(log_ratios.value)
        )
        return n_words, np.bincount(
            text_indices, counts * log_ratios.value[buckets], len(texts)
        )

    weighted_df = map_texts(
        docs.select(document_key(), document_text()),
        compute_log_weights,
        "n_words bigint, log_weight double",
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc"), 12) + 0.5) / (1 << 52)
    has_words = col("n_words") > 0
    keyed_df = store(
        weighted_df.withColumn(
            "gumbel_key", when(has_words, col("log_weight") - log(-log(uniform)))
        )
    )
    is_selected = has_words & (col("rank") <= round(share * keyed_df.count()))
    ranked_df = add_global_row_number(
        keyed_df, [desc_nulls_last("gumbel_key"), "doc"], "rank"
    )
    return ranked_df.select(
        "doc.doc_id",
        "n_words",
        "log_weight",
        "gumbel_key",
        "rank",
        is_selected.alias("selected"),
    )


def _estimate_importance_model(
    raw_counts: np.ndarray, target_counts: np.ndarray, least_factor: float
) -> ImportanceModel:
    if not (raw_counts.any() and target_counts.any()):
        return ImportanceModel(np.zeros(len(raw_counts)))
    raw_probs = raw_counts / raw_counts.sum()
    expected = raw_probs * target_counts.sum()
    # The Anscombe transform stabilises Poisson counts to a standard error of 1.
    z_scores = 2 * (np.sqrt(target_counts + 3 / 8) - np.sqrt(expected + 3 / 8))
    log_ratios = np.log((target_counts + 1) / (expected + 1))
    log_ratios[
        (abs(z_scores) <= _STANDARD_ERRORS) | (abs(log_ratios) <= np.log(least_factor))
    ] = 0
    return ImportanceModel(log_ratios - np.log(raw_probs @ np.exp(log_ratios)))


class _BucketCounts(NamedTuple):
    """Occurrence counts per distinct (text index, bucket) pair. ``owners`` holds the text indices."""

    owners: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def _build_bucket_counts(
    text_indices: np.ndarray, buckets: np.ndarray, n_buckets: int
) -> _BucketCounts:
    pairs = np.sort(text_indices * n_buckets + buckets.view(np.int64))
    bounds = run_bounds(pairs)
    return _BucketCounts(*np.divmod(pairs[bounds[:-1]], n_buckets), np.diff(bounds))


def _extract_features(
    words: np.ndarray, n_words: np.ndarray, n_buckets: int
) -> _BucketCounts:
    """Return bucket counts for unigram, bigram and repetition features, given the output of ``word_hashes``.

    Unigrams use even buckets and bigrams odd ones, so the many rare bigrams cannot collide with a discriminative word.
    """
    features = []
    for width in (1, 2):
        hashes, sizes = ngram_hashes(words, n_words, width)
        text_indices = np.repeat(np.arange(len(sizes)), sizes)
        is_complete = n_words[text_indices] >= width
        ngrams = _build_bucket_counts(
            text_indices[is_complete],
            hashes[is_complete] % (n_buckets // 2) * 2 + (width - 1),
            n_buckets,
        )
        features += [
            ngrams._replace(counts=np.ones_like(ngrams.counts)),
            _extract_repetition_features(ngrams, width, n_words, n_buckets),
        ]
    return _BucketCounts(*map(np.concatenate, zip(*features)))


def _extract_repetition_features(
    ngrams: _BucketCounts, width: int, n_words: np.ndarray, n_buckets: int
) -> _BucketCounts:
    """Bucket all but the first occurrence of each n-gram by hashing its log2-binned count and mean spacing."""
    text_indices = ngrams.owners[ngrams.counts > 1]
    counts = ngrams.counts[ngrams.counts > 1]
    count_bins, spacing_bins = np.log2(
        [np.minimum(counts, _MANY_OCCURRENCES), n_words[text_indices] / counts]
    ).astype(np.uint64)
    buckets = mix64(width << 16 | count_bins << 8 | spacing_bins) % n_buckets
    return _build_bucket_counts(
        np.repeat(text_indices, counts - 1), np.repeat(buckets, counts - 1), n_buckets
    )


def _count_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for block in iter_text_blocks(batches):
            np.add.at(
                counts,
                _extract_features(*word_hashes(block["text"]), n_buckets).buckets,
                1,
            )
        yield pa.record_batch(
            {"part": range(_N_PARTS), "counts": np.array_split(counts, _N_PARTS)}
        )

    def sum_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                totals[part] = totals.get(part, 0) + counts.values.to_numpy()
        if totals:
            yield pa.record_batch(
                {"part": list(totals), "counts": list(totals.values())}
            )

    schema = "part bigint, counts array<bigint>"
    partial_counts_df = docs.select(document_text()).mapInArrow(count_partition, schema)
    totals = (
        partial_counts_df.repartition("part")
        .mapInArrow(sum_partial_counts, schema)
        .toArrow()
        .sort_by("part")
    )
    return (
        totals["counts"].combine_chunks().flatten().to_numpy()
        if len(totals)
        else np.zeros(n_buckets)
    )
