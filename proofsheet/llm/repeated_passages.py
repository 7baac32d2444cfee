"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A single suffix array over the corpus would not fit in memory, so minimum-length windows are partitioned across many
small ones. A window's *anchor* is its minimizer, the lowest hash among its byte n-grams, so equal windows have equal
anchors. Consecutive windows usually share an anchor and are grouped into one *segment*. Segments with a unique anchor
contain no duplicates and are never shuffled. The rest are deduplicated, grouped by anchor and suffix-sorted.

A passage shared by many documents produces skewed anchors, with too many distinct segments for one task. Those segments
are repartitioned recursively using longer n-grams, stopping at the latest when an n-gram covers the whole window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from proofsheet.llm.blocks import (
    Columns,
    to_binary_array,
    from_binary_array,
    eight_byte_windows,
    flat_map_texts,
    map_groups,
    sizes_to_offsets,
    is_run_start,
    ragged_positions,
)
from proofsheet.llm.corpus import document_key, document_text, join_document_lookup
from proofsheet.llm.suffix_sort import find_repeated_windows
from proofsheet.llm.words import mix64
from proofsheet.operators.joins import attach, filter_by_keys, splittable_join
from proofsheet.shipping import register_module_by_value
from proofsheet.workspace import store

register_module_by_value(__name__)

_MIN_GRAM_BYTES = 8
# Each recursion level reduces the number of candidate anchor n-grams per window by roughly this factor.
_REACH_DIVISOR = 24
_SORT_BYTES = 1 << 17


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, max_segments: int = 128
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs at another position.

    Returns one row per row of ``docs``: ``doc_id``, the UTF-8 size ``n_bytes``, the ``n_removed`` bytes in ``n_spans``
    maximal spans, and the remaining bytes as ``kept``, which is binary because a span may split a multi-byte character.

    Substrings never cross documents. Duplicates may be in the same document and may overlap. All occurrences are
    removed, so duplicate rows all lose their text. Shorter texts, including null and empty ones, are left intact.
    ``max_segments`` limits the segments a task sorts per anchor and does not affect the result.
    """
    if min_bytes < _MIN_GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {_MIN_GRAM_BYTES}.")
    texts_df = docs.select(
        document_key().alias("id"),
        lit(1).cast("bigint").alias("copies"),
        document_text().cast("binary").alias("text"),
    )
    runs_df = _find_repeated_runs(
        texts_df, min_bytes, max(_MIN_GRAM_BYTES, min_bytes // 4), max_segments
    )
    return flat_map_texts(
        join_document_lookup(texts_df, runs_df, "id").select(
            "id.doc_id", "text", "runs"
        ),
        ["doc_id"],
        partial(_remove_spans, length=min_bytes),
        "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary",
    )


def _find_repeated_runs(
    texts_df: DataFrame, length: int, gram_bytes: int, max_segments: int
) -> DataFrame:
    """Return the maximal ``runs`` of duplicate window start positions per ``id``, given its ``text`` and ``copies``."""
    schema = "anchor bigint, segment binary, start int, size int, anchor_recurs boolean"
    split_fn = partial(_split_into_segments, length=length, gram_bytes=gram_bytes)
    occurrences_df = store(flat_map_texts(texts_df, ["id", "copies"], split_fn, schema))
    anchors_df = occurrences_df.groupBy("anchor").agg(
        ((F.sum("copies") > 1) | bool_or("anchor_recurs")).alias("is_repeated")
    )
    occurrences_df = store(
        filter_by_keys(occurrences_df, anchors_df.filter("is_repeated"), ["anchor"])
    )
    segments_df = _deduplicate_segments(texts_df, occurrences_df)

    is_skewed = (col("n_segments") > max_segments) & lit(gram_bytes < length)
    sort_fn = partial(_sort_segments, length=length)
    block_rows = max(1, _SORT_BYTES // length)
    runs_df = map_groups(
        segments_df.filter(~is_skewed),
        "anchor",
        sort_fn,
        "segment binary, first int, stop int",
        block_rows,
    )
    skewed_df = segments_df.filter(is_skewed).select(
        col("segment").alias("id"), "copies", "text"
    )
    if not skewed_df.isEmpty():
        next_gram_bytes = length - (length - gram_bytes) // _REACH_DIVISOR
        runs_df = runs_df.union(
            _find_repeated_runs(
                skewed_df, length, next_gram_bytes, max_segments
            ).select("id", inline("runs"))
        )

    # Merge adjacent runs, where one stops exactly at the start of the next.
    run_starts, run_stops = (
        collect_set(col("start") + col(name)) for name in ("first", "stop")
    )
    merged = arrays_zip(
        sort_array(array_except(run_starts, run_stops)),
        sort_array(array_except(run_stops, run_starts)),
    )
    return store(
        splittable_join(occurrences_df, runs_df, ["segment"])
        .groupBy("id")
        .agg(merged.alias("runs"))
    )


def _deduplicate_segments(texts_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Return one row per distinct ``segment``, with its ``text``, total ``copies`` and its anchor's ``n_segments``."""
    segments_df = occurrences_df.groupBy("anchor", "segment").agg(
        F.sum("copies").alias("copies"),
        F.min(struct("id", "start", "size")).alias("place"),
    )
    counted_df = attach(
        segments_df,
        segments_df.groupBy("anchor").agg(count("*").alias("n_segments")),
        ["anchor"],
        "inner",
    )
    request = struct(
        "place.start", "place.size", "anchor", "segment", "copies", "n_segments"
    )
    requests_df = counted_df.groupBy(col("place.id").alias("id")).agg(
        collect_list(request).alias("requests")
    )
    sources_df = join_document_lookup(texts_df, store(requests_df), "id", "inner")
    schema = (
        "anchor bigint, segment binary, copies bigint, n_segments bigint, text binary"
    )
    return store(
        flat_map_texts(
            sources_df.select("text", "requests"), [], _fetch_segments, schema
        )
    )


def _split_into_segments(
    block: pa.RecordBatch, length: int, gram_bytes: int
) -> Columns:
    """Group consecutive windows by anchor into segments, each with at most as many windows as a window has n-grams."""
    data, sizes = from_binary_array(block["text"])
    if sizes.max() < length:
        return [[]] * 6
    n_grams = length - gram_bytes + 1
    text_offsets = sizes_to_offsets(sizes)
    hashes = _hash_ngrams(data, gram_bytes)
    anchors = _sliding_minimum(hashes, n_grams)

    window_ends = text_offsets[:-1] + np.maximum(0, sizes - length + 1)
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(is_run_start(anchors)), text_offsets, window_ends]
        )
    )
    text_indices = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    windows_per_run = np.diff(boundaries) * (
        boundaries[:-1] < window_ends[text_indices]
    )
    run_indices, chunk_indices = ragged_positions(-(-windows_per_run // n_grams))
    starts = boundaries[run_indices] + chunk_indices * n_grams
    last_starts = np.minimum(starts + n_grams, boundaries[run_indices + 1]) - 1

    # Two windows in a segment can be equal only if the anchor is unchanged after an n-gram with its hash slides out.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    anchor_recurs = np.searchsorted(anchor_exits, starts) < np.searchsorted(
        anchor_exits, last_starts
    )
    view = memoryview(data)
    digests = [
        xxhash.xxh3_128_digest(view[start : last + length])
        for start, last in zip(starts.tolist(), last_starts.tolist())
    ]
    parent_indices = text_indices[run_indices]
    segment_sizes = last_starts + length - starts
    return (
        parent_indices,
        anchors[starts].view(np.int64),
        digests,
        starts - text_offsets[parent_indices],
        segment_sizes,
        anchor_recurs,
    )


def _hash_ngrams(data: np.ndarray, gram_bytes: int) -> np.ndarray:
    hashes = eight_byte_windows(data, "<u8")[: len(data) - _MIN_GRAM_BYTES + 1].copy()
    covered = _MIN_GRAM_BYTES
    while step := min(covered, gram_bytes - covered):
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _fetch_segments(block: pa.RecordBatch) -> Columns:
    texts = block["text"].to_pylist()
    parent_indices = block["requests"].value_parent_indices()
    starts, sizes, *metadata = block["requests"].flatten().flatten()
    spans = zip(parent_indices.to_pylist(), starts.to_pylist(), sizes.to_pylist())
    return (
        parent_indices,
        *metadata,
        [texts[index][start : start + size] for index, start, size in spans],
    )


def _sort_segments(block: pa.RecordBatch, length: int) -> Columns:
    data, sizes = from_binary_array(block["text"])
    segment_indices, positions = ragged_positions(sizes)
    weights = block["copies"].to_numpy()[segment_indices] * (
        positions <= (sizes - length)[segment_indices]
    )
    edges = np.flatnonzero(
        np.diff(find_repeated_windows(data, weights, length), prepend=False)
    )
    run_starts, run_ends = edges[::2], edges[1::2] - 1
    return (
        block["segment"].take(segment_indices[run_starts]),
        positions[run_starts],
        positions[run_ends] + 1,
    )


def _remove_spans(block: pa.RecordBatch, length: int) -> Columns:
    data, sizes = from_binary_array(block["text"])
    text_offsets = sizes_to_offsets(sizes)
    base_offsets = text_offsets[block["runs"].value_parent_indices().to_numpy()]
    run_starts, run_stops = (
        base_offsets + column.to_numpy() for column in block["runs"].flatten().flatten()
    )
    byte_stops = run_stops + length - 1
    text_indices = np.searchsorted(text_offsets, run_starts, "right") - 1
    is_span_start = is_run_start(text_indices) | (run_starts > np.roll(byte_stops, 1))
    starts = run_starts[is_span_start]
    stops = byte_stops[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]

    n_removed = np.bincount(text_indices, stops - starts, len(sizes)).astype(np.int64)
    remaining_bytes = np.concatenate(
        [data[stop:start] for stop, start in zip([0, *stops], [*starts, len(data)])]
    )
    n_spans = np.bincount(text_indices, minlength=len(sizes))
    return (
        np.arange(len(sizes)),
        sizes,
        n_removed,
        n_spans,
        to_binary_array(remaining_bytes, sizes - n_removed),
    )
