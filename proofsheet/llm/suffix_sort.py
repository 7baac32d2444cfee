"""Suffix array construction by bucket-pointer refinement.

Follows Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from proofsheet.llm.blocks import eight_byte_windows, split_ranges_by_size, is_run_start
from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

_QGRAM_BYTES = 8
_SUFFIXES_PER_UPDATE = 1 << 15
_BYTES_PER_COMPARISON = 1 << 20


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are first bucketed by their leading q bytes, each with a pointer to the first slot of its bucket. A bucket
    whose suffixes share a prefix of length ``offset`` is sorted by the pointers of the suffixes ``offset`` bytes later.
    Pointers are updated after each batch of buckets, so later batches already use the refined buckets as sort keys.
    """
    qgrams = eight_byte_windows(data, ">u8").astype(np.uint64)
    suffix_array = np.argsort(qgrams)
    is_bucket_start = np.append(is_run_start(qgrams[suffix_array]), True)
    slots = np.arange(len(data))
    # Pointers past the end of the data are 0, so they sort first.
    pointers = np.zeros(len(data) + depth, np.int64)
    pointers[suffix_array] = np.maximum.accumulate(slots * is_bucket_start[:-1]) + 1

    offset = _QGRAM_BYTES
    while offset < depth and len(
        slots := slots[~(is_bucket_start[slots] & is_bucket_start[slots + 1])]
    ):
        bucket_bounds = np.append(np.flatnonzero(is_bucket_start[slots]), len(slots))
        for start, stop in split_ranges_by_size(
            np.diff(bucket_bounds), _SUFFIXES_PER_UPDATE
        ):
            batch_slots = slots[bucket_bounds[start] : bucket_bounds[stop]]
            suffixes = suffix_array[batch_slots]
            keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
            sort_order = np.argsort(keys, kind="stable")
            suffixes = suffixes[sort_order]
            is_new_key = is_run_start(keys[sort_order])
            suffix_array[batch_slots], is_bucket_start[batch_slots] = (
                suffixes,
                is_new_key,
            )
            pointers[suffixes] = np.maximum.accumulate(batch_slots * is_new_key) + 1
        offset *= 2
    return suffix_array


def find_repeated_windows(
    data: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Return a boolean mask of the positions that start a ``length``-byte window occurring more than once.

    ``weights`` gives the multiplicity of the window at each position and must be 0 where a full window does not fit.
    """
    suffix_array = sort_suffixes(data, length)
    starts = suffix_array[weights[suffix_array] > 0]
    windows = sliding_window_view(data, length)
    qgrams = eight_byte_windows(data, ">u8")[starts]

    candidate_ranks = np.flatnonzero(
        ~is_run_start(qgrams >> 8 * max(0, _QGRAM_BYTES - length))
    )
    is_group_start = np.ones(len(starts), bool)
    for ranks in np.array_split(
        candidate_ranks, 1 + len(candidate_ranks) * length // _BYTES_PER_COMPARISON
    ):
        is_group_start[ranks] = (
            windows[starts[ranks]] != windows[starts[ranks - 1]]
        ).any(axis=1)

    group_ids = np.cumsum(is_group_start)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = np.bincount(group_ids, weights[starts])[group_ids] > 1
    return is_repeated
