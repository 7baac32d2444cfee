"""T-occurrence search: find the ids that occur in at least T of a collection of sorted lists.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (2008). Near-duplicates produce many identical inverted lists, so lists are deduplicated and weighted
by the number of elements they represent.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import numpy as np

from proofsheet.llm.blocks import run_bounds
from proofsheet.llm.words import mix64
from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

# The paper's coefficient for the cost of probing a list relative to merging it.
_MU = 0.0085


class InvertedList(NamedTuple):
    members: list[int]
    weight: int


def find_spanning_edges(
    elements: np.ndarray, sizes: np.ndarray, components: np.ndarray, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield spanning edges of the Jaccard similarity graph, treating sets with equal ``components`` as connected.

    ``elements`` holds the concatenated sets. Each set is compared only with earlier sets in other components, so a
    group of n near-duplicates needs n - 1 verified pairs.
    """
    components = components.copy()
    for query, lists in enumerate(build_inverted_lists(elements, sizes)):
        size = int(sizes[query])
        earlier_sizes = sizes[:query]
        passes_size_filter = (100 * earlier_sizes >= min_percent * size) & (
            100 * size >= min_percent * earlier_sizes
        )
        candidates = np.flatnonzero(
            passes_size_filter & (components[:query] != components[query])
        ).tolist()
        if not (candidates and lists):
            continue
        min_overlap = -(
            -min_percent
            * (size + int(earlier_sizes[candidates].min()))
            // (100 + min_percent)
        )
        for member, overlap in divide_skip(lists, min_overlap, candidates):
            if 100 * overlap >= min_percent * (size + sizes[member] - overlap):
                yield query, member
                components[components == components[query]] = components[member]
                candidates[:] = np.flatnonzero(
                    passes_size_filter & (components[:query] != components[query])
                ).tolist()


def build_inverted_lists(
    elements: np.ndarray, sizes: np.ndarray
) -> list[list[InvertedList]]:
    """Return, for each set, the distinct inverted lists it shares with another set, longest first."""
    order = np.argsort(elements, kind="stable")
    members = np.repeat(np.arange(len(sizes)), sizes)[order]
    bounds = run_bounds(elements[order])
    signatures = np.add.reduceat(
        mix64(np.arange(1, len(sizes) + 1, dtype=np.uint64))[members], bounds[:-1]
    )
    _, unique_indices, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )

    lists_by_set = [[] for _ in sizes]
    unique_lists = zip(
        np.diff(bounds)[unique_indices].tolist(),
        bounds[unique_indices].tolist(),
        weights.tolist(),
    )
    for length, start, weight in sorted(unique_lists, reverse=True):
        if length > 1:
            inverted_list = InvertedList(
                members[start : start + length].tolist(), weight
            )
            for member in inverted_list.members:
                lists_by_set[member].append(inverted_list)
    return lists_by_set


def divide_skip(
    lists: list[InvertedList], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield (member, total list weight) for each candidate that reaches ``threshold``, in ascending member order.

    ``lists`` must be ordered longest first. The short lists are merged, and the long lists, which cannot reach the
    threshold alone, are only probed for the merge results by binary search. ``candidates`` must be sorted, and the
    caller may remove entries from it during iteration.
    """
    max_long_weight = min(
        threshold - 1, threshold / (_MU * log2(len(lists[0].members)) + 1)
    )
    long_lists, short_lists, long_weight = [], [], 0
    for entry in lists:
        if long_weight + entry.weight <= max_long_weight:
            long_lists.append(entry)
            long_weight += entry.weight
        else:
            short_lists.append(entry)

    for member, short_weight in merge_skip(
        short_lists, threshold - long_weight, candidates
    ):
        upper_bound = short_weight + long_weight
        for members, weight in reversed(long_lists):
            if (
                _first_at_least(members, member) != member
                and (upper_bound := upper_bound - weight) < threshold
            ):
                break
        else:
            yield member, upper_bound


def merge_skip(
    lists: list[InvertedList], threshold: int, candidates: list[int]
) -> Iterator[tuple[int, int]]:
    """Like ``divide_skip``, but merge all lists with a heap, skipping members that cannot reach ``threshold``."""
    heap = sorted((entry.members[0], list_idx) for list_idx, entry in enumerate(lists))
    while heap and (target := _first_at_least(candidates, heap[0][0])) is not None:
        popped, weight = [], 0
        if target > heap[0][0]:
            while heap and heap[0][0] < target:
                popped.append(heapq.heappop(heap)[1])
        else:
            while heap and (
                heap[0][0] == target or weight + lists[heap[0][1]].weight < threshold
            ):
                popped.append(heapq.heappop(heap)[1])
                weight += lists[popped[-1]].weight
            if weight >= threshold:
                yield target, weight
                target += 1
            elif heap:
                target = heap[0][0]
            else:
                return
        for list_idx in popped:
            if (member := _first_at_least(lists[list_idx].members, target)) is not None:
                heapq.heappush(heap, (member, list_idx))


def _first_at_least(members: list[int], lower_bound: int) -> int | None:
    idx = bisect_left(members, lower_bound)
    return members[idx] if idx < len(members) else None
