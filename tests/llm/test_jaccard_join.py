"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proofsheet.llm import jaccard_join
from proofsheet.llm.divide_skip import InvertedList, find_spanning_edges, divide_skip
from proofsheet.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tests.llm.support import (
    to_multiset,
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_on_whitespace,
)


def reference_clusters(rows, shingle_words, min_percent):
    tokenized_texts = [split_on_whitespace(lower_ascii(text)) for _, text, *_ in rows]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= min_percent * len(shingle_sets[left] | shingle_sets[right]):
            merged = clusters[left] | clusters[right]
            for member in merged:
                clusters[member] = merged
    for row, shingles, members in zip(rows, shingle_sets, clusters):
        ids = [rows[member][0] for member in members if rows[member][0] is not None]
        yield row[0], len(shingles), min(ids, default=None), len(members)


def make_near_duplicates(seed, count):
    """Generate edited copies of a few texts and of earlier copies, with many pairs near the similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(i, size).split() for i, size in enumerate([3, 12, 40, 60, 61])]
    while len(texts) < count:
        words = list(rng.choice(texts[: rng.choice([5, count])]))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choices(
                ["x", "Y", "y"], k=rng.randint(0, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(1000, 9000), count), map(" ".join, texts)))


@settings(max_examples=400)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 15), min_size=1), st.integers(1, 9)),
        min_size=1,
        max_size=12,
    ),
    st.integers(1, 40),
    st.sets(st.integers(0, 15)),
)
def test_divide_skip_finds_all_candidates_meeting_threshold(
    entries, threshold, excluded
):
    inverted_lists = [
        InvertedList(sorted(members), weight) for members, weight in entries
    ]
    inverted_lists.sort(key=lambda entry: -len(entry.members))
    candidates = sorted(set(range(16)) - excluded)
    weights = [
        (member, sum(weight for members, weight in entries if member in members))
        for member in candidates
    ]
    assert list(divide_skip(inverted_lists, threshold, candidates)) == [
        entry for entry in weights if entry[1] >= threshold
    ]


def test_near_duplicate_cluster_yields_only_spanning_tree_edges():
    elements = np.concatenate([[*range(50), 100 + i] for i in range(300)])
    assert (
        len(list(find_spanning_edges(elements, np.full(300, 51), np.arange(300), 80)))
        == 299
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 85),
        SimilarityConfig(4, 85, tile_sets=2),
        SimilarityConfig(2, 30, tile_shingles=150),
    ],
    ids=str,
)
def test_clusters_match_all_pairs_reference(spark, similarity):
    rows = make_near_duplicates(similarity.tile_sets, 250) + edge_case_rows()
    clusters_df = find_near_duplicate_clusters(documents(spark, rows), similarity)
    assert to_multiset(clusters_df.collect()) == to_multiset(
        reference_clusters(rows, similarity.shingle_words, similarity.min_percent)
    )


def test_copies_similar_only_to_original_skip_second_pass(spark, monkeypatch):
    words = random_text("original", 70).split()
    rows = [
        (i, " ".join([*words[: i % 60 + 4], f"edit{i}", *words[i % 60 + 5 :]]))
        for i in range(600)
    ]
    monkeypatch.delattr(jaccard_join, "_cells_of_outsiders")
    clusters_df = find_near_duplicate_clusters(
        documents(spark, [*rows, (600, " ".join(words))]),
        SimilarityConfig(4, 85, tile_sets=4),
    )
    assert {
        (row.component_id, row.component_size) for row in clusters_df.collect()
    } == {(0, 601)}


def test_keeps_one_document_per_cluster(spark):
    text = random_text("copied", 80)
    near_duplicates = [
        (None, text, "a"),
        (21, f"{text} more", "a"),
        (22, text.upper().replace("É", "é"), "a"),
    ]
    docs = documents(spark, edge_case_rows() + near_duplicates + [(1, None, "a")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        documents(
            spark, [*set(edge_case_rows()), near_duplicates[1], (1, None, "a")]
        ).collect()
    )


def test_handles_empty_table(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
