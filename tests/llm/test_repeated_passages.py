"""Tests for repeated passage removal against a brute-force count of every byte window."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proofsheet.llm.repeated_passages import remove_repeated_passages
from proofsheet.llm.suffix_sort import sort_suffixes
from tests.llm.support import to_multiset, documents, edge_case_rows, random_text


def reference_remove_repeated_passages(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    counts = Counter(
        data[start : start + length]
        for _, data in encoded_docs
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), remaining_bytes


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"ab" * 9, b"a" * 21, b"\xff"]),
        min_size=1,
        max_size=30,
    ).map(b"".join)
)
def test_sort_suffixes_matches_naive_suffix_array(data):
    suffix_array = sort_suffixes(np.frombuffer(data, np.uint8), len(data) + 8)
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_pointer_updates_during_sort_preserve_order():
    rng = random.Random(0)
    data = "".join(rng.choices([random_text(i, 9) for i in range(5)], k=2500)).encode()
    prefixes = [
        data[start : start + 200]
        for start in sort_suffixes(np.frombuffer(data, np.uint8), 200)
    ]
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(("length", "max_segments"), [(8, 128), (40, 2)])
def test_matches_reference_on_repetitive_random_text(spark, length, max_segments):
    rng = random.Random(length)
    parts = [random_text(i, 1 + i % 7) for i in range(14)] + [
        "ab" * 23,
        "é" * 19,
        "z",
        "y",
    ]
    rows = [
        (i, "".join(rng.choices([*parts, random_text(-i, 4)], k=i % 12)))
        for i in range(150)
    ]
    result_df = remove_repeated_passages(documents(spark, rows), length, max_segments)
    assert to_multiset(result_df.collect()) == to_multiset(
        reference_remove_repeated_passages(rows, length)
    )


def test_handles_edge_case_rows_length_boundaries_overlaps_and_frequent_passage(spark):
    ascii_text = random_text("plain", 400).replace("é", "e")
    common_passage = random_text("common", 62)
    rows = [
        *edge_case_rows(),
        (10, f"A{ascii_text[:400]}B{ascii_text[500:899]}C"),
        (11, f"D{ascii_text[:400]}E{ascii_text[500:899]}F"),
        (12, "q" * 400),
        (13, "w" * 401),
        (14, (ascii_text[1000:1030] * 15)[:430]),
        (15, ascii_text[1200:1500]),
        (16, ascii_text[1500:1800]),
        (17, ascii_text[1200:1800]),
        *(
            (
                100 + i,
                f"{random_text(i % 50, 9)} {common_passage} {random_text(-i, 60)}",
            )
            for i in range(60)
        ),
    ]
    result = remove_repeated_passages(documents(spark, rows), max_segments=8).collect()
    assert to_multiset(result) == to_multiset(
        reference_remove_repeated_passages(rows, 400)
    )
    n_removed_by_doc = {row.doc_id: row.n_removed for row in result}
    assert [n_removed_by_doc[doc_id] for doc_id in range(10, 18)] == [
        400,
        400,
        0,
        401,
        430,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)).collect()
    ) == to_multiset(reference_remove_repeated_passages(rows, 400))
