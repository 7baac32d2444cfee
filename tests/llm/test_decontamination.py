"""Tests for benchmark decontamination, comparing pigeonhole matching with a reference edit distance."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proofsheet.llm.boilerplate import remove_boilerplate
from proofsheet.llm.decontamination import (
    PieceIndex,
    build_contamination_report,
    drop_contaminated,
    find_contamination,
    add_long_lines_as_items,
)
from proofsheet.llm.edit_distance import substring_distance
from tests.llm.support import to_multiset, documents, edge_case_rows, random_text


def reference_edit_distance(pattern, text):
    code_points = np.array([ord(character) for character in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, character in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(character)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def reference_leaks(rows, items, max_edit_percent):
    def normalise(text):
        return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))

    pairs = (
        (doc_id, item_id, normalise(item), normalise(text))
        for doc_id, text in rows
        for item_id, item in items
    )
    return [
        (doc_id, item_id, distance)
        for doc_id, item_id, item, text in pairs
        if item
        and (distance := reference_edit_distance(item, text))
        <= len(item) * max_edit_percent // 100
    ]


def edited(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "z", "z" + text[pos]]) + text[pos + 1 :]
    return text


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@given(st.text("ab ", min_size=1, max_size=150), st.text("abc ", max_size=200))
def test_myers_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abá", min_size=1, max_size=130), max_size=3),
    st.lists(st.text("abá", max_size=60), min_size=2, max_size=3),
    st.sampled_from([0, 1, 10, 25, 60]),
    st.randoms(use_true_random=False),
)
def test_index_search_matches_reference(items, fillers, max_edit_percent, rng):
    texts = fillers + [
        fillers[0] + edited(item, len(item) * max_edit_percent // 110, rng) + fillers[1]
        for item in items
    ]
    items_with_ids = list(enumerate(items))
    assert to_multiset(
        PieceIndex(items_with_ids, max_edit_percent).search(texts)
    ) == to_multiset(
        reference_leaks(enumerate(texts), items_with_ids, max_edit_percent)
    )


@pytest.mark.parametrize("index_chars", [400, 10_000])
def test_finds_items_within_edit_threshold_for_any_index_size(spark, index_chars):
    rng = random.Random(1)
    items = [(i, random_text(f"item {i}", 8 + 9 * i)) for i in range(5)]
    rows = [
        (
            n,
            f"{random_text(n, n % 3 * 9)} {edited(items[n % 5][1], n // 3, rng).upper()}!",
        )
        for n in range(90)
    ]
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), index_chars=index_chars
    )
    expected = reference_leaks(rows, items, 10)
    assert 20 < len(expected) < 70
    assert to_multiset(
        matches_df.select("doc.doc_id", "item_id", "distance").collect()
    ) == to_multiset(expected)


def test_handles_edge_case_documents_and_items(spark):
    last_line = random_text(899, 20)
    duplicate_text = random_text("twice", 12)
    items = [
        (1, last_line),
        (1, last_line),
        (None, duplicate_text),
        (2, None),
        (3, "?!"),
        (4, random_text("no id", 15)),
    ]
    items = benchmark(spark, [*items, (5, random_text("first", 30))])
    docs = documents(spark, edge_case_rows())
    report = build_contamination_report(docs, items).collect()
    contaminated_rows = [
        (row.doc_id, *row.item_ids, row.n_items, row.min_distance)
        for row in report
        if row.contaminated
    ]
    assert len(report) == len(edge_case_rows())
    assert to_multiset(contaminated_rows) == to_multiset(
        [(7, 1, 1, 0), (4, None, 1, 0), (4, None, 1, 0), (None, 4, 1, 0), (5, 5, 1, 0)]
    )

    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert to_multiset(
        row[:1] for row in to_multiset(docs.collect()) - to_multiset(clean_df.collect())
    ) == to_multiset([(7,), (4,), (None,), (5,)])


def test_matches_item_by_long_lines_when_middle_line_is_missing(spark):
    items = benchmark(
        spark, [(1, f"{random_text(1, 20)}\n{random_text(2, 20)}\nThe end."), (2, None)]
    )
    docs = documents(
        spark, [(1, f"Quote: {random_text(1, 20)}\nThe end."), (2, "The end.")]
    )
    assert drop_contaminated(docs, items).count() == 2
    assert [
        row.doc_id
        for row in drop_contaminated(docs, add_long_lines_as_items(items)).collect()
    ] == [2]


def test_matches_item_by_short_first_and_last_lines_after_boilerplate_removal(spark):
    first_line = random_text("opening", 5)
    last_line = random_text("closing", 5)
    item = f"{first_line}\n{random_text('middle', 30)}\n{last_line}"
    items = benchmark(
        spark, [(1, item), (2, f"Question\n{random_text('riddle', 30)}\nAnswer")]
    )
    rows = [
        (n, f"{random_text(n, 20)} {item} {random_text(n + 50, 20)}", f"site {n}")
        for n in range(8)
    ]
    rows += [
        (8, f"{first_line} {random_text(8, 20)} {last_line}", "a"),
        (9, "Question\nAnswer", "a"),
    ]
    stripped_df = remove_boilerplate(documents(spark, rows), keep_first=True)
    assert sorted(
        row.doc_id
        for row in drop_contaminated(
            stripped_df, add_long_lines_as_items(items)
        ).collect()
    ) == [8, 9]


def test_handles_empty_tables(spark):
    assert (
        build_contamination_report(
            documents(spark, []), benchmark(spark, [(1, "item")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, [])).count()
        == 1
    )
