"""Tests for quality rules: text statistics against a reference implementation, and per-host template removal."""

import random
from collections import Counter

import duckdb

from proofsheet.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    evaluate_documents,
)
from proofsheet.llm.queries_sql import QUALITY_FLAGS_SQL
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    split_on_whitespace,
)


def reference_quality_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_statistics_match_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "b\n", "b\r\n", "<é>\t", "\n"]
    rows = [
        (100 + size, "".join(rng.choices(parts, k=size)), "r") for size in range(80)
    ] + edge_case_rows()
    rows += [
        (200 + size, f"1 2 3 4 5 {random_text(0, size)} 1 2 3 4 5", "r")
        for size in (39, 40)
    ]
    rows.append((300, "a " * 100_000, ""))
    result = evaluate_documents(documents(spark, rows)).collect()
    assert to_multiset(row[:7] for row in result) == to_multiset(
        (doc_id, *reference_quality_statistics(text)) for doc_id, text, _ in rows
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_removes_template_lines_and_drops_mostly_template_documents(spark):
    footer = random_text("footer", 30)
    rows = [
        (i, f"Page {i} of 9!\n{random_text(i, 60)}\n{footer}", None) for i in range(3)
    ]
    rows.append((3, f"PAGE 12 of 40\n{random_text(3, 12)}\n{footer}", None))
    rows += [(4, f"{random_text(4, 12)}\n{footer}", "other")] * 5
    docs = documents(spark, rows)

    result_df = evaluate_documents(docs).select(
        "doc_id", "n_removed_lines", "depleted", "kept"
    )
    expected = (
        [(i, 2, False, True) for i in range(3)]
        + [(3, 2, True, False)]
        + [(4, 0, False, True)] * 5
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)
    filtered_df = apply_quality_rules(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.collect()) == to_multiset(
        documents(
            spark, [(n, random_text(n, 60)) for n in range(3)] + rows[4:]
        ).collect()
    )


def test_removes_line_only_above_host_frequency_threshold(spark):
    rows = [(i, random_text(i, 20) + "\nshared" * (i < 4), "host") for i in range(20)]

    def count_removed_lines(max_line_percent):
        result_df = evaluate_documents(
            documents(spark, rows), QualityRules(max_line_percent=max_line_percent)
        )
        return sum(row.n_removed_lines for row in result_df.collect())

    assert (count_removed_lines(19), count_removed_lines(20)) == (4, 0)


def test_template_filtering_is_consistent_across_host_sizes(spark):
    # Synthetic template: a paragraph, five short words, and a line in a script written without spaces.
    template = f"{random_text('footer', 30)}\nGo to the top now\n{'漢字' * 11}"
    pages = [f"{random_text(i, 12 if i < 6 else 90)}\n{template}" for i in range(11)]
    rows = [
        (start + n, page, host)
        for start, host in ((0, "small"), (20, "large"))
        for n, page in enumerate(pages)
    ]
    expected = [(doc_id, 3, doc_id % 20 >= 6) for doc_id, _, _ in rows]
    last_lines = (
        ["And so it is."] * 15
        + ["1 2 3 4 5 6"] * 15
        + [random_text("quotation", 20)] * 10
        + [""] * 1960
    )
    rows += [
        (i, f"{random_text(i, 12)}\n{last_line}", "large")
        for i, last_line in enumerate(last_lines, 100)
    ]
    expected += [(i, 0, True) for i in range(100, 2100)]

    docs = documents(spark, rows).select("doc_id", "text", "source")
    result = evaluate_documents(docs).collect()
    assert to_multiset(
        (row.doc_id, row.n_removed_lines, row.kept) for row in result
    ) == to_multiset(expected)
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        assert to_multiset(
            connection.execute(QUALITY_FLAGS_SQL).fetchall()
        ) == to_multiset(result)


def test_duplicate_pages_do_not_affect_template_detection(spark):
    page = f"{random_text('heading', 5)}\n{random_text('body', 40)}"
    rows = [(i, f"{random_text(i, 20)}\nshared", "host") for i in range(4)]
    rows += [(i, page, "host") for i in range(4, 1000)]
    filtered_df = apply_quality_rules(documents(spark, rows)).select("doc_id", "text")
    assert sorted(filtered_df.collect()) == [
        (i, random_text(i, 20) if i < 4 else page) for i in range(1000)
    ]


def test_handles_empty_table(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
