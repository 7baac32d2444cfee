"""Tests for the context-tree weighting and unigram language models against reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from proofsheet.llm.scoring import score_documents
from tests.llm.support import (
    documents,
    lower_ascii,
    edge_case_rows,
    random_text,
    split_on_whitespace,
)


def get_bit_events(text, depth):
    """Yield (bit prefix, context with the most recent byte first, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


def log_weighted(events):
    """Return the log probability of (context, bit) events using the context-tree weighting recursion."""
    log_estimate = 0.0
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        log_estimate += math.log((bit_counts[bit] + 0.5) / (sum(bit_counts) + 1))
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    if not children:
        return log_estimate
    low, high = sorted([log_estimate, sum(map(log_weighted, children.values()))])
    return high + math.log((1 + math.exp(low - high)) / 2)


def reference_score(training_texts, text, depth):
    """Return the text's log10 probability, scoring each bit as P(training events + bit) / P(training events)."""
    events_by_prefix = defaultdict(list)
    for example in training_texts:
        for prefix, *event in get_bit_events(example, depth):
            events_by_prefix[prefix].append(event)
    log_probs = (
        log_weighted([*events_by_prefix[prefix], event])
        - log_weighted(events_by_prefix[prefix])
        for prefix, *event in get_bit_events(text, depth)
    )
    return sum(log_probs) / math.log(10)


@pytest.mark.parametrize(("depth", "head_bytes"), [(2, 0), (4, 700)])
def test_context_tree_scores_match_reference(spark, depth, head_bytes):
    texts = [
        "the cat sat on the mat " * 4,
        "the rat sat on thé hat",
        None,
        "a cat ate the rat",
        "",
        "zq 😀",
        "the cat",
    ]
    scores_df = score_documents(
        documents(spark, enumerate(texts)), col("doc_id") > 3, depth, head_bytes
    )
    expected = [reference_score(texts[:4], text, depth) for text in texts]
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(expected)


@pytest.mark.parametrize("head_bytes", [2000, 1 << 25])
def test_unigram_scores_match_reference_on_edge_case_rows(spark, head_bytes):
    tokenized_docs = [
        (doc_id, [*split_on_whitespace(lower_ascii(text)), None])
        for doc_id, text, _ in edge_case_rows()
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized_docs if doc_id != 5 for token in tokens
    )
    expected = [
        (
            (
                doc_id,
                doc_id == 5,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    rows = score_documents(
        documents(spark, edge_case_rows()), col("doc_id") == 5, head_bytes=head_bytes
    ).collect()
    expected_rounded = Counter(
        (doc_stats, round(score, 4)) for doc_stats, score in expected
    )
    assert (
        Counter((row[:5], round(row.base_score, 4)) for row in rows) == expected_rounded
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_in_distribution_held_out_text_has_lower_bits_per_byte(spark):
    rows = [(i, random_text(i, 200)) for i in range(30)] + [
        (-1, random_text("new", 50)),
        (-2, "$%& QWZ " * 40),
    ]
    scores_df = score_documents(documents(spark, rows), col("doc_id") < 0)
    bits_per_byte = dict(scores_df.select("doc_id", "bits_per_byte").collect())
    assert bits_per_byte[-1] < 4.5 < 8 < bits_per_byte[-2]


def test_handles_empty_training_set(spark):
    (row,) = score_documents(documents(spark, [(1, "two words")]), lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_documents(documents(spark, []), lit(False)).collect() == []
