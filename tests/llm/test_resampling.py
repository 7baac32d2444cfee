"""Tests that importance weights identify target-like text and that resampling follows the weights."""

import math
import random

import numpy as np
import pytest

from proofsheet.llm.resampling import ImportanceModel, fit_importance, resample
from tests.llm.support import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    split_on_whitespace,
)


def test_selects_held_out_documents_similar_to_target(spark):
    rng = random.Random(0)
    normal_words = random_text("ordinary", 300).split()
    spam_words = random_text("spam", 30).split()
    rows = [
        (n, " ".join(rng.choices(normal_words + spam_words * 5 * (n % 2), k=150)))
        for n in range(300)
    ]
    model = fit_importance(
        documents(spark, rows[:200]), documents(spark, rows[:100:2]), n_buckets=4096
    )
    sampled_df = resample(documents(spark, rows[200:]), model, 0.5).filter("selected")
    assert sorted(row.doc_id for row in sampled_df.collect()) == list(
        range(200, 300, 2)
    )


def test_downweights_unwanted_words_and_repetition_regardless_of_length(spark):
    # Synthetic low-quality texts: some contain three unwanted words, and others repeat a normal word.
    rng = random.Random(0)
    normal_words = random_text("ordinary", 2000).split()
    unwanted_words = [f"unwanted{i}" for i in range(5)]

    def generate_text(doc_id):
        words = rng.choices(normal_words, k=rng.choice([50, 200, 1500]))
        noise_by_group = {0: rng.sample(unwanted_words, 3), 1: words[:1] * len(words)}
        return " ".join(words + noise_by_group.get(doc_id % 8, []))

    rows = [(i, generate_text(i)) for i in range(1600)]
    target_rows = [row for row in rows[:1200] if row[0] % 8 > 1]
    model = fit_importance(documents(spark, rows[:1200]), documents(spark, target_rows))
    sampled_rows = (
        resample(documents(spark, rows[1200:]), model, 0.75)
        .filter("selected")
        .collect()
    )
    assert len(sampled_rows) == 300
    assert sum(row.doc_id % 8 > 1 for row in sampled_rows) >= 297


def test_moderate_frequency_shifts_accumulate_without_ratio_threshold(spark):
    # Every word's frequency in the target is strictly between half and twice its frequency in the full corpus.
    rng = random.Random(0)
    words = [f"word{i}" for i in range(1000)]
    weights = [2, 1] * 500, [1, 2] * 500
    rows = [
        (n, " ".join(rng.choices(words, weights[n % 2], k=100))) for n in range(6200)
    ]
    model = fit_importance(
        documents(spark, rows[:6000]), documents(spark, rows[:6000:2]), least_factor=1
    )
    sampled_rows = (
        resample(documents(spark, rows[6000:]), model, 0.5).filter("selected").collect()
    )
    assert sum(row.doc_id % 2 == 0 for row in sampled_rows) >= 97


def test_selection_probability_is_proportional_to_weight(spark):
    # A two-word text has two more features than a one-word text (a unigram and a bigram), which triples its weight.
    model = ImportanceModel(np.full(16, math.log(3) / 2))
    rows = [(i, "two words" if i % 2 else "one") for i in range(20_000)]
    sampled_rows = (
        resample(documents(spark, rows), model, 0.04).filter("selected").collect()
    )
    assert len(sampled_rows) == 800
    assert sum(row.doc_id % 2 for row in sampled_rows) / 800 == pytest.approx(
        0.75, abs=0.05
    )


def test_handles_edge_case_rows_regardless_of_partitioning(spark):
    model = fit_importance(documents(spark, edge_case_rows()), documents(spark, []))
    result, repartitioned_result = (
        resample(documents(spark, edge_case_rows(), n), model, 1).collect()
        for n in (1, 4)
    )
    assert to_multiset(result) == to_multiset(repartitioned_result)
    assert sorted(row.rank for row in result) == list(
        range(1, len(edge_case_rows()) + 1)
    )
    expected = [
        (doc_id, len(split_on_whitespace(text)), 0, bool(split_on_whitespace(text)))
        for doc_id, text, _ in edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.n_words, row.log_weight, row.selected) for row in result
    ) == to_multiset(expected)
    assert to_multiset(
        resample(documents(spark, edge_case_rows()), model, 1, seed=1).collect()
    ) != to_multiset(result)


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert resample(empty_df, fit_importance(empty_df, empty_df), 0.5).collect() == []
