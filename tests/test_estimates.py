"""Tests that the approximate queries stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from proofsheet.model import MEASUREMENT_COLUMNS
from proofsheet.queries import cataloguing, review
from proofsheet.queries.review_sql import LABELLED_ARTICLES
from proofsheet.queries.shared_sql import BASELINE, IS_MARKED, SHEET, words
from tests.support.tables import run_sql


@pytest.fixture(params=["sample_folder", "awkward_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_column_profile(spark, folder):
    profile = cataloguing.approx_column_profile(spark, folder).collect()
    assert (
        len({(row.dataset, row.column_name) for row in profile}) == len(profile) == 20
    )

    datasets = {
        "curated": run_sql(f"FROM {SHEET}", folder),
        "baseline": run_sql(f"FROM {BASELINE}", folder),
    }
    for row in profile:
        columns, rows = datasets[row.dataset]
        values = [cells[columns.index(row.column_name)] for cells in rows]
        assert (row.n_rows, row.n_missing) == (len(values), values.count(None))
        assert row.n_distinct == pytest.approx(len(set(values) - {None}), rel=0.03)


def test_measurement_quantiles(spark, folder):
    values_by_group = defaultdict(list)
    for ec, *measurements in run_sql(
        f"SELECT ec, {', '.join(MEASUREMENT_COLUMNS)} FROM curated WHERE NOT {IS_MARKED}",
        folder,
    )[1]:
        ec_class = (
            ec[0] if ec and ec[0] in "123456789" and ec[1:2] == "." else "unknown"
        )
        for column, value in zip(MEASUREMENT_COLUMNS, measurements):
            if value is not None and math.isfinite(value):
                values_by_group[ec_class, column].append(value)

    rows = cataloguing.approx_measurement_quantiles(spark, folder).collect()
    assert sorted((row.ec_class, row.column_name) for row in rows) == sorted(
        values_by_group
    )
    for row in rows:
        sorted_values = sorted(values_by_group[row.ec_class, row.column_name])
        assert (row.n, row.lowest, row.highest) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.n) <= 0.002 * row.n + 1 for rank in ranks
            )


def test_frequent_rejected_phrases(spark, folder):
    abstracts = run_sql(
        f"SELECT {words('abstract')} FROM {LABELLED_ARTICLES} WHERE label = 0", folder
    )[1]
    exact_counts = Counter(
        phrase
        for (tokens,) in abstracts
        for phrase in {
            " ".join(bigram)
            for bigram in pairwise(tokens)
            if min(map(len, bigram)) >= 4
        }
    )
    estimates = dict(review.approx_frequent_rejected_phrases(spark, folder).collect())

    n_rejected = len(abstracts)
    assert {
        phrase for phrase, count in exact_counts.items() if count >= 0.02 * n_rejected
    } <= set(estimates)
    for phrase, estimate in estimates.items():
        assert exact_counts[phrase] >= 0.016 * n_rejected
        assert 0 <= exact_counts[phrase] - estimate <= 0.004 * n_rejected
