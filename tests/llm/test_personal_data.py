"""Tests for personal data (PII) span detection. All names, addresses, numbers and keys are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from proofsheet.llm.personal_data import find_personal_data, fit_span_model
from proofsheet.llm.span_candidates import find_candidate_spans
from proofsheet.llm.weak_supervision import estimate_reliabilities
from tests.llm.support import to_multiset, documents, edge_case_rows, random_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+- ()_é😀\n",
    "a",
    "b.c",
    "0",
    "00",
    "1.",
    "25.",
    "255",
    "256",
    "4242",
    "0000 0000",
    "+1 555",
    "٣",
]


def reference_strict_spans(text):
    def is_valid(kind, value):
        digits = re.findall("[0-9]", value)[::-1]
        luhn_checksum = sum(
            map(
                int,
                "".join(digits[::2] + [str(2 * int(digit)) for digit in digits[1::2]]),
            )
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_checksum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_labeled_sentences(rng):
    """Return (prefix, PII value, suffix) tuples. The value is empty for negative examples."""

    def random_digits(count):
        return "".join(rng.choices("12345678", k=count))

    key = f"{rng.getrandbits(160):040x}"
    return [
        ("please call ", f"({random_digits(3)}) 555-{random_digits(4)}", " today"),
        (
            "her social security number ",
            f"{random_digits(3)}-{random_digits(2)}-{random_digits(4)}",
            "",
        ),
        ('token = "', key, '"'),
        (
            "write to ",
            f"{random_text(key, 1).replace('é', 'e')} [at] example [dot] org",
            " soon",
        ),
        (
            "signed ",
            f"{rng.choice(['Maria', 'John', 'Priya'])} {rng.choice(['Okafor', 'Smith'])}",
            "",
        ),
        ("who lives at ", f"{random_digits(2)} Juniper Hill Road", ""),
        (f"fixed in commit {key}x1", "", ""),
        (f"invoice 9{random_digits(12)}x is due", "", ""),
        ("under the General Public License", "", ""),
        (
            f"it cost {random_digits(3)} {random_digits(3)} {random_digits(3)} in all",
            "",
            "",
        ),
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_strict_spans_match_regex_reference(text):
    assert [
        span[:3] for span in find_candidate_spans(text) if span.is_strict
    ] == reference_strict_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "@", "a@", "+", "+1 ", "Aa", "1 A", "-"]
)
def test_long_runs_take_linear_time(unit):
    assert ("email", True) in [
        (span.kind, span.is_strict)
        for span in find_candidate_spans(unit * 200_000 + " a@b.org")
    ]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.4, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < true_reliabilities, true_labels, -true_labels
    )
    votes *= rng.random((20_000, 4)) < 0.8
    estimates = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), prior=0.4
    )
    assert estimates == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_is_accurate_on_held_out_documents(spark):
    rng = random.Random(0)
    cases = [case for _ in range(40) for case in generate_labeled_sentences(rng)]
    rows = [
        (i, f"{random_text(i, 6)} {''.join(case)} {random_text(-i, 6)}")
        for i, case in enumerate(cases)
    ]
    model = fit_span_model(documents(spark, rows[:300]), max_examples=200)
    predictions = find_personal_data(documents(spark, rows[300:]), model).collect()

    def is_correct(row):
        return (
            "".join(rows[row.doc_id][1][span.start : span.end] for span in row.spans)
            == cases[row.doc_id][1]
        )

    assert sum(map(is_correct, predictions)) >= 95


def test_redacts_spans_and_handles_edge_case_rows(spark):
    text = "é😀 jo@example.org, 10.0.0.1 and +4242 4242 4242"
    docs = documents(spark, [*edge_case_rows(), (None, text), (None, text)])
    result = find_personal_data(docs, fit_span_model(docs)).collect()
    spans = [
        ("email", 3, 17, True),
        ("ip", 19, 27, True),
        ("phone", 32, 47, True),
        ("card", 33, 47, True),
    ]
    expected = [(doc_id, None) for doc_id, *_ in edge_case_rows()] + [
        (None, "é😀 <email>, <ip> and <phone>", *spans)
    ] * 2
    assert to_multiset(
        (row.doc_id, row.redacted, *row.spans) for row in result
    ) == to_multiset(expected)


def test_model_fitted_on_empty_table_finds_only_strict_spans(spark):
    model = fit_span_model(documents(spark, []))
    assert find_personal_data(documents(spark, []), model).collect() == []
    assert model.spans("call (202) 555-0100 or jo@example.org") == [
        ("email", 23, 37, True)
    ]
