"""Tests that token counts from array-based merging match SentencePiece."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from proofsheet.llm.queries import COUNTING_TOKENIZER, tokenizer_path
from proofsheet.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import to_multiset, documents, edge_case_rows

FRAGMENTS = [
    " ",
    " " * 15,
    "\n",
    "\r",
    *"▁ ); a aaa the ing == - 12 <s> <0x41> щи 漢".split(),
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_path(COUNTING_TOKENIZER))


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=15).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_on_full_vocabulary_and_long_pre_tokens(
    counter, library
):
    rng = random.Random(0)
    pieces = [library.id_to_piece(id_) for id_ in range(library.vocab_size())]
    texts = [
        *pieces,
        "".join(rng.sample(pieces, len(pieces))),
        "".join(rng.choices("aeinrst", k=50_000)),
    ]
    texts += [
        unit * count
        for unit in (" ", "a", "ab", "=", "the")
        for count in (511, 512, 513, 20_001)
    ]
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None, None)], []], ids=["odd", "only null", "empty"]
)
def test_returns_one_count_per_row(spark, library, rows):
    counts_df = count_tokens(documents(spark, rows), tokenizer_path(COUNTING_TOKENIZER))
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text, _ in rows
    ]
    assert (counts_df.columns, to_multiset(counts_df.collect())) == (
        ["doc_id", "n_bytes", "n_tokens"],
        to_multiset(expected),
    )
