"""Tests for sequence packing: document round trips, full sequences and Hilbert curve ordering."""

import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from proofsheet.llm.hilbert import hilbert_keys
from proofsheet.llm.packing import assemble_sequences, pack_documents
from proofsheet.llm.queries import PACKING_TOKENIZER, tokenizer_path
from proofsheet.llm.token_ids import Encoder
from tests.llm.support import to_multiset, documents, edge_case_rows, random_text

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'ll",
    "word",
    "42",
    "<|endoftext|>",
    "...",
    "漢",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return Encoder(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12))
def test_token_ids_match_reference_tokenizer(encoders, parts):
    encoder, reference_tokenizer = encoders
    assert (
        encoder.encode("".join(parts)).tolist()
        == reference_tokenizer.encode("".join(parts), add_special_tokens=False).ids
    )


def test_encodes_very_long_whitespace_run(path):
    assert len(Encoder(path).encode(" " * 1_100_000 + "x")) == 1_100_000


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_edge_case_rows_round_trip(spark, path, end_id):
    pieces_df = pack_documents(
        documents(spark, edge_case_rows()), path, sequence_tokens=128, end_id=end_id
    )
    reconstructed_docs = []
    sequences = defaultdict(bytes)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        if piece.start == 0:
            reconstructed_docs.append([piece.doc_id, piece.doc_tokens])
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id]),
            len(piece.ids),
        )
        assert piece.start == len(reconstructed_docs[-1]) - 2
        reconstructed_docs[-1].extend(np.frombuffer(piece.ids, "<u4").tolist())
        sequences[piece.sequence_id] += piece.ids

    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, _ in edge_case_rows()
    ]
    assert to_multiset(reconstructed_docs) == to_multiset(
        (doc_id, len(ids) + 1, *ids, end_id) for doc_id, ids in expected
    )
    assert list(sequences) == list(range(len(sequences)))
    assert {len(ids) for ids in list(sequences.values())[:-1]} == {4 * 128}
    assert (
        dict(assemble_sequences(pieces_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, configure, path
):
    rng = random.Random(0)
    topics = [random_text(topic, 25).split() for topic in range(4)]
    rows = [(i, " ".join(rng.choices(topics[i % 4], k=600))) for i in range(80)]

    def get_packed_doc_ids(n_partitions):
        configure(
            {
                "spark.sql.adaptive.coalescePartitions.enabled": str(
                    n_partitions == 1
                ).lower()
            }
        )
        pieces_df = pack_documents(documents(spark, rows, n_partitions), path)
        return [
            row.doc_id
            for row in pieces_df.filter("start = 0")
            .orderBy("sequence_id", "offset")
            .collect()
        ]

    doc_ids = get_packed_doc_ids(1)
    assert (
        sum(left % 4 != right % 4 for left, right in itertools.pairwise(doc_ids)) < 20
    )
    assert get_packed_doc_ids(5) == doc_ids


def test_handles_empty_table(spark, path):
    assert pack_documents(documents(spark, []), path).collect() == []
