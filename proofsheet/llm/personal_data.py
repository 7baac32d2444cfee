"""Finding personal data with a span classifier that is trained on the corpus by weak supervision.

Loose patterns propose spans, and regex, gazetteer and context labelers vote on them. Expectation-maximisation over the
votes of the whole corpus estimates how reliable each labeler is for each kind of data. The resulting soft labels train
a classifier that also sees a span's shape and neighbouring words, and so can judge where the labelers abstain.
"""

import re
import zlib
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, pmod, xxhash64

from proofsheet.llm.blocks import Columns, map_texts
from proofsheet.llm.corpus import document_id, document_text
from proofsheet.llm.span_candidates import KINDS, Span, find_candidate_spans
from proofsheet.llm.span_labelers import LABELERS, Mention
from proofsheet.llm.weak_supervision import (
    estimate_reliabilities,
    fit_logistic,
    compute_soft_labels,
)
from proofsheet.operators.joins import attach
from proofsheet.shipping import broadcast_by_value, register_module_by_value
from proofsheet.workspace import store

register_module_by_value(__name__)

_N_FEATURES = 1 << 16
# The chance that a candidate of each kind is personal data when no labeler has an opinion.
_PRIORS = {
    "email": 0.7,
    "ip": 0.5,
    "card": 0.4,
    "phone": 0.3,
    "ssn": 0.6,
    "secret": 0.2,
    "name": 0.3,
    "address": 0.2,
}
# Such candidates count this little in training, so that what is learned from the others carries over to them.
_ABSTAIN_SAMPLE_WEIGHT = 0.1


@dataclass(frozen=True)
class SpanModel:
    """The classifier's ``weights``, and per kind of data the ``reliabilities`` of the labelers by name."""

    weights: np.ndarray
    reliabilities: dict[str, dict[str, float]]

    def spans(self, text: str) -> list[Span]:
        """All strict spans, and those others that the classifier accepts and that overlap no strict or earlier one."""
        candidates = find_candidate_spans(text)
        strict = [span for span in candidates if span.is_strict]
        strict_starts = [span.start for span in strict]
        strict_reach = list(accumulate((span.end for span in strict), max, initial=0))
        found, reach = [], 0
        for span in candidates:
            is_free = span.start >= max(
                reach, strict_reach[bisect_left(strict_starts, span.end)]
            )
            if span.is_strict or (
                is_free
                and self.weights[_featurise_mention(Mention.of(text, span))[2]].sum()
                > 0
            ):
                found.append(span)
                reach = max(reach, span.end)
        return found


def fit_span_model(docs: DataFrame, max_examples: int = 50_000) -> SpanModel:
    """Estimate the labelers' reliabilities from every candidate in ``docs``, and train the classifier.

    The classifier is fitted to at most ``max_examples`` distinct candidates. They are drawn by hash, equally from each
    pattern of votes, so that rare patterns are learned too. A corpus without candidates gives a model that accepts
    only strict spans.
    """

    def describe(texts: pa.Array) -> Columns:
        return [
            [
                [
                    _featurise_mention(Mention.of(text, span))
                    for span in find_candidate_spans(text)
                ]
                for text in texts.to_pylist()
            ]
        ]

    schema = "candidates array<struct<kind: string, votes: array<int>, features: array<int>>>"
    candidates = map_texts(docs.select(document_text()), describe, schema).select(
        inline("candidates")
    )
    examples = store(candidates.groupBy("kind", "votes", "features").count())
    patterns = examples.groupBy("kind", "votes").agg(
        F.sum("count").alias("n_spans"), count("*").alias("n_examples")
    )
    # There are at most 3 ** len(LABELERS) patterns of each kind.
    tallies = sorted(patterns.collect())
    reliabilities = {}
    for kind in KINDS:
        own = [tally for tally in tallies if tally.kind == kind]
        votes = np.array([tally.votes for tally in own]).reshape(-1, len(LABELERS))
        reliabilities[kind] = estimate_reliabilities(
            votes, np.array([tally.n_spans for tally in own]), _PRIORS[kind]
        )

    draw = pmod(xxhash64("features"), col("n_examples"))
    quota = max(1, max_examples // max(1, len(tallies)))
    drawn = attach(examples, patterns, ["kind", "votes"], "inner").filter(draw < quota)
    sample = (
        drawn.orderBy(draw, "features")
        .limit(max_examples)
        .select("kind", "votes", "features")
        .collect()
    )
    names = [labeler.__name__ for labeler in LABELERS]
    by_name = {
        kind: dict(zip(names, values.tolist()))
        for kind, values in reliabilities.items()
    }
    return SpanModel(_train(sample, reliabilities), by_name)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``spans``, and the text with them replaced, ``redacted``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``is_strict``. Spans are ordered by
    start, ties going by ``KINDS``. Strict spans are the leftmost matches of the exact forms of e-mail addresses, IPv4
    addresses, card numbers and international phone numbers that pass their tests; they are reported whatever the model
    says, and may overlap if their kinds differ. ``redacted`` is null without a span, as for a null or empty text.
    """
    shared = broadcast_by_value(docs.sparkSession, model)

    def find(block: pa.Array) -> Columns:
        texts = block.to_pylist()
        spans = [shared.value.spans(text) for text in texts]
        return spans, [
            _redact(text, found) if found else None for text, found in zip(texts, spans)
        ]

    schema = "spans array<struct<kind: string, start: bigint, end: bigint, is_strict: boolean>>, redacted string"
    return map_texts(docs.select(document_id(), document_text()), find, schema)


def _featurise_mention(mention: Mention) -> tuple[str, list[int], list[int]]:
    """A candidate's kind, the labelers' votes on it, and its hashed features."""
    votes = [labeler(mention) for labeler in LABELERS]
    shape = re.sub(
        r"(.)\1+", r"\1", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", mention.value))
    )
    nearest, *further = mention.words_before()
    traits = [
        "any",
        f"shape {shape[:12]}",
        f"length {min(len(mention.value), 64)}",
        f"between {mention.before[-1:]} {mention.after[:1]}",
        f"after {nearest}",
        *(f"near {word}" for word in further),
        *(f"vote {number} {vote}" for number, vote in enumerate(votes)),
        f"votes {votes}",
    ]
    return (
        mention.kind,
        votes,
        [
            zlib.crc32(f"{mention.kind} {trait}".encode()) % _N_FEATURES
            for trait in traits
        ],
    )


def _train(
    sample: list[tuple[str, list[int], list[int]]], reliabilities: dict[str, np.ndarray]
) -> np.ndarray:
    if not sample:
        return np.zeros(_N_FEATURES)
    kinds, votes, features = map(np.array, zip(*sample))
    labels = np.zeros(len(sample))
    for kind in KINDS:
        labels[kinds == kind] = compute_soft_labels(
            votes[kinds == kind], reliabilities[kind], _PRIORS[kind]
        )
    return fit_logistic(
        features,
        labels,
        np.where(votes.any(axis=1), 1, _ABSTAIN_SAMPLE_WEIGHT),
        _N_FEATURES,
    )


def _redact(text: str, spans: list[Span]) -> str:
    parts, reach = [], 0
    for span in spans:
        if span.start >= reach:
            parts += [text[reach : span.start], f"<{span.kind}>"]
        reach = max(reach, span.end)
    return "".join([*parts, text[reach:]])
