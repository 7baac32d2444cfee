"""Queries that run each operator with its production parameters on the full ``documents`` table in a directory.

Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from proofsheet.llm import resampling
from proofsheet.llm.boilerplate import remove_boilerplate
from proofsheet.llm.corpus import document_id, document_text, read_table
from proofsheet.llm.decontamination import build_contamination_report
from proofsheet.llm.jaccard_join import SimilarityConfig, find_near_duplicate_clusters
from proofsheet.llm.packing import pack_documents
from proofsheet.llm.personal_data import find_personal_data, fit_span_model
from proofsheet.llm.quality_rules import evaluate_documents
from proofsheet.llm.repeated_passages import remove_repeated_passages
from proofsheet.llm.scoring import score_documents
from proofsheet.llm.span_candidates import STRICT_KINDS
from proofsheet.llm.token_counts import count_tokens
from proofsheet.operators.joins import broadcast_ids_if_small

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_FOLDS = 7
HELD_OUT_FOLD = 2
SELECTED_SHARE = 0.75


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to the vocabulary file ``name``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``benchmark`` items found in each document, allowing edits to up to 10% of an item's characters."""
    return build_contamination_report(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on six of the corpus's seven folds."""
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    return score_documents(read_table(spark, data_dir), held_out=fold == HELD_OUT_FOLD)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir), tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources and return each cleaned text with the number of characters removed."""
    length = F.length(document_text()).cast("bigint")
    cleaned = remove_boilerplate(
        read_table(spark, data_dir).select(
            "doc_id", "text", "source", length.alias("before")
        )
    )
    return cleaned.select(
        document_id(), (col("before") - length).alias("removed_chars"), "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return evaluate_documents(read_table(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the strict spans."""
    docs = read_table(spark, data_dir)
    strict_spans = F.filter("spans", lambda span: span["is_strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and whether it exceeds the model's context length."""
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of repeated passages (400 bytes or more), with a digest of the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir))
    return deduped.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 75% of documents by importance resampling, targeting those ``labels`` marks high-quality and non-toxic."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    target_labels = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    target_docs = docs.join(
        broadcast_ids_if_small(target_labels.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )
    return resampling.resample(
        docs, resampling.fit_importance(docs, target_docs), SELECTED_SHARE
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using an 85% Jaccard threshold on four-word shingles."""
    return find_near_duplicate_clusters(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=4, min_percent=85)
    )
