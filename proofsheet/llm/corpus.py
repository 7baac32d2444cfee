"""Document key and column helpers that tolerate null or duplicate ids and arbitrary extra column names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Estimated size of a broadcast table row that holds a document key.
KEY_BYTES = 96


def read_table(
    spark: SparkSession, base_path: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or dataset ``<name>.parquet`` under ``base_path``."""
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def document_key(*extra_cols: str) -> Column:
    """Build the non-null join key ``doc``: a struct of the id and a hash of the text and any ``extra_cols``."""
    return struct(document_id(), xxhash64("text", *extra_cols).alias("content")).alias(
        "doc"
    )


def first_document() -> Column:
    """Return the aggregate ``first``: the ``doc`` with the lowest id, with nulls last and ties broken by hash."""
    return min_by("doc", struct(isnull("doc.doc_id"), "doc")).alias("first")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with temporary columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def join_document_lookup(
    df: DataFrame, lookup: DataFrame, key: str = "doc", how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one row per document for a large fraction of the corpus.

    The lookup grows with the corpus, so it is always shuffled. A shuffle hash join avoids sorting the document texts.
    """
    return df.join(lookup.hint("shuffle_hash"), key, how)
