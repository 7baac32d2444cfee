"""Score documents with language models trained on the corpus itself."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, octet_length

from proofsheet.llm.blocks import to_list_array
from proofsheet.llm.context_tree import fit_context_tree
from proofsheet.llm.corpus import document_id, document_text
from proofsheet.llm.feature_sums import (
    MAX_BROADCAST_BYTES,
    FeatureTable,
    count_features,
    sum_feature_values,
)
from proofsheet.llm.words import split_words
from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = 4,
    head_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train two models on all rows except those where ``held_out`` is true, and score every row with both.

    ``score`` is the log10 probability of the text's bytes and end token under context-tree weighting with contexts of
    up to ``depth`` bytes. ``bits_per_byte`` is the code length per byte, counting the end token as one. ``base_score``
    is the log10 probability under a baseline word unigram model with add-one smoothing. The baseline splits a text into
    ``n_tokens`` tokens (ASCII-lowercased words plus an end token), of which ``n_known`` occur in the ``train_tokens``.

    A null or empty text has only the end token. Duplicate rows all count in training. With no training rows, every byte
    costs eight bits. ``head_bytes`` limits the broadcast size of each model and does not affect the result.
    """
    is_training = ~coalesce(held_out, lit(False))
    texts = docs.select(
        document_id(), is_training.alias("is_training"), document_text()
    )
    unigrams, train_tokens = _fit_unigrams(texts)
    sized_df = texts.withColumn("n_bytes", octet_length("text"))
    return sum_feature_values(
        sized_df, [unigrams, fit_context_tree(texts, depth)], head_bytes
    ).select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        (col("score") * -math.log2(10) / (col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _fit_unigrams(texts: DataFrame) -> tuple[FeatureTable, int]:
    counts_df = count_features(texts, _tokenise, "string")
    is_known = col("n_train") > 0
    n_tokens, vocab_size = counts_df.agg(
        coalesce(F.sum("n_train"), lit(0)), count_if(is_known)
    ).first()
    value_columns = {
        "n_tokens": lit(1.0),
        "n_known": is_known.cast("double"),
        "base_score": log10((col("n_train") + 1) / (n_tokens + vocab_size + 1)),
    }
    return FeatureTable(_tokenise, counts_df.withColumns(value_columns)), n_tokens


def _tokenise(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    n_words = len(words.flatten())
    token_indices = np.insert(np.arange(n_words), words.offsets.to_numpy()[1:], n_words)
    tokens = pa.concat_arrays(
        [words.flatten(), pa.array([_END_TOKEN], texts.type)]
    ).take(token_indices)
    return to_list_array(tokens, words.value_lengths().to_numpy() + 1)
