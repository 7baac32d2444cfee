"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are reduced to a few dimensions by a hash-based random projection. Documents are sorted
along a Hilbert curve through that space, and their tokens are concatenated in that order and split into sequences.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from proofsheet.llm.blocks import (
    Columns,
    to_binary_array,
    from_binary_array,
    flat_map_texts,
    map_texts,
    ragged_positions,
)
from proofsheet.llm.corpus import document_key, document_text
from proofsheet.llm.hilbert import hilbert_keys
from proofsheet.llm.token_ids import Encoder
from proofsheet.llm.words import mix64
from proofsheet.operators.ranking import add_exclusive_prefix_sum
from proofsheet.shipping import broadcast_by_value, register_module_by_value
from proofsheet.workspace import store

register_module_by_value(__name__)

_DIMENSIONS = 6
_BITS_PER_DIMENSION = 10


def pack_documents(
    docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into chunks that fill sequences of ``sequence_tokens``.

    Each output row is a chunk of ``length`` token ids, beginning at index ``start`` of the ``doc_tokens`` tokens in
    ``doc_id`` and placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds them as little-endian unsigned 32-bit
    integers. Sequences are numbered from 0, and all but the last are full. A null or empty text yields one chunk
    containing only ``end_id``. Ties on the curve are broken by id and text, so the result is independent of
    partitioning. Duplicate rows are each packed separately.
    """
    encoder = Encoder(tokenizer_path)
    vocab_size = max(encoder.n_ids, end_id + 1)
    stored_type = "<u2" if vocab_size <= 1 << 16 else "<u4"
    tools = broadcast_by_value(
        docs.sparkSession, (encoder, _build_projection_matrix(vocab_size))
    )
    tokenise = partial(_tokenise, tools=tools, end_id=end_id, stored_type=stored_type)
    tokenised = map_texts(
        docs.select(document_key(), document_text()),
        tokenise,
        "curve_key bigint, doc_tokens bigint, ids binary",
    )
    tokenised = store(tokenised.withColumn("row_id", monotonically_increasing_id()))

    positions = add_exclusive_prefix_sum(
        tokenised.drop("ids"), ["curve_key", "doc", "row_id"], "doc_tokens", "position"
    )
    with_positions = tokenised.join(positions.select("row_id", "position"), "row_id")
    return flat_map_texts(
        with_positions.select(
            "doc.doc_id", "doc_tokens", "position", col("ids").alias("text")
        ),
        ["doc_id", "doc_tokens"],
        partial(
            _split_and_pack, sequence_tokens=sequence_tokens, stored_type=stored_type
        ),
        "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary",
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Merge ``pack_documents`` chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return chunks.groupBy("sequence_id").agg(
        aggregate(
            sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def _build_projection_matrix(vocab_size: int) -> np.ndarray:
    """Build a matrix with +1 or -1 for each token id and dimension, derived from the hash of the id."""
    hashes = mix64(np.arange(1, vocab_size + 1, dtype=np.uint64))
    return np.where(
        (hashes[:, None] >> np.arange(_DIMENSIONS, dtype=np.uint64)) & 1, 1.0, -1.0
    )


def _tokenise(
    texts: pa.Array, tools: Broadcast, end_id: int, stored_type: str
) -> Columns:
    encoder, projection_matrix = tools.value
    encoded_docs = [
        np.append(encoder.encode(text), np.uint32(end_id)) for text in texts.to_pylist()
    ]
    points = np.array([_project(ids, projection_matrix) for ids in encoded_docs])
    # Coordinates are roughly standard normal, so the logistic function spreads them evenly over the grid.
    grid_coords = ((1 << _BITS_PER_DIMENSION) - 1) / (1 + np.exp(-1.7 * points))
    sizes = np.array([len(ids) for ids in encoded_docs])
    curve_keys = hilbert_keys(grid_coords.round(), _BITS_PER_DIMENSION)
    return (
        curve_keys,
        sizes,
        to_binary_array(np.concatenate(encoded_docs).astype(stored_type), sizes),
    )


def _project(ids: np.ndarray, projection_matrix: np.ndarray) -> np.ndarray:
    """Project the unit vector formed by the square roots of a document's token frequencies."""
    unique_ids, counts = np.unique(ids, return_counts=True)
    return np.sqrt(counts / len(ids)) @ projection_matrix.take(unique_ids, axis=0)


def _split_and_pack(
    batch: pa.RecordBatch, sequence_tokens: int, stored_type: str
) -> Columns:
    ids, sizes = from_binary_array(batch["text"], stored_type)
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + sizes
    first_sequence_ids = doc_starts // sequence_tokens
    row_indices, chunk_indices = ragged_positions(
        (doc_ends - 1) // sequence_tokens - first_sequence_ids + 1
    )
    sequence_ids = first_sequence_ids[row_indices] + chunk_indices
    chunk_starts = np.maximum(doc_starts[row_indices], sequence_ids * sequence_tokens)
    lengths = (
        np.minimum(doc_ends[row_indices], (sequence_ids + 1) * sequence_tokens)
        - chunk_starts
    )
    starts_in_doc = chunk_starts - doc_starts[row_indices]
    offsets = chunk_starts % sequence_tokens
    return (
        row_indices,
        starts_in_doc,
        lengths,
        sequence_ids,
        offsets,
        to_binary_array(ids.astype("<u4"), lengths),
    )
