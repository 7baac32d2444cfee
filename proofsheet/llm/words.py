"""Vectorised tokenisation of text batches into arrays of 64-bit word and word n-gram hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from proofsheet.llm.blocks import to_list_array, sizes_to_offsets, ragged_positions
from proofsheet.shipping import register_module_by_value

register_module_by_value(__name__)

# The multipliers of the SplitMix64 generator.
_MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
_MIX_MULTIPLIER_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def split_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters and split each text on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    text_indices = tokens.value_parent_indices().to_numpy()[is_word]
    return to_list_array(
        tokens.flatten().filter(is_word),
        np.bincount(text_indices, minlength=len(texts)),
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and the word count of each text."""
    words = split_words(texts)
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()], words.value_lengths().to_numpy()


def ngram_hashes(
    hashed_words: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and the n-gram count of each text, given the output of ``word_hashes``.

    A text with at least one word but fewer than ``ngram_size`` yields a single n-gram of all its words.
    """
    n_ngrams = np.maximum(n_words - ngram_size + 1, np.minimum(n_words, 1))
    text_indices, positions = ragged_positions(n_ngrams)
    offsets = sizes_to_offsets(n_words)
    starts = offsets[text_indices] + positions
    ends = offsets[text_indices + 1]
    hashes = hashed_words[starts]
    for step in range(1, ngram_size):
        hashes = np.where(
            starts + step < ends,
            mix64(hashes) + hashed_words.take(starts + step, mode="clip"),
            hashes,
        )
    return hashes, n_ngrams
