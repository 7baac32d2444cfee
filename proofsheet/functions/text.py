"""Tokenisation and n-grams. A word is a maximal sequence of Unicode letters and numbers, lowercased."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    concat,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

# Matches any word separator except a single space, which needs no replacement and is by far the most common.
_IRREGULAR_SEPARATOR_PATTERN = r"(?! [\p{L}\p{N}])[^\p{L}\p{N}]+"


def normalise_word_separators(text: Column) -> Column:
    """Return the lowercased words of ``text`` separated by single spaces. Null becomes an empty string."""
    return lower(
        trim(regexp_replace(coalesce(text, lit("")), _IRREGULAR_SEPARATOR_PATTERN, " "))
    )


def words(text: Column) -> Column:
    """Tokenise ``text`` into an array of words, preserving order and duplicates."""
    return array_remove(split(normalise_word_separators(text), " "), "")


def padded_words(text: Column) -> Column:
    """Normalise ``text`` and pad it with spaces, so that substring checks match only whole words and phrases."""
    return concat(lit(" "), normalise_word_separators(text), lit(" "))


def phrases(
    word_array: Column,
    length: int,
    is_valid_start: Callable[[Column], Column] = isnotnull,
) -> Column:
    """Return the n-grams of ``length`` words, building only those whose first word satisfies ``is_valid_start``.

    Pass a precomputed column as ``word_array``, because an expression would be re-evaluated for each n-gram.
    """

    def build_ngram(word: Column, index: Column) -> Column:
        # concat returns null if the n-gram extends past the end of the array.
        rest = (
            part
            for offset in range(1, length)
            for part in (lit(" "), get(word_array, index + offset))
        )
        return when(is_valid_start(word), concat(word, *rest))

    return array_compact(transform(word_array, build_ngram))
