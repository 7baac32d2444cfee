"""Column expressions for table codes, reference codes and DOIs.

A reference code such as ``07ABC/DEF2`` identifies a publication by its two-digit year, the surname prefixes of its
first two authors and a free-form suffix. The part before the suffix is the code's stem.
"""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

from proofsheet.functions.cells import folded, empty_to_null

# URL query parameter that contains the code of a baseline table.
TABLE_CODE_PARAMETER = "&T1="

CODE_STEM_PATTERN = r"\A[0-9]{2}[A-Z]{1,3}(?:/[A-Z]{1,3})?"
NAME_SUFFIXES = ("Jr", "Sr", "2nd", "3rd")


def table_code(url: Column) -> Column:
    """Extract everything after the URL's last table code parameter, or the whole URL if it has none."""
    return substring_index(url, TABLE_CODE_PARAMETER, -1)


def doi_key(doi: Column) -> Column:
    """Normalise a DOI for comparison: lowercase it, trim it and convert blanks to null."""
    return empty_to_null(folded(doi))


def code_stem(code: Column) -> Column:
    """Extract the leading year and author prefixes of a reference code, or null if the code is malformed."""
    return empty_to_null(regexp_extract(code, CODE_STEM_PATTERN, 0))


def split_author_names(authors: Column) -> Column:
    """Split a list such as ``Family AB, van Family C Jr.`` into trimmed, non-empty names."""
    author_list = regexp_replace(trim(authors), r"\.\z", "")
    return array_remove(transform(split(author_list, ","), lambda name: trim(name)), "")


def surname_prefix(name: Column) -> Column:
    """Return the first three ASCII letters of a trimmed name, ignoring suffix and initials, or null if it has none."""
    without_suffix = regexp_replace(name, rf" +(?:{'|'.join(NAME_SUFFIXES)})\z", "")
    surname = regexp_replace(without_suffix, r" +[A-Z]+\z", "")
    letters = regexp_replace(
        translate(surname, *_accent_translation()), "[^A-Za-z]+", ""
    )
    return empty_to_null(upper(substring(letters, 1, 3)))


def reference_code(year: Column, first_prefix: Column, second_prefix: Column) -> Column:
    """Build a publication's reference code, or null if the year is null or negative or the first prefix is null."""
    short_year = when(year >= 0, lpad((year % 100).cast("string"), 2, "0"))
    return concat(
        short_year, first_prefix, coalesce(concat(lit("/"), second_prefix), lit(""))
    )


@cache
def _accent_translation() -> tuple[str, str]:
    """Return the characters that decompose into an ASCII letter plus accents, and their base letters.

    Spark has no Unicode normalisation, but ``translate`` with this mapping is equivalent for extracting ASCII letters.
    """
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, range(0x80, 0x10000))
    }
    accent_map = {
        char: base for char, base in base_chars.items() if base in string.ascii_letters
    }
    return "".join(accent_map), "".join(accent_map.values())
