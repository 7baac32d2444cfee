"""Parse spreadsheet cells into typed values. Invalid input returns null instead of raising an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nanvl,
    nullif,
    substring_index,
    translate,
    trim,
    when,
)

from proofsheet.functions.predicates import full_match

POSITION_NUMBER_PATTERN = r" *-?[0-9]{1,9}(?:\.[0-9]+)? *"
DECIMAL_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def recode(cell: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``replacements``, leaving all others unchanged."""
    return coalesce(
        *(when(cell == old, new) for old, new in replacements.items()), cell
    )


def is_position_number(cell: Column) -> Column:
    """Check for one to nine digits with an optional minus sign, fractional part and surrounding spaces."""
    return full_match(cell, POSITION_NUMBER_PATTERN)


def integer_part(cell: Column) -> Column:
    """Return the integer part of a cell that has already been validated as a position number."""
    return substring_index(cell, ".", 1).try_cast("int")


def position_number(cell: Column) -> Column:
    """Parse a position number as an int, truncating any fractional part."""
    return when(is_position_number(cell), integer_part(cell))


def decimal_number(cell: Column) -> Column:
    """Parse the cell as a double. Unlike a plain cast, this rejects ``1d``, ``Infinity`` and hexadecimal notation."""
    return when(full_match(cell, DECIMAL_NUMBER_PATTERN), cell).try_cast("double")


def unsigned_bigint(cell: Column) -> Column:
    """Parse a digits-only cell as a bigint."""
    return when(full_match(cell, "[0-9]+"), cell).try_cast("bigint")


def unsigned_int(cell: Column) -> Column:
    """Parse a digits-only cell as an int."""
    return unsigned_bigint(cell).try_cast("int")


def whole_bigint(cell: Column) -> Column:
    """Parse an integer as a bigint, allowing the space padding and ``123.0`` form of spreadsheet/DataFrame exports."""
    return when(
        full_match(cell, r" *-?[0-9]+(?:\.0+)? *"), substring_index(cell, ".", 1)
    ).try_cast("bigint")


def whole_int(cell: Column) -> Column:
    """Parse an integer as an int, accepting the same formats as ``whole_bigint``."""
    return whole_bigint(cell).try_cast("int")


def slashed_date(cell: Column) -> Column:
    """Parse a valid calendar date in ``yyyy/MM/dd`` format."""
    has_valid_format = full_match(cell, "(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}")
    return when(has_valid_format, translate(cell, "/", "-")).try_cast("date")


def nan_to_null(number: Column) -> Column:
    """Convert NaN to null so that missing data is not compared or aggregated as a value."""
    return nanvl(number, lit(None).cast("double"))


def finite_or_null(number: Column) -> Column:
    """Convert NaN and infinite values to null."""
    return when(F.abs(number) < float("inf"), number)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def folded(text: Column) -> Column:
    """Trim and lowercase the text, converting null to an empty string."""
    return lower(trim(coalesce(text, lit(""))))
