"""Classify sheet rows by curation state.

A row is *marked* if a curator rejected it as a duplicate or an error, *unworked* if all five position columns are null,
and *positioned* if all five are numeric. Any other state is invalid and is reported by the audit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from proofsheet.functions.cells import integer_part, is_position_number, recode
from proofsheet.functions.predicates import (
    all_of,
    all_not_null,
    is_one_of,
    is_partially_null,
    null_count,
)
from proofsheet.model import POSITION_COLUMNS

# Sentinel values that curators enter instead of an entry number to reject a row.
DUPLICATE_MARK = "duplicate"
MARKS = (DUPLICATE_MARK, "error")

# Numeric codes for the left and right columns of a printed page.
PAGE_SIDES = {"l": "1", "r": "2"}

ROW_STATES = ("marked", "unworked", "partial", "positioned", "non_numeric")


def position_cell(name: str) -> Column:
    """Return a position column as a string, with page sides mapped to their numeric codes."""
    return recode(col(name), PAGE_SIDES) if name == "col" else col(name)


def is_marked() -> Column:
    """Check whether a curator marked the row as a duplicate or an error."""
    return is_one_of(col("entry_nr"), MARKS)


def is_unstarted() -> Column:
    """Check whether all position columns are null."""
    return null_count(POSITION_COLUMNS) == len(POSITION_COLUMNS)


def is_positioned() -> Column:
    """Check whether all position columns hold numeric values."""
    return all_of(is_position_number(position_cell(name)) for name in POSITION_COLUMNS)


def row_state() -> Column:
    """Classify the row as one of ``ROW_STATES``."""
    return (
        when(is_marked(), "marked")
        .when(is_unstarted(), "unworked")
        .when(is_partially_null(POSITION_COLUMNS), "partial")
        .when(is_positioned(), "positioned")
        .otherwise("non_numeric")
    )


def get_unmarked_rows(sheet: DataFrame) -> DataFrame:
    """Return all rows not marked as a duplicate or an error, including incomplete ones."""
    return sheet.filter(~is_marked())


def positioned_rows(sheet: DataFrame) -> DataFrame:
    """Return the positioned rows with their position columns cast to integers."""
    return sheet.filter(is_positioned()).withColumns(
        {name: integer_part(position_cell(name)) for name in POSITION_COLUMNS}
    )


def count_states(sheet: DataFrame) -> DataFrame:
    """Return a single row with counts of all rows, rows with a null position column, and rows in each state."""
    states = sheet.select(
        row_state().alias("state"), all_not_null(POSITION_COLUMNS).alias("complete")
    )
    return states.agg(
        count("*").alias("n_rows"),
        count_if(~col("complete")).alias("n_incomplete"),
        *(count_if(col("state") == state).alias(f"n_{state}") for state in ROW_STATES),
    )
