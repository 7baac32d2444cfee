"""Row-level validation rules. Each check returns the violating rows, so an empty result means it passed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from proofsheet.curation.sheet import (
    PAGE_SIDES,
    is_marked,
    is_positioned,
    position_cell,
    positioned_rows,
)
from proofsheet.curation.waivers import drop_waived
from proofsheet.functions.cells import is_position_number, position_number
from proofsheet.functions.predicates import (
    contains,
    all_not_null,
    is_one_of,
    is_partially_null,
    null_count,
)
from proofsheet.model import PAGE_COLUMN_KEY, POSITION_COLUMNS
from proofsheet.operators.reshape import row_case, explode_cases


def marked_without_id(sheet: DataFrame, waivers: DataFrame | None = None) -> DataFrame:
    """Return marked rows that have no baseline id. A row added by mistake should be deleted rather than marked."""
    violations = sheet.filter(_is_marked_without_id()).select(
        "row_ord", "reference", "entry_nr"
    )
    return drop_waived(violations, waivers, "marked_without_id")


def find_partial_positions(sheet: DataFrame) -> DataFrame:
    """Return unmarked rows where some, but not all, position columns are null."""
    n_missing = null_count(POSITION_COLUMNS).alias("n_missing")
    return sheet.filter(_has_partial_position()).select(
        "row_ord", "id", "reference", *POSITION_COLUMNS, n_missing
    )


def find_references_with_spaces(sheet: DataFrame) -> DataFrame:
    """Return unmarked rows whose reference code contains an ASCII space."""
    return sheet.filter(_has_space_in_reference()).select("row_ord", "id", "reference")


def find_non_numeric_positions(sheet: DataFrame) -> DataFrame:
    """Return each non-numeric position cell in unmarked rows whose position columns are all non-null."""
    cases = (
        row_case(_is_non_numeric(name), column_name=name, cell=col(name))
        for name in POSITION_COLUMNS
    )
    return explode_cases(sheet, ["row_ord"], cases)


def find_invalid_page_columns(sheet: DataFrame) -> DataFrame:
    """Return positioned rows whose page column is neither left nor right."""
    return positioned_rows(sheet.filter(_is_invalid_page_side())).select(
        "row_ord", "id", *PAGE_COLUMN_KEY
    )


def find_row_rule_violations(
    sheet: DataFrame, waivers: DataFrame | None, keep: Sequence[str]
) -> DataFrame:
    """Run all five rules in one pass, returning the ``keep`` columns, ``rule`` and any invalid ``column_name``."""
    null_column_name = lit(None).cast("string")
    cases = [
        row_case(
            _is_marked_without_id(),
            rule="marked_without_id",
            column_name=null_column_name,
        ),
        row_case(
            _has_partial_position(),
            rule="partial_position",
            column_name=null_column_name,
        ),
        row_case(
            _has_space_in_reference(),
            rule="space_in_reference",
            column_name=null_column_name,
        ),
        *(
            row_case(
                _is_non_numeric(name), rule="non_numeric_position", column_name=name
            )
            for name in POSITION_COLUMNS
        ),
        row_case(
            _is_invalid_page_side() & is_positioned(),
            rule="column_domain",
            column_name=null_column_name,
        ),
    ]
    violations = explode_cases(sheet, [*keep, "reference"], cases)
    return drop_waived(violations, waivers, "marked_without_id").drop("reference")


def _is_marked_without_id() -> Column:
    return is_marked() & isnull("id")


def _has_partial_position() -> Column:
    return ~is_marked() & is_partially_null(POSITION_COLUMNS)


def _has_space_in_reference() -> Column:
    return ~is_marked() & contains(col("reference"), " ")


def _is_non_numeric(name: str) -> Column:
    return (
        ~is_marked()
        & all_not_null(POSITION_COLUMNS)
        & ~is_position_number(position_cell(name))
    )


def _is_invalid_page_side() -> Column:
    return ~is_one_of(
        position_number(position_cell("col")),
        [int(side) for side in PAGE_SIDES.values()],
    )
