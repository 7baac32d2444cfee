"""Group-level validation rules for printed tables, page columns, instalments, ids and table codes.

Each check returns its violations, so an empty result is a pass. ``positioned`` comes from ``sheet.positioned_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, size

from proofsheet.curation.waivers import drop_waived
from proofsheet.functions.codes import table_code
from proofsheet.model import (
    BASELINE_CONSTANT_COLUMNS,
    PAGE_COLUMN_KEY,
    TABLE_CONSTANT_COLUMNS,
    TABLE_KEY,
)
from proofsheet.operators.groups import (
    find_duplicates_after_first,
    find_inconsistent_columns,
)
from proofsheet.operators.ranking import add_group_row_number
from proofsheet.operators.reshape import union_all
from proofsheet.operators.sequences import find_sequence_gaps, summarise_numbering


def find_duplicate_ids(positioned: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return rows that duplicate an earlier row's id, with that id's ``first_row_ord``."""
    return find_duplicates_after_first(
        positioned.filter(isnotnull("id")), [*scope, "id"]
    ).drop("n_rows")


def rank_duplicate_ids(positioned: DataFrame) -> DataFrame:
    """Return ``find_duplicate_ids`` with ``occurrence``, each row's rank among all rows that share its id."""
    columns = ["row_ord", "id", "first_row_ord"]
    duplicates = add_group_row_number(
        find_duplicate_ids(positioned).select(*columns), ["id"], ["row_ord"], "repeat"
    )
    return duplicates.select(*columns, (col("repeat") + 1).alias("occurrence"))


def check_table_integrity(
    positioned: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per printed table, with the columns of ``summarise_numbering`` and two validation flags.

    ``entries_ok`` is true if the entries run from 1 to n without gaps or duplicates. ``consistent`` is true if all rows
    have the same publication, enzyme class and reaction.
    """
    tables = summarise_numbering(
        positioned, [*scope, *TABLE_KEY], "entry_nr", TABLE_CONSTANT_COLUMNS
    )
    entries_ok = col("gapless") & (col("n_distinct") == col("n_rows"))
    return tables.withColumns(
        {"entries_ok": entries_ok, "consistent": size("varying") == 0}
    )


def find_inconsistent_tables(positioned: DataFrame) -> DataFrame:
    """Return one row per printed table and column that should be constant but has multiple values."""
    return find_inconsistent_columns(positioned, TABLE_KEY, TABLE_CONSTANT_COLUMNS)


def find_invalid_entry_sequences(positioned: DataFrame) -> DataFrame:
    """Return printed tables whose n rows do not contain every entry number from 1 to n."""
    violations = check_table_integrity(positioned).filter(~col("entries_ok"))
    bounds = col("lowest").alias("min_entry"), col("highest").alias("max_entry")
    return violations.select(*TABLE_KEY, "n_rows", "n_distinct", *bounds)


def find_invalid_table_sequences(
    positioned: DataFrame, waivers: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return page columns whose tables are not numbered consecutively from 1 to n."""
    violations = summarise_numbering(
        positioned, [*scope, *PAGE_COLUMN_KEY], "table_nr"
    ).filter(~col("gapless"))
    return drop_waived(violations, waivers, "table_sequence").select(
        *scope,
        *PAGE_COLUMN_KEY,
        col("n_distinct").alias("n_tables"),
        col("lowest").alias("min_table"),
        col("highest").alias("max_table"),
    )


def find_missing_pages(
    positioned: DataFrame, waivers: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return pages between an instalment's first and last page that have no rows."""
    pages = positioned.select(*scope, "part_nr", "page").distinct()
    return find_sequence_gaps(
        drop_waived(pages, waivers, "missing_page"), [*scope, "part_nr"], "page"
    )


def inconsistent_baseline_tables(
    baseline: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per baseline table code and column that should be constant but has multiple values."""
    baseline_with_code = baseline.filter(isnotnull("url")).withColumn(
        "table_code", table_code(col("url"))
    )
    return find_inconsistent_columns(
        baseline_with_code, [*scope, "table_code"], BASELINE_CONSTANT_COLUMNS
    )


def find_duplicate_side_table_keys(
    scope: Sequence[str] = (), **side_tables: DataFrame
) -> DataFrame:
    """Return rows that duplicate an earlier table key in the same side table, including keys that contain nulls."""
    side_keys = union_all(
        *(
            df.select(*scope, lit(name).alias("dataset"), "row_ord", *TABLE_KEY)
            for name, df in side_tables.items()
        )
    )
    return find_duplicates_after_first(side_keys, [*scope, "dataset", *TABLE_KEY]).drop(
        "n_rows"
    )
