"""Build the open dataset: measurements from all valid printed tables, with their codes, comments and identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from proofsheet.citations.identifier_map import resolve_references
from proofsheet.curation.catalog import find_unlisted_tables, with_manual_codes
from proofsheet.curation.group_rules import check_table_integrity
from proofsheet.functions.predicates import true_condition_names
from proofsheet.model import POSITION_COLUMNS, PROTECTED_COLUMNS, TABLE_KEY
from proofsheet.operators.groups import first_per_key
from proofsheet.operators.joins import attach

TABLE_METADATA_COLUMNS = ("table_code", "comment", "pmid", "doi")


def get_quarantined_rows(positioned: DataFrame) -> DataFrame:
    """Return all rows of tables that fail the integrity checks, with each table's ``broken_rules``."""
    broken_rules = true_condition_names(
        {"inconsistent_table": ~col("consistent"), "entry_sequence": ~col("entries_ok")}
    )
    tables = check_table_integrity(positioned).select(
        *TABLE_KEY, broken_rules.alias("broken_rules")
    )
    return attach(
        positioned, tables.filter(size("broken_rules") > 0), TABLE_KEY, "inner"
    )


def build_table_metadata(
    tables: DataFrame,
    manual_codes: DataFrame,
    table_comments: DataFrame,
    identifier_map: DataFrame,
) -> DataFrame:
    """Return the code, first comment, PMID and DOI for each table from ``summarise_printed_tables``.

    All rows of a valid table cite the same publication, so the lookup runs once per table rather than once per row.
    """
    comments = first_per_key(table_comments, TABLE_KEY, "row_ord").select(
        *TABLE_KEY, "comment"
    )
    with_comments = with_manual_codes(tables, manual_codes).join(
        comments, list(TABLE_KEY), "left"
    )
    return resolve_references(with_comments, identifier_map).select(
        *TABLE_KEY, *TABLE_METADATA_COLUMNS
    )


def get_released_rows(
    positioned: DataFrame, quarantined: DataFrame, table_metadata: DataFrame
) -> DataFrame:
    """Return the rows of all non-quarantined tables, joined to the output of ``build_table_metadata``."""
    rows = attach(
        positioned,
        find_unlisted_tables(table_metadata, quarantined),
        TABLE_KEY,
        "inner",
    )
    return rows.select(
        "row_ord", "id", *POSITION_COLUMNS, *PROTECTED_COLUMNS, *TABLE_METADATA_COLUMNS
    )
