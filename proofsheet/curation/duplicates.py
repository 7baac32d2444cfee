"""Detect duplicate measurements and tables in the sheet by content, ignoring ids and positions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull

from proofsheet.curation.sheet import DUPLICATE_MARK, get_unmarked_rows
from proofsheet.model import PROTECTED_COLUMNS, TABLE_KEY
from proofsheet.operators.groups import (
    compute_content_digests,
    find_duplicates_after_first,
)
from proofsheet.operators.joins import attach, join_null_safe


def match_marked_duplicates(sheet: DataFrame) -> DataFrame:
    """Count the unmarked matches of each marked duplicate. Dropping a row with no match would lose a measurement."""
    marked = sheet.filter(col("entry_nr") == DUPLICATE_MARK)
    unmarked_matches = join_null_safe(
        get_unmarked_rows(sheet),
        marked.select(*PROTECTED_COLUMNS).distinct(),
        PROTECTED_COLUMNS,
        "left_semi",
    )
    match_counts = unmarked_matches.groupBy(*PROTECTED_COLUMNS).agg(
        count("*").alias("n_twins"), F.min("row_ord").alias("twin_row")
    )
    joined = join_null_safe(marked, match_counts, PROTECTED_COLUMNS, "left")
    return joined.select(
        "row_ord", "id", zeroifnull("n_twins").alias("n_twins"), "twin_row"
    )


def unmarked_duplicates(sheet: DataFrame) -> DataFrame:
    """Return unmarked duplicates of earlier rows. Rows with neither ``k`` nor ``k_prime`` are too sparse to compare."""
    measurements = get_unmarked_rows(sheet).dropna(how="all", subset=["k", "k_prime"])
    return find_duplicates_after_first(measurements, PROTECTED_COLUMNS).select(
        "row_ord", "id", "first_row_ord", "n_rows"
    )


def reprinted_tables(positioned: DataFrame) -> DataFrame:
    """Return printed tables with the same measurements as an earlier table, ignoring row order."""
    table_digests = compute_content_digests(positioned, TABLE_KEY, PROTECTED_COLUMNS)
    key = struct(*TABLE_KEY)
    digest_counts = table_digests.groupBy("digest", "n_rows").agg(
        F.min(key).alias("first"), count("*").alias("n_printings")
    )
    duplicates = attach(
        table_digests,
        digest_counts.filter(col("n_printings") > 1),
        ["digest", "n_rows"],
        "inner",
    )
    first_key = (col("first")[name].alias(f"first_{name}") for name in TABLE_KEY)
    return duplicates.filter(key != col("first")).select(
        *TABLE_KEY, *first_key, "n_rows"
    )
