"""Aggregate measurements into printed tables, resolve their codes, and build the catalog and worklists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from proofsheet.functions.codes import TABLE_CODE_PARAMETER, table_code
from proofsheet.functions.predicates import is_distinct_from
from proofsheet.model import BASELINE_DETAIL_COLUMNS, TABLE_CONSTANT_COLUMNS, TABLE_KEY
from proofsheet.operators.groups import first_per_key, find_duplicates_after_first
from proofsheet.operators.joins import attach, broadcast_ids_if_small
from proofsheet.operators.reshape import row_case, explode_cases, union_all

CATALOG_COLUMNS = (
    *TABLE_KEY,
    "row_ord",
    *TABLE_CONSTANT_COLUMNS,
    "curator",
    *BASELINE_DETAIL_COLUMNS,
    "table_code",
    "comment",
)

# The only columns that the two worklists read from the output of ``summarise_printed_tables``.
WORKLIST_SOURCE_COLUMNS = (
    *TABLE_KEY,
    "table_code",
    "description",
    "reference",
    "curator",
)


def with_baseline_details(
    df: DataFrame, baseline: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``url``, ``table_code`` and the detail columns from the first baseline row with a matching id.

    Duplicate ids are errors and usually rare. Finding them needs only the ids, so the detail columns are shuffled once.
    """
    join_keys = [*scope, "id"]
    row_key = [*scope, "row_ord"]
    duplicates = find_duplicates_after_first(
        baseline.select(*row_key, "id").filter(isnotnull("id")), join_keys
    ).select(*row_key)
    deduplicated = baseline.join(
        broadcast_ids_if_small(duplicates), row_key, "left_anti"
    )
    details = deduplicated.select(
        *join_keys,
        "url",
        *BASELINE_DETAIL_COLUMNS,
        table_code(col("url")).alias("table_code")
    )
    return attach(df, details, join_keys)


def with_manual_codes(tables: DataFrame, manual_codes: DataFrame) -> DataFrame:
    """Fill each null ``table_code`` from the first matching manual entry. Expects one row per printed table."""
    return _coalesce_table_code(
        tables.join(_deduplicate_manual_codes(manual_codes), list(TABLE_KEY), "left")
    )


def enrich_rows(
    positioned: DataFrame, baseline: DataFrame, manual_codes: DataFrame
) -> DataFrame:
    """Return each positioned row's table key, baseline details and table code, with its origin in ``code_source``."""
    with_details = with_baseline_details(
        positioned.select("row_ord", "id", *TABLE_KEY), baseline
    ).drop("id")
    return _coalesce_table_code(
        attach(with_details, _deduplicate_manual_codes(manual_codes), TABLE_KEY)
    )


def summarise_printed_tables(
    positioned: DataFrame, baseline: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row per printed table: its first row with a baseline code, falling back to its first row.

    Rows are ranked by sheet order, not by entry number. ``n_rows`` counts all rows of the table and ``n_added`` counts
    those added manually.
    """
    group_keys = [*scope, *TABLE_KEY]
    sheet_columns = [*group_keys, "row_ord", "id", *TABLE_CONSTANT_COLUMNS, "curator"]
    with_details = with_baseline_details(
        positioned.select(*sheet_columns), baseline, scope
    )
    sort_key = struct(isnull("table_code"), "row_ord")
    agg_exprs = count("*").alias("n_rows"), count_if(isnull("id")).alias("n_added")
    return first_per_key(with_details, group_keys, sort_key, *agg_exprs).drop(
        "id", "url"
    )


def build_catalog(tables: DataFrame, manual_codes: DataFrame) -> DataFrame:
    """Build the catalog from ``summarise_printed_tables`` output, adding manual codes and a blank comment."""
    return (
        with_manual_codes(tables, manual_codes)
        .withColumn("comment", lit(""))
        .select(*CATALOG_COLUMNS)
    )


def find_unlisted_tables(
    tables: DataFrame, side_table: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of ``tables`` whose key is not in ``side_table``. Expects one row per printed table."""
    join_keys = [*scope, *TABLE_KEY]
    return tables.join(side_table.select(*join_keys).distinct(), join_keys, "left_anti")


def tables_missing_code(
    tables: DataFrame, manual_codes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return printed tables with no baseline code and no ``manual_codes`` entry. A blank code counts as an entry."""
    unlisted = find_unlisted_tables(
        tables.filter(isnull("table_code")), manual_codes, scope
    )
    return unlisted.select(*scope, *WORKLIST_SOURCE_COLUMNS)


def tables_missing_comment(
    tables: DataFrame, table_comments: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return printed tables with no ``table_comments`` entry, with blank columns to fill in."""
    unlisted = find_unlisted_tables(tables, table_comments, scope)
    blank_columns = (
        lit("").alias(name) for name in ("manually_spellchecked", "comment")
    )
    return unlisted.select(*scope, *TABLE_KEY, "reference", *blank_columns)


def worklists(
    tables: DataFrame,
    manual_codes: DataFrame,
    table_comments: DataFrame,
    scope: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build both worklists from ``summarise_printed_tables`` output, keyed by name."""
    return {
        "missing_codes": tables_missing_code(tables, manual_codes, scope),
        "missing_comments": tables_missing_comment(tables, table_comments, scope),
    }


def side_row_conflicts(
    catalog: DataFrame, manual_codes: DataFrame, table_comments: DataFrame
) -> DataFrame:
    """Return one row per conflict between a code or comment row and the catalog."""
    side_rows = union_all(
        manual_codes.withColumn("dataset", lit("manual_codes")),
        table_comments.withColumn("dataset", lit("table_comments")),
    )
    catalog_lookup = catalog.select(
        *TABLE_KEY, struct("reference", "description", "table_code").alias("printed")
    )
    in_catalog = isnotnull("printed")
    is_code_row = col("dataset") == "manual_codes"
    comparisons = {
        "reference_differs": ("reference", in_catalog),
        "description_differs": ("description", in_catalog & is_code_row),
        "code_overridden": ("table_code", in_catalog & isnotnull("table_code")),
    }
    null_string = lit(None).cast("string")
    cases = [
        row_case(
            ~in_catalog, problem="no_table", listed=null_string, expected=null_string
        )
    ]
    for problem, (name, condition) in comparisons.items():
        actual = col(name)
        expected = col("printed")[name]
        cases.append(
            row_case(
                condition & is_distinct_from(actual, expected),
                problem=problem,
                listed=actual,
                expected=expected,
            )
        )
    return explode_cases(
        attach(side_rows, catalog_lookup, TABLE_KEY), ["dataset", "row_ord"], cases
    )


def summarise_table_codes(baseline: DataFrame) -> DataFrame:
    """Return one row per baseline table code. ``whole_url`` flags a URL that is missing the code parameter."""
    url = col("url")
    baseline_with_code = baseline.filter(url.isNotNull()).withColumn(
        "table_code", table_code(url)
    )
    return baseline_with_code.groupBy("table_code").agg(
        count("*").alias("n_rows"),
        count_distinct(url).alias("n_urls"),
        count_distinct(struct("reference")).alias("n_references"),
        F.min("row_ord").alias("first_row_ord"),
        bool_or(~url.contains(TABLE_CODE_PARAMETER)).alias("whole_url"),
    )


def _deduplicate_manual_codes(manual_codes: DataFrame) -> DataFrame:
    deduplicated = first_per_key(manual_codes, TABLE_KEY, "row_ord")
    return deduplicated.select(*TABLE_KEY, col("table_code").alias("manual_code"))


def _coalesce_table_code(df: DataFrame) -> DataFrame:
    source = (
        when(isnotnull("table_code"), "baseline")
        .when(isnotnull("manual_code"), "manual")
        .otherwise("none")
    )
    filled = df.withColumns(
        {"code_source": source, "table_code": coalesce("table_code", "manual_code")}
    )
    return filled.drop("manual_code")
