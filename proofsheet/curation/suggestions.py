"""Suggested values and corrections that save curators from searching the printed series manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    when,
)

from proofsheet.curation.catalog import with_baseline_details
from proofsheet.curation.group_rules import check_table_integrity
from proofsheet.curation.sheet import is_unstarted, positioned_rows
from proofsheet.functions.cells import finite_or_null
from proofsheet.functions.codes import table_code
from proofsheet.functions.predicates import is_distinct_from
from proofsheet.model import TABLE_CONSTANT_COLUMNS, TABLE_KEY
from proofsheet.operators.components import cluster_rows
from proofsheet.operators.groups import most_common
from proofsheet.operators.joins import attach, filter_by_keys
from proofsheet.operators.ranking import lower_median
from proofsheet.workspace import materialize


def suggest_table_codes(uncoded_tables: DataFrame, baseline: DataFrame) -> DataFrame:
    """For each table, suggest the most frequent code among baseline rows with the same publication and reaction."""
    join_keys = ["reference", "description"]
    baseline_codes = baseline.filter(isnotnull("url")).withColumn(
        "suggested_code", table_code(col("url"))
    )
    suggestions = attach(
        uncoded_tables,
        most_common(baseline_codes, join_keys, ["suggested_code"]),
        join_keys,
    )
    zero_filled = suggestions.fillna(0, ["n_candidates", "n_support"])
    return zero_filled.select(*TABLE_KEY, "n_candidates", "suggested_code", "n_support")


def suggest_positions(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """For each unworked row, suggest the most frequent printed table among positioned rows with its table code."""
    suggested_tables = most_common(
        _with_table_code(positioned_rows(sheet), baseline), ["table_code"], TABLE_KEY
    )
    unworked = _with_table_code(sheet.filter(is_unstarted()), baseline).select(
        "row_ord", "table_code"
    )
    return attach(unworked, suggested_tables, ["table_code"], "inner")


def find_minority_cells(positioned: DataFrame) -> DataFrame:
    """Return cells that differ from the mode of a column that should be constant within their printed table.

    ``suggested`` is the mode and ``n_support`` is its row count. Ties resolve to null, then to the lowest string.
    """
    keys = [*TABLE_KEY, "column_name"]
    inconsistent_tables = check_table_integrity(positioned).filter(~col("consistent"))
    rows = materialize(
        filter_by_keys(
            positioned.select("row_ord", *TABLE_KEY, *TABLE_CONSTANT_COLUMNS),
            inconsistent_tables,
            TABLE_KEY,
        )
    )
    cells = rows.unpivot(
        ["row_ord", *TABLE_KEY], TABLE_CONSTANT_COLUMNS, "column_name", "cell"
    )
    modes = most_common(
        cells.withColumnRenamed("cell", "suggested"), keys, ["suggested"]
    ).drop("n_candidates")
    return attach(cells, modes, keys).filter(
        is_distinct_from(col("cell"), col("suggested"))
    )


def find_table_code_conflicts(positioned: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return printed tables that do not map one-to-one to a table code, in clusters that must be fixed together.

    Each cluster is identified by its lowest code, and ``n_tables`` and ``n_codes`` give its size.
    """
    pairs = _with_table_code(positioned, baseline).groupBy(*TABLE_KEY, "table_code")
    edges = materialize(pairs.agg(F.min("row_ord").alias("row_ord")))
    clustered = cluster_rows(edges, [TABLE_KEY, ["table_code"]], "cluster")
    clusters = clustered.groupBy("cluster").agg(
        F.min("table_code").alias("cluster_code"),
        count_distinct(*TABLE_KEY).alias("n_tables"),
        count_distinct("table_code").alias("n_codes"),
    )
    conflicts = clusters.filter(greatest("n_tables", "n_codes") > 1)
    return (
        attach(clustered.select(*TABLE_KEY, "cluster"), conflicts, ["cluster"], "inner")
        .drop("cluster")
        .distinct()
    )


def find_outlier_constants(
    positioned: DataFrame, factor: float = 100, min_values: int = 3
) -> DataFrame:
    """Return rows whose ``k_prime`` is more than ``factor`` times above or below their table's median positive value.

    These are likely sign or exponent errors. Tables with fewer than ``min_values`` positive values are skipped.
    Only tables whose maximum exceeds ``factor`` times their minimum can have outliers, so only those are sorted.
    """
    k_prime = col("k_prime")
    median = col("median")
    rows = positioned.filter(finite_or_null(k_prime).isNotNull()).select(
        "row_ord", *TABLE_KEY, "k_prime"
    )
    has_wide_range = (count_if(k_prime > 0) >= min_values) & (
        F.max(k_prime) > factor * F.min(k_prime)
    )
    candidate_tables = (
        rows.groupBy(*TABLE_KEY).agg(has_wide_range.alias("is_wide")).filter("is_wide")
    )
    candidates = materialize(filter_by_keys(rows, candidate_tables, TABLE_KEY))
    medians = lower_median(candidates.filter(k_prime > 0), TABLE_KEY, "k_prime")
    direction = when(k_prime > factor * median, "high").when(
        factor * k_prime < median, "low"
    )
    return (
        attach(candidates, medians, TABLE_KEY, "inner")
        .withColumn("direction", direction)
        .dropna(subset="direction")
    )


def _with_table_code(df: DataFrame, baseline: DataFrame) -> DataFrame:
    return with_baseline_details(df, baseline).filter(col("table_code") != "")
