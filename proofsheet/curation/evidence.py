"""Look up the cells that caused each finding, so a curator can see what is wrong without searching the sheet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
)

from proofsheet.curation.findings import CurationInput
from proofsheet.curation.sheet import positioned_rows
from proofsheet.functions.codes import table_code
from proofsheet.model import (
    BASELINE_CONSTANT_COLUMNS,
    PAGE_COLUMN_KEY,
    POSITION_COLUMNS,
    TABLE_CONSTANT_COLUMNS,
    TABLE_KEY,
)
from proofsheet.operators.groups import first_per_key
from proofsheet.operators.joins import join_null_safe
from proofsheet.operators.reshape import union_all

# Columns to report for rules whose findings do not set ``column_name``.
EVIDENCE_COLUMNS_BY_RULE = {
    "marked_without_id": ["entry_nr"],
    "partial_position": [*POSITION_COLUMNS],
    "space_in_reference": ["reference"],
    "column_domain": ["col"],
    "duplicate_id": ["id"],
    "entry_sequence": ["entry_nr"],
    "table_sequence": ["table_nr"],
    "deleted_id": ["id"],
    "not_one_to_one": ["id"],
    "duplicate_side_key": [*TABLE_KEY],
}

_VALUE_COLUMNS = (
    "actual_text",
    "actual_number",
    "baseline_row",
    "expected_text",
    "expected_number",
)


def find_offending_cells(inputs: CurationInput, findings: DataFrame) -> DataFrame:
    """Return one row per error in ``all_findings(inputs)`` and offending cell, with the cell's value as entered.

    Row-level findings report cells of that row, and group-level findings one cell per row. A deleted id reports its
    first baseline row. A changed value also includes the ``baseline_row`` and the expected value.
    """
    scope = inputs.scope

    def join_findings(
        df: DataFrame, join_keys: Sequence[str], *rules: str
    ) -> DataFrame:
        rule_findings = findings.filter(col("rule").isin(*rules)).select(
            *scope, *join_keys, "rule", "column_name"
        )
        joined = join_null_safe(df, rule_findings, [*scope, *join_keys])
        return joined.select(
            *scope, "rule", "dataset", "row_ord", "column_name", "cells"
        )

    sheet = _with_cells(
        inputs.sheet, "curated", ["id", *TABLE_CONSTANT_COLUMNS, *POSITION_COLUMNS]
    )
    baseline = _with_cells(
        inputs.baseline, "baseline", ["id", *BASELINE_CONSTANT_COLUMNS]
    )
    side_tables = (
        _with_cells(inputs.datasets()[name], name, TABLE_KEY)
        for name in ("manual_codes", "table_comments")
    )
    baseline_with_code = baseline.filter(isnotnull("url")).withColumn(
        "table_code", table_code(col("url"))
    )
    row_rules = [
        "marked_without_id",
        "partial_position",
        "space_in_reference",
        "non_numeric_position",
        "column_domain",
    ]
    deleted = join_findings(baseline, ["id"], "deleted_id").withColumn(
        "id", col("cells")["id"]
    )
    offending_rows = union_all(
        join_findings(sheet, ["row_ord"], *row_rules, "duplicate_id"),
        join_findings(
            positioned_rows(sheet), TABLE_KEY, "inconsistent_table", "entry_sequence"
        ),
        join_findings(positioned_rows(sheet), PAGE_COLUMN_KEY, "table_sequence"),
        join_findings(
            union_all(sheet.filter(isnotnull("id")), baseline), ["id"], "not_one_to_one"
        ),
        first_per_key(deleted, [*scope, "id"], "row_ord").drop("id"),
        join_findings(
            baseline_with_code, ["table_code"], "inconsistent_baseline_table"
        ),
        join_findings(
            union_all(*side_tables), ["dataset", "row_ord"], "duplicate_side_key"
        ),
    )

    evidence_columns = _create_map(
        {rule: lit(names) for rule, names in EVIDENCE_COLUMNS_BY_RULE.items()}
    )[col("rule")]
    cells = offending_rows.withColumn(
        "column_name", explode(coalesce(evidence_columns, array("column_name")))
    )
    cell_values = cells.withColumn(
        "actual_text", col("cells")[col("column_name")]
    ).drop("cells")
    changed = findings.filter(col("rule") == "changed_value").withColumn(
        "dataset", lit("curated")
    )
    return union_all(cell_values, changed).select(
        *scope, "rule", "dataset", "row_ord", "column_name", *_VALUE_COLUMNS
    )


def _with_cells(df: DataFrame, dataset: str, columns: Sequence[str]) -> DataFrame:
    cells = _create_map({name: col(name).cast("string") for name in columns})
    return df.withColumns({"dataset": lit(dataset), "cells": cells})


def _create_map(entries: Mapping[str, Column]) -> Column:
    return create_map(
        *(part for key, value in entries.items() for part in (lit(key), value))
    )
