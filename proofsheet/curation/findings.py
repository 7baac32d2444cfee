"""Run all validation rules and report the results as one findings table.

Every rule runs even if others fail, so a single run reports all violations. Each finding has a ``rule`` and a
``severity``, and populates the location columns that apply to it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    count_if,
    get,
    lit,
    posexplode,
    when,
)

from proofsheet.concurrency import run_concurrently
from proofsheet.curation import group_rules, reconcile
from proofsheet.curation.reconcile import CHANGE_COLUMNS
from proofsheet.curation.row_rules import find_row_rule_violations
from proofsheet.curation.sheet import is_positioned, positioned_rows
from proofsheet.curation.suspects import (
    BY_ID,
    BY_VALUES,
    MismatchCandidates,
    find_mismatch_candidates,
)
from proofsheet.model import PAGE_COLUMN_KEY, TABLE_CONSTANT_COLUMNS, TABLE_KEY
from proofsheet.operators.reshape import row_case, explode_cases, union_all
from proofsheet.workspace import materialize

# In order of precedence: a failed run reports the first error-level rule that has findings.
RULES = (
    "marked_without_id",
    "partial_position",
    "space_in_reference",
    "non_numeric_position",
    "duplicate_id",
    "inconsistent_table",
    "entry_sequence",
    "table_sequence",
    "column_domain",
    "missing_page",
    "deleted_id",
    "not_one_to_one",
    "changed_value",
    "reentered_row",
    "inconsistent_baseline_table",
    "duplicate_side_key",
)
WARNING_RULES = ("missing_page", "reentered_row")


@dataclass(frozen=True)
class CurationInput:
    """One or more sheets and their related tables. The ``scope`` columns identify each sheet."""

    sheet: DataFrame
    baseline: DataFrame
    manual_codes: DataFrame
    table_comments: DataFrame
    waivers: DataFrame | None = None
    scope: tuple[str, ...] = ()

    def datasets(self) -> dict[str, DataFrame]:
        """Return the four tables, keyed by the dataset names used in findings."""
        side_tables = {
            "manual_codes": self.manual_codes,
            "table_comments": self.table_comments,
        }
        return {"curated": self.sheet, "baseline": self.baseline, **side_tables}


def sheet_findings(
    sheet: DataFrame, waivers: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the findings of the ten rules that need only the sheet."""
    findings = _run_checks_concurrently(
        sheet.sparkSession,
        lambda: find_row_rule_violations(sheet, waivers, [*scope, "row_ord"]),
        lambda: _table_findings(sheet, waivers, scope),
        lambda: _duplicate_id_findings(sheet.filter(is_positioned()), scope),
    )
    return findings.select(
        *scope, "rule", _severity(), "row_ord", *TABLE_KEY, "column_name"
    )


def reconciliation_findings(
    sheet: DataFrame,
    baseline: DataFrame,
    waivers: DataFrame | None = None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the findings of the four rules that compare sheet and baseline, with both values of each changed cell."""
    findings = _reconciliation_findings(
        *find_mismatch_candidates(sheet, baseline, BY_ID, BY_VALUES, scope=scope),
        waivers,
        scope
    )
    location_columns = ["id", "sheet_row", "baseline_row", "column_name"]
    return findings.select(
        *scope, "rule", _severity(), *location_columns, *CHANGE_COLUMNS
    )


def all_findings(inputs: CurationInput) -> DataFrame:
    """Return the findings of all ``RULES``. ``row_ord`` refers to a sheet row, unless ``dataset`` names a side table.

    The sheet is scanned four times: once for the row rules, once for the printed table summary, and twice to find the
    mismatch candidates used by all id and value rules. The baseline is also scanned four times.
    """
    sheet = inputs.sheet
    waivers = inputs.waivers
    scope = inputs.scope

    def check_mismatch_candidates() -> DataFrame:
        positioned_flag = is_positioned().alias("is_positioned")
        by_id, by_values = find_mismatch_candidates(
            sheet,
            inputs.baseline,
            BY_ID,
            BY_VALUES,
            scope=scope,
            keep=[positioned_flag],
        )
        differences = _reconciliation_findings(
            by_id, by_values, waivers, scope
        ).withColumnRenamed("sheet_row", "row_ord")
        return union_all(
            differences,
            _duplicate_id_findings(by_id.sheet.filter("is_positioned"), scope),
        )

    def check_baseline_and_side_tables() -> DataFrame:
        inconsistent_tables = group_rules.inconsistent_baseline_tables(
            inputs.baseline, scope
        )
        duplicate_side_keys = group_rules.find_duplicate_side_table_keys(
            scope,
            manual_codes=inputs.manual_codes,
            table_comments=inputs.table_comments,
        )
        return union_all(
            _to_findings(
                "inconsistent_baseline_table",
                inconsistent_tables,
                *scope,
                "table_code",
                "column_name"
            ),
            _to_findings(
                "duplicate_side_key",
                duplicate_side_keys,
                *scope,
                "dataset",
                "row_ord",
                *TABLE_KEY
            ),
        )

    findings = _run_checks_concurrently(
        sheet.sparkSession,
        check_mismatch_candidates,
        lambda: find_row_rule_violations(sheet, waivers, [*scope, "row_ord"]),
        lambda: _table_findings(sheet, waivers, scope),
        check_baseline_and_side_tables,
    )
    location_columns = [
        "row_ord",
        *TABLE_KEY,
        "column_name",
        "id",
        "baseline_row",
        "table_code",
        "dataset",
    ]
    return findings.select(
        *scope, "rule", _severity(), *location_columns, *CHANGE_COLUMNS
    )


def first_failed_rule(precedence: Sequence[str] = RULES) -> Column:
    """Build an aggregate that returns the first error-level rule with findings, or null if there are only warnings."""
    rules = lit(list(precedence))
    error_position = when(
        col("severity") == "error", array_position(rules, col("rule"))
    )
    return get(rules, F.min(error_position).cast("int") - 1)


def summarise_findings_by_rule(findings: DataFrame) -> DataFrame:
    """Return one row per rule, with its finding count and whether it is the rule that fails the run."""
    totals = findings.agg(
        first_failed_rule().alias("failed_rule"),
        array(*(count_if(col("rule") == rule) for rule in RULES)).alias("counts"),
    )
    rule_counts = totals.select(
        "failed_rule", posexplode("counts").alias("index", "n_findings")
    )
    return rule_counts.withColumn("rule", lit(list(RULES))[col("index")]).select(
        "rule",
        (col("index") + 1).alias("step"),
        _severity(),
        "n_findings",
        col("rule").eqNullSafe(col("failed_rule")).alias("stops_run"),
    )


def _run_checks_concurrently(
    spark: SparkSession, *checks: Callable[[], DataFrame]
) -> DataFrame:
    """Run the checks concurrently, so none blocks on another's intermediate results, and union their findings."""
    return union_all(
        *run_concurrently(
            spark, *(lambda check=check: materialize(check()) for check in checks)
        )
    )


def _table_findings(
    sheet: DataFrame, waivers: DataFrame | None, scope: Sequence[str]
) -> DataFrame:
    """Check the printed table rules, reusing the per-table summary for the page column and page rules."""
    keys = [*scope, *TABLE_KEY]
    summary = group_rules.check_table_integrity(positioned_rows(sheet), scope)
    tables = materialize(summary.select(*keys, "entries_ok", "varying"))
    table_cases = [
        row_case(
            ~col("entries_ok"),
            rule="entry_sequence",
            column_name=lit(None).cast("string"),
        ),
        *(
            row_case(
                array_contains("varying", name),
                rule="inconsistent_table",
                column_name=name,
            )
            for name in TABLE_CONSTANT_COLUMNS
        ),
    ]
    return union_all(
        explode_cases(tables, keys, table_cases),
        _to_findings(
            "table_sequence",
            group_rules.find_invalid_table_sequences(tables, waivers, scope),
            *scope,
            *PAGE_COLUMN_KEY
        ),
        _to_findings(
            "missing_page",
            group_rules.find_missing_pages(tables, waivers, scope),
            *scope,
            "part_nr",
            "page"
        ),
    )


def _duplicate_id_findings(positioned: DataFrame, scope: Sequence[str]) -> DataFrame:
    return _to_findings(
        "duplicate_id",
        group_rules.find_duplicate_ids(positioned, scope),
        *scope,
        "row_ord"
    )


def _reconciliation_findings(
    by_id: MismatchCandidates,
    by_values: MismatchCandidates,
    waivers: DataFrame | None,
    scope: Sequence[str],
) -> DataFrame:
    id_cases = [
        row_case(col("deleted"), rule="deleted_id"),
        row_case(col("ambiguous"), rule="not_one_to_one"),
    ]
    location_columns = [*scope, "id", "sheet_row", "baseline_row"]
    changed = reconcile.find_changes_in_candidates(by_id, scope)
    reentered = reconcile.find_reentries_in_candidates(by_values, waivers, scope)
    return union_all(
        explode_cases(
            reconcile.count_id_occurrences(*by_id, scope), [*scope, "id"], id_cases
        ),
        _to_findings(
            "changed_value", changed, *location_columns, "column_name", *CHANGE_COLUMNS
        ),
        _to_findings(
            "reentered_row",
            reentered.withColumnRenamed("baseline_id", "id"),
            *location_columns
        ),
    )


def _to_findings(rule: str, violations: DataFrame, *location_columns: str) -> DataFrame:
    return violations.select(lit(rule).alias("rule"), *location_columns)


def _severity() -> Column:
    return (
        when(col("rule").isin(*WARNING_RULES), "warning")
        .otherwise("error")
        .alias("severity")
    )
