"""Jobs that process a single large measurement sheet."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from proofsheet.concurrency import run_concurrently
from proofsheet.curation import (
    catalog,
    findings,
    group_rules,
    reconcile,
    release,
    revisions,
)
from proofsheet.curation.sheet import count_states, positioned_rows
from proofsheet.model import TABLE_KEY
from proofsheet.operators.reshape import union_all
from proofsheet.plans.outcome import JobResult
from proofsheet.sinks.tables import write_table, write_tables
from proofsheet.sinks.worklists import write_worklist
from proofsheet.sources.tables import Tables
from proofsheet.workspace import materialize, store


def curate(tables: Tables, output: str) -> JobResult:
    """Check all rules, write the findings, and overwrite both worklists only if no fatal rule fails."""
    inputs = load_curation_input(tables)
    findings_df = write_table(findings.all_findings(inputs), f"{output}/findings")
    failed_rule = _get_failed_rule(findings_df)
    if failed_rule is None:
        printed_tables_df = catalog.summarise_printed_tables(
            positioned_rows(inputs.sheet), inputs.baseline
        )
        printed_tables_df = materialize(
            printed_tables_df.select(*catalog.WORKLIST_SOURCE_COLUMNS)
        )
        for name, worklist_df in catalog.worklists(
            printed_tables_df, inputs.manual_codes, inputs.table_comments
        ).items():
            write_worklist(worklist_df, f"{output}/{name}", TABLE_KEY)
    return JobResult(
        findings.summarise_findings_by_rule(findings_df), failed_rule=failed_rule
    )


def audit_sheet(tables: Tables, output: str) -> JobResult:
    """Write the sheet's positioned rows and the findings of all row and numbering rules, and count rows by state."""
    sheet_df = tables["curated"]
    findings_df, _, state_counts = run_concurrently(
        tables.spark,
        lambda: write_table(
            findings.sheet_findings(sheet_df, tables.get("waivers")),
            f"{output}/sheet_findings",
        ),
        lambda: write_table(positioned_rows(sheet_df), f"{output}/positioned_rows"),
        lambda: count_states(sheet_df).first(),
    )
    return JobResult(findings_df, state_counts.asDict(), _get_failed_rule(findings_df))


def reconcile_sheet(tables: Tables, output: str) -> JobResult:
    """Write the differences between the sheet and its baseline. The two are in sync if no fatal rule fails."""
    findings_df = findings.reconciliation_findings(
        tables["curated"], tables["baseline"], tables.get("waivers")
    )
    written_df = write_table(findings_df, f"{output}/reconciliation_findings")
    failed_rule = _get_failed_rule(written_df)
    return JobResult(
        written_df.drop(*reconcile.CHANGE_COLUMNS),
        {"in_sync": failed_rule is None},
        failed_rule,
    )


def build_catalog(tables: Tables, output: str) -> JobResult:
    """Write the catalog of printed tables, plus any inconsistent baseline tables and duplicate manual code keys."""
    manual_codes_df = tables["manual_codes"]
    catalog_df, _ = run_concurrently(
        tables.spark,
        lambda: write_table(
            catalog.build_catalog(load_printed_tables(tables), manual_codes_df),
            f"{output}/catalog",
        ),
        lambda: write_tables(
            output,
            inconsistent_baseline_tables=group_rules.inconsistent_baseline_tables(
                tables["baseline"]
            ),
            repeated_code_keys=group_rules.find_duplicate_side_table_keys(
                manual_codes=manual_codes_df
            ),
        ),
    )
    return JobResult(catalog_df)


def export_missing_codes(tables: Tables, output: str) -> JobResult:
    """Overwrite the worklist of printed tables that are missing a code."""
    worklist_df = catalog.tables_missing_code(
        load_printed_tables(tables), tables["manual_codes"]
    )
    return JobResult(write_worklist(worklist_df, f"{output}/missing_codes", TABLE_KEY))


def export_missing_comments(tables: Tables, output: str) -> JobResult:
    """Overwrite the worklist of printed tables that are missing a comment, and write the duplicate comment keys."""
    comments_df = tables["table_comments"]
    worklist_df = catalog.tables_missing_comment(
        load_printed_tables(tables), comments_df
    )
    exported_df, _ = run_concurrently(
        tables.spark,
        lambda: write_worklist(worklist_df, f"{output}/missing_comments", TABLE_KEY),
        lambda: write_table(
            group_rules.find_duplicate_side_table_keys(table_comments=comments_df),
            f"{output}/repeated_comment_keys",
        ),
    )
    return JobResult(exported_df)


def merge_worklists(tables: Tables, output: str) -> JobResult:
    """Write copies of both side tables with the pending worklist entries appended.

    Each run starts from the curators' current entries, so these replace the blank placeholders from earlier runs.
    """
    printed_tables_df = materialize(
        load_printed_tables(tables).select(*catalog.WORKLIST_SOURCE_COLUMNS)
    )

    def append_pending(
        name: str, find_pending: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        existing_df = tables[name].withColumn("is_new", lit(False))
        merged_df = write_table(
            existing_df.unionByName(
                _mark_new(find_pending(printed_tables_df, existing_df))
            ),
            f"{output}/{name}",
        )
        return merged_df.select(lit(name).alias("dataset"), "*")

    merged_dfs = run_concurrently(
        tables.spark,
        lambda: append_pending("manual_codes", catalog.tables_missing_code),
        lambda: append_pending("table_comments", catalog.tables_missing_comment),
    )
    value_columns = [
        "reference",
        "table_code",
        "description",
        "manually_spellchecked",
        "comment",
    ]
    return JobResult(
        union_all(*merged_dfs).select(
            "dataset", "row_ord", "is_new", *TABLE_KEY, *value_columns
        )
    )


def restore_sheet(tables: Tables, output: str) -> JobResult:
    """Write the sheet with all protected cells reset to their baseline values, and a log of the overwritten cells."""
    restored_df = reconcile.restore_protected_values(
        tables["curated"], tables["baseline"]
    )
    written_df = write_table(restored_df, f"{output}/restored_sheet")
    write_table(reconcile.restored_cells(written_df), f"{output}/restored_cells")
    return JobResult(written_df.drop("overwritten"))


def publish_release(tables: Tables, output: str) -> JobResult:
    """Publish the rows of all valid printed tables in a single write, and quarantine the other positioned rows."""
    positioned_df = store(positioned_rows(tables["curated"]))

    def build_metadata() -> DataFrame:
        printed_tables_df = catalog.summarise_printed_tables(
            positioned_df, tables["baseline"]
        )
        return release.build_table_metadata(
            printed_tables_df,
            tables["manual_codes"],
            tables["table_comments"],
            tables["identifier_map"],
        )

    quarantined_df, metadata_df = run_concurrently(
        tables.spark,
        lambda: write_table(
            release.get_quarantined_rows(positioned_df), f"{output}/held_back"
        ),
        lambda: store(build_metadata()),
    )
    released_df = release.get_released_rows(positioned_df, quarantined_df, metadata_df)
    return JobResult(write_table(released_df, f"{output}/release"))


def reaudit_sheet(tables: Tables, output: str) -> JobResult:
    """Apply the saved edits, classify findings as fixed, remaining or new, and refresh the stored findings."""
    sheet_df = tables["curated"]
    revised_df = write_table(
        revisions.revised_sheet(sheet_df, tables["sheet_revisions"]),
        f"{output}/revised_sheet",
    )
    comparison_df = revisions.compare_findings(
        sheet_df, revised_df, tables.get("waivers")
    )
    changes_df = write_table(comparison_df, f"{output}/finding_changes")
    open_findings_df = write_table(
        changes_df.filter(col("state") != "fixed").drop("state"),
        f"{output}/sheet_findings",
    )
    return JobResult(changes_df, failed_rule=_get_failed_rule(open_findings_df))


def load_curation_input(tables: Tables) -> findings.CurationInput:
    """Load the curated sheet with its baseline, side tables and optional waivers."""
    return findings.CurationInput(
        tables["curated"],
        tables["baseline"],
        tables["manual_codes"],
        tables["table_comments"],
        tables.get("waivers"),
    )


def load_printed_tables(tables: Tables) -> DataFrame:
    """Return one row per printed table in the curated sheet."""
    return catalog.summarise_printed_tables(
        positioned_rows(tables["curated"]), tables["baseline"]
    )


def _get_failed_rule(findings_df: DataFrame) -> str | None:
    return findings_df.agg(findings.first_failed_rule()).first()[0]


def _mark_new(worklist_df: DataFrame) -> DataFrame:
    return worklist_df.drop("curator").withColumns(
        {"row_ord": lit(None).cast("bigint"), "is_new": lit(True)}
    )
