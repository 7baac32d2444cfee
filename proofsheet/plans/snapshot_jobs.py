"""End-to-end curation of downloaded snapshots, each a small sheet with its own side tables and baseline.

Instead of looping over snapshots, the jobs reuse the plan for a single large sheet with ``snapshot_id`` added to
every key. The same plan therefore handles millions of small snapshots or a few very large ones.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    size,
    struct,
    when,
)

from proofsheet.concurrency import run_concurrently
from proofsheet.curation import catalog, findings
from proofsheet.curation.evidence import find_offending_cells
from proofsheet.curation.sheet import positioned_rows
from proofsheet.model import TABLE_KEY
from proofsheet.operators.joins import attach, broadcast_ids_if_small, drop_listed
from proofsheet.operators.reshape import union_all
from proofsheet.plans.outcome import JobResult
from proofsheet.sinks.tables import write_table
from proofsheet.sinks.worklists import write_worklist_per_group
from proofsheet.sources import downloads
from proofsheet.sources.decoding import decode_files
from proofsheet.sources.tables import Tables
from proofsheet.workspace import materialize, store

# File kinds that make up a snapshot's sheet and side tables in each format.
WORKBOOK_FORMAT = ("workbook",)
CSV_FORMAT = ("sheet_csv", "codes_csv", "comments_csv")
FORMATS = {"workbook": WORKBOOK_FORMAT, "csv": CSV_FORMAT}
BASELINE_KIND = "baseline_csv"

UNUSABLE_INPUT = "unusable_input"

_SNAPSHOT_KEY = ("snapshot_id",)
_DATASETS = ("curated", "baseline", "manual_codes", "table_comments")


def curate_workbooks(tables: Tables, output: str) -> JobResult:
    """Validate every snapshot downloaded as a workbook, and write worklists for those that pass."""
    return curate_snapshots(
        tables["source_files"], WORKBOOK_FORMAT, output, tables.get("snapshot_waivers")
    )


def curate_csv_snapshots(tables: Tables, output: str) -> JobResult:
    """Validate every snapshot downloaded as three CSV files, and write worklists for those that pass."""
    return curate_snapshots(
        tables["source_files"], CSV_FORMAT, output, tables.get("snapshot_waivers")
    )


def curate_snapshots(
    files_df: DataFrame,
    kinds: Sequence[str],
    output: str,
    waivers: DataFrame | None = None,
) -> JobResult:
    """Curate each snapshot that has a file of one of the given ``kinds``. ``waivers`` apply to all snapshots.

    The result has one row per snapshot, with its first failed rule or, if it passed, its counts. If any snapshot
    failed, the result's ``failed_rule`` comes from the failed snapshot with the lowest ``snapshot_id``.
    """
    snapshots_df, inputs = load_snapshots(files_df, kinds, waivers)
    validation_df, printed_tables_df = run_concurrently(
        files_df.sparkSession,
        lambda: store(
            _summarise_findings(
                snapshots_df,
                write_table(
                    _build_findings(snapshots_df, inputs), f"{output}/findings"
                ),
            )
        ),
        lambda: _build_printed_tables(inputs),
    )
    valid_ids_df = validation_df.filter(isnull("failed_rule")).select(*_SNAPSHOT_KEY)
    counts_df = _export_worklists(
        inputs,
        attach(printed_tables_df, valid_ids_df, _SNAPSHOT_KEY, "left_semi"),
        valid_ids_df,
        output,
    )
    summary_df = write_table(
        validation_df.join(counts_df, list(_SNAPSHOT_KEY), "left"), f"{output}/summary"
    )
    n_snapshots, n_failed, first_failure = summary_df.agg(
        count("*"),
        count("failed_rule"),
        min_by("failed_rule", when(isnotnull("failed_rule"), col("snapshot_id"))),
    ).first()
    return JobResult(
        summary_df,
        {"snapshots": n_snapshots, "failed_snapshots": n_failed},
        first_failure,
    )


def explain_snapshots(tables: Tables, output: str) -> JobResult:
    """Write the findings for snapshots in both formats, and the offending cells for each fatal finding."""
    load_tasks = (
        partial(load_snapshots, tables["source_files"], kinds)
        for kinds in FORMATS.values()
    )
    load_results = [
        (snapshots_df, *inputs.datasets().values())
        for snapshots_df, inputs in run_concurrently(tables.spark, *load_tasks)
    ]
    snapshots_df, *datasets = (
        union_all(
            *(
                df.withColumn("format", lit(name))
                for name, df in zip(FORMATS, format_dfs, strict=True)
            )
        )
        for format_dfs in zip(*load_results, strict=True)
    )
    inputs = findings.CurationInput(
        *datasets, tables.get("snapshot_waivers"), (*_SNAPSHOT_KEY, "format")
    )
    findings_df = write_table(
        _build_findings(snapshots_df, inputs), f"{output}/findings"
    )
    return JobResult(
        write_table(
            _with_row_numbers(find_offending_cells(inputs, findings_df), inputs),
            f"{output}/evidence",
        )
    )


def load_snapshots(
    files_df: DataFrame, kinds: Sequence[str], waivers: DataFrame | None = None
) -> tuple[DataFrame, findings.CurationInput]:
    """Return the snapshots with a ``usable`` flag, and the rows of all usable files with a (file, row) sort key.

    The files are decoded once and written as Parquet so that each rule reads only the columns it needs.
    """
    sheet_files_df = files_df.filter(col("kind").isin(*kinds))
    snapshot_ids_df = broadcast_ids_if_small(
        sheet_files_df.select(*_SNAPSHOT_KEY).distinct()
    )
    input_files_df = attach(
        files_df.filter(col("kind").isin(*kinds, BASELINE_KIND)),
        snapshot_ids_df,
        _SNAPSHOT_KEY,
        "left_semi",
    )
    decoded_df = decode_files(
        input_files_df.select("file_id", *_SNAPSHOT_KEY, "kind", "content"), _DATASETS
    )
    typed_df = downloads.store_typed(decoded_df, _DATASETS)
    is_usable = (count("problem") == 0) & (size(collect_set("kind")) == len(kinds) + 1)
    snapshots_df = (
        downloads.summarise_decoded_files(typed_df)
        .groupBy(*_SNAPSHOT_KEY)
        .agg(is_usable.alias("usable"))
    )

    def select_dataset(dataset: str) -> DataFrame:
        dataset_df = typed_df.filter(col("dataset") == dataset)
        return dataset_df.select(
            *_SNAPSHOT_KEY, struct("file_id", "row_nr").alias("row_ord"), f"{dataset}.*"
        )

    return snapshots_df, findings.CurationInput(
        *map(select_dataset, _DATASETS), waivers, _SNAPSHOT_KEY
    )


def _build_findings(
    snapshots_df: DataFrame, inputs: findings.CurationInput
) -> DataFrame:
    """Return all findings, with only one per unusable snapshot because rule results on partial input are meaningless."""
    unusable_df = snapshots_df.filter(~col("usable")).select(
        *inputs.scope, lit(UNUSABLE_INPUT).alias("rule"), lit("error").alias("severity")
    )
    return union_all(
        drop_listed(findings.all_findings(inputs), unusable_df, inputs.scope),
        unusable_df,
    )


def _with_row_numbers(cells_df: DataFrame, inputs: findings.CurationInput) -> DataFrame:
    """Convert (file, row) pairs to row numbers that are consecutive across all files of a snapshot's dataset."""
    partition_keys = [*inputs.scope, "dataset"]
    labelled_dfs = (
        df.withColumn("dataset", lit(name)) for name, df in inputs.datasets().items()
    )
    file_id_dfs = (df.select(*partition_keys, "row_ord.file_id") for df in labelled_dfs)
    row_counts_df = (
        union_all(*file_id_dfs)
        .groupBy(*partition_keys, "file_id")
        .agg(count("*").alias("n_rows"))
    )
    row_offset = F.sum("n_rows").over(
        Window.partitionBy(*partition_keys).orderBy("file_id")
    ) - col("n_rows")
    file_key = struct("dataset", "file_id").alias("file")
    offsets_df = materialize(
        row_counts_df.select(*inputs.scope, file_key, row_offset.alias("shift"))
    )

    for name, dataset in (
        ("row_ord", col("dataset")),
        ("baseline_row", lit("baseline")),
    ):
        keyed_df = cells_df.withColumn(
            "file", struct(dataset.alias("dataset"), col(f"{name}.file_id"))
        )
        joined_df = attach(keyed_df, offsets_df, [*inputs.scope, "file"])
        cells_df = joined_df.withColumn(
            name, col("shift") + col(f"{name}.row_nr")
        ).drop("file", "shift")
    return cells_df.withColumnRenamed("row_ord", "row_nr")


def _summarise_findings(snapshots_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    failed_rule = findings.first_failed_rule([UNUSABLE_INPUT, *findings.RULES])
    n_warnings = when(failed_rule.isNull(), count_if(col("severity") == "warning"))
    all_snapshots_df = union_all(findings_df, snapshots_df.select(*_SNAPSHOT_KEY))
    return all_snapshots_df.groupBy(*_SNAPSHOT_KEY).agg(
        failed_rule.alias("failed_rule"), n_warnings.alias("n_warnings")
    )


def _build_printed_tables(inputs: findings.CurationInput) -> DataFrame:
    printed_tables_df = catalog.summarise_printed_tables(
        positioned_rows(inputs.sheet), inputs.baseline, _SNAPSHOT_KEY
    )
    return store(
        printed_tables_df.select(*_SNAPSHOT_KEY, *catalog.WORKLIST_SOURCE_COLUMNS)
    )


def _export_worklists(
    inputs: findings.CurationInput,
    printed_tables_df: DataFrame,
    valid_ids_df: DataFrame,
    output: str,
) -> DataFrame:
    """Write both worklists for each valid snapshot, and count its printed tables and the entries in each worklist."""
    worklists = catalog.worklists(
        printed_tables_df, inputs.manual_codes, inputs.table_comments, _SNAPSHOT_KEY
    )
    export_tasks = (
        partial(
            write_worklist_per_group, df, valid_ids_df, f"{output}/{name}", TABLE_KEY
        )
        for name, df in worklists.items()
    )
    exported_dfs = run_concurrently(valid_ids_df.sparkSession, *export_tasks)

    dfs_to_count = {
        "tables": printed_tables_df,
        **dict(zip(worklists, exported_dfs, strict=True)),
    }
    entries_df = union_all(
        valid_ids_df,
        *(
            df.select(*_SNAPSHOT_KEY, lit(name).alias("list"))
            for name, df in dfs_to_count.items()
        ),
    )
    return entries_df.groupBy(*_SNAPSHOT_KEY).agg(
        *(count_if(col("list") == name).alias(f"n_{name}") for name in dfs_to_count)
    )
