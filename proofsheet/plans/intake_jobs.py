"""Jobs that validate downloaded files and load them into tables. Invalid files are quarantined and never fail a job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from proofsheet.concurrency import run_concurrently
from proofsheet.operators.joins import broadcast_ids_if_small
from proofsheet.plans.outcome import JobResult
from proofsheet.sinks.stored_table import StoredTable
from proofsheet.sinks.tables import write_table, write_tables
from proofsheet.sources import downloads
from proofsheet.sources.decoding import decode_files
from proofsheet.sources.tables import Tables
from proofsheet.sources.tagged_exports import read_tagged_exports
from proofsheet.workspace import materialize


def inspect_downloads(tables: Tables, output: str) -> JobResult:
    """Write a validation report for all downloaded files, and copy invalid ones to quarantine with the reason."""
    report, invalid_files = downloads.inspect_files(tables["source_files"])
    return JobResult(
        write_tables(output, intake_report=report, quarantine=invalid_files)[
            "intake_report"
        ]
    )


def load_workbook_sheets(tables: Tables, output: str) -> JobResult:
    """Load the measurement sheet of every new workbook."""
    return _load_new_files(
        tables,
        ["workbook"],
        ["curated"],
        downloads.sheet_rows,
        f"{output}/workbook_sheets",
    )


def load_csv_sheets(tables: Tables, output: str) -> JobResult:
    """Load every new CSV download of the measurement sheet."""
    return _load_new_files(
        tables, ["sheet_csv"], ["curated"], downloads.sheet_rows, f"{output}/csv_sheets"
    )


def load_baseline_files(tables: Tables, output: str) -> JobResult:
    """Load every new baseline file."""
    return _load_new_files(
        tables,
        ["baseline_csv"],
        ["baseline"],
        downloads.baseline_rows,
        f"{output}/baseline_files",
    )


def load_side_sheets(tables: Tables, output: str) -> JobResult:
    """Load the code and comment sheets of every new workbook and CSV download."""
    file_kinds = ["workbook", "codes_csv", "comments_csv"]
    return _load_new_files(
        tables,
        file_kinds,
        downloads.SIDE_DATASETS,
        downloads.side_rows,
        f"{output}/side_sheets",
    )


def load_search_exports(tables: Tables, output: str) -> JobResult:
    """Load the hits of every new search export."""
    return _load_new_files(
        tables,
        ["search_csv"],
        ["search_hits"],
        downloads.search_rows,
        f"{output}/search_exports",
    )


def load_tagged_dump(tables: Tables, output: str) -> JobResult:
    """Parse the input directory's tagged ``.txt`` exports, of any size, and write them as article rows."""
    records = write_table(
        read_tagged_exports(tables.spark, f"{tables.folder}/*.txt"),
        f"{output}/tagged_articles",
    )
    return JobResult(
        records, {"records_without_pmid": records.filter(isnull("pmid")).count()}
    )


def _load_new_files(
    tables: Tables,
    file_kinds: Sequence[str],
    datasets: Sequence[str],
    extract_rows: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> JobResult:
    """Incrementally load new files into ``rows``, ``unusable_files`` and ``rejected_cells`` under ``output_dir``.

    Each file is appended at most once per table. Rows are written last, so a file counts as loaded only after its
    reports are stored.
    """
    rows_table, unusable_table, rejected_table = (
        StoredTable(tables.spark, f"{output_dir}/{name}", ["file_id"])
        for name in ("rows", "unusable_files", "rejected_cells")
    )
    files = tables["source_files"].filter(col("kind").isin(*file_kinds))
    if rows_table.exists():
        files = files.join(
            broadcast_ids_if_small(rows_table.unseen(files.select("file_id"))),
            "file_id",
            "left_semi",
        )
    decoded = materialize(decode_files(files, datasets))
    run_concurrently(
        tables.spark,
        lambda: unusable_table.append(
            unusable_table.unseen(downloads.unusable_files(decoded))
        ),
        lambda: rejected_table.append(
            rejected_table.unseen(downloads.rejected_cells(decoded, datasets))
        ),
    )
    rows_table.append(extract_rows(decoded))
    return JobResult(rows_table.read())
