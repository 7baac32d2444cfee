"""Literature review jobs that ingest raw files: search exports, rating sheets and exclusion term lists.

Screeners edit their sheets in place, so every run is a full refresh that rereads all files and overwrites its output.
The jobs write tables named ``search_hits``, ``ratings``, ``exclusion_terms`` and ``articles``. To read them from
another job, pass the output directory to ``Tables`` as ``results``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, isnull

from proofsheet.concurrency import run_concurrently
from proofsheet.literature import corpus, hits, screening, terms
from proofsheet.operators.ranking import add_global_row_number
from proofsheet.operators.reshape import union_all
from proofsheet.plans.literature_jobs import write_queues
from proofsheet.plans.outcome import JobResult
from proofsheet.sinks.tables import read_table, write_table, write_tables
from proofsheet.sources import downloads
from proofsheet.sources.decoding import decode_files
from proofsheet.sources.layouts import LAYOUTS
from proofsheet.sources.tables import Tables
from proofsheet.sources.tagged_exports import (
    format_authors,
    tagged_records,
    find_unusable_exports,
)
from proofsheet.workspace import materialize

_SHEET_DATASETS = ("ratings", "exclusion_terms")


def load_review_sheets(tables: Tables, output: str) -> JobResult:
    """Load the ratings and exclusion terms from the screeners' spreadsheets and CSV files."""
    files_df = union_all(
        tables["review_files"].filter(col("kind").isin("ratings_ods", "ratings_csv")),
        tables["review_criteria"].filter(col("kind").isin("terms_ods", "terms_csv")),
    )
    decoded_df = materialize(decode_files(files_df, _SHEET_DATASETS))
    ratings_df, exclusion_terms_df = (
        downloads.extract_typed_rows(decoded_df, name).select(
            "dataset", "file_id", "row_nr", *LAYOUTS[name].columns
        )
        for name in _SHEET_DATASETS
    )
    written_tables = write_tables(
        output,
        ratings=add_global_row_number(ratings_df, ["file_id", "row_nr"], "row_ord"),
        exclusion_terms=exclusion_terms_df,
        unusable_sheets=downloads.unusable_files(decoded_df),
        rejected_cells=downloads.rejected_cells(decoded_df, _SHEET_DATASETS),
    )
    combined_df = union_all(
        written_tables["ratings"].drop("row_ord"), written_tables["exclusion_terms"]
    )
    return JobResult(
        combined_df,
        {
            name: written_tables[name].count()
            for name in ("unusable_sheets", "rejected_cells")
        },
    )


def load_tagged_records(tables: Tables, output: str) -> JobResult:
    """Load the records from the tagged search exports and list the unusable files in a separate table."""
    files_df = tables["review_files"]
    written_tables = write_tables(
        output,
        tagged_records=tagged_records(files_df),
        unusable_tagged_exports=find_unusable_exports(files_df),
    )
    return JobResult(
        written_tables["tagged_records"],
        {"records_without_pmid": _count_without_pmid(written_tables["tagged_records"])},
    )


def update_corpus(tables: Tables, output: str) -> JobResult:
    """Upsert the records from all tagged exports into a copy of the corpus and write it."""
    load_result = load_tagged_records(tables, output)
    records_df = load_result.table.withColumn("authors", format_authors(col("authors")))
    merged_df = write_table(
        corpus.upsert_records(tables["articles"], records_df), f"{output}/articles"
    )
    action_counts = {"inserted": 0, "updated": 0, "kept": 0} | dict(
        merged_df.groupBy("action").count().collect()
    )
    return JobResult(merged_df, {**load_result.figures, **action_counts})


def screen_exports(tables: Tables, output: str) -> JobResult:
    """Combine the exports in both formats, apply the rating and term sheets, and overwrite both screening queues."""
    hits_df, sheets_result = run_concurrently(
        tables.spark,
        lambda: _load_hits(tables, output),
        lambda: load_review_sheets(tables, output),
    )
    ratings_df, exclusion_terms_df = (
        read_table(tables.spark, f"{output}/{name}") for name in _SHEET_DATASETS
    )
    pool_df = materialize(hits.aggregate_texts_by_article(hits_df))
    queues_df = write_queues(
        terms.build_screening_queues(
            pool_df, ratings_df, terms.normalise_terms(exclusion_terms_df)
        ),
        output,
    )
    status_counts = dict(
        screening.compute_screening_funnel(queues_df)
        .select("status", "n_articles")
        .collect()
    )
    return JobResult(
        queues_df,
        {
            **sheets_result.figures,
            "hits_without_pmid": _count_without_pmid(hits_df),
            **status_counts,
        },
    )


def _load_hits(tables: Tables, output: str) -> DataFrame:
    """Write the hits from both export formats using the ``search_hits`` schema plus an ``abstract`` column."""
    decoded_df = materialize(
        decode_files(
            tables["source_files"].filter(col("kind") == "search_csv"), ["search_hits"]
        )
    )
    files_df = tables["review_files"]
    formatted_columns = {
        "authors": format_authors(col("authors")),
        "create_date": date_format("create_date", "yyyy/MM/dd"),
    }
    hits_df = union_all(
        downloads.search_rows(decoded_df),
        tagged_records(files_df).withColumnRenamed("record_nr", "row_nr"),
    )
    unusable_df = union_all(
        downloads.unusable_files(decoded_df), find_unusable_exports(files_df)
    )
    return write_tables(
        output,
        search_hits=hits_df.withColumns(formatted_columns),
        unusable_exports=unusable_df,
    )["search_hits"]


def _count_without_pmid(df: DataFrame) -> int:
    return df.filter(isnull("pmid")).count()
