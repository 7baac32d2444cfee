"""Readers for downloaded workbooks and CSV files, represented as one row per file in the ``source_files`` schema."""

from codecs import BOM_UTF8
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    nullif,
    nvl2,
    regexp_replace,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    startswith,
    substring_index,
    try_validate_utf8,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from proofsheet.functions.codes import split_author_names, table_code
from proofsheet.functions.predicates import full_match
from proofsheet.operators.joins import attach
from proofsheet.operators.reshape import row_case, explode_cases, union_all
from proofsheet.sources.decoding import decode_files
from proofsheet.sources.layouts import LAYOUTS
from proofsheet.workspace import materialize, store

SIDE_DATASETS = ("manual_codes", "table_comments")

# A download's kind is detected from its file name suffix, falling back to its leading column headers.
KIND_BY_ENDING = {
    ".ods": "workbook",
    "actual data.csv": "sheet_csv",
    "table codes.csv": "codes_csv",
    "table metadata.csv": "comments_csv",
    "baseline.csv": "baseline_csv",
}
KIND_BY_HEADERS = {b"id,url,": "baseline_csv", b"PMID,Title,": "search_csv"}
REVIEW_KIND_BY_ENDING = {
    "ratings.ods": "ratings_ods",
    "ratings.csv": "ratings_csv",
    "terms.ods": "terms_ods",
    "terms.csv": "terms_csv",
    "search.txt": "search_expression",
    ".txt": "search_tagged",
}

_ROWS_PER_BLOCK = 1 << 16


def scan_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``.ods`` and ``.csv`` files in the subfolders of ``folder`` as a ``source_files`` table.

    Each subfolder is one snapshot, whose id is the subfolder name if it is numeric and a hash of the name otherwise.
    ``file_id`` is a hash of the file name and content, so a re-downloaded file gets a new id only if it has changed.
    """
    files = spark.read.format("binaryFile").load(f"{folder}/*/*.{{ods,csv}}")
    name = substring_index("path", "/", -2)
    subfolder = substring_index(name, "/", 1)
    snapshot_nr = when(full_match(subfolder, "0|[1-9][0-9]*"), subfolder).try_cast(
        "bigint"
    )
    kind = coalesce(
        _kind_by_ending(name, KIND_BY_ENDING),
        *(
            when(startswith("content", lit(bom + headers)), kind)
            for headers, kind in KIND_BY_HEADERS.items()
            for bom in (b"", BOM_UTF8)
        ),
        lit("unknown"),
    )
    source_files = files.filter(_kind_by_ending(name, REVIEW_KIND_BY_ENDING).isNull())
    return source_files.withColumn("kind", kind).select(
        xxhash64(name, "content").alias("file_id"),
        when(
            col("kind") != "search_csv", coalesce(snapshot_nr, xxhash64(subfolder))
        ).alias("snapshot_id"),
        "kind",
        name.alias("file_name"),
        _fetched_at(),
        "content",
    )


def scan_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the screeners' files in the subfolders of ``folder`` as a ``review_files`` or ``review_criteria`` table.

    Later ratings and search expressions replace earlier ones, so file ids increase with modification time in seconds.
    """
    suffixes = ",".join(REVIEW_KIND_BY_ENDING)
    files = spark.read.format("binaryFile").load(
        f"{folder}/*", pathGlobFilter=f"*{{{suffixes}}}"
    )
    name = substring_index("path", "/", -2)
    return files.select(
        (
            shiftleft(unix_seconds("modificationTime"), 31)
            + shiftrightunsigned(F.hash(name), 1)
        ).alias("file_id"),
        _kind_by_ending(name, REVIEW_KIND_BY_ENDING).alias("kind"),
        name.alias("file_name"),
        _fetched_at(),
        "content",
    )


def file_text() -> Column:
    """Decode ``content`` as UTF-8 and strip any byte-order mark. Invalid UTF-8 yields null."""
    return regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"\A\ufeff", ""
    )


def search_name() -> Column:
    """Extract the search name from the file's parent folder."""
    return substring_index("file_name", "/", 1).alias("search_name")


def summarise_decoded_files(decoded: DataFrame) -> DataFrame:
    """Return one row per decoded file, with its data row count or its error in ``problem``."""
    return decoded.filter(isnull("dataset")).drop("dataset", "row_nr", "cells")


def unusable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the error in ``problem``."""
    return summarise_decoded_files(decoded).filter(isnotnull("problem")).drop("n_rows")


def extract_typed_rows(decoded: DataFrame, dataset: str) -> DataFrame:
    """Return the typed rows of one dataset, with the file metadata, ``row_nr`` and the dataset's layout columns."""
    rows = _expand_repeated_rows(decoded.filter(col("dataset") == dataset))
    parsed = rows.withColumn("cells", LAYOUTS[dataset].parse_cells(col("cells")))
    return parsed.select("*", "cells.*").drop("cells", "problem", "content")


def store_typed(decoded: DataFrame, datasets: Iterable[str]) -> DataFrame:
    """Write decoded files once, partitioned by ``dataset``, with each row parsed into a struct named after its dataset.

    Partition and column pruning then let readers scan only the files and columns of the dataset they need.
    """
    # Treat each file's summary record as a single row with row number 0.
    records = decoded.withColumns(
        {"row_nr": zeroifnull("row_nr"), "n_rows": nvl2("dataset", "n_rows", lit(1))}
    )
    structs = {
        name: when(col("dataset") == name, LAYOUTS[name].parse_cells(col("cells")))
        for name in datasets
    }
    return store(
        _expand_repeated_rows(records.drop("content"))
        .withColumns(structs)
        .drop("cells"),
        partition_by=["dataset"],
    )


def rejected_cells(decoded: DataFrame, datasets: Iterable[str]) -> DataFrame:
    """Return non-empty cells that parse to null, and required cells that are missing."""
    cases = (
        row_case(
            when(col("dataset") == dataset, is_rejected), column_name=name, cell=cell
        )
        for dataset in datasets
        for name, cell, is_rejected in LAYOUTS[dataset].rejections(col("cells"))
    )
    return explode_cases(
        _expand_repeated_rows(decoded), ["file_id", "dataset", "row_nr"], cases
    )


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the measurement sheet rows. Position cells keep their raw values for the audit to validate."""
    return extract_typed_rows(decoded, "curated").select(
        "file_id", "row_nr", *LAYOUTS["curated"].columns
    )


def baseline_rows(decoded: DataFrame) -> DataFrame:
    """Return the baseline rows, with the table code extracted from each URL."""
    other_columns = [
        name for name in LAYOUTS["baseline"].columns if name not in ("id", "url")
    ]
    code = table_code(col("url")).alias("table_code")
    return extract_typed_rows(decoded, "baseline").select(
        "file_id", "row_nr", "snapshot_id", "id", "url", code, *other_columns
    )


def side_rows(decoded: DataFrame) -> DataFrame:
    """Union the code sheet and comment sheet rows, with ``dataset`` identifying the source."""
    id_columns = ["file_id", "dataset", "row_nr", "snapshot_id"]
    return union_all(
        *(
            extract_typed_rows(decoded, name).select(
                *id_columns, *LAYOUTS[name].columns
            )
            for name in SIDE_DATASETS
        )
    )


def search_rows(decoded: DataFrame) -> DataFrame:
    """Return the hits from the search exports, with the search name taken from each file's folder."""
    return (
        extract_typed_rows(decoded, "search_hits")
        .withColumn("authors", split_author_names(col("authors")))
        .select(
            "file_id",
            "row_nr",
            search_name(),
            col("fetched_at").alias("exported_at"),
            *LAYOUTS["search_hits"].columns,
        )
    )


def inspect_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the files in a single pass and return a per-file report and the ``unusable_files``.

    In the report, ``copy_of`` is the lowest file id with identical content, or null if that is the file's own id.
    """
    hashed_files = files.withColumns(
        {"n_bytes": length("content").cast("bigint"), "digest": sha2("content", 256)}
    )
    summaries = materialize(decode_files(hashed_files, datasets=()))
    originals = summaries.groupBy("digest").agg(F.min("file_id").alias("original"))
    is_usable = isnull("problem").alias("usable")
    copy_of = nullif("original", "file_id").alias("copy_of")
    report = attach(summaries, originals, ["digest"]).select(
        "file_id", "kind", "n_bytes", is_usable, "n_rows", copy_of
    )
    return report, unusable_files(summaries)


def _expand_repeated_rows(decoded: DataFrame) -> DataFrame:
    """Explode run-length encoded records into one row per ``row_nr``, in blocks to limit array size."""
    row_nr = col("row_nr")
    block_starts = sequence("row_nr", "last_row", lit(_ROWS_PER_BLOCK))
    return (
        decoded.withColumn("last_row", row_nr + col("n_rows") - 1)
        .withColumn("row_nr", explode(block_starts))
        .withColumn(
            "row_nr",
            explode(
                sequence("row_nr", least(row_nr + _ROWS_PER_BLOCK - 1, "last_row"))
            ),
        )
        .drop("n_rows", "last_row")
    )


def _kind_by_ending(name: Column, kind_by_suffix: Mapping[str, str]) -> Column:
    return coalesce(
        *(when(name.endswith(suffix), kind) for suffix, kind in kind_by_suffix.items())
    )


def _fetched_at() -> Column:
    return convert_timezone(None, lit("UTC"), "modificationTime").alias("fetched_at")
