"""Reader for tables stored as CSV files, using the same parsing rules as for downloaded files."""

import csv
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    col,
    count,
    is_valid_utf8,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    when,
)

from proofsheet.operators.ranking import add_global_row_number
from proofsheet.operators.reshape import row_case, explode_cases
from proofsheet.sources.decoding import column_positions, decode_csv_lines
from proofsheet.sources.layouts import LAYOUTS, MISSING_WORDS
from proofsheet.workspace import materialize

log = logging.getLogger(__name__)


def read_csv_table(
    spark: SparkSession, path: str, dataset: str, line_breaks_in_cells: bool = True
) -> DataFrame:
    """Read CSV files into typed ``dataset`` rows, with ``row_ord`` assigned in file name and line order.

    Columns are matched by header, and blank rows are dropped. A missing header or invalid UTF-8 raises an error, and
    invalid cells are logged. Files may be of any size. By default, each file is streamed through a single task to
    support multiline cells. Set ``line_breaks_in_cells=False`` to make files splittable; all files must then have the
    same header line.
    """
    rows = (_read_whole_files if line_breaks_in_cells else _read_splittable_files)(
        spark, path, dataset
    )
    numbered = add_global_row_number(rows, ["place"], "row_ord")
    _log_rejected_cells(numbered, path, dataset)
    return numbered.withColumn(
        "row", LAYOUTS[dataset].parse_cells(col("cells"))
    ).select("row_ord", "row.*")


def _read_whole_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read files as text lines and parse the CSV in Python.

    Spark's CSV reader would alter line breaks inside cells and misparse mixed line endings.
    """
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        sort_key,
        col("value").cast("binary").alias("line"),
    )
    decoded = materialize(decode_csv_lines(lines, dataset))
    if error_row := decoded.filter(isnotnull("problem")).first():
        raise ValueError(f"{error_row.path}: {error_row.problem}")
    if lines.isEmpty():
        raise ValueError(f"{path} is empty")
    return decoded.filter(isnotnull("dataset")).select(
        struct("path", "row_nr").alias("place"), "cells"
    )


def _read_splittable_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    header = _read_common_header(spark, path)
    schema = ", ".join(f"cell_{index} string" for index in range(len(header)))
    columns = [col(f"cell_{index}") for index in column_positions(dataset, header)]
    cells = array(*(when(~cell.isin(*MISSING_WORDS), cell) for cell in columns))
    # Spark packs file splits into tasks by size, so the id alone would not follow file order.
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    rows = spark.read.csv(path, schema, header=True, escape='"').select(
        sort_key.alias("place"), cells.alias("cells")
    )
    return rows.filter(array_max("cells").isNotNull())


def _read_common_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header shared by all files, and check that the files are valid UTF-8.

    The encoding is checked here because Spark's CSV reader silently replaces invalid bytes.
    """
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    files = (
        spark.read.text(path)
        .select("_metadata.file_path", "value", sort_key)
        .groupBy("file_path")
        .agg(
            when(bool_and(is_valid_utf8("value")), min_by("value", "place")).alias(
                "header"
            )
        )
    )
    headers = [
        header
        for (header,) in files.select(regexp_replace("header", r"\A﻿", ""))
        .distinct()
        .take(2)
    ]
    if len(headers) != 1 or None in headers:
        raise ValueError(
            f"{path} must be files of valid utf-8 that all have the same first line"
        )
    return next(csv.reader(headers))


def _log_rejected_cells(rows: DataFrame, path: str, dataset: str) -> None:
    rejections = LAYOUTS[dataset].rejections(col("cells"))
    cases = (
        row_case(is_rejected, column_name=name, cell=cell)
        for name, cell, is_rejected in rejections
    )
    aggregates = count("*"), F.min("row_ord"), min_by("cell", "row_ord")
    for summary in sorted(
        explode_cases(rows, ["row_ord"], cases)
        .groupBy("column_name")
        .agg(*aggregates)
        .collect()
    ):
        log.warning(
            "%s: %s reads as null in %d rows, first in row %d, which has %r",
            path,
            *summary,
        )
