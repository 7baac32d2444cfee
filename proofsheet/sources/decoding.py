"""Decode downloaded files into rows of string cells. This is the only ingestion step that runs in Python.

Spark distributes the files across tasks. All later steps, from type casting to validation, use column expressions.
"""

import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched, chain, groupby
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from proofsheet.operators.reshape import get_shuffle_partitions
from proofsheet.shipping import register_module_by_value
from proofsheet.sources.layouts import (
    CSV_KINDS,
    LAYOUTS,
    MISSING_WORDS,
    SPREADSHEET_KINDS,
)
from proofsheet.sources.ods import Cells, iter_sheet_rows

register_module_by_value(__name__)

_HEADERS = {dataset: layout.headers for dataset, layout in LAYOUTS.items()}
_MISSING = frozenset(MISSING_WORDS)
_ROWS_PER_BATCH = 10_000
# Spark's maximum string length.
_MAX_CELL_CHARS = (1 << 31) - 1

_RECORD_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "row_nr": pa.int64(),
        "n_rows": pa.int64(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
        "content": pa.binary(),
    }
)

# Exceptions that the standard library raises for corrupt archives, XML, UTF-8 and CSV.
_CORRUPT_FILE_ERRORS = (
    csv.Error,
    lzma.LZMAError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    MemoryError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_files(files: DataFrame, datasets: Collection[str]) -> DataFrame:
    """Repartition downloads by ``file_id`` to balance the load, then apply ``decode_without_shuffle``.

    Decoding a file costs far more than shuffling it, and the files of one input split can keep a task busy for minutes.
    """
    return decode_without_shuffle(
        files.repartition(get_shuffle_partitions(files), "file_id"), datasets, CSV_KINDS
    )


def decode_without_shuffle(
    files: DataFrame, datasets: Collection[str], csv_kinds: Mapping[str, str]
) -> DataFrame:
    """Decode each file into records that carry its metadata columns.

    The whole file is validated, but only rows in ``datasets`` are kept. A record with a ``dataset`` represents
    ``n_rows`` identical data rows, numbered from ``row_nr``; its ``cells`` follow the dataset's layout. Each file also
    gets one summary record with a null dataset, holding either its total ``n_rows`` or its error in ``problem``.
    An invalid file produces no other records, and only invalid files retain their ``content``.
    """
    schema = StructType(
        [*files.drop("content").schema, *from_arrow_schema(_RECORD_SCHEMA)]
    )
    return files.mapInArrow(partial(_decode_batches, datasets, csv_kinds), schema)


def decode_csv_lines(lines: DataFrame, dataset: str) -> DataFrame:
    """Like ``decode_without_shuffle``, for CSV files of any size given as rows of ``path``, ``place`` and ``line``.

    ``line`` is binary and ``place`` is its sort key within the file. Each file is streamed through one task without
    being buffered in full, so records that precede a ``problem`` may also be emitted.
    """
    schema = StructType([lines.schema["path"], *from_arrow_schema(_RECORD_SCHEMA)])
    sorted_lines = lines.repartition(
        get_shuffle_partitions(lines), "path"
    ).sortWithinPartitions("path", "place")
    return (
        sorted_lines.select("path", "line")
        .mapInArrow(partial(_decode_lines, dataset), schema)
        .drop("content")
    )


def _decode_lines(
    dataset: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_batch_with_path(path: str, *records: dict) -> pa.RecordBatch:
        return _to_record_batch(*records).add_column(
            0, "path", pa.repeat(path, len(records))
        )

    csv.field_size_limit(_MAX_CELL_CHARS)
    lines = chain.from_iterable(
        zip(batch["path"].to_pylist(), batch["line"].to_pylist()) for batch in batches
    )
    for path, file_lines in groupby(lines, key=lambda line: line[0]):
        rows = (
            (1, cells)
            for cells in csv.reader(
                _restore_line_endings(line for _, line in file_lines)
            )
        )
        try:
            for records in batched(
                _iter_dataset_records(dataset, rows), _ROWS_PER_BATCH
            ):
                yield to_batch_with_path(path, *records)
        except (csv.Error, ValueError) as error:
            yield to_batch_with_path(path, {"problem": str(error)})


def _restore_line_endings(lines: Iterable[bytes]) -> Iterator[str]:
    """Decode lines and restore the line feeds stripped by the text reader. A bare carriage return also ends a line."""
    return (
        part.decode()
        for line in lines
        for part in (line + b"\n").splitlines(keepends=True)
    )


def _decode_batches(
    datasets: Collection[str],
    csv_kinds: Mapping[str, str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns("content")
        for index, (kind, content) in enumerate(
            zip(batch["kind"], batch["content"], strict=True)
        ):
            for records in _decode_file(
                kind.as_py(), content.as_py(), datasets, csv_kinds
            ):
                metadata_columns = [
                    pa.repeat(column[index], records.num_rows)
                    for column in metadata.columns
                ]
                yield pa.record_batch(
                    metadata_columns + records.columns,
                    metadata.column_names + records.column_names,
                )


def _decode_file(
    kind: str, content: bytes, datasets: Collection[str], csv_kinds: Mapping[str, str]
) -> list[pa.RecordBatch]:
    """Decode one file, buffering its records in compact Arrow batches until the whole file is known to be valid."""
    batches, n_rows = [], 0
    try:
        for records in batched(
            _iter_file_records(kind, content, csv_kinds), _ROWS_PER_BATCH
        ):
            n_rows += sum(record["n_rows"] for record in records)
            batches.append(
                _to_record_batch(
                    *(record for record in records if record["dataset"] in datasets)
                )
            )
        return [*filter(len, batches), _to_record_batch({"n_rows": n_rows})]
    except _CORRUPT_FILE_ERRORS as error:
        return [
            _to_record_batch(
                {"problem": str(error) or type(error).__name__, "content": content}
            )
        ]


def _to_record_batch(*records: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _iter_file_records(
    kind: str, content: bytes, csv_kinds: Mapping[str, str]
) -> Iterator[dict]:
    if kind in csv_kinds:
        csv.field_size_limit(max(len(content), csv.field_size_limit()))
        lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
        yield from _iter_dataset_records(
            csv_kinds[kind], ((1, cells) for cells in csv.reader(lines))
        )
    elif kind in SPREADSHEET_KINDS:
        missing_sheets = dict(SPREADSHEET_KINDS[kind])
        for sheet, rows in groupby(
            iter_sheet_rows(content, SPREADSHEET_KINDS[kind]), key=lambda row: row[0]
        ):
            yield from _iter_dataset_records(
                missing_sheets.pop(sheet), (row[1:] for row in rows)
            )
        if missing_sheets:
            raise ValueError(f"missing sheets: {', '.join(missing_sheets)}")
    else:
        raise ValueError(f"unknown kind: {kind}")


def column_positions(dataset: str, header: Sequence[str]) -> list[int]:
    """Return the index of each dataset column in ``header``, using the first occurrence of a duplicate header."""
    indices = (
        header.first_positions()
        if isinstance(header, Cells)
        else dict(zip(header[::-1], range(len(header))[::-1]))
    )
    if missing_headers := [name for name in _HEADERS[dataset] if name not in indices]:
        raise ValueError(f"missing headers for {dataset}: {', '.join(missing_headers)}")
    return [indices[name] for name in _HEADERS[dataset]]


def _iter_dataset_records(
    dataset: str, rows: Iterator[tuple[int, Sequence[str]]]
) -> Iterator[dict]:
    """Resolve columns from the header row, skip blank rows and yield the rest as numbered records."""
    header_repeats, header = next(rows, (1, []))
    positions = column_positions(dataset, header)
    row_nr = 1
    for repeats, row in chain([(header_repeats - 1, header)], rows):
        width = len(row)
        cells = [
            cell if index < width and (cell := row[index]) not in _MISSING else None
            for index in positions
        ]
        if repeats and any(cells):
            yield {
                "dataset": dataset,
                "row_nr": row_nr,
                "n_rows": repeats,
                "cells": cells,
            }
            row_nr += repeats
