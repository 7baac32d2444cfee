"""Helpers for writing small input tables and reading results back for comparison."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from proofsheet.model import SCHEMAS
from proofsheet.sinks.tables import read_table

TABLE_NAMES = [name for name in SCHEMAS if name != "snapshot_waivers"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(name, rows):
    """Build an Arrow table from dicts. Missing columns are null, but ``row_ord`` defaults to the 1-based row number."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        }
    )
    return pa.Table.from_pylist(
        [{"row_ord": row_ord, **row} for row_ord, row in enumerate(rows, start=1)],
        schema,
    )


def append_parquet_file(folder, name, rows):
    """Append rows to a table as a new Parquet part file."""
    table_path = Path(folder) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(name, rows),
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet",
    )


def write_tables(folder, **tables):
    """Write the given tables, plus an empty table for every other name in ``TABLE_NAMES``."""
    for name in {*TABLE_NAMES, *tables}:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def run_sql(sql, folder):
    """Run a DuckDB query over the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(_normalize_value(row) for row in rows)


def read_stored_rows(spark, path, *columns):
    return to_multiset(read_table(spark, str(path)).select(*columns).collect())


def get_current_version_folder(path):
    """Return the folder of the latest successfully written version of a result."""
    return max(Path(path).glob("*/_SUCCESS")).parent


def read_worklist_text(path, subfolder=""):
    """Concatenate the CSV part files of the current worklist version, keeping a single header."""
    parts = [
        part.read_text(encoding="utf-8")
        for part in sorted(
            (get_current_version_folder(path) / subfolder).glob("part-*.csv")
        )
    ]
    header = parts[0].partition("\n")[0]
    assert all(part.startswith(f"{header}\n") for part in parts)
    return f"{header}\n" + "".join(part.partition("\n")[2] for part in parts)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return value
