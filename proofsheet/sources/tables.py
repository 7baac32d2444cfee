"""The input tables of a project, looked up by name in one folder."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from proofsheet import filesystem
from proofsheet.functions.cells import nan_to_null
from proofsheet.model import SCHEMAS
from proofsheet.sinks.stored_table import StoredTable
from proofsheet.sources.csv_tables import read_csv_table
from proofsheet.sources.downloads import scan_downloads, scan_review_files
from proofsheet.sources.layouts import LAYOUTS

# Cap the micro-batch size so that little work is lost if a stream stops while processing a backlog.
MAX_BATCH_BYTES = 32 << 30


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or dataset, ``<name>.parquet``, per table.

    If an upstream job has written a table under the output folder ``results``, it is read from there instead.
    """

    extension: ClassVar[str] = "parquet"

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    results: str | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if (
            self.results
            and (
                result_table := StoredTable(self.spark, f"{self.results}/{name}")
            ).exists()
        ):
            return _conform_to_schema(result_table.read(), name)
        return self._read(name)

    def get(self, name: str) -> DataFrame | None:
        """Read an optional table, such as waivers, or return None if it is not in the input folder."""
        return self[name] if filesystem.exists(self.spark, self._path(name)) else None

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that picks up new Parquet files, at most ``files_per_batch`` per micro-batch."""
        path = self._path(name)
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(path)
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        if not filesystem.is_directory(self.spark, path):
            # The braces make the path a glob, which unlike a plain path may point to a single file.
            path = f"{self.folder}/{{{name}.parquet}}"
        return _conform_to_schema(reader.parquet(path), name)

    def _read(self, name: str) -> DataFrame:
        return _conform_to_schema(
            self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name)), name
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.extension}"


@dataclass(frozen=True)
class RawTables(Tables):
    """A folder of raw source files: ``<name>.csv`` per table, and downloads in its subfolders.

    Large CSV tables are split across tasks when ``line_breaks_in_cells`` is False.
    """

    extension: ClassVar[str] = "csv"

    line_breaks_in_cells: bool = True

    def _read(self, name: str) -> DataFrame:
        if name == "source_files":
            return scan_downloads(self.spark, self.folder)
        if name in ("review_files", "review_criteria"):
            return scan_review_files(self.spark, self.folder)
        if name not in LAYOUTS or name == "search_hits":
            raise ValueError(
                f"The table {name} can only be read from Parquet, or from the results of a loading job."
            )
        return read_csv_table(
            self.spark, self._path(name), name, self.line_breaks_in_cells
        )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the table's columns in schema order, since partitioning reorders them, and replace NaN with null."""
    projected = df.select(*StructType.fromDDL(SCHEMAS[name]).names)
    return projected.withColumns(
        {
            column: nan_to_null(col(column))
            for column, dtype in projected.dtypes
            if dtype == "double"
        }
    )
