"""CSV worklists for users to paste into their spreadsheets.

A worklist is a folder of part files, each with a header. Rows are globally sorted when read in file name order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit

from proofsheet.operators.joins import drop_listed
from proofsheet.operators.reshape import get_shuffle_partitions
from proofsheet.sinks.versions import SUCCESS_MARKER_OPTION, next_version_folder
from proofsheet.sources.layouts import SHEET_HEADERS
from proofsheet.workspace import materialize

# Spreadsheet conventions: double the quotes, preserve whitespace, and write nulls and empty strings as empty fields.
CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_worklist(rows: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Replace the worklist at ``path`` with ``rows``, using the sheet headers, and return the materialized rows."""
    # Materialize first: sorting samples its input, which would compute the rows twice.
    materialized = materialize(rows)
    _writer(materialized.orderBy(*order), completes=True).csv(
        next_version_folder(rows.sparkSession, path), header=True
    )
    return materialized


def write_worklist_per_group(
    rows: DataFrame, groups: DataFrame, path: str, order: Sequence[str]
) -> DataFrame:
    """Like ``write_worklist``, but write one worklist per row of ``groups``, each in a ``<key>=<value>`` partition.

    ``groups`` must contain only key columns and cover every key in ``rows``. Empty groups get a header-only worklist.
    """
    keys = groups.columns
    n_partitions = get_shuffle_partitions(rows)
    folder = next_version_folder(rows.sparkSession, path)
    materialized = materialize(rows)
    sorted_rows = materialized.repartitionByRange(
        n_partitions, *keys, *order
    ).sortWithinPartitions(*keys, *order)
    _writer(sorted_rows, completes=False).partitionBy(*keys).csv(folder, header=True)

    # Spark writes no file for an empty group, so write its header as the only data row.
    headers = [
        lit(SHEET_HEADERS.get(name, name)).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    header_rows = (
        drop_listed(groups, materialized, keys)
        .repartition(n_partitions, *keys)
        .select(*keys, *headers)
    )
    _writer(header_rows, completes=True).partitionBy(*keys).csv(
        folder, "append", header=False
    )
    return materialized


def _writer(rows: DataFrame, completes: bool) -> DataFrameWriter:
    return (
        rows.withColumnsRenamed(SHEET_HEADERS)
        .write.options(**CSV_OPTIONS)
        .option(SUCCESS_MARKER_OPTION, completes)
    )
