"""Jobs that audit and backfill the mapping between reference codes, PMIDs and DOIs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from proofsheet.citations import identifier_map
from proofsheet.plans.outcome import JobResult
from proofsheet.sinks.tables import write_table
from proofsheet.sources.tables import Tables

DUPLICATE_IDENTIFIER = "duplicate_identifier"


def audit_identifiers(tables: Tables, output: str) -> JobResult:
    """Write all identifier map rows with a duplicate reference code, PMID or DOI, and fail if any exist."""
    conflicts = write_table(
        identifier_map.find_duplicate_identifiers(tables["identifier_map"]),
        f"{output}/identifier_clashes",
    )
    metrics = _count_conflicts(conflicts)
    return JobResult(
        conflicts, metrics, DUPLICATE_IDENTIFIER if any(metrics.values()) else None
    )


def backfill_identifiers(tables: Tables, output: str) -> JobResult:
    """Write a copy of the identifier map backfilled from the corpus, along with any conflicts in the result."""
    backfilled = identifier_map.backfill(
        tables["identifier_map"], tables["articles"], tables["baseline"]
    )
    merged = write_table(backfilled, f"{output}/identifier_map")
    conflicts = write_table(
        identifier_map.find_duplicate_identifiers(merged),
        f"{output}/clashes_after_backfill",
    )
    return JobResult(merged, _count_conflicts(conflicts))


def _count_conflicts(conflicts: DataFrame) -> dict[str, int]:
    count_exprs = (
        count_if(col("column_name") == name).alias(f"rows_sharing_{name}")
        for name in identifier_map.IDENTIFIER_COLUMNS
    )
    return conflicts.agg(*count_exprs).first().asDict()
