"""Waivers for reviewed false positives. A waiver suppresses findings for one rule and never removes data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from proofsheet.model import PAGE_COLUMN_KEY
from proofsheet.operators.joins import drop_listed

# Rules that can be waived, mapped to the join keys that match waivers to findings.
WAIVER_KEYS = {
    "marked_without_id": ("reference",),
    "table_sequence": PAGE_COLUMN_KEY,
    "missing_page": ("part_nr",),
    "reentered_row": ("id",),
}


def drop_waived(df: DataFrame, waivers: DataFrame | None, rule: str) -> DataFrame:
    """Drop rows that match a waiver for ``rule``. If ``df`` has a ``rule`` column, rows for other rules are kept."""
    if waivers is None:
        return df
    join_keys = (
        (*WAIVER_KEYS[rule], "rule") if "rule" in df.columns else WAIVER_KEYS[rule]
    )
    return drop_listed(df, waivers.filter(col("rule") == rule), join_keys)
