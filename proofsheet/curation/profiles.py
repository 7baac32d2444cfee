"""Data profiling and summary statistics for the measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    ln,
    percentile_approx,
    struct,
    substring,
    when,
    xxhash64,
)

from proofsheet.curation.catalog import with_baseline_details
from proofsheet.curation.sheet import get_unmarked_rows
from proofsheet.functions.cells import finite_or_null
from proofsheet.model import MEASUREMENT_COLUMNS, PROTECTED_COLUMNS
from proofsheet.operators.reshape import union_all

PROFILED_COLUMNS = ("id", *PROTECTED_COLUMNS)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# An HLL sketch with 2 ** 14 registers has a standard error of 0.8% and uses 16 kB.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def profile_columns(**datasets: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each dataset and profiled column."""
    profiles = []
    for name in PROFILED_COLUMNS:
        # Hash the values first because the HLL sketch does not support doubles and ignores empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _SKETCH_BITS)
        profile = struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(isnull(name)).alias("n_missing"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
        )
        profiles.append(profile)
    dataset_profiles = (
        df.agg(lit(dataset_name).alias("dataset"), array(*profiles).alias("profiles"))
        for dataset_name, df in datasets.items()
    )
    return union_all(*dataset_profiles).select("dataset", inline("profiles"))


def compute_measurement_quantiles(sheet: DataFrame) -> DataFrame:
    """Return the range and approximate quantiles of each measurement's finite values, per top-level enzyme class."""
    ec_class = when(col("ec").rlike(r"\A[1-9]\."), substring("ec", 1, 1)).otherwise(
        "unknown"
    )
    classified = get_unmarked_rows(sheet).withColumn("ec_class", ec_class)
    measurements = classified.unpivot(
        "ec_class", MEASUREMENT_COLUMNS, "column_name", "value"
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        measurements.filter(finite_or_null(col("value")).isNotNull())
        .groupBy("ec_class", "column_name")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("lowest"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("value").alias("highest"),
        )
    )


def reaction_coverage(sheet: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each reaction's row and reference counts, temperature and pH ranges, and geometric mean ``k_prime``."""
    rows = with_baseline_details(get_unmarked_rows(sheet), baseline).filter(
        isnotnull("reaction")
    )
    range_aggs = [
        agg_func(finite_or_null(col(name))).alias(f"{prefix}_{name}")
        for name in ("temperature", "p_h")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    return rows.groupBy("reaction").agg(
        count("*").alias("n_rows"),
        count_distinct("reference").alias("n_references"),
        *range_aggs,
        # ln returns null for non-positive values, which excludes them from the mean.
        exp(avg(ln(finite_or_null(col("k_prime"))))).alias("typical_k_prime"),
    )
