"""Helpers that run a job and return its result table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from proofsheet.plans.outcome import JobResult
from proofsheet.sources.tables import Tables
from proofsheet.streaming.feed import StreamingJob
from proofsheet.workspace import new_scratch_folder


def get_job_table(
    job: Callable[[Tables, str], JobResult], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a batch job and return its main table, whether or not the data passes validation."""
    return job(Tables(spark, data_dir), new_scratch_folder(spark)).table


def get_stream_table(
    build_job: Callable[[Tables, str], StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a streaming job over all available input and return its table."""
    return build_job(Tables(spark, data_dir), new_scratch_folder(spark)).drain()
