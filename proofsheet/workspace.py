"""Intermediate results. They go to the shared folder in ``spark.checkpoint.dir`` and so outlive any executor."""

import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        folder = _local_temp_folder().name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder, for jobs without an explicit output location."""
    return f"{get_shared_folder(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics. The upstream
    shuffle files are no longer needed, so they are released immediately rather than at the next garbage collection.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark)
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(folder, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. With concurrent callers, only the thread that enabled it disables it."""
    with _SETTING_LOCK:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SETTING_LOCK:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@cache
def _local_temp_folder() -> TemporaryDirectory:
    """Return a temporary folder that exists for the lifetime of this process."""
    return TemporaryDirectory(prefix="proofsheet-", ignore_cleanup_errors=True)
