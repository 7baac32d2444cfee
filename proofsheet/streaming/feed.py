"""Exactly-once streaming writes to a stored table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from proofsheet.sinks.stored_table import StoredTable
from proofsheet.workspace import new_scratch_folder


@dataclass(frozen=True)
class StreamingJob:
    """A stream of ``updates`` and the function that writes one micro-batch to ``table`` as a given version.

    Batch n becomes version n + 1, reserving version 0 for an initial load. A batch replayed after a restart writes
    nothing if its version is already committed. The checkpoint is in the table's folder, so the two stay together.
    """

    updates: DataFrame
    table: StoredTable
    write: Callable[[DataFrame, int], None]

    def drain(self) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the table."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
        if not self.table.exists():
            self.write(self.table.spark.createDataFrame([], self.updates.schema), 0)
        return self.table.read()

    def follow(self, interval: str) -> StreamingQuery:
        """Start a background query that processes new input every ``interval``, such as ``"30 seconds"``."""
        return self._writer().trigger(processingTime=interval).start()

    def _writer(self) -> DataStreamWriter:
        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            self._write_once
        )
        return writer.option("checkpointLocation", f"{self.table.path}/_checkpoint")

    def _write_once(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version <= self.table.last_version():
            # The state store is updated only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.write(batch, version)


def create_bucketed_copy(df: DataFrame, keys: Sequence[str]) -> StoredTable:
    """Write a per-run copy of a lookup table, bucketed by ``keys`` so that micro-batches can avoid a full scan."""
    bucketed_table = StoredTable(
        df.sparkSession, new_scratch_folder(df.sparkSession), bucket_by=keys
    )
    bucketed_table.replace(df)
    return bucketed_table


class StagingArea:
    """A per-run folder for staging rows before a join, reused by each micro-batch.

    Staging gives Spark size statistics, so it can broadcast a small batch rather than shuffle the large side of the
    join. The rows are also read back outside the stream's session, which runs without adaptive query execution.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_folder(spark)

    def hold(self, df: DataFrame) -> DataFrame:
        """Overwrite the staged data with ``df`` and read it back."""
        df.write.parquet(self._folder, "overwrite")
        return self._spark.read.schema(df.schema).parquet(self._folder)
