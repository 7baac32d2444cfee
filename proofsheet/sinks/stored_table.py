"""A versioned Parquet table with atomic overwrite, append and upsert."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from proofsheet.filesystem import find_paths
from proofsheet.operators.groups import last_per_key
from proofsheet.operators.joins import drop_listed, join_null_safe
from proofsheet.operators.reshape import get_shuffle_partitions
from proofsheet.sinks.versions import (
    SUCCESS_MARKER_OPTION,
    write_commit,
    new_version_folder_name,
    read_commits,
)

# Optional boolean tombstone column that marks the keys to delete in an upsert.
REMOVED = "_removed"

_VERSION = "_version"
_BUCKET = "_bucket"


@dataclass(frozen=True)
class _TableState:
    """Table metadata at one ``version``, including its data folders (``rows``) and delta folders (``changes``)."""

    version: int
    schema: dict
    keys: list[str]
    bucket_by: list[str]
    n_buckets: int
    rows: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)

    def bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(self.n_buckets))


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table, stored as a full snapshot plus later deltas so that small changes are cheap to write.

    To keep reads fast, ``max_changes`` appends or upserts are compacted into one delta, or into a new snapshot if they
    reach ``rewrite_share`` of the snapshot's row count. Folders older than the latest snapshot are no longer read and
    may be expired. If ``bucket_by`` is set, rows are hash-bucketed on those columns, which must be a subset of ``keys``
    for a keyed table. The bucket count is the shuffle partition count of the session that created the table.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    max_changes: int = 16
    rewrite_share: float = 0.1

    def last_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next(
            (commit["version"] for commit in read_commits(self.spark, self.path)), -1
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.last_version() >= 0

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the last one preceding ``before``. Keys come from the commit metadata."""
        return self._assemble(self._state(before), self._whole)

    def read_buckets_of(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but scan only the buckets that the ``bucket_by`` values of ``rows`` hash to."""
        state = self._state(before)
        buckets = ",".join(
            str(bucket)
            for (bucket,) in rows.select(state.bucket()).distinct().collect()
        )
        return self._assemble(
            state,
            lambda name: find_paths(
                self.spark, f"{self.path}/{name}/{_BUCKET}={{{buckets}}}"
            ),
        )

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose key is not yet in the table."""
        return drop_listed(rows, self.read(), self.keys) if self.exists() else rows

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written data."""
        version = self.last_version() + 1 if version is None else version
        state = _TableState(
            version,
            rows.schema.jsonValue(),
            [*self.keys],
            [*self.bucket_by],
            get_shuffle_partitions(rows),
        )
        state = replace(state, rows=[self._write(state, rows, "full", partition_by)])
        write_commit(self.spark, self.path, asdict(state))
        return self._assemble(state, self._whole)

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows``. Do not mix with ``upsert`` on the same table."""
        if not self.exists():
            self.replace(rows, version)
            return
        state = self._state()
        state = replace(
            state, version=state.version + 1 if version is None else version
        )
        self._commit(
            replace(state, rows=[*state.rows, self._write(state, rows, "added")])
        )

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Insert, update or delete one row per key, and commit the result as ``version``."""
        changes = (
            rows if REMOVED in rows.columns else rows.withColumn(REMOVED, lit(False))
        )
        if not self.exists():
            self.replace(changes.filter(~col(REMOVED)).drop(REMOVED), version)
            return
        state = replace(self._state(), version=version, keys=[*self.keys])
        versioned_changes = changes.withColumn(_VERSION, lit(version).cast("bigint"))
        self._commit(
            replace(
                state,
                changes=[
                    *state.changes,
                    self._write(state, versioned_changes, "changed"),
                ],
            )
        )

    def _commit(self, state: _TableState) -> None:
        if len(state.rows) + len(state.changes) > self.max_changes:
            state = self._fold(state)
        write_commit(self.spark, self.path, asdict(state))

    def _fold(self, state: _TableState) -> _TableState:
        snapshot, *appends = state.rows
        delta_rows = (
            self._scan(state, appends, self._whole)
            if appends
            else self._latest_changes(state, self._whole)
        )
        if (
            delta_rows.count()
            >= self.rewrite_share * self._scan(state, [snapshot], self._whole).count()
        ):
            return replace(
                state,
                rows=[self._write(state, self._assemble(state, self._whole), "full")],
                changes=[],
            )
        compacted = self._write(state, delta_rows, "folded")
        return (
            replace(state, rows=[snapshot, compacted])
            if appends
            else replace(state, changes=[compacted])
        )

    def _state(self, before: int | None = None) -> _TableState:
        for commit in read_commits(self.spark, self.path):
            if before is None or commit["version"] < before:
                return _TableState(**commit)
        raise FileNotFoundError(f"No complete version of {self.path}")

    def _assemble(
        self, state: _TableState, resolve_paths: Callable[[str], list[str]]
    ) -> DataFrame:
        rows = self._scan(state, state.rows, resolve_paths)
        if not state.changes:
            return rows
        changes = self._latest_changes(state, resolve_paths)
        unchanged_rows = join_null_safe(
            rows, changes.select(*state.keys), state.keys, "left_anti"
        )
        return unchanged_rows.unionByName(
            changes.filter(~col(REMOVED)).select(*rows.columns)
        )

    def _latest_changes(
        self, state: _TableState, resolve_paths: Callable[[str], list[str]]
    ) -> DataFrame:
        schema = (
            StructType.fromJson(state.schema)
            .add(REMOVED, "boolean")
            .add(_VERSION, "long")
        )
        changes = self._scan(
            replace(state, schema=schema.jsonValue()), state.changes, resolve_paths
        )
        return last_per_key(changes, state.keys, _VERSION)

    def _scan(
        self,
        state: _TableState,
        folders: list[str],
        resolve_paths: Callable[[str], list[str]],
    ) -> DataFrame:
        schema = StructType.fromJson(state.schema)
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", bool(state.bucket_by)
        )
        return reader.parquet(
            *(path for name in folders for path in resolve_paths(name))
        ).select(*schema.names)

    def _whole(self, name: str) -> list[str]:
        return [f"{self.path}/{name}"]

    def _write(
        self,
        state: _TableState,
        rows: DataFrame,
        kind: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        if state.bucket_by:
            rows = rows.withColumn(_BUCKET, state.bucket()).hint("rebalance", _BUCKET)
            partition_by = [_BUCKET]
        name = new_version_folder_name(state.version, kind)
        rows.write.option(SUCCESS_MARKER_OPTION, True).parquet(
            f"{self.path}/{name}", partitionBy=list(partition_by)
        )
        return name
