"""Parquet tables written incrementally by batch ID.

Each batch is written to its own directory, and readers only see committed batches.
A batch replayed after a failure overwrites its previous attempt, so a restarted stream
neither loses nor duplicates rows. Only the latest batch can be rewritten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.plans.ranking import top_per_group
from forkline.settings import SNAPSHOT_INTERVAL
from forkline.sources import storage

_SNAPSHOT_CHANGE_FRACTION = 0.1


class StaleBatchError(RuntimeError):
    """Raised when a batch is older than the target table's latest batch, so writing it would lose data."""

    def __init__(self, path: str, batch_id: int):
        super().__init__(
            f"{path} is already past batch {batch_id}. Use its own checkpoint, or a new output folder."
        )


class AppendTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self._is_finished(batch_id + 1):
            raise StaleBatchError(self.path, batch_id)
        writer = df.write.mode("overwrite")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self.folder(batch_id))

    def batch_ids(self, before: float = math.inf) -> Iterator[int]:
        """Return committed batch IDs, newest first. Only the latest batch can be incomplete."""
        all_ids = (
            int(path.rpartition("=")[2])
            for path in storage.find(self.spark, self.path, "batch_id=*")
        )
        sorted_ids = sorted(
            (batch_id for batch_id in all_ids if batch_id < before), reverse=True
        )
        return dropwhile(lambda batch_id: not self._is_finished(batch_id), sorted_ids)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` partition column."""
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been written to {self.path}.")
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self.folder, batch_ids)
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all committed batches, or only those with an ID less than `before`."""
        return self.read_batches(list(self.batch_ids(before))).drop("batch_id")

    def _is_finished(self, batch_id: int) -> bool:
        return storage.is_file(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


class KeyedTable:
    """A merge-on-read table with one current row per key. Each batch writes only its changed rows.

    A full snapshot is written periodically, but only once the changes reach a minimum fraction of the
    previous snapshot's size, so rewrite cost scales with change volume rather than table size.
    Each snapshot supersedes earlier snapshots and their changes.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._snapshots = AppendTable(spark, f"{path}/snapshots")

    def last_batch_id(self) -> int | None:
        snapshot_id, change_ids = self._parts(math.inf)
        return max(change_ids, default=snapshot_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. `df` must contain at most one row per key."""
        snapshot_id, change_ids = self._parts(before=batch_id)
        if snapshot_id is None:
            if self.last_batch_id() not in (None, batch_id):
                raise StaleBatchError(self.path, batch_id)
            self._snapshots.write(df, batch_id)
            return
        self._changes_since(snapshot_id).write(df, batch_id)
        if (len(change_ids) + 1) % SNAPSHOT_INTERVAL.of(
            self.spark
        ) == 0 and self._has_outgrown(snapshot_id):
            self._snapshots.write(
                self._merge(snapshot_id, [*change_ids, batch_id]), batch_id
            )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current table state, or the state prior to batch `before`."""
        snapshot_id, change_ids = self._parts(before)
        if snapshot_id is None:
            raise FileNotFoundError(f"No batch has been written to {self.path}.")
        return self._merge(snapshot_id, change_ids)

    def _has_outgrown(self, snapshot_id: int) -> bool:
        paths = self._changes_since(snapshot_id).path, self._snapshots.folder(
            snapshot_id
        )
        change_bytes, snapshot_bytes = (
            storage.file_size(self.spark, path) for path in paths
        )
        return change_bytes >= _SNAPSHOT_CHANGE_FRACTION * snapshot_bytes

    def _changes_since(self, snapshot_id: int) -> AppendTable:
        return AppendTable(self.spark, f"{self.path}/changes_since_{snapshot_id}")

    def _parts(self, before: float) -> tuple[int | None, list[int]]:
        snapshot_id = next(self._snapshots.batch_ids(before), None)
        return snapshot_id, (
            []
            if snapshot_id is None
            else list(self._changes_since(snapshot_id).batch_ids(before))
        )

    def _merge(self, snapshot_id: int, change_ids: list[int]) -> DataFrame:
        snapshot = self._snapshots.read_batches([snapshot_id]).drop("batch_id")
        if not change_ids:
            return snapshot
        updates = top_per_group(
            self._changes_since(snapshot_id).read_batches(change_ids),
            self.keys,
            [F.desc("batch_id")],
            1,
        )
        unchanged = snapshot.join(
            updates,
            [snapshot[key].eqNullSafe(updates[key]) for key in self.keys],
            "left_anti",
        )
        return unchanged.unionByName(updates.select(*snapshot.columns))
