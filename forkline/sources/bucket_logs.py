"""Streaming job state, partitioned so that each batch reads and writes only the affected buckets."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkline.settings import SNAPSHOT_INTERVAL
from forkline.sources import storage


def collect_buckets(df: DataFrame, bucket_expr: Column) -> list[int]:
    """Collect the distinct bucket IDs to the driver. `bucket_expr` must have bounded cardinality."""
    return [bucket for bucket, in df.select(bucket_expr).distinct().collect()]


@dataclass(frozen=True)
class BucketLog:
    """A Parquet table partitioned as `bucket=<n>/since=<batch>/batch_id=<batch>`.

    Each batch writes one partition per affected bucket, overwriting any previous attempt. A bucket that
    reaches `SNAPSHOT_INTERVAL` batches is rewritten with `compact`, starting a new `since` partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    bucket: Column
    compact: Callable[[DataFrame], DataFrame]

    def read(self, buckets: Collection[int], before: int) -> DataFrame:
        """Read the state of the given buckets prior to batch `before`."""
        return self._read(self._live(buckets, before))

    def add(self, df: DataFrame, batch_id: int) -> None:
        active_batches = self._live(collect_buckets(df, self.bucket), batch_id)
        to_compact = {
            bucket: ids
            for bucket, ids in active_batches.items()
            if len(ids) >= SNAPSHOT_INTERVAL.of(self.spark)
        }
        if to_compact:
            df = self.compact(df.unionByName(self._read(to_compact)))
        since_entries = ", ".join(
            f"{bucket}, {min(ids)}"
            for bucket, ids in active_batches.items()
            if bucket not in to_compact
        )
        since = F.expr(
            f"coalesce(cast(map({since_entries}) AS MAP<BIGINT, BIGINT>)[bucket], {batch_id})"
        )
        bucketed = df.withColumn("bucket", self.bucket).withColumns(
            {"since": since, "batch_id": F.lit(batch_id)}
        )
        writer = (
            bucketed.hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("bucket", "since", "batch_id").parquet(self.path)

    def _live(self, buckets: Collection[int], before: int) -> dict[int, list[int]]:
        """Map each bucket to its active batch IDs. The lowest ID is also the bucket's `since` value."""

        def list_partition_values(base_path: str, column: str) -> list[int]:
            values = (
                int(path.rpartition("=")[2])
                for path in storage.find(self.spark, base_path, f"{column}=*")
            )
            return [value for value in values if value < before]

        active_batches = {}
        for bucket in buckets:
            if since_ids := list_partition_values(
                f"{self.path}/bucket={bucket}", "since"
            ):
                active_batches[bucket] = list_partition_values(
                    f"{self.path}/bucket={bucket}/since={max(since_ids)}", "batch_id"
                )
        return active_batches

    def _read(self, active_batches: dict[int, list[int]]) -> DataFrame:
        partitions = [
            f"bucket={bucket}/since={min(ids)}/batch_id={batch_id}"
            for bucket, ids in active_batches.items()
            for batch_id in ids
        ]
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{partition}" for partition in partitions)
        )
