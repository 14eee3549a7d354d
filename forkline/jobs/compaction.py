"""Compact the event archive's small batch files into a few large files per daily partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.functions.times import utc_day
from forkline.plans.stored import materialize
from forkline.sources.batch_tables import AppendTable


def compact_archive(spark: SparkSession, archive_path: str, output: str) -> DataFrame:
    """Compact the archive into `events_by_day`, overwriting only the partitions that have new events.

    Each partition is rebuilt from its source batches, which are tracked in the `compacted` manifest.
    The manifest is written last, so an interrupted run can be retried without data loss or duplicates.
    """
    archive = AppendTable(spark, archive_path)
    manifest = AppendTable(spark, f"{output}/compacted")
    archived_batch_ids = list(archive.batch_ids())
    last_compacted_id = next(manifest.batch_ids(), -1)

    def read_with_day(batch_ids: list[int]) -> DataFrame:
        return archive.read_batches(batch_ids).withColumn("day", utc_day("event_time"))

    if new_batch_ids := [
        batch_id for batch_id in archived_batch_ids if batch_id > last_compacted_id
    ]:
        new_entries_df = materialize(
            read_with_day(new_batch_ids)
            .select("day", F.col("batch_id").alias("source"))
            .distinct()
        )
        # Event times are limited to year 9999, so the distinct days are always small enough to broadcast.
        affected_days_df = F.broadcast(
            new_entries_df.select(F.col("day").alias("touched")).distinct()
        )
        join_condition = F.col("day").eqNullSafe(F.col("touched"))
        source_batches_df = (
            new_entries_df.union(
                manifest.read().join(affected_days_df, join_condition, "left_semi")
            )
            if last_compacted_id >= 0
            else new_entries_df
        )
        events_df = read_with_day(
            [
                source_id
                for source_id, in source_batches_df.select("source")
                .distinct()
                .collect()
            ]
        ).drop("batch_id")
        writer = (
            events_df.join(affected_days_df, join_condition, "left_semi")
            .hint("rebalance", "day")
            .write.partitionBy("day")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            f"{output}/events_by_day"
        )
        manifest.write(new_entries_df, max(new_batch_ids))
    return spark.read.schema(
        read_with_day(archived_batch_ids[:1]).drop("batch_id").schema
    ).parquet(f"{output}/events_by_day")
