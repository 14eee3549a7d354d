"""Batch and streaming I/O for Parquet tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.schemas import TABLE_SCHEMAS
from forkline.sources import storage


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of the named table."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def parse_json_row(spark: SparkSession, name: str, json_text: str) -> DataFrame:
    """Parse a JSON request or queued event into one row. A missing id or timestamp is derived from the current time."""
    parsed = F.from_json(F.lit(json_text), TABLE_SCHEMAS[name], {"mode": "FAILFAST"})
    id_col, time_col = TABLE_SCHEMAS[name].names[:2]
    now = F.lit(datetime.now(UTC))
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(parsed)))
    return df.withColumns(
        {
            id_col: F.coalesce(id_col, F.unix_micros(now)),
            time_col: F.coalesce(time_col, now),
        }
    )


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file, or the files that arrive in a folder, as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = path
    if storage.is_file(spark, path):
        # The file source requires a folder or a glob, so express a single file as a glob.
        folder, separator, file = storage.escape_glob(path).rpartition("/")
        source = f"{folder}{separator}{{{file}}}"
    return reader.parquet(source)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at the path, and return the written table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
