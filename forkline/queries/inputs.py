"""Helpers for loading query inputs from a data directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from forkline.operators.events import decode
from forkline.operators.listings import clean_restaurants
from forkline.sources.storage import scratch_folder
from forkline.sources.tables import read_table, stream_table
from forkline.streaming.run import StreamRun


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, table_name, f"{data_dir}/{table_name}.parquet")


def stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "topic_messages",
    batches: int = 1,
) -> DataFrame:
    """Read a table as a stream, splitting its files across up to `batches` micro-batches."""
    files_per_batch = (
        math.ceil(len(load_table(spark, data_dir, table_name).inputFiles()) / batches)
        if batches > 1
        else None
    )
    return stream_table(
        spark, table_name, f"{data_dir}/{table_name}.parquet", files_per_batch
    )


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "listings")


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_restaurants(listings(spark, data_dir))


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "recommend_requests")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "topic_messages")


def load_events(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Decode topic messages into events with their type, event time and the given payload fields."""
    return decode(messages(spark, data_dir), fields)


def create_stream_run(spark: SparkSession) -> StreamRun:
    """Create a streaming run that starts with no state and stops after processing all available input."""
    return StreamRun(spark, scratch_folder(spark))
