"""Message brokers for event topics: Kafka and a file-based substitute.

Both brokers accept rows with `topic`, `msg_key` and `msg_value` columns, and return messages with
the schema of the `topic_messages` table.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.sources.tables import read_table, stream_table

KAFKA_SCHEME = "kafka://"


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert outgoing messages to the Kafka sink schema, with key and value as UTF-8 bytes."""
    return messages.select(
        "topic",
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the `topic_messages` schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. The session requires the `session.KAFKA_CONNECTOR` package."""

    servers: str

    def source_options(
        self, topic: str, batch_size: int | None = None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
        }
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return options

    def send(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.source_options(topic)).load()
        )

    def stream(
        self, spark: SparkSession, topic: str, batch_size: int | None = None
    ) -> DataFrame:
        # Messages are keyed by event type, so partitions are skewed; minPartitions splits the large ones.
        reader = spark.readStream.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_records(
            reader.options(**self.source_options(topic, batch_size)).load()
        )


@dataclass(frozen=True)
class FolderBroker:
    """A file-based broker that stores each topic as a Parquet table under `topic=<name>`."""

    folder: str

    def send(self, messages: DataFrame) -> None:
        """Append messages to their topics. Offsets start from the current time, so they increase across sends."""
        partition_row_index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
        records = messages.select(
            "topic",
            (partition_row_index + time.time_ns()).alias("msg_offset"),
            F.spark_partition_id().cast("bigint").alias("msg_partition"),
            F.current_timestamp().alias("arrived_at"),
            F.col("msg_key").cast("binary"),
            F.col("msg_value").cast("binary"),
        )
        records.write.mode("append").partitionBy("topic").parquet(self.folder)

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return read_table(spark, "topic_messages", f"{self.folder}/topic={topic}")

    def stream(
        self, spark: SparkSession, topic: str, batch_size: int | None = None
    ) -> DataFrame:
        return stream_table(
            spark, "topic_messages", f"{self.folder}/topic={topic}", batch_size
        )


Broker = KafkaBroker | FolderBroker


def open_broker(location: str) -> Broker:
    """Return a `KafkaBroker` for `kafka://host:port[,host:port]`, or a `FolderBroker` for any other location."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaBroker(location.removeprefix(KAFKA_SCHEME))
    return FolderBroker(location)
