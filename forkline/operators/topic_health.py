"""Health checks for the event topic: partition statistics and field usage by producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions import strict_json
from forkline.functions.text import digest
from forkline.functions.times import utc_day
from forkline.operators.events import kind_or_empty, parse_messages
from forkline.schemas import STREAM_FIELDS

ALLOWED_DELAY_SECONDS = 3600


def classify_timeliness() -> Column:
    """Classify an event as 'on_time', 'late', 'early' (the producer's clock is ahead) or 'no_time'."""
    arrival_time = F.col("arrived_at")
    event_time = F.col("event_time")
    return (
        F.when(event_time.isNull(), "no_time")
        .when(arrival_time < event_time, "early")
        .when(
            F.unix_micros(arrival_time) - F.unix_micros(event_time)
            > ALLOWED_DELAY_SECONDS * 1_000_000,
            "late",
        )
        .otherwise("on_time")
    )


def profile_field_usage(events: DataFrame) -> DataFrame:
    """Count events by kind, top-level field and JSON type, flagging fields in the flattened stream schema.

    Events have few distinct schemas, so they are aggregated by schema before the fields are exploded.
    """
    members = events.select(
        kind_or_empty(),
        strict_json.parse_tagged_members("string(msg_value)").alias("members"),
    )
    schema_counts = members.groupBy(
        "kind",
        F.map_keys("members").alias("keys"),
        strict_json.extract_type_tags("members").alias("marks"),
    ).count()
    has_later_duplicate = F.array_contains(
        F.slice("keys", F.col("position") + 2, F.size("keys")), F.col("key")
    )
    # With a plain explode or negation, Spark would infer a filter on the keys and re-parse each event to evaluate it.
    return (
        schema_counts.select("*", F.posexplode_outer("keys").alias("position", "key"))
        .filter(~F.coalesce(has_later_duplicate, F.lit(True)))
        .groupBy(
            "kind",
            strict_json.untag_member_key("key").alias("field_name"),
            strict_json.json_type_from_tag("marks[position]").alias("json_type"),
        )
        .agg(F.sum("count").alias("event_count"))
        .withColumn("in_schema", F.col("field_name").isin(*STREAM_FIELDS))
    )


def compute_offset_ranges(messages: DataFrame) -> DataFrame:
    """Compute each partition's message count, first and last offset, and number of offset gaps.

    One partition can hold most of the topic, so offsets are packed into a bitmap of 64-bit words instead
    of being sorted. A run of consecutive offsets starts at every set bit whose predecessor is unset.
    """
    bitmap_words = messages.groupBy(
        "msg_partition", F.shiftright("msg_offset", 6).alias("word_no")
    ).agg(
        F.expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("bits"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    # If a word's highest bit is set, carry it over as the predecessor of the next word's lowest bit.
    carry_values = F.when(F.col("bits") < 0, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    bitmap_words = (
        bitmap_words.withColumn("carry", F.explode(carry_values))
        .groupBy("msg_partition", F.col("word_no") + F.col("carry"))
        .agg(
            F.max(F.when(F.col("carry") == 0, F.col("bits"))).alias("bits"),
            F.max("carry").alias("carry"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
    )
    return bitmap_words.groupBy("msg_partition").agg(
        F.sum(F.bit_count("bits")).alias("messages"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        (F.sum(F.expr("bit_count(bits & ~(shiftleft(bits, 1) | carry))")) - 1).alias(
            "gaps"
        ),
    )


def build_partition_report(messages: DataFrame) -> DataFrame:
    """Report each partition's volume, offset gaps, and counts of invalid, resent, late and early messages."""
    payload_hash = F.when(F.col("valid"), digest("msg_value"))
    quality_counts = (
        parse_messages(messages, fields=[])
        .select(
            "msg_partition",
            "valid",
            payload_hash.alias("digest"),
            classify_timeliness().alias("timeliness"),
        )
        .groupBy("msg_partition")
        .agg(
            F.count_if(~F.col("valid")).alias("invalid"),
            (F.count_if("valid") - F.count_distinct("digest")).alias("resent"),
            F.count_if(F.col("timeliness") == "late").alias("late"),
            F.count_if(F.col("timeliness") == "early").alias("early"),
        )
    )
    return compute_offset_ranges(messages).join(quality_counts, "msg_partition")


def summarize_daily_partitions(events: DataFrame) -> DataFrame:
    """Summarize each `day` and partition: event count, offset range, and events that arrived on a later day."""
    return events.groupBy("day", "msg_partition").agg(
        F.count("*").alias("event_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_if(utc_day("arrived_at") > F.col("day")).alias("late_events"),
    )
