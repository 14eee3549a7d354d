"""Streaming jobs that decode, route, archive, replay or deduplicate the topic's messages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.text import digest
from forkline.operators import events
from forkline.plans.copies import deduplicate_locally
from forkline.plans.lookup import lookup_join
from forkline.schemas import MESSAGE_ID_COLUMNS
from forkline.streaming.run import StreamRun, cached

log = logging.getLogger(__name__)


def decode_to_text(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Append every message to `decoded` as ten string columns. Malformed messages yield nulls instead of failing."""
    return run.append(decoded=events.flatten_messages(messages))


def decode_to_console(messages: DataFrame, run: StreamRun) -> None:
    """Print every message as ten string columns."""
    run.print("printed", events.flatten_messages(messages))


def route(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Map each event to its analytics update and append it to `live_updates`."""
    return run.append(
        live_updates=events.route_events(events.decode(messages, events.ROUTED_FIELDS))
    )


def archive(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Append valid messages to `events` as typed rows, and invalid ones to `quarantine` with their raw bytes."""
    archived = run.append_table("events")
    quarantine = run.append_table("quarantine")

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(events.parse_messages(batch)) as parsed:
            archived.write(events.to_archive_rows(parsed.filter("valid")), batch_id)
            quarantine.write(
                events.get_dead_letters(parsed.filter("NOT valid")), batch_id
            )

    run.for_each_batch("archive", messages, archive_batch)
    return archived.read()


def consume(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Append the payload of each valid, unconsumed message to `delivered`.

    `positions` tracks each partition's next offset and cumulative count of skipped invalid messages.
    """
    delivered = run.append_table("delivered")
    positions = run.keyed_table("positions", ["msg_partition"])

    def consume_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            delivered.write(batch.dropna(subset="payload"), batch_id)
            progress = batch.select(
                "msg_partition",
                (F.col("msg_offset") + 1).alias("next_offset"),
                F.col("payload").isNull().cast("bigint").alias("skipped"),
            )
            if batch_id > 0:
                progress = progress.unionByName(positions.read(before=batch_id))
            aggregates = [
                F.max("next_offset").alias("next_offset"),
                F.sum("skipped").alias("skipped"),
            ]
            positions.upsert(
                progress.groupBy("msg_partition").agg(*aggregates), batch_id
            )

    payload = F.when(F.col("valid"), F.col("msg_value").cast("string"))
    payloads = events.parse_messages(messages, fields=[]).select(
        *MESSAGE_ID_COLUMNS, payload.alias("payload")
    )
    run.for_each_batch("consume", payloads, consume_batch)
    latest_positions = positions.read()
    log.info(
        "Skipped %d invalid messages so far.",
        latest_positions.agg(F.zeroifnull(F.sum("skipped"))).first()[0],
    )
    return lookup_join(
        delivered.read(), latest_positions.drop("skipped"), ["msg_partition"]
    )


def drop_resends(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Deduplicate events by payload and append them to `first_seen`, no matter how late duplicates arrive.

    Events have no id, so the state holds the SHA-256 digest of every payload seen.
    """
    payloads = events.decode(
        deduplicate_locally(messages.select("msg_value")), fields=[]
    )
    payloads = payloads.select(
        F.col("msg_value").cast("string").alias("payload"), "kind", "event_time"
    )
    deduplicated = payloads.withColumn("digest", digest("payload")).dropDuplicates(
        ["digest"]
    )
    return run.append(first_seen=deduplicated.drop("digest"))
