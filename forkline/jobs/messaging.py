"""Jobs that publish queued events, route topic messages and collect dead letters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forkline.operators import events
from forkline.schemas import DEFAULT_TOPIC
from forkline.sources.brokers import Broker
from forkline.sources.outbox import Outbox
from forkline.sources.tables import write_table

log = logging.getLogger(__name__)


def publish(
    queue: DataFrame, output: str, broker: Broker | None, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Publish each queued event once, to its own topic or the default, and return all messages enqueued so far.

    A rerun sends only events that are new or still pending in `outbox`. Rows without an event type
    have no message key and are recorded in `unsent`.
    """
    outbox = Outbox(queue.sparkSession, f"{output}/outbox/published")
    outbox.post(events.encode(queue, topic).distinct(), broker)
    missing_type_df = (
        queue.filter(F.col("event_type").isNull())
        .select("outbox_id", "queued_at")
        .distinct()
    )
    log.info(
        "%d queued events have no type and were not sent.",
        write_table(missing_type_df, f"{output}/unsent").count(),
    )
    return outbox.queued.read()


def route(messages: DataFrame, output: str) -> DataFrame:
    """Write each event's analytics update to `updates`, rejecting messages that are not JSON objects."""
    observation = Observation()
    parsed_df = events.parse_messages(messages, events.ROUTED_FIELDS).observe(
        observation, F.count_if(~F.col("valid")).alias("rejected")
    )
    updates_df = write_table(
        events.route_events(parsed_df.filter("valid")), f"{output}/updates"
    )
    log.info(
        "Rejected %d messages that are no JSON object.", observation.get["rejected"]
    )
    return updates_df


def collect_dead_letters(messages: DataFrame, output: str) -> DataFrame:
    """Write messages that event analytics cannot process to `dead_letters`."""
    return write_table(
        events.get_dead_letters(events.parse_messages(messages, fields=[])),
        f"{output}/dead_letters",
    )
