"""Streaming jobs that maintain running aggregates of the topic in persisted tables.

By default, the daily tables accept arbitrarily late events and therefore retain state for every day. Pass
`lateness`, such as '7 days', to set a watermark that drops older events and evicts their state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators import activity
from forkline.operators.events import decode
from forkline.operators.topic_health import ALLOWED_DELAY_SECONDS, classify_timeliness
from forkline.plans.stored import materialize
from forkline.schemas import MESSAGE_ID_COLUMNS
from forkline.streaming.run import StreamRun, cached

_HOUR_SECONDS = 3600


def _with_optional_watermark(events: DataFrame, lateness: str | None) -> DataFrame:
    return events.withWatermark("event_time", lateness) if lateness else events


def trending(
    messages: DataFrame, run: StreamRun, lateness: str | None = None
) -> DataFrame:
    """Maintain daily recommendation counts per city and cuisine in `trending`."""
    totals = activity.daily_trending(
        _with_optional_watermark(
            decode(messages, ["city", "cuisine", "results"]), lateness
        )
    )
    return run.keep_updated("trending", totals, ["day", "city", "cuisine"])


def popular_queries(
    messages: DataFrame, run: StreamRun, lateness: str | None = None
) -> DataFrame:
    """Maintain daily counts of chat questions in `popular_queries`."""
    totals = activity.daily_queries(
        _with_optional_watermark(decode(messages, ["query"]), lateness)
    )
    return run.keep_updated("popular_queries", totals, ["day", "query_text"])


def prediction_stats(
    messages: DataFrame, run: StreamRun, lateness: str | None = None
) -> DataFrame:
    """Maintain daily statistics of predicted ratings in `prediction_stats`."""
    totals = activity.daily_predictions(
        _with_optional_watermark(
            decode(messages, ["prediction", "predicted_rating"]), lateness
        )
    )
    return run.keep_updated("prediction_stats", totals, ["day"])


def city_state(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain each city's event totals and latest recommendation in `city_state`."""
    totals = activity.city_activity(decode(messages, ["city", "cuisine", "rating"]))
    return run.keep_updated("city_state", totals, ["city"])


def cuisine_graph(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Maintain the city-to-cuisine edges in `cuisine_edges`, and return them with per-cuisine totals.

    The totals are computed on read; if they were stored, a single event would update every edge of its cuisine.
    """
    edges = activity.cuisine_edges(
        decode(messages, ["city", "cuisine", "rating", "votes"])
    )
    return activity.with_cuisine_totals(
        run.keep_updated("cuisine_edges", edges, ["city", "cuisine"])
    )


def closed_hours(messages: DataFrame, run: StreamRun) -> DataFrame:
    """Append each hourly window's final counts to `closed_hours` once no more of its events can arrive on time.

    Only on-time events advance the watermark, so a producer with a fast clock cannot close a window. Regardless
    of read order, each event lands in a closed window, in the batch's `open_hours` (the job's only state), or in
    `set_aside` if it is late, early, missing a timestamp, or read after its window closed.
    """
    closed_table, open_table, excluded_table = map(
        run.append_table, ("closed_hours", "open_hours", "set_aside")
    )

    def is_window_closed(time_col: str, hourly_counts: DataFrame | None) -> Column:
        """Check whether the timestamp's hour ended at least the allowed delay before the latest counted event."""
        max_event_time = F.lit(
            None
            if hourly_counts is None
            else hourly_counts.agg(F.max("newest")).first()[0]
        ).cast("bigint")
        hour_end = (
            F.floor(F.unix_seconds(time_col) / _HOUR_SECONDS) + 1
        ) * _HOUR_SECONDS
        return F.coalesce(
            hour_end + ALLOWED_DELAY_SECONDS <= max_event_time, F.lit(False)
        )

    def aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        previous_counts = (
            open_table.read_batches([batch_id - 1]).drop("batch_id")
            if batch_id
            else None
        )
        on_time = F.col("timeliness") == "on_time"
        timeliness = F.when(
            on_time & is_window_closed("event_time", previous_counts), "after_close"
        ).otherwise(F.col("timeliness"))
        classified = (
            decode(batch, fields=[])
            .withColumn("timeliness", classify_timeliness())
            .withColumn("timeliness", timeliness)
        )
        with cached(
            classified.withColumn("msg_value", F.when(~on_time, F.col("msg_value")))
        ) as events:
            excluded_events = events.filter(~on_time).select(
                *MESSAGE_ID_COLUMNS, "arrived_at", "timeliness", "msg_value"
            )
            excluded_table.write(excluded_events, batch_id)
            hourly_counts = materialize(
                activity.hourly_counts(events.filter(on_time), previous_counts)
            )
        is_final = is_window_closed("hour_start", hourly_counts)
        closed_table.write(hourly_counts.filter(is_final).drop("newest"), batch_id)
        open_table.write(hourly_counts.filter(~is_final), batch_id)

    run.for_each_batch("closed_hours", messages, aggregate_batch)
    return closed_table.read()
