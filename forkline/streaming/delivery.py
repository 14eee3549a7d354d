"""Streaming check that each search request has a matching event on the topic.

Either side can arrive arbitrarily late. A stream-stream join would have to keep all rows in state,
and would pair every request for a popular search with every event for it. Instead, both sides are
stored in a time-bucketed table, with event counts aggregated by search and second. Each micro-batch
reads only the relevant buckets and evaluates only the affected requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators import delivery
from forkline.operators.events import decode, filter_by_kind
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import materialize
from forkline.schemas import RECOMMENDATION
from forkline.sources.bucket_logs import BucketLog, collect_buckets
from forkline.streaming.run import StreamRun

# Periods a year apart share a bucket, which bounds the bucket count even if many events have bad timestamps.
_PERIOD_SECONDS, _PERIODS = 8 * 3600, 3 * 366
# Maximum time difference between a new row and the requests it affects, or those requests' other events.
_LOOKUP_WINDOW_SECONDS = 2 * delivery.MATCH_WINDOW_SECONDS


def check_delivery(
    requests: DataFrame, messages: DataFrame, run: StreamRun
) -> DataFrame:
    """Upsert each request's matching event count and first event arrival time into `request_delivery`."""
    requests_df = delivery.prepare_requests(requests, RECOMMENDATION)
    events_df = filter_by_kind(
        decode(messages, delivery.INPUT_COLUMNS[RECOMMENDATION]), RECOMMENDATION
    )
    combined_df = requests_df.unionByName(
        delivery.prepare_logged_events(events_df, RECOMMENDATION),
        allowMissingColumns=True,
    )
    history = BucketLog(
        run.spark,
        f"{run.output}/search_history",
        _merged(combined_df).schema,
        _time_bucket(0),
        _merged,
    )
    delivery_table = run.keyed_table("request_delivery", ["request_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_rows_df = materialize(_merged(batch_df))
        history.add(new_rows_df, batch_id)
        buckets = collect_buckets(
            new_rows_df,
            F.explode(
                F.array(
                    _time_bucket(-_LOOKUP_WINDOW_SECONDS),
                    _time_bucket(_LOOKUP_WINDOW_SECONDS),
                )
            ),
        )
        delivery_table.upsert(
            _evaluate_affected_requests(
                new_rows_df,
                new_rows_df.unionByName(history.read(buckets, before=batch_id)),
            ),
            batch_id,
        )

    run.for_each_batch("request_delivery", combined_df, process_batch)
    return delivery_table.read()


def _time_bucket(offset_seconds: int) -> Column:
    """Return the bucket for a row's timestamp plus `offset_seconds`."""
    return F.pmod(
        F.floor((F.zeroifnull("second") + offset_seconds) / _PERIOD_SECONDS),
        F.lit(_PERIODS),
    )


def _merged(rows: DataFrame) -> DataFrame:
    return rows.groupBy("inputs", "second", "request_id").agg(
        *delivery.event_aggregates()
    )


def _evaluate_affected_requests(
    new_rows_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Compute delivery results for requests that are new or could match a new event."""
    affected_keys_df = new_rows_df.select(
        "inputs", delivery.explode_minute_buckets().alias("minute")
    ).distinct()
    requests_df = candidates_df.dropna(subset="request_id").select(
        "inputs", "second", "request_id"
    )
    requests_df = lookup_join(
        requests_df.withColumn("minute", delivery.minute_bucket()),
        affected_keys_df,
        delivery.JOIN_KEYS,
        "left_semi",
    )
    return delivery.match_requests_to_events(
        requests_df, candidates_df.filter("events > 0").drop("request_id")
    ).drop("asked")
