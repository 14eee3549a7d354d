"""Reconcile requests with the events that reached the topic. The app silently drops events when the broker is down.

Events have no request id, so an event matches a request if it has the same inputs and occurred within
a minute after it. A popular request can be made thousands of times a minute, so events are
pre-aggregated per second before they are joined to requests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.evaluation import evaluate_once
from forkline.functions.text import digest
from forkline.operators.events import NUMBER_FIELDS
from forkline.plans.lookup import lookup_join
from forkline.plans.running import running_total
from forkline.plans.stored import materialize_with_stats
from forkline.schemas import CHAT_QUERY, RATING_PREDICTION, RECOMMENDATION

# Request inputs that the app copies into the corresponding event.
INPUT_COLUMNS = {
    RECOMMENDATION: ("city", "budget", "min_rating"),
    RATING_PREDICTION: ("votes", "cost"),
    CHAT_QUERY: ("query",),
}
MATCH_WINDOW_SECONDS = 60
JOIN_KEYS = ["inputs", "minute"]


def _hash_inputs(kind: str) -> Column:
    """Hash the inputs into a null-safe join key. Adding 0.0 makes equal numbers serialize identically."""
    values = [
        (F.col(name) + 0.0).alias(name) if name in NUMBER_FIELDS else name
        for name in INPUT_COLUMNS[kind]
    ]
    return digest(F.to_json(F.struct(F.lit(kind).alias("kind"), *values)))


def prepare_requests(requests: DataFrame, kind: str) -> DataFrame:
    """Select each request's `inputs` hash, epoch `second` and id."""
    return requests.select(
        _hash_inputs(kind).alias("inputs"),
        F.unix_seconds("requested_at").alias("second"),
        "request_id",
    )


def prepare_logged_events(events: DataFrame, *kinds: str) -> DataFrame:
    """Select the `inputs` hash, epoch `second`, `events` count of 1 and `first_arrival` for events of the given kinds."""
    inputs_hash = F.coalesce(
        *(F.when(F.col("kind") == kind, _hash_inputs(kind)) for kind in kinds)
    )
    return events.filter(
        F.col("kind").isin(*kinds) & F.col("event_time").isNotNull()
    ).select(
        evaluate_once(inputs_hash).alias("inputs"),
        F.unix_seconds("event_time").alias("second"),
        F.lit(1).alias("events"),
        F.col("arrived_at").alias("first_arrival"),
    )


def event_aggregates() -> list[Column]:
    """Return the aggregates that merge rows from `prepare_logged_events`."""
    return [
        F.sum("events").alias("events"),
        F.min("first_arrival").alias("first_arrival"),
    ]


def minute_bucket() -> Column:
    return F.floor(F.col("second") / MATCH_WINDOW_SECONDS)


def explode_minute_buckets() -> Column:
    """Explode an event into its own and the previous minute bucket, since either can hold a matching request."""
    return F.explode(F.array(minute_bucket(), minute_bucket() - 1))


def match_requests_to_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Join prepared requests to prepared events and return each request's match count and earliest arrival time."""
    bucketed_requests = materialize_with_stats(
        requests.withColumn("minute", minute_bucket())
        .withColumnRenamed("second", "asked")
        .distinct()
    )
    request_keys = bucketed_requests.bounding(
        bucketed_requests.rows.select(*JOIN_KEYS).distinct()
    )
    events_per_second = (
        lookup_join(
            events.withColumn("minute", explode_minute_buckets()),
            request_keys,
            JOIN_KEYS,
            "left_semi",
        )
        .groupBy(*JOIN_KEYS, "second")
        .agg(*event_aggregates())
    )
    is_match = (F.col("second") - F.col("asked")).between(0, MATCH_WINDOW_SECONDS)
    match_count = F.sum(F.when(is_match, F.col("events")).otherwise(0))
    return (
        lookup_join(bucketed_requests.rows, events_per_second, JOIN_KEYS, "left")
        .groupBy("inputs", "request_id", "asked")
        .agg(
            match_count.alias("fitting_events"),
            (match_count > 0).alias("delivered"),
            F.min(F.when(is_match, F.col("first_arrival"))).alias("first_arrival"),
        )
        .drop("inputs")
    )


def detect_outages(
    searches: DataFrame, predictions: DataFrame, questions: DataFrame, events: DataFrame
) -> DataFrame:
    """Detect producer outages from the lost events of all three request kinds."""
    predictions = predictions.withColumnsRenamed(
        {"prediction_id": "request_id", "cost_for_two": "cost"}
    )
    questions = questions.selectExpr(
        "question_id AS request_id", "asked_at AS requested_at", "question AS query"
    )
    requests = (
        prepare_requests(searches, RECOMMENDATION)
        .unionByName(prepare_requests(predictions.dropna(), RATING_PREDICTION))
        .unionByName(prepare_requests(questions.filter("query != ''"), CHAT_QUERY))
    )
    return find_high_loss_periods(
        match_requests_to_events(
            requests, prepare_logged_events(events, *INPUT_COLUMNS)
        )
    )


def find_high_loss_periods(
    delivery_status: DataFrame,
    bucket_seconds: int = 900,
    significance_level: float = 0.01,
) -> DataFrame:
    """Find outage periods from requests with an `asked` epoch second and a `delivered` flag.

    A time bucket is unhealthy if most of its requests were lost, so a coincidental match has no effect even
    under heavy traffic. Unhealthy buckets with no healthy one between them form one period. A period is
    reported if baseline loss is expected to produce one as severe fewer than `significance_level` times across
    all buckets. Nothing is reported where traffic is too low to distinguish an outage from random loss.
    """
    lost_at = F.when(~F.col("delivered"), F.col("asked"))
    buckets = materialize_with_stats(
        delivery_status.dropna(subset="asked")
        .groupBy(F.floor(F.col("asked") / bucket_seconds).alias("slot"))
        .agg(F.count("*"), F.count(lost_at), F.min(lost_at), F.max(lost_at))
        .toDF("slot", "requests", "lost", "first", "last")
        .withColumn("good", F.col("lost") * 2 <= F.col("requests")),
        usual_loss=(F.zeroifnull(F.sum("lost")) + 1)
        / (F.zeroifnull(F.sum("requests")) + 2),
    )
    # Gaps and islands: unhealthy buckets preceded by the same number of healthy ones belong to one period.
    periods = (
        running_total(buckets.rows, [], ["slot"], F.col("good").cast("int"))
        .filter("NOT good")
        .groupBy("before")
        .agg(
            F.timestamp_seconds(F.min("first")).alias("first_lost"),
            F.timestamp_seconds(F.max("last")).alias("last_lost"),
            F.sum("lost").alias("lost_requests"),
            F.sum("requests").alias("requests"),
        )
    )

    def compute_log_ratio_term(count: Column, baseline_rate: float) -> Column:
        return F.zeroifnull(count * F.ln(count / F.col("requests") / baseline_rate))

    # Chernoff bound: the probability of this many losses at the baseline rate is at most exp(-log_likelihood_ratio).
    lost_count = F.col("lost_requests")
    baseline_loss_rate = buckets.figures["usual_loss"]
    log_likelihood_ratio = compute_log_ratio_term(
        lost_count, baseline_loss_rate
    ) + compute_log_ratio_term(F.col("requests") - lost_count, 1 - baseline_loss_rate)
    is_outage = (lost_count > baseline_loss_rate * F.col("requests")) & (
        log_likelihood_ratio >= math.log((buckets.count + 1) / significance_level)
    )
    return periods.filter(is_outage).drop("before")
