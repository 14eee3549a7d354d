"""Incrementally maintain per-city aggregates from a stream of listing revisions.

A revision subtracts the restaurant's old metrics from its old city and adds the new metrics to its new
city, so a batch updates only the affected cities and the catalog is never re-aggregated.
Previous metrics are bucketed by restaurant id, and a batch reads only its own restaurants' buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.listings import is_clean, restaurant_columns
from forkline.operators.revisions import (
    to_baseline_catalog,
    is_valid_revision,
    latest_versions,
    get_superseding_revisions,
)
from forkline.plans.stored import materialize
from forkline.settings import BUCKET_ROWS
from forkline.sources.bucket_logs import BucketLog, collect_buckets
from forkline.streaming.run import StreamRun

_AVERAGED_COLUMNS = ("rating", "cost")
# Batch id of the initial listings load, which precedes the stream's first batch.
_INITIAL_LOAD = -1
_MAX_BUCKETS = 65_536


def refresh_city_ratings(
    listings: DataFrame, revisions: DataFrame, run: StreamRun
) -> DataFrame:
    """Maintain per-city sums in `city_sums`, and return each city's clean restaurant count and averages."""
    baseline = _with_listing_metrics(to_baseline_catalog(listings))
    city_sums = run.keyed_table("city_sums", ["city"])
    bucket_metadata = run.append_table("listing_buckets")
    is_first_run = city_sums.last_batch_id() is None
    if is_first_run:
        baseline = materialize(baseline)
        num_buckets = F.least(
            F.floor(F.count("*") / BUCKET_ROWS.of(run.spark)) + 1, F.lit(_MAX_BUCKETS)
        )
        bucket_metadata.write(baseline.agg(num_buckets.alias("buckets")), _INITIAL_LOAD)
    bucket = F.pmod(
        F.xxhash64("restaurant_id"), F.lit(bucket_metadata.read().first().buckets)
    )
    versions = BucketLog(
        run.spark,
        f"{run.output}/listing_versions",
        baseline.schema,
        bucket,
        latest_versions,
    )
    if is_first_run:
        versions.add(baseline, _INITIAL_LOAD)
        city_sums.upsert(
            _sum_by_city(_compute_city_deltas(baseline, "counted", 1)), _INITIAL_LOAD
        )

    def apply_revisions(batch: DataFrame, batch_id: int) -> None:
        valid_revisions = materialize(
            _with_listing_metrics(batch.filter(is_valid_revision()))
        )
        existing_versions = versions.read(
            collect_buckets(valid_revisions, bucket), before=batch_id
        )
        changes = materialize(
            get_superseding_revisions(existing_versions, valid_revisions)
        )
        versions.add(changes.drop("previous"), batch_id)
        deltas = _compute_city_deltas(changes, "counted", 1).unionByName(
            _compute_city_deltas(changes, "previous.counted", -1)
        )
        deltas = _sum_by_city(deltas)
        affected_cities = city_sums.read(before=batch_id).join(
            deltas, "city", "left_semi"
        )
        city_sums.upsert(_sum_by_city(affected_cities.unionByName(deltas)), batch_id)

    run.for_each_batch("city_sums", revisions, apply_revisions)
    averages = [
        (
            (F.col(f"{name}_sum").cast("double") + F.col(f"{name}_rest"))
            / F.col("restaurants")
        ).alias(f"avg_{name}")
        for name in _AVERAGED_COLUMNS
    ]
    return (
        city_sums.read()
        .filter("restaurants > 0")
        .select("city", "restaurants", *averages)
    )


def _with_listing_metrics(versions: DataFrame) -> DataFrame:
    """Return each listing version with its contribution to the city sums (`counted`), null if it is not clean."""
    metrics = F.when(
        is_clean(),
        F.struct(*restaurant_columns()).dropFields("name", "cuisines", "votes"),
    )
    return versions.select(
        "restaurant_id", "revision_id", "revised_at", metrics.alias("counted")
    )


def _compute_city_deltas(versions: DataFrame, metrics_col: str, sign: int) -> DataFrame:
    """Compute the deltas to the city sums from adding (+1) or retracting (-1) the versions.

    Sums use decimals so that retractions leave no rounding error. Any residual that the decimal
    type cannot represent is summed in a separate column.
    """
    delta_cols = []
    for name in _AVERAGED_COLUMNS:
        value = sign * F.col(name)
        decimal_value = F.zeroifnull(value.try_cast("decimal(24,9)"))
        delta_cols += [
            decimal_value.alias(f"{name}_sum"),
            (value - decimal_value.cast("double")).alias(f"{name}_rest"),
        ]
    metrics = versions.filter(F.col(metrics_col).isNotNull()).select(f"{metrics_col}.*")
    return metrics.select("city", F.lit(sign).alias("restaurants"), *delta_cols)


def _sum_by_city(df: DataFrame) -> DataFrame:
    return df.groupBy("city").agg(
        *(F.sum(name).alias(name) for name in df.columns if name != "city")
    )
