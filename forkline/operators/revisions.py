"""Resolve the current version of each restaurant and detect changes between exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.numbers import number
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.running import running_max
from forkline.plans.stored import materialize_with_stats


def is_valid_revision() -> Column:
    """Check that a revision has a restaurant id and a timestamp to order by."""
    return F.col("restaurant_id").isNotNull() & F.col("revised_at").isNotNull()


def to_baseline_catalog(listings: DataFrame) -> DataFrame:
    """Convert listings to catalog rows with null version columns, so any revision supersedes them."""
    return listings.withColumns(
        {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_at": F.lit(None).cast("timestamp"),
        }
    )


def find_rating_changes(listings: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the revisions that changed a restaurant's rating, along with the previous rating.

    Exports without a parseable rating are skipped. A restaurant may have any number of revisions.
    """
    version_columns = ["revised_at", "revision_id"]
    rating = number("aggregate_rating").alias("rating")
    revised_ratings = materialize_with_stats(
        revisions.filter(is_valid_revision())
        .select("restaurant_id", *version_columns, rating)
        .distinct()
    )
    baseline_ratings = to_baseline_catalog(listings).select(
        "restaurant_id", *version_columns, rating
    )
    revised_ids = revised_ratings.summary(
        revised_ratings.rows.select("restaurant_id").distinct()
    )
    history = lookup_join(
        baseline_ratings, revised_ids, ["restaurant_id"], "left_semi"
    ).unionByName(revised_ratings.rows)
    return (
        running_max(
            history.dropna(subset="rating"),
            ["restaurant_id"],
            version_columns,
            F.struct(*version_columns, "rating"),
        )
        .select(
            "restaurant_id",
            "revision_id",
            "revised_at",
            F.col("before.rating").alias("previous_rating"),
            "rating",
        )
        .filter("rating != previous_rating")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row for each restaurant, breaking ties by highest revision id."""
    return top_per_group(
        versions, ["restaurant_id"], [F.desc("revised_at"), F.desc("revision_id")], 1
    ).drop("rank_no")


def get_superseding_revisions(catalog: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each restaurant's latest revision if it is newer than the catalog row.

    Versions are ordered by export time, then revision id, so arrival order and duplicates have no
    effect. `previous` holds the catalog row being replaced, and is null for a new restaurant.
    Only the latest catalog row of each revised restaurant is joined.
    """
    latest = materialize_with_stats(
        latest_versions(revisions.filter(is_valid_revision()))
    )
    affected_rows = lookup_join(
        catalog,
        latest.summary(latest.rows.select("restaurant_id")),
        ["restaurant_id"],
        "left_semi",
    )
    previous = latest_versions(affected_rows).select(
        "restaurant_id", F.struct("*").alias("previous")
    )
    is_newer = F.struct("revised_at", "revision_id") > F.struct(
        "previous.revised_at", "previous.revision_id"
    )
    return latest.rows.join(previous, "restaurant_id", "left").filter(
        F.col("previous.revised_at").isNull() | is_newer
    )
