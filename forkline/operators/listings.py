"""Validate raw listings, whose columns are all strings, and convert them to typed restaurant records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.evaluation import evaluate_once
from forkline.functions.numbers import (
    CleaningRule,
    clean_numeric_text,
    is_number,
    number,
)
from forkline.functions.text import (
    distinct_cuisines,
    is_missing,
    split_cuisines,
    null_if_missing,
)
from forkline.schemas import EXPORT_COLUMNS

# Mappings from restaurant columns to their source columns in the raw listings.
TEXT_COLUMNS = {"name": "restaurant_name", "city": "city", "cuisines": "cuisines"}
MEASURE_COLUMNS = {
    "rating": "aggregate_rating",
    "cost": "average_cost_for_two",
    "votes": "votes",
}
COORDINATE_COLUMNS = {"latitude": "latitude", "longitude": "longitude"}

# Reasons for rejecting an export record, in order of precedence.
REJECTION_REASONS = ("foreign_header", "cell_count", "missing_cell", "not_a_number")


def is_clean() -> Column:
    """Check that all nine listing fields are present and that rating, cost and votes are numeric."""
    non_measure_columns = [
        column for column in EXPORT_COLUMNS if column not in MEASURE_COLUMNS.values()
    ]
    return ~is_missing(*non_measure_columns) & is_number(*MEASURE_COLUMNS.values())


def rejection_reason() -> Column:
    """Return the first reason an export record fails validation, or null if it is valid."""
    conditions = (
        F.size("lacking") > 0,
        ~F.col("complete"),
        F.col("has_gap"),
        ~is_number(*MEASURE_COLUMNS.values()),
    )
    return F.coalesce(
        *(
            F.when(condition, reason)
            for condition, reason in zip(conditions, REJECTION_REASONS, strict=True)
        )
    )


def restaurant_columns() -> list[Column]:
    """Return the name, city, cuisines, rating, cost and votes columns for listings that are already validated."""
    text_columns = [
        F.expr(f"{source} AS {name}") for name, source in TEXT_COLUMNS.items()
    ]
    return text_columns + [
        F.expr(f"try_cast({source} AS DOUBLE) AS {name}")
        for name, source in MEASURE_COLUMNS.items()
    ]


def clean_restaurants(listings: DataFrame) -> DataFrame:
    """Parse listings strictly, dropping invalid rows. Most operators take the result as `restaurants`.

    Duplicate listings are kept. Unparseable coordinates become null.
    """
    coordinates = [
        number(source).alias(name) for name, source in COORDINATE_COLUMNS.items()
    ]
    return listings.filter(is_clean()).select(
        "restaurant_id", *restaurant_columns(), *coordinates
    )


def rated_listings(listings: DataFrame) -> DataFrame:
    """Parse listings leniently, keeping every row with a non-missing raw rating. Unparseable values become null."""
    typed_columns = {
        name: null_if_missing(source) for name, source in TEXT_COLUMNS.items()
    }
    typed_columns |= {
        name: number(source)
        for name, source in (MEASURE_COLUMNS | COORDINATE_COLUMNS).items()
    }
    return (
        listings.filter(~is_missing("aggregate_rating"))
        .withColumns(typed_columns)
        .select("restaurant_id", *typed_columns)
    )


def with_measure(
    listings: DataFrame, measure: str, cleaning: CleaningRule = "coerce"
) -> DataFrame:
    """Add `measure` ('rating', 'cost' or 'votes') as a double, dropping rows where it is not numeric after cleaning."""
    cleaned_text = clean_numeric_text(MEASURE_COLUMNS[measure], cleaning)
    listings = listings.withColumn(
        measure, cleaned_text if cleaning == "coerce" else evaluate_once(cleaned_text)
    )
    return listings.filter(is_number(measure)).withColumn(
        measure, F.col(measure).try_cast("double")
    )


def with_features(restaurants: DataFrame) -> DataFrame:
    """Build the app's restaurant table: drop the coordinates and add cost per vote and vote-weighted rating."""
    return restaurants.drop(*COORDINATE_COLUMNS).selectExpr(
        "*",
        "try_divide(cost, votes + 1) AS cost_per_vote",
        "rating * votes AS rating_weighted",
    )


def explode_cuisine_lists(listings: DataFrame) -> DataFrame:
    """Explode cuisine lists into one row per element, for listings whose raw rating and votes are present.

    A listing without cuisines keeps one row, with a null cuisine.
    """
    cleaned_columns = {
        column: null_if_missing(column) for column in ("city", "cuisines")
    }
    return (
        listings.filter(~is_missing("aggregate_rating", "votes"))
        .withColumns({**cleaned_columns, "rating": number("aggregate_rating")})
        .select(
            "restaurant_id",
            "city",
            "rating",
            F.posexplode_outer(split_cuisines("cuisines")),
        )
        .selectExpr(
            "restaurant_id",
            "coalesce(pos, 0) + 1 AS piece_no",
            "col AS cuisine",
            "city",
            "rating",
        )
    )


def explode_distinct_cuisines(restaurants: DataFrame) -> DataFrame:
    """Explode each restaurant into one row per distinct `cuisine` that it serves."""
    return restaurants.withColumn(
        "cuisine", F.explode(distinct_cuisines("cuisines"))
    ).drop("cuisines")


def aggregate_cuisine_supply(restaurants: DataFrame) -> DataFrame:
    """Compute the restaurant count and mean rating per city and cuisine."""
    return (
        explode_distinct_cuisines(restaurants)
        .groupBy("city", "cuisine")
        .agg(F.count("*").alias("restaurants"), F.avg("rating").alias("avg_rating"))
    )
