"""Data quality checks for listings: invalid values, duplicates, location outliers and inconsistent spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.geo import distance_km
from forkline.functions.numbers import is_integer, is_number, number
from forkline.functions.text import digest, folded, is_missing
from forkline.operators.listings import (
    COORDINATE_COLUMNS,
    MEASURE_COLUMNS,
    REJECTION_REASONS,
    rejection_reason,
)
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.running import middle_values
from forkline.plans.stored import materialize
from forkline.schemas import EXPORT_COLUMNS

_NUMERIC_COLUMNS = (*COORDINATE_COLUMNS.values(), *MEASURE_COLUMNS.values())
_DEDUP_COLUMNS = ("restaurant_name", "city", "address")


def profile_columns(listings: DataFrame) -> DataFrame:
    """Count each column's nulls, missing-value markers, non-numeric values and rows where only it is invalid."""

    def classify_value(column: str) -> Column:
        status = F.when(F.col(column).isNull(), "null").when(
            is_missing(column), "marker"
        )
        if column in _NUMERIC_COLUMNS:
            status = status.when(~is_number(column), "text")
        return status.otherwise("fine").alias(column)

    def is_invalid(column: str) -> Column:
        return (
            F.col(column) != "fine"
            if column in MEASURE_COLUMNS.values()
            else F.col(column).isin("null", "marker")
        )

    def count_listings_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    # Status combinations have low cardinality, so grouping by them first reduces the table to a few rows.
    status_counts = listings.groupBy(*map(classify_value, EXPORT_COLUMNS)).count()
    status_counts = status_counts.withColumn(
        "faults", sum(is_invalid(column).cast("int") for column in EXPORT_COLUMNS)
    )
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum("count")).alias("total_rows"),
            count_listings_where(F.col(column) == "null").alias("null_cells"),
            count_listings_where(F.col(column) == "marker").alias("marker_cells"),
            count_listings_where(F.col(column) == "text").alias("non_numbers"),
            count_listings_where(is_invalid(column) & (F.col("faults") == 1)).alias(
                "only_fault"
            ),
        )
        for column in EXPORT_COLUMNS
    ]
    return status_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def compare_cleaning_rules(listings: DataFrame) -> DataFrame:
    """Parse each distinct rating, cost and votes string with all three cleaning rules and flag disagreements."""
    value_counts = (
        listings.unpivot([], list(MEASURE_COLUMNS.values()), "column_name", "raw_text")
        .dropna()
        .groupBy("column_name", "raw_text")
        .agg(F.count("*").alias("listing_count"))
    )
    parsed = value_counts.withColumns(
        {
            "coerced": number("raw_text"),
            "strip_comma": number("raw_text", "strip_comma"),
            "strip_all": number("raw_text", "strip_all"),
        }
    )
    return parsed.withColumn(
        "disagree", F.expr("NOT (coerced <=> strip_comma AND coerced <=> strip_all)")
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the type of each column in each export. A single non-numeric value makes the column a string."""
    cells = records.filter("complete").select(
        "file_id", F.posexplode(F.array(*EXPORT_COLUMNS)).alias("position", "cell")
    )
    counts = cells.groupBy("file_id", (F.col("position") + 1).alias("column_no")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("cell") != "").alias("filled_cells"),
        F.count_if(is_number("cell")).alias("number_cells"),
        F.count_if(is_integer("cell")).alias("integer_cells"),
    )
    non_empty_count = F.col("filled_cells")
    inferred_type = (
        F.when(
            (non_empty_count == 0) | (F.col("number_cells") < non_empty_count), "string"
        )
        .when(F.col("integer_cells") == non_empty_count, "integer")
        .otherwise("double")
    )
    return counts.withColumn("inferred_type", inferred_type).drop("integer_cells")


def build_delivery_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Report each delivered export's accepted and rejected record counts, and any earlier file it duplicates."""
    outcome = F.coalesce(rejection_reason(), F.lit("accepted"))
    outcomes = ["accepted", *REJECTION_REASONS]
    counts = (
        records.select("file_id", outcome.alias("outcome"))
        .groupBy("file_id")
        .pivot("outcome", outcomes)
        .count()
    )
    file_hashes = materialize(
        files.select("file_id", "delivered_at", digest("csv_bytes").alias("content"))
    )
    originals = top_per_group(file_hashes, ["content"], ["delivered_at", "file_id"], 1)
    return (
        lookup_join(
            file_hashes,
            originals.select("content", F.col("file_id").alias("original")),
            ["content"],
            "left",
        )
        .join(counts, "file_id", "left")
        .fillna(0, outcomes)
        .select(
            "file_id", *outcomes, F.nullif("original", "file_id").alias("repeats_file")
        )
    )


def find_duplicates(listings: DataFrame) -> DataFrame:
    """Find listings with the same name, city and address, ignoring case and spacing.

    Addresses can be very long, so only a SHA-256 digest of the three columns is shuffled.
    """
    # Normalized text contains no line feeds, so a line feed is a safe delimiter.
    dedup_key = digest(F.concat_ws("\n", *map(folded, _DEDUP_COLUMNS)))
    listing_keys = materialize(
        listings.filter(~is_missing(*_DEDUP_COLUMNS)).select(
            "restaurant_id", dedup_key.alias("place")
        )
    )
    duplicate_groups = (
        listing_keys.groupBy("place")
        .agg(F.min("restaurant_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return lookup_join(listing_keys, duplicate_groups, ["place"]).select(
        "restaurant_id",
        "first_id",
        "copies",
        (F.col("restaurant_id") == F.col("first_id")).alias("is_first"),
    )


def find_location_outliers(
    restaurants: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Find restaurants far from their city's centre, flagging those with `swapped` latitude and longitude.

    The centre is the lower median of each coordinate, which is robust to outliers and antimeridian wraparound.
    """
    geolocated = (
        restaurants.select("restaurant_id", "city", *COORDINATE_COLUMNS)
        .dropna()
        .filter("latitude != 0 OR longitude != 0")
    )
    geolocated = materialize(geolocated)
    city_centres = (
        middle_values(
            geolocated.unpivot("city", list(COORDINATE_COLUMNS), "axis", "degrees"),
            ["city", "axis"],
            "degrees",
        )
        .groupBy("city")
        .agg(
            *(
                F.min(F.when(F.col("axis") == axis, F.col("degrees"))).alias(
                    f"city_{axis}"
                )
                for axis in COORDINATE_COLUMNS
            )
        )
    )
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    centre = F.col("city_latitude"), F.col("city_longitude")
    return (
        lookup_join(geolocated, city_centres, ["city"])
        .filter(distance_km((latitude, longitude), centre) > radius_km)
        .select(
            *geolocated.columns,
            *centre,
            (distance_km((longitude, latitude), centre) <= radius_km).alias("swapped"),
        )
    )


def map_city_spellings(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Map each city spelling in listings or events to that city's most frequent spelling in listings."""
    listing_cities = listings.filter(~is_missing("city")).select(
        "city", F.lit(True).alias("listed")
    )
    event_cities = events.filter(F.col("city").isNotNull()).select(
        "city", F.lit(False).alias("listed")
    )
    spellings = materialize(
        listing_cities.unionByName(event_cities)
        .groupBy(F.col("city").alias("spelling"))
        .agg(
            F.count_if("listed").alias("listing_count"),
            F.count_if(~F.col("listed")).alias("event_count"),
        )
        .withColumn("folded", folded("spelling"))
    )
    canonical = top_per_group(
        spellings.filter("listing_count > 0"),
        ["folded"],
        [F.desc("listing_count"), "spelling"],
        1,
    )
    canonical = canonical.select("folded", F.col("spelling").alias("usual_city"))
    return lookup_join(spellings, canonical, ["folded"], "left").drop("folded")
