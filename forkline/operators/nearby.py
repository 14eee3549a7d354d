"""Exact k-nearest-neighbour search for restaurants within each city.

A fixed-resolution grid would degrade to all-pairs comparison in a dense city centre. Instead, each
restaurant gets a search radius (`reach`) guaranteed to contain its nearest neighbours, and probes
only grid cells of about that size, so the cost scales with restaurant count rather than density.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.geo import to_cartesian, squared_chord_to_km, z_order
from forkline.plans.lookup import lookup_join, prepare_lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.running import split_into_ordered_slices
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats
from forkline.settings import WINDOW_ROWS

_LOCATION_KEYS = ["city", "latitude", "longitude"]
_AXES = ("x", "y", "z")
# Distances are compared to the millimetre, so a neighbour slightly further away can still tie.
_RESOLUTION_KM = 1e-6
# The refinement ratio between consecutive grid levels, and the maximum number of cells a search radius can overlap.
_GRID_REFINEMENT_FACTOR = 4.0
_MAX_GRID_CELLS = 3**3


def find_nearest_neighbours(
    restaurants: DataFrame, count: int = 3, radius_km: float = 2.0
) -> DataFrame:
    """Return up to `count` nearest neighbours per restaurant within the radius, breaking ties by lowest id.

    Restaurants with out-of-range coordinates, or at (0, 0), which means unknown, are excluded.
    """
    has_valid_coordinates = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"
    geolocated = materialize(
        restaurants.filter(has_valid_coordinates).select(
            "restaurant_id", *_LOCATION_KEYS
        )
    )

    # Only the first count + 1 restaurants at a location can be selected as neighbours.
    # Any surplus restaurants there have the same neighbours as the last one retained.
    sites = top_per_group(geolocated, _LOCATION_KEYS, ["restaurant_id"], count + 1)
    sites = _with_search_radius(
        sites.withColumn("is_last", F.col("rank_no") > count).drop("rank_no"),
        count,
        radius_km,
    )

    # Collect each city's grid levels and the locations that hit the cap in a single pass.
    last_site_columns = (
        F.when(F.col("is_last"), F.col(name)).alias(name)
        for name in ("restaurant_id", "latitude", "longitude")
    )
    site_summary = materialize_with_stats(
        sites.rows.select("city", "level", *last_site_columns).distinct()
    )
    city_levels = site_summary.rows.groupBy("city").agg(
        F.collect_set("level").alias("levels")
    )
    capped_locations = site_summary.rows.selectExpr(
        "restaurant_id AS last_id", *_LOCATION_KEYS
    ).dropna(subset="last_id")
    surplus = lookup_join(
        geolocated, site_summary.summary(capped_locations), _LOCATION_KEYS
    ).filter("restaurant_id > last_id")

    distance_order = [F.rint(F.col("distance_km") / _RESOLUTION_KM), "neighbour_id"]
    nearest = top_per_group(
        _join_nearby_sites(sites, city_levels, radius_km),
        ["restaurant_id"],
        distance_order,
        count,
    )
    nearest = _copy_neighbours_to_surplus(
        nearest, materialize(surplus.select("last_id", "restaurant_id"))
    )
    return nearest.select("restaurant_id", "rank_no", "neighbour_id", "distance_km")


def _copy_neighbours_to_surplus(nearest: DataFrame, surplus: DataFrame) -> DataFrame:
    """Add a copy of the neighbours of `last_id` for each surplus restaurant.

    Neighbours are copied in the task that ranks them, which avoids materialization and another shuffle.
    If a location has too many restaurants for one task, fall back to materializing them for a lookup join.
    """
    max_rows = WINDOW_ROWS.of(nearest.sparkSession)
    surplus_counts = materialize_with_stats(
        surplus.groupBy("last_id").count(),
        oversized=F.count_if(F.col("count") > max_rows),
    )
    if surplus_counts.figures["oversized"]:
        nearest = materialize(nearest)
        shared_neighbours = lookup_join(
            nearest.withColumnRenamed("restaurant_id", "last_id"),
            surplus_counts,
            ["last_id"],
            "left_semi",
        )
        return nearest.unionByName(
            lookup_join(surplus, shared_neighbours, ["last_id"]).drop("last_id")
        )

    id_mapping = surplus.unionByName(
        surplus_counts.rows.selectExpr("last_id", "last_id AS restaurant_id")
    )
    expanded = nearest.withColumnRenamed("restaurant_id", "last_id").join(
        id_mapping, "last_id", "left"
    )
    return expanded.withColumn(
        "restaurant_id", F.coalesce("restaurant_id", "last_id")
    ).drop("last_id")


def _squared_chord(other_point: Sequence[Column]) -> Column:
    deltas = [
        F.col(axis) - coordinate
        for axis, coordinate in zip(_AXES, other_point, strict=True)
    ]
    return sum(delta * delta for delta in deltas)


def _with_search_radius(
    sites: DataFrame, count: int, radius_km: float
) -> MaterializedTable:
    """Bound each site's search radius using adjacent sites on a Z-order curve, and assign its grid level.

    Any `count` other sites give a valid upper bound; Z-ordering only tightens it.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    sort_keys = ["curve", "restaurant_id"]
    sites, partition_keys = split_into_ordered_slices(
        sites.withColumn("curve", z_order(latitude, longitude)), ["city"], sort_keys
    )
    window = Window.partitionBy(*partition_keys).orderBy(*sort_keys)
    offsets = [offset for offset in range(-count, count + 1) if offset]
    squared_chords = [
        _squared_chord([F.lag(axis, offset).over(window) for axis in _AXES])
        for offset in offsets
    ]
    squared_chords = F.sort_array(
        F.array(
            *(
                F.coalesce(squared_chord, F.lit(radius_km**2))
                for squared_chord in squared_chords
            )
        )
    )
    search_radius = (
        F.least(F.sqrt(squared_chords[count - 1]), F.lit(radius_km))
        + 2 * _RESOLUTION_KM
    )
    return materialize_with_stats(
        sites.withColumns(to_cartesian(latitude, longitude))
        .select(
            "restaurant_id", *_LOCATION_KEYS, "is_last", search_radius.alias("reach")
        )
        .withColumn(
            "level",
            F.greatest(
                F.floor(F.log(_GRID_REFINEMENT_FACTOR, radius_km / F.col("reach"))),
                F.lit(0),
            ),
        )
    )


def _join_nearby_sites(
    sites: MaterializedTable, city_levels: DataFrame, radius_km: float
) -> DataFrame:
    """Pair each site with others in its search radius by joining on grid cells about twice that wide or wider."""
    cell_width = 2 * radius_km / F.pow(F.lit(_GRID_REFINEMENT_FACTOR), "level")
    cartesian_sites = sites.rows.withColumns(
        to_cartesian(F.col("latitude"), F.col("longitude"))
    )

    probes = cartesian_sites
    for axis in _AXES:
        min_cell, max_cell = (
            F.floor((F.col(axis) + sign * F.col("reach")) / cell_width)
            for sign in (-1, 1)
        )
        probes = probes.withColumn(
            f"cube_{axis}", F.explode(F.sequence(min_cell, max_cell))
        )
    cell_key = F.xxhash64("level", *(f"cube_{axis}" for axis in _AXES))
    probes = probes.select(
        cell_key.alias("cube"), "city", "restaurant_id", *_AXES, "reach"
    )

    neighbours = (
        lookup_join(cartesian_sites, city_levels, ["city"])
        .withColumn("level", F.explode("levels"))
        .select(
            F.xxhash64(
                "level", *(F.floor(F.col(axis) / cell_width) for axis in _AXES)
            ).alias("cube"),
            "city",
            F.col("restaurant_id").alias("neighbour_id"),
            *(F.col(axis).alias(f"neighbour_{axis}") for axis in _AXES),
        )
    )
    squared_chord = _squared_chord([F.col(f"neighbour_{axis}") for axis in _AXES])
    return (
        prepare_lookup_join(
            neighbours, ["cube", "city"], _MAX_GRID_CELLS * sites.bytes
        )(probes)
        .filter(
            (squared_chord <= F.col("reach") * F.col("reach"))
            & (F.col("neighbour_id") != F.col("restaurant_id"))
        )
        .select(
            "restaurant_id",
            "neighbour_id",
            squared_chord_to_km(squared_chord).alias("distance_km"),
        )
        .filter(F.col("distance_km") <= radius_km)
    )
