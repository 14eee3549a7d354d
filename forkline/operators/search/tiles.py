"""Partition the recommender's workload into tiles: bounded subsets of one city's listings and searches.

A listing is shuffled to its tile once, regardless of how many pools contain it. Most cities fit in one
tile. A large city's listings are range-partitioned by votes into `band`s, so a listing's vote rank is
its rank within the band plus the number of matches in lower bands. A vote count that would overflow a
band gets a dedicated band, in which all listings tie and are hash-partitioned across `shard`s.

A search in a large city is replicated to all of its tiles, so searches that accept the same costs and
ratings are merged first. Their number then scales with the distinct costs and ratings, not with traffic.
A small pool gets a dedicated tile instead when replicating its listings is cheaper than that fan-out.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.search.pools import POOL_KEYS, explode_range
from forkline.plans.lookup import lookup_join
from forkline.plans.running import running_max, value_positions
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats
from forkline.settings import TILE_LISTINGS, TILE_SEARCHES

# The columns that identify a search within a tile.
FILTER_KEYS = [*POOL_KEYS, "top_cost", "least_rating"]
WHOLE_POOL_BAND = -1

_UNSPLIT_DEFAULTS = {"band": WHOLE_POOL_BAND, "shards": 1, "blocks": 1}
_TILE_KEYS = ["city", "own_pool", "band", "shard", "block"]
# Running a search on one tile costs about as much as shuffling this many listings, as it returns a page of them.
_VISIT_ROWS = 20


@dataclass(frozen=True)
class Tiles:
    """Listings and searches (one row per search and band), both with `own_pool`, `band`, `shards` and `blocks`.

    `own_pool` is the pattern of a pool with a dedicated tile, or null for tiles shared by a city's pools.
    `with_limits` adds the `FILTER_KEYS` columns used to join searches or requests to their results.
    """

    listings: DataFrame
    searches: DataFrame
    with_limits: Callable[[DataFrame], DataFrame]
    any_divided: bool

    def apply(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func(listings, searches)` to every tile."""
        listings = self.listings.withColumn(
            "shard", F.pmod(F.xxhash64("restaurant_id"), "shards")
        )
        searches = self.searches.withColumn(
            "block", F.pmod(F.xxhash64(*FILTER_KEYS), "blocks")
        )
        listings = listings.withColumn("block", explode_range("blocks")).drop(
            "shards", "blocks"
        )
        searches = searches.withColumn("shard", explode_range("shards")).drop(
            "shards", "blocks"
        )
        return (
            listings.groupBy(*_TILE_KEYS)
            .cogroup(searches.groupBy(*_TILE_KEYS))
            .applyInArrow(func, schema)
        )


def assign_tiles(members: DataFrame, searches: MaterializedTable) -> Tiles:
    """Assign pool members and searches to tiles."""
    max_listings, max_searches = (
        setting.of(members.sparkSession) for setting in (TILE_LISTINGS, TILE_SEARCHES)
    )
    city_counts = _count_listings_and_searches(members, searches.rows, ["city"]).filter(
        f"listings > {max_listings} OR searches > {max_searches}"
    )
    large_cities = materialize_with_stats(
        city_counts.select(
            "city", F.ceil(F.col("listings") / max_listings).alias("tiles")
        )
    )
    if large_cities.count:
        return _split_large_pools(
            members, searches.rows, large_cities, max_listings, max_searches
        )

    def with_requested_limits(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"top_cost": F.col("budget"), "least_rating": F.col("min_rating")}
        )

    unsplit_cols = {
        name: F.lit(value).cast("bigint") for name, value in _UNSPLIT_DEFAULTS.items()
    }
    unsplit_cols["own_pool"] = F.lit(None).cast("string")
    return Tiles(
        members.withColumns(unsplit_cols),
        with_requested_limits(searches.rows).withColumns(unsplit_cols),
        with_requested_limits,
        False,
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _count_listings_and_searches(
    listings: DataFrame, searches: DataFrame, keys: list[str]
) -> DataFrame:
    grouped = _union_all(listings, searches).groupBy(*keys)
    return grouped.agg(
        F.count("restaurant_id").alias("listings"),
        F.count("requests").alias("searches"),
    )


def _split_large_pools(
    members: DataFrame,
    searches: DataFrame,
    large_cities: MaterializedTable,
    max_listings: int,
    max_searches: int,
) -> Tiles:
    large_city_listings, large_city_searches = (
        lookup_join(df, large_cities, ["city"], "left_semi")
        for df in (members, searches)
    )
    cost_limits = _tighten_limits(
        large_city_searches, "budget", large_city_listings, "cost", 1
    )
    rating_limits = _tighten_limits(
        large_city_searches, "min_rating", large_city_listings, "rating", -1
    )

    def with_limits(df: DataFrame) -> DataFrame:
        for limit_col, requested_col, lookup in (
            ("top_cost", "budget", cost_limits),
            ("least_rating", "min_rating", rating_limits),
        ):
            df = (
                lookup_join(df, lookup, ["city", requested_col], "left")
                .withColumn(limit_col, F.nvl("tight", requested_col))
                .drop("tight")
            )
        return df

    merged_searches = materialize(
        with_limits(searches)
        .groupBy(*FILTER_KEYS)
        .agg(F.sum("requests").alias("requests"))
    )
    pool_listings = large_city_listings.withColumn(
        "pattern", F.explode("patterns")
    ).withColumn("patterns", F.array("pattern"))
    small_pools = _count_listings_and_searches(
        pool_listings, merged_searches, POOL_KEYS
    ).filter(f"listings <= {max_listings} AND searches <= {max_searches}")
    pools_to_isolate = lookup_join(small_pools, large_cities, ["city"]).filter(
        f"listings < {_VISIT_ROWS} * searches * (tiles - 1)"
    )
    isolated_pools = materialize_with_stats(
        pools_to_isolate.select(*POOL_KEYS, F.col("pattern").alias("own_pool"))
    )

    shared_searches = lookup_join(
        merged_searches, isolated_pools, POOL_KEYS, "left_anti"
    )
    block_counts = shared_searches.groupBy("city").agg(
        F.ceil(F.count("*") / max_searches).alias("blocks")
    )
    bands = materialize_with_stats(
        _assign_vote_bands(
            lookup_join(
                large_city_listings,
                block_counts.join(large_cities.rows, "city"),
                ["city"],
            ),
            max_listings,
        )
    )
    city_bands = bands.summary(bands.rows.drop("votes").distinct())
    tiled_listings = _union_all(
        lookup_join(members, large_cities, ["city"], "left_anti"),
        lookup_join(large_city_listings, bands, ["city", "votes"]),
        lookup_join(pool_listings, isolated_pools, POOL_KEYS),
    )
    tiled_searches = _union_all(
        lookup_join(shared_searches, city_bands, ["city"], "left"),
        lookup_join(merged_searches, isolated_pools, POOL_KEYS),
    )
    return Tiles(
        tiled_listings.fillna(_UNSPLIT_DEFAULTS),
        materialize(tiled_searches.fillna(_UNSPLIT_DEFAULTS)),
        with_limits,
        any_divided=True,
    )


def _tighten_limits(
    searches: DataFrame, limit_col: str, listings: DataFrame, value_col: str, sign: int
) -> MaterializedTable:
    """Map each requested upper (+1) or lower (-1) limit to the city's closest listing value that satisfies it."""
    listing_values = listings.select(
        "city", (sign * F.col(value_col)).alias("value"), F.lit(False).alias("is_limit")
    )
    requested_limits = searches.select(
        "city", (sign * F.col(limit_col)).alias("value"), F.lit(True).alias("is_limit")
    )
    value_expr = F.when(~F.col("is_limit"), F.col("value"))
    with_running_max = running_max(
        listing_values.union(requested_limits).distinct(),
        ["city"],
        ["value", "is_limit"],
        value_expr,
    ).filter("is_limit")
    effective_limit = sign * F.coalesce("before", F.lit(-math.inf))
    return materialize_with_stats(
        with_running_max.select(
            "city",
            (sign * F.col("value")).alias(limit_col),
            effective_limit.alias("tight"),
        )
    )


def _assign_vote_bands(listings: DataFrame, bucket_size: int) -> DataFrame:
    """Assign a band to each city and vote count.

    A city's listings are ordered by votes and divided into buckets of `bucket_size` rows. Vote counts
    contained in bucket n form band 2n, and the one that crosses the bucket's end forms band 2n + 1.
    """
    first_bucket = F.floor(F.col("before") / bucket_size)
    last_bucket = F.floor((F.col("before") + F.col("count") - 1) / bucket_size)
    return value_positions(listings, ["city", "blocks"], "votes").select(
        "city",
        "votes",
        (2 * first_bucket + (last_bucket > first_bucket).cast("int")).alias("band"),
        F.ceil(F.col("count") / bucket_size).alias("shards"),
        "blocks",
    )
