"""Build candidate pools: the restaurants in one city whose cuisines match one pattern.

A search is evaluated only against its own pool. Pool memberships grow with the number of patterns, so each
restaurant keeps one row with an array of them. A task matches each pattern once per distinct cuisine list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.search.patterns import CuisineListIndex
from forkline.plans.lookup import lookup_join
from forkline.plans.stored import materialize, materialize_with_stats
from forkline.settings import TILE_LISTINGS, TILE_SEARCHES
from forkline.sources.storage import scratch_folder
from forkline.sources.tables import write_table

POOL_KEYS = ["city", "pattern"]

_COLUMNS = ["restaurant_id", "name", "city", "cuisines", "rating", "cost", "votes"]
_MEMBER_COLUMNS = [column for column in _COLUMNS if column != "cuisines"]
_CITY_BUCKETS = 64


def explode_range(count_column: str) -> Column:
    """Generate one row per integer from 0 up to, but excluding, the value of `count_column`."""
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _city_bucket() -> Column:
    return F.pmod(F.hash("city"), F.lit(_CITY_BUCKETS))


@dataclass(frozen=True)
class Catalog:
    """Restaurants materialized with only the columns that searches need."""

    listings: DataFrame

    @classmethod
    def of(cls, restaurants: DataFrame | Catalog) -> Catalog:
        return (
            restaurants
            if isinstance(restaurants, Catalog)
            else cls(materialize(restaurants.select(*_COLUMNS)))
        )

    def members(self, searches: DataFrame) -> DataFrame:
        """Return restaurants with the `patterns` searched in their city that match their cuisines.

        A restaurant has multiple rows only if its city's patterns span several tiles: one per tile with a match.
        """
        spark = searches.sparkSession
        patterns = searches.select(*POOL_KEYS).distinct()
        listings = self.listings.dropna(subset="cuisines")
        num_shards = F.ceil(F.count("cuisines") / TILE_LISTINGS.of(spark)).alias(
            "shards"
        )
        num_blocks = F.ceil(F.count("pattern") / TILE_SEARCHES.of(spark)).alias(
            "blocks"
        )
        split_counts = (
            listings.unionByName(patterns, allowMissingColumns=True)
            .groupBy("city")
            .agg(num_shards, num_blocks)
        )
        split_counts = materialize_with_stats(
            split_counts.filter("shards > 0 AND blocks > 0")
        )

        listings = lookup_join(listings, split_counts, ["city"]).withColumn(
            "shard", F.pmod(F.xxhash64("restaurant_id"), "shards")
        )
        patterns = lookup_join(patterns, split_counts, ["city"]).withColumn(
            "block", F.pmod(F.xxhash64("pattern"), "blocks")
        )
        tile_keys = ["city", "shard", "block"]
        listings = listings.withColumn("block", explode_range("blocks")).drop(
            "shards", "blocks"
        )
        patterns = patterns.withColumn("shard", explode_range("shards")).select(
            *tile_keys, "pattern"
        )
        schema = listings.selectExpr(
            *_MEMBER_COLUMNS, "array(cuisines) AS patterns"
        ).schema
        tiles = listings.groupBy(*tile_keys).cogroup(patterns.groupBy(*tile_keys))
        return materialize(
            tiles.applyInArrow(_with_patterns, schema).filter("size(patterns) > 0")
        )


class BucketedCatalog:
    """A catalog bucketed by city, written once and reused across request batches."""

    def __init__(self, restaurants: DataFrame):
        bucketed = restaurants.select(*_COLUMNS, _city_bucket().alias("bucket")).hint(
            "rebalance", "bucket"
        )
        self._listings = write_table(
            bucketed, f"{scratch_folder(bucketed.sparkSession)}/rows", "bucket"
        )

    def around(self, requests: DataFrame) -> Catalog:
        """Return the catalog pruned to the buckets that contain the requested cities."""
        bucket_filter = F.col("bucket").isin(
            [bucket for bucket, in requests.select(_city_bucket()).distinct().collect()]
        )
        return Catalog(self._listings.filter(bucket_filter).drop("bucket"))


def _with_patterns(listings: pa.Table, patterns: pa.Table) -> pa.Table:
    cuisine_lists = listings["cuisines"].combine_chunks().dictionary_encode()
    search_patterns = patterns["pattern"].combine_chunks()
    index = CuisineListIndex(cuisine_lists.dictionary)
    matches = [
        np.flatnonzero(index.search(pattern)) for pattern in search_patterns.to_pylist()
    ]
    pattern_indices = np.repeat(np.arange(len(matches)), list(map(len, matches)))
    list_indices = np.concatenate([pattern_indices[:0], *matches])
    offsets = np.append(
        0, np.bincount(list_indices, minlength=len(cuisine_lists.dictionary)).cumsum()
    )
    matched_patterns = pa.ListArray.from_arrays(
        offsets,
        search_patterns.take(pattern_indices[np.argsort(list_indices, kind="stable")]),
    )
    return listings.select(_MEMBER_COLUMNS).append_column(
        "patterns", matched_patterns.take(cuisine_lists.indices)
    )
