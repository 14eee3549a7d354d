"""Approximate nearest-neighbour search for cities by the cosine similarity of their cuisine mixes.

Cities with the same mix are deduplicated, keeping the first by name. A cheap approximate pass compares
cities that give a cuisine a similar weight. A city is resolved if its k-th similarity is within the
tolerance of 1. The rest go through an exact, blocked search. Each task computes the similarities between
two blocks and returns only each city's top k, so the full set of pairs is never shuffled.

During the search, cities and cuisines use integer IDs and each city's sparse vector is a single row,
which avoids shuffling one row per cuisine per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from forkline.functions.numbers import RANKING_DECIMALS, round_for_ranking
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.running import with_row_number, split_into_ordered_slices
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats
from forkline.settings import BLOCK_EDGES, shuffle_partitions

# These tune only the approximate pass. Poor candidates slow the search, but the tolerance still holds.
# Per cuisine, ordered by weight, a city is paired with the top _LEADERS cities and the _AHEAD preceding it.
_LEADERS, _AHEAD = 6, 16
# The pass keeps _BREADTH neighbours per requested neighbour, starting from _SEEDS candidates for each one kept.
_BREADTH, _SEEDS = 4, 3

_PAIR_KEYS = ["city", "other_city"]
# Cuisines served by at least this fraction of a block's cities use dense multiplication; rarer ones use a sparse join.
_COMMON_SHARE = 1 / 32
# Approximate number of similarities that a task holds in memory at a time.
_COSINES_PER_CHUNK = 1_000_000


def similar_cities(
    edges: DataFrame, limit: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Return each city's `limit` approximate nearest neighbours, with their exact cosine similarities.

    For every city and rank, the similarity is at most `tolerance` below that of the exact ranking.
    A city has fewer than `limit` neighbours only if fewer cities share a cuisine with it.
    """
    edges = materialize(edges.select("city", "cuisine", "weight"))
    search_width = _BREADTH * limit
    profiles = materialize_with_stats(_build_city_profiles(edges))
    mixes = _with_ordinal_ids(
        top_per_group(profiles.rows, ["mix"], ["city"], 1).drop("rank_no"), "city"
    )
    cuisines = _with_ordinal_ids(edges.select("cuisine").distinct(), "cuisine")
    indexed_edges = lookup_join(
        lookup_join(edges, mixes, ["city"]), cuisines, ["cuisine"]
    )
    normalized_edges = materialize_with_stats(
        indexed_edges.selectExpr(
            "city_no AS city", "cuisine_no AS cuisine", "weight / norm AS unit"
        )
    )
    sparse_vector = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("cuisine", "unit")))
    )
    vectors = materialize_with_stats(
        normalized_edges.rows.groupBy("city").agg(sparse_vector.alias("menu"))
    )
    members = lookup_join(
        profiles.rows.selectExpr("mix", "city AS member"), mixes, ["mix"]
    )
    members = members.selectExpr("city_no AS city", "member")
    # Keep limit + 1 cities per mix, because self-matches are filtered out later.
    top_members = materialize_with_stats(
        top_per_group(members, ["city"], ["member"], limit + 1).drop("rank_no")
    )

    approx_pairs = materialize(
        _top_similar_pairs(
            _compute_cosine_similarities(
                _generate_seed_candidates(normalized_edges, _SEEDS * search_width),
                mixes,
                vectors,
            ),
            search_width,
        )
    )
    resolved = approx_pairs.where(
        (F.col("rank_no") == limit) & (F.col("similarity") >= 1 - tolerance)
    )
    scored_pairs = _search_blocks(
        vectors.rows, normalized_edges.count, resolved, limit + 1
    ).unionByName(approx_pairs.drop("rank_no"))
    scored_pairs = (
        scored_pairs.repartition("city")
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("similarity").alias("similarity"))
    )
    mix_neighbours = materialize(_top_similar_pairs(scored_pairs, limit + 1))

    city_pairs = lookup_join(
        members,
        _expand_duplicate_mixes(mix_neighbours, top_members, limit + 1),
        ["city"],
    ).where("member != other_city")
    city_neighbours = _top_similar_pairs(
        city_pairs.selectExpr("member AS city", "other_city", "similarity"), limit
    )
    return city_neighbours.select("city", "rank_no", "other_city", "similarity")


def _build_city_profiles(edges: DataFrame) -> DataFrame:
    """Compute each city's L2 `norm`, cuisine count (`size`) and a `mix` hash shared by cities with proportional weights."""
    cities = edges.groupBy("city").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("norm"),
        F.max("weight").alias("heaviest"),
        F.sort_array(F.collect_list(F.struct("cuisine", "weight"))).alias("menu"),
    )
    scaled_weights = F.expr(
        "transform(menu, dish -> struct(dish.cuisine, dish.weight / heaviest AS share))"
    )
    return cities.select(
        "city",
        "norm",
        F.size("menu").alias("size"),
        F.sha2(F.to_json(scaled_weights), 256).alias("mix"),
    )


def _with_ordinal_ids(df: DataFrame, column: str) -> MaterializedTable:
    """Add an integer ID, `<column>_no`, that preserves the column's sort order and so breaks ties the same way."""
    return materialize_with_stats(
        with_row_number(df, [], [column]).selectExpr(
            *df.columns, f"int(rank_no) AS {column}_no"
        )
    )


def _expand_duplicate_mixes(
    mix_neighbours: DataFrame, top_members: MaterializedTable, limit: int
) -> DataFrame:
    """Return the `limit` most similar cities per mix, drawn from its own members and those of neighbouring mixes."""
    same_mix_cities = top_members.rows.withColumn("similarity", F.lit(1.0))
    other_mix_cities = lookup_join(
        mix_neighbours.where(F.col("rank_no") <= limit),
        top_members.bounding(_prefix_with_other(top_members.rows)),
        ["other_city"],
    )
    return _top_similar_pairs(
        same_mix_cities.union(
            other_mix_cities.select(*same_mix_cities.columns)
        ).withColumnRenamed("member", "other_city"),
        limit,
    )


def _prefix_with_other(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in ("city", *columns)})


def _top_similar_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    return top_per_group(
        pairs, ["city"], [round_for_ranking("similarity").desc(), "other_city"], limit
    )


def _generate_seed_candidates(
    normalized_edges: MaterializedTable, limit: int
) -> DataFrame:
    """Select each city's top candidates by partial dot product, using pairs from the per-cuisine weight rankings."""
    with_sort_key = normalized_edges.rows.withColumn(
        "lightness", -round_for_ranking("unit")
    )
    order = ["lightness", "city"]
    entries = F.collect_list(F.expr("struct(city AS key, unit AS value)"))
    top_cities = (
        top_per_group(with_sort_key, ["cuisine"], order, _LEADERS)
        .groupBy("cuisine")
        .agg(entries.alias("leaders"))
    )

    sliced, partition_keys = split_into_ordered_slices(
        with_sort_key, ["cuisine"], order
    )
    preceding_window = (
        Window.partitionBy(*partition_keys).orderBy(*order).rowsBetween(-_AHEAD, -1)
    )
    # A map of numbers takes far fewer bytes than an array of structs.
    with_preceding = sliced.select(
        *normalized_edges.rows.columns,
        F.map_from_entries(entries.over(preceding_window)).alias("ahead"),
    )
    by_city = lookup_join(
        with_preceding.repartition("city"),
        normalized_edges.summary(top_cities),
        ["cuisine"],
    )
    candidates = F.expr(
        "concat(map_entries(ahead), filter(leaders, leader -> NOT map_contains_key(ahead, leader.key)))"
    )
    pairs = by_city.select(
        "city", "unit", F.inline(candidates).alias("other_city", "other_unit")
    ).where("city != other_city")
    partial_similarity = F.sum(F.col("unit") * F.col("other_unit")).alias("similarity")
    return _top_similar_pairs(
        pairs.groupBy(*_PAIR_KEYS).agg(partial_similarity), limit
    ).select(*_PAIR_KEYS)


def _compute_cosine_similarities(
    pairs: DataFrame, mixes: MaterializedTable, vectors: MaterializedTable
) -> DataFrame:
    """Compute each pair's `similarity` and emit both directions. Only the smaller vector is shuffled per pair."""
    sizes = mixes.bounding(mixes.rows.selectExpr("city_no AS city", "size"))
    other_sizes = sizes.bounding(_prefix_with_other(sizes.rows, "size"))
    with_sizes = lookup_join(
        lookup_join(materialize(pairs), sizes, ["city"]), other_sizes, ["other_city"]
    )
    is_smaller = F.struct("size", "city") < F.struct(
        F.col("other_size").alias("size"), F.col("other_city").alias("city")
    )
    ordered_keys = (
        F.when(is_smaller, F.col(key)).otherwise(F.col(other_key)).alias(key)
        for key, other_key in (_PAIR_KEYS, reversed(_PAIR_KEYS))
    )
    # Pairs are small but expensive to score. Set the partition count so Spark does not coalesce them into one task.
    repartitioned = with_sizes.select(*ordered_keys).repartition(
        shuffle_partitions(pairs.sparkSession), *_PAIR_KEYS
    )
    with_smaller_vector = lookup_join(
        materialize(repartitioned.distinct()), vectors, ["city"]
    )
    with_both_vectors = lookup_join(
        with_smaller_vector,
        vectors.bounding(_prefix_with_other(vectors.rows, "menu")),
        ["other_city"],
    )
    products = "map_values(map_zip_with(menu, other_menu, (cuisine, one, other) -> one * other))"
    cosine = f"aggregate({products}, 0D, (total, product) -> total + coalesce(product, 0D)) AS similarity"
    both_directions = "stack(2, city, other_city, other_city, city) AS (one, other)"
    return (
        with_both_vectors.selectExpr(*_PAIR_KEYS, cosine)
        .selectExpr(both_directions, "similarity")
        .toDF(*_PAIR_KEYS, "similarity")
    )


def _search_blocks(
    vectors: DataFrame, edge_count: int, resolved: DataFrame, limit: int
) -> DataFrame:
    """Find each city's `limit` nearest neighbours in every block, skipping pairs where both cities are resolved."""
    spark = resolved.sparkSession
    num_blocks = math.ceil(
        max(
            edge_count / BLOCK_EDGES.of(spark),
            math.sqrt(spark.sparkContext.defaultParallelism),
        )
    )
    flagged = lookup_join(
        vectors, resolved.selectExpr("city", "true AS is_settled"), ["city"], "left"
    ).fillna(False)
    replicated = flagged.selectExpr(
        "*",
        f"city % {num_blocks}L AS home",
        f"explode(sequence(0L, {num_blocks - 1}L)) AS away",
    )

    def group_by_tile(query_block: str, candidate_block: str) -> GroupedData:
        tile = f"{query_block} * {num_blocks} + {candidate_block} AS tile"
        vector_exprs = "map_keys(menu) AS cuisine", "map_values(menu) AS unit"
        return replicated.selectExpr(
            tile, "city AS city", "is_settled AS is_settled", *vector_exprs
        ).groupBy("tile")

    def explode_to_edges(block: pd.DataFrame) -> pd.DataFrame:
        return block.explode(["cuisine", "unit"], ignore_index=True).astype(
            {"cuisine": int, "unit": float}
        )

    def compare_blocks(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        queries = explode_to_edges(queries)
        candidates = explode_to_edges(candidates)
        results = [
            *_top_k_in_block_pair(queries[~queries.is_settled], candidates, limit),
            *_top_k_in_block_pair(
                queries[queries.is_settled], candidates[~candidates.is_settled], limit
            ),
        ]
        return pd.concat(results) if results else pd.DataFrame()

    tiles = group_by_tile("home", "away").cogroup(group_by_tile("away", "home"))
    return tiles.applyInPandas(
        compare_blocks, "city int, other_city int, similarity double"
    )


def _top_k_in_block_pair(
    queries: pd.DataFrame, candidates: pd.DataFrame, limit: int
) -> Iterator[pd.DataFrame]:
    """Given the edges of two blocks, yield each query city's `limit` most similar candidates, in chunks of cities."""
    if queries.empty or candidates.empty:
        return
    (row_idx, query_cities), (col_idx, candidate_cities) = (
        pd.factorize(edges.city, sort=True) for edges in (queries, candidates)
    )
    cuisine_idx, cuisines = pd.factorize(candidates.cuisine, sort=True)
    queries = pd.DataFrame(
        {
            "place": row_idx,
            "cuisine": cuisines.get_indexer(queries.cuisine),
            "unit": queries.unit,
        }
    )
    candidates = pd.DataFrame(
        {"place": col_idx, "cuisine": cuisine_idx, "unit": candidates.unit}
    )
    common_cuisines = pd.Index(
        np.flatnonzero(
            np.bincount(cuisine_idx) >= _COMMON_SHARE * len(candidate_cities)
        )
    )

    def to_dense_matrix(edges: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros((edges.place.max() + 1, len(common_cuisines)))
        edges = edges[edges.cuisine.isin(common_cuisines)]
        matrix[edges.place, common_cuisines.get_indexer(edges.cuisine)] = edges.unit
        return matrix

    candidate_matrix = to_dense_matrix(candidates).T
    sparse_edges = candidates[~candidates.cuisine.isin(common_cuisines)]
    self_idx = candidate_cities.get_indexer(query_cities)
    chunk_size = math.ceil(_COSINES_PER_CHUNK / max(candidate_matrix.shape))
    kth = -min(limit, len(candidate_cities))
    for start, edges in queries.assign(place=row_idx % chunk_size).groupby(
        row_idx - row_idx % chunk_size
    ):
        cosines = to_dense_matrix(edges) @ candidate_matrix
        sparse_matches = edges.merge(sparse_edges, on="cuisine")
        chunk_self_idx = self_idx[start : start + chunk_size]
        np.add.at(
            cosines,
            (sparse_matches.place_x.to_numpy(), sparse_matches.place_y.to_numpy()),
            (sparse_matches.unit_x * sparse_matches.unit_y).to_numpy(),
        )
        cosines[chunk_self_idx >= 0, chunk_self_idx[chunk_self_idx >= 0]] = 0
        rounded = cosines.round(RANKING_DECIMALS)
        top_idx = np.nonzero(
            (rounded >= np.partition(rounded, kth)[:, [kth]]) & (cosines > 0)
        )
        query_idx, candidate_idx = np.array(top_idx)[
            :, np.lexsort((-rounded[top_idx], top_idx[0]))
        ]
        in_top_k = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < limit
        )
        query_idx = query_idx[in_top_k]
        candidate_idx = candidate_idx[in_top_k]
        pairs = pd.DataFrame(
            {
                "city": query_cities[start + query_idx],
                "other_city": candidate_cities[candidate_idx],
            }
        )
        yield pairs.assign(similarity=cosines[query_idx, candidate_idx])
