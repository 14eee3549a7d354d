"""Recommendations, match counts and exposure metrics.

A restaurant matches a request if the city is identical, the cost is within the budget, the rating meets
the minimum, and its cuisines contain a match for the requested cuisine as a case-sensitive Python
regular expression. An invalid expression matches nothing. Rows with the same request id are duplicates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.numbers import round_for_ranking
from forkline.operators.listings import explode_distinct_cuisines
from forkline.operators.search import in_tile
from forkline.operators.search.pools import Catalog
from forkline.operators.search.requests import (
    distinct_searches,
    is_answerable,
    with_search_keys,
)
from forkline.operators.search.scoring import score
from forkline.operators.search.tiles import (
    FILTER_KEYS,
    WHOLE_POOL_BAND,
    Tiles,
    assign_tiles,
)
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.running import percentile_ranks
from forkline.plans.stored import materialize, materialize_with_stats

# The results page reports up to 20 results and displays 15. The defaults are its initial slider values.
RESULT_LIMIT = 20
SHOWN_LIMIT = 15
DEFAULT_BUDGET = 1000
DEFAULT_MIN_RATING = 3.5

_LIMITS_SCHEMA = "city string, pattern string, top_cost double, least_rating double"


def recommend(
    requests: DataFrame, restaurants: DataFrame | Catalog, limit: int = RESULT_LIMIT
) -> DataFrame:
    """Return each request's top matches, scored by rating and by vote percentile among its matches."""
    requests = with_search_keys(requests).distinct()
    searches = materialize_with_stats(distinct_searches(requests))
    tiles = assign_tiles(Catalog.of(restaurants).members(searches.rows), searches)
    request_filters = tiles.with_limits(requests).select("request_id", *FILTER_KEYS)
    return lookup_join(
        request_filters, _rank_matches(tiles, limit), FILTER_KEYS
    ).select(
        "request_id",
        "rank_no",
        "restaurant_id",
        "name",
        "rating",
        "cost",
        "votes",
        "votes_pct",
        "score",
        (F.col("rank_no") <= SHOWN_LIMIT).alias("shown"),
    )


def with_result_pages(requests: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Deduplicate requests and add the displayed `restaurant_ids` and the reported `results` count."""
    shown = F.collect_list(F.when(F.col("shown"), F.struct("rank_no", "restaurant_id")))
    pages = recommendations.groupBy("request_id").agg(
        F.sort_array(shown)["restaurant_id"].alias("restaurant_ids"),
        F.count("*").alias("results"),
    )
    return (
        requests.distinct()
        .join(pages, "request_id", "left")
        .withColumns(
            {
                "restaurant_ids": F.coalesce("restaurant_ids", F.array()),
                "results": F.zeroifnull("results"),
            }
        )
    )


def with_match_summary(requests: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add match statistics to rows that have city, budget, min_rating and cuisine columns.

    `matches` counts restaurants that pass all filters, `in_range` ignores the cuisine filter, and
    `candidates` applies only city and cuisine. `needed_budget` is the lowest cost among candidates that
    meet the minimum rating, and `reachable_rating` is the highest rating among candidates within budget.
    """
    requests = materialize(with_search_keys(requests))
    any_cuisine = requests.withColumn("pattern", F.lit(""))
    searches = materialize_with_stats(distinct_searches(requests.union(any_cuisine)))
    tiles = assign_tiles(
        _ignoring_votes(Catalog.of(_without_names(restaurants)).members(searches.rows)),
        searches,
    )
    summaries = materialize_with_stats(
        _summarize_tiles(tiles)
        .groupBy(*FILTER_KEYS)
        .agg(
            F.sum("matches").alias("matches"),
            F.sum("candidates").alias("candidates"),
            F.min("needed_budget").alias("needed_budget"),
            F.max("reachable_rating").alias("reachable_rating"),
        )
    )
    in_range = summaries.bounding(
        summaries.rows.select(*FILTER_KEYS, F.col("matches").alias("in_range"))
    )
    with_in_range = lookup_join(
        tiles.with_limits(any_cuisine), in_range, FILTER_KEYS, "left"
    )
    with_summaries = lookup_join(
        tiles.with_limits(with_search_keys(with_in_range)),
        summaries,
        FILTER_KEYS,
        "left",
    )
    return with_summaries.fillna(0, ["in_range", "matches", "candidates"]).drop(
        "top_cost", "least_rating"
    )


def count_matches(requests: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count the restaurants that match each request, with and without the cuisine filter."""
    return with_match_summary(requests.distinct(), restaurants).select(
        "request_id",
        "in_range",
        "matches",
        F.least("matches", F.lit(RESULT_LIMIT)).alias("results"),
    )


def suggest_fallbacks(requests: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Suggest a budget or minimum rating that would yield results for each complete request with no matches."""
    return (
        with_match_summary(requests.filter(is_answerable()).distinct(), restaurants)
        .filter("matches = 0")
        .select("request_id", "candidates", "needed_budget", "reachable_rating")
    )


def compute_exposure(requests: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count how often each restaurant is matched, shown and ranked first, omitting those never matched."""
    searches = materialize_with_stats(
        distinct_searches(with_search_keys(requests).distinct())
    )
    tiles = assign_tiles(
        Catalog.of(_without_names(restaurants)).members(searches.rows), searches
    )
    keys = ["restaurant_id", "city"]
    matched = tiles.apply(
        in_tile.count_requests,
        f"{tiles.listings.select(*keys).schema.toDDL()}, times_matched long",
    )
    shown = _rank_matches(tiles, SHOWN_LIMIT).select(*keys, "requests", "rank_no")
    return (
        matched.unionByName(shown, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("times_matched").alias("times_matched"),
            F.sum("requests").alias("times_shown"),
            F.sum(F.when(F.col("rank_no") == 1, F.col("requests"))).alias(
                "times_first"
            ),
            (F.sum(F.col("rank_no") * F.col("requests")) / F.sum("requests")).alias(
                "avg_rank"
            ),
        )
        .fillna(0, ["times_shown", "times_first"])
    )


def build_default_recommendations(
    restaurants: DataFrame,
    budget: float = DEFAULT_BUDGET,
    min_rating: float = DEFAULT_MIN_RATING,
) -> DataFrame:
    """Build recommendations for every city and individual cuisine at a fixed budget and minimum rating."""
    group_keys = ["city", "cuisine"]
    eligible = restaurants.filter(
        (F.col("cost") <= budget) & (F.col("rating") >= min_rating)
    )
    candidates = materialize(
        explode_distinct_cuisines(eligible).select(
            *group_keys, "restaurant_id", "rating", "votes"
        )
    )
    with_percentiles = lookup_join(
        candidates,
        percentile_ranks(candidates, group_keys, "votes"),
        [*group_keys, "votes"],
    )
    return _top_by_score(with_percentiles, group_keys, RESULT_LIMIT).select(
        *group_keys, "rank_no", "restaurant_id", "score"
    )


def _top_by_score(matches: DataFrame, keys: list[str], limit: int) -> DataFrame:
    scored = matches.withColumn("score", score(F.col("rating"), F.col("votes_pct")))
    return top_per_group(
        scored, keys, [round_for_ranking("score").desc(), "restaurant_id"], limit
    )


def _without_names(restaurants: DataFrame) -> DataFrame:
    """Blank out `name`, the widest listing column, to avoid shuffling it when the output does not need it."""
    return restaurants.withColumn("name", F.lit(""))


def _ignoring_votes(members: DataFrame) -> DataFrame:
    """Zero out `votes` so that a large city needs only one band. Match counts do not depend on votes."""
    return members.withColumn("votes", F.lit(0.0))


def _summarize_tiles(tiles: Tiles) -> DataFrame:
    metrics_schema = (
        "matches long, candidates long, needed_budget double, reachable_rating double"
    )
    return tiles.apply(
        in_tile.summarize, f"{_LIMITS_SCHEMA}, band long, {metrics_schema}"
    )


def _rank_matches(tiles: Tiles, limit: int) -> DataFrame:
    """Return the top `limit` matches for each search by merging its top matches from each tile."""
    searches = tiles.searches.withColumns(
        {name: F.lit(0).cast("bigint") for name in ("total", "lower", "tied")}
    )
    if tiles.any_divided:
        candidate_bands = _prune_bands(_with_band_offsets(tiles), limit)
        searches = materialize(
            searches.filter(F.col("band") == WHOLE_POOL_BAND).unionByName(
                candidate_bands
            )
        )
    listing_schema = tiles.listings.select(*in_tile.RESULT_COLUMNS).schema.toDDL()
    top_per_tile = replace(tiles, searches=searches).apply(
        lambda tile_listings, tile_searches: in_tile.select_top_listings(
            tile_listings, tile_searches, limit
        ),
        f"{_LIMITS_SCHEMA}, requests long, {listing_schema}, votes_pct double",
    )
    return _top_by_score(top_per_tile, FILTER_KEYS, limit)


def _with_band_offsets(tiles: Tiles) -> DataFrame:
    """Return per-band searches of split pools, with the counts that convert local ranks to pool-wide ranks."""
    is_split = F.col("band") != WHOLE_POOL_BAND
    split_tiles = replace(
        tiles,
        listings=tiles.listings.filter(is_split),
        searches=tiles.searches.filter(is_split),
    )
    agg_exprs = F.sum("matches").alias("matches"), F.max("reachable_rating").alias(
        "best_rating"
    )
    band_stats = (
        _summarize_tiles(split_tiles)
        .filter("matches > 0")
        .groupBy(*FILTER_KEYS, "band")
        .agg(*agg_exprs)
    )
    search_window = Window.partitionBy(*FILTER_KEYS)
    return split_tiles.searches.join(band_stats, [*FILTER_KEYS, "band"]).select(
        *split_tiles.searches.columns,
        "matches",
        "best_rating",
        F.sum("matches").over(search_window).alias("total"),
        (F.sum("matches").over(search_window.orderBy("band")) - F.col("matches")).alias(
            "lower"
        ),
        F.when(F.col("shards") > 1, F.col("matches")).otherwise(0).alias("tied"),
    )


def _prune_bands(search_bands: DataFrame, limit: int) -> DataFrame:
    """Drop a band from a search if `limit` other bands each contain a match that outscores all of its matches."""
    lower_bound, upper_bound = (
        round_for_ranking(score(F.col("best_rating"), F.expr(pct)))
        for pct in ("lower / total", "(lower + matches) / total")
    )
    search_window = Window.partitionBy(*FILTER_KEYS).orderBy(lower_bound.desc())
    threshold = F.nth_value(lower_bound, limit).over(
        search_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    candidate_bands = search_bands.withColumn("bar", threshold).filter(
        F.col("bar").isNull() | (upper_bound >= F.col("bar"))
    )
    return candidate_bands.drop("bar", "matches", "best_rating")
