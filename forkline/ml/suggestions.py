"""Suggest cuisines that a city does not offer but is likely to rate highly.

The mean rating of a city-cuisine edge is modelled as the global mean plus a city effect, a cuisine effect
and a neighborhood term (`taste`): the weighted residual in the cities with the most similar cuisine mix (Koren 2008).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.functions.numbers import round_for_ranking
from forkline.ml.datasets import SEED, rmse
from forkline.operators.graph.similarity import similar_cities
from forkline.operators.listings import aggregate_cuisine_supply
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import top_per_group
from forkline.plans.running import with_row_number
from forkline.plans.stored import MaterializedTable, materialize, materialize_with_stats

_EDGE_KEYS = ["city", "cuisine"]
# Regularization: shrink effects and `taste` towards 0 by adding this many pseudo-edges with zero residual.
_PRIOR = 3


@dataclass(frozen=True)
class CuisinePreferenceModel:
    """City-cuisine rating model. `tastes` only has rows for cuisines rated in a similar city; the rest default to 0."""

    mean: float
    cities: MaterializedTable
    cuisines: MaterializedTable
    tastes: MaterializedTable

    @classmethod
    def fit(cls, edges: DataFrame, similar_cities: DataFrame) -> CuisinePreferenceModel:
        """Fit on `edges` (`city`, `cuisine`, mean `rating`) and `similar_cities` (`city`, `other_city`, `similarity`)."""
        global_mean = edges.agg(round_for_ranking(F.avg("rating"))).first()[0]
        if global_mean is None:
            raise ValueError("There are no rated restaurants to learn from.")
        residuals = edges.withColumn("residual", F.col("rating") - global_mean)
        effects = []
        for key in _EDGE_KEYS:
            effect = round_for_ranking(F.sum("residual") / (F.count("*") + _PRIOR))
            effects.append(
                materialize_with_stats(
                    residuals.groupBy(key).agg(effect.alias(f"{key}_effect"))
                )
            )
            updated_residual = F.col("residual") - F.col(f"{key}_effect")
            residuals = lookup_join(residuals, effects[-1], [key]).withColumn(
                "residual", updated_residual
            )

        # Pack each peer city's residuals into one row for the shuffle; explode them only in the aggregating task.
        residual_list = F.collect_list(F.struct("cuisine", "residual")).alias(
            "residuals"
        )
        city_residuals = residuals.groupBy(F.col("city").alias("other_city")).agg(
            residual_list
        )
        city_residuals = city_residuals.select(
            "other_city", "residuals.cuisine", "residuals.residual"
        )
        # A broadcast join preserves the partitioning by city, in which case Spark skips the second shuffle.
        peer_residuals = lookup_join(
            materialize(similar_cities).repartition("city"),
            city_residuals,
            ["other_city"],
        ).repartition("city")
        peer_residuals = peer_residuals.select(
            "city", "similarity", F.inline(F.arrays_zip("cuisine", "residual"))
        )
        weighted_residual = F.sum(F.col("similarity") * F.col("residual")) / (
            F.sum("similarity") + _PRIOR
        )
        tastes = peer_residuals.groupBy(*_EDGE_KEYS).agg(
            round_for_ranking(weighted_residual).alias("taste"),
            F.count("*").alias("peer_cities"),
        )
        return cls(global_mean, *effects, materialize_with_stats(tastes))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `expected_rating` and its supporting `peer_cities` count. Unseen cities and cuisines have zero effect."""
        scored = self._with_expectation(
            lookup_join(pairs, self.tastes, _EDGE_KEYS, "left")
        )
        return scored.select(
            *pairs.columns,
            "expected_rating",
            F.zeroifnull("peer_cities").alias("peer_cities"),
        )

    def contenders(self, offered_pairs: DataFrame, limit: int) -> DataFrame:
        """Return the pairs not yet offered that could rank in a city's top `limit`, at most `2 * limit` per city.

        Cuisines without a `taste` term rank in the same order in every city. Besides its top candidates with that
        term, a city therefore needs only the first `limit` in the global ranking that it neither offers nor has a term for.
        """
        cuisine_effects = lookup_join(
            offered_pairs.select("cuisine").distinct(),
            self.cuisines,
            ["cuisine"],
            "left",
        )
        global_ranking = with_row_number(
            cuisine_effects.withColumn("deficit", -F.zeroifnull("cuisine_effect")),
            [],
            ["deficit", "cuisine"],
        )
        global_ranking = materialize_with_stats(
            global_ranking.select("rank_no", "cuisine")
        )
        pairs_with_taste = self.tastes.rows.selectExpr(
            *_EDGE_KEYS, "taste", "true AS is_lacking"
        )
        known_pairs = (
            pairs_with_taste.union(
                offered_pairs.selectExpr(*_EDGE_KEYS, "NULL", "false")
            )
            .repartition("city")
            .groupBy(*_EDGE_KEYS)
        )
        known_pairs = known_pairs.agg(
            F.max("taste").alias("taste"), F.every("is_lacking").alias("is_lacking")
        )
        scored = lookup_join(
            self._with_expectation(known_pairs), global_ranking, ["cuisine"], "left"
        )

        peer_candidates = F.collect_list(
            F.when(F.col("is_lacking"), F.struct(-F.col("expected_rating"), "cuisine"))
        )
        unseen_ranks = F.array_except(
            F.sequence(F.lit(1), F.count("*") + limit), F.collect_list("rank_no")
        )
        candidate_aggs = F.slice(F.sort_array(peer_candidates), 1, limit).alias(
            "tasted"
        ), F.slice(unseen_ranks, 1, limit).alias("untried")
        city_candidates = materialize(scored.groupBy("city").agg(*candidate_aggs))
        global_candidates = lookup_join(
            city_candidates.select("city", F.explode("untried").alias("rank_no")),
            global_ranking,
            ["rank_no"],
        )
        return global_candidates.select(*_EDGE_KEYS).union(
            city_candidates.select("city", F.explode("tasted.cuisine"))
        )

    def _with_expectation(self, pairs: DataFrame) -> DataFrame:
        """Add `expected_rating` to city-cuisine pairs that already have a `taste` column."""
        with_effects = lookup_join(
            lookup_join(pairs, self.cities, ["city"], "left"),
            self.cuisines,
            ["cuisine"],
            "left",
        )
        expected_rating = sum(
            map(F.zeroifnull, ("city_effect", "cuisine_effect", "taste")),
            F.lit(self.mean),
        )
        return with_effects.withColumn(
            "expected_rating", round_for_ranking(expected_rating)
        )


def suggest_cuisines(restaurants: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` known cuisines that each city does not offer, ranked by expected rating.

    `peer_cities` is the number of similar cities that rate the cuisine. 10% of the edges are held out as a
    test set; every row reports the test RMSE and the baseline RMSE of always predicting the mean.
    """
    supply = materialize(
        aggregate_cuisine_supply(
            restaurants.withColumn("rating", F.expr("if(rating > 0, rating, NULL)"))
        )
    )
    offered_pairs = supply.select(*_EDGE_KEYS, F.col("restaurants").alias("weight"))
    rated_edges = supply.select(
        *_EDGE_KEYS, F.col("avg_rating").alias("rating")
    ).filter("rating IS NOT NULL")
    rated_edges = rated_edges.withColumn(
        "is_test", F.pmod(F.xxhash64(F.lit(SEED), *_EDGE_KEYS), F.lit(10)) == 0
    )
    model = CuisinePreferenceModel.fit(
        rated_edges.filter("NOT is_test"), similar_cities(offered_pairs)
    )
    candidates = model.contenders(offered_pairs, limit).withColumn(
        "is_test", F.lit(False)
    )
    predictions = materialize(
        model.predict(
            rated_edges.filter("is_test").unionByName(
                candidates, allowMissingColumns=True
            )
        )
    )
    metrics = predictions.agg(
        F.struct(
            rmse("expected_rating").alias("test_rmse"),
            rmse(F.lit(model.mean)).alias("baseline_rmse"),
        )
    )
    scored_candidates = predictions.filter("NOT is_test")
    return top_per_group(
        scored_candidates, ["city"], [F.desc("expected_rating"), "cuisine"], limit
    ).select(
        "city",
        "rank_no",
        "cuisine",
        "expected_rating",
        "peer_cities",
        F.inline(F.array(metrics.scalar())),
    )
