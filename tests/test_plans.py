"""Test that the shared query plan helpers are correct on the small and large input paths and handle key skew."""

from __future__ import annotations

from random import Random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from forkline.ml.datasets import with_unit_deviation
from forkline.operators.insights import analytics_page, home_page
from forkline.plans.copies import deduplicate_locally
from forkline.plans.lookup import lookup_join
from forkline.plans.ranking import first_value, top_n, top_per_group
from forkline.plans.running import (
    split_into_ordered_slices,
    percentile_ranks,
    running_max,
)
from forkline.plans.stored import materialize_with_stats
from forkline.settings import BROADCAST_BYTES
from tests.support import (
    assert_same_rows,
    configured,
    get_physical_plan,
    make_restaurant_rows,
    make_restaurants,
    collect_rows,
    make_text_df,
)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third have key 0 and a third have a null key."""
    return spark.range(30_000, numPartitions=4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def labels(spark):
    return spark.range(0, 20_000, 2).selectExpr("id AS key", "string(id) AS label")


def max_partition_size(df) -> int:
    return max(
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, labels, either_size, how):
    expected = skewed.join(labels, "key", how)
    assert_same_rows(
        collect_rows(lookup_join(skewed, labels, ["key"], how), *expected.columns),
        collect_rows(expected),
    )


@pytest.mark.parametrize(
    "extra", ["array(map('k', id))", "parse_json(string(id))", "id"]
)
def test_salted_lookup_join_preserves_columns_of_any_type_and_name(
    skewed, labels, as_if_large, extra
):
    facts = skewed.withColumn("odd.name", F.expr(extra))
    assert (
        lookup_join(facts, labels, ["key"], "left")
        .agg(F.count("`odd.name`"))
        .first()[0]
        == 30_000
    )


def test_lookup_join_broadcasts_small_table(skewed, labels):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, labels, ["key"])
    )


def test_lookup_join_salts_hot_and_null_keys_when_it_cannot_broadcast(
    spark, skewed, labels, as_if_large
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = lookup_join(skewed, labels, ["key"], "left")
        assert "SortMergeJoin" in get_physical_plan(joined)
        assert max_partition_size(joined) < 9_000


def test_percentile_ranks_match_pandas(spark, either_size):
    rng = Random(1)
    overrides = [
        {"city": rng.choice("AAAB"), "votes": rng.choice([0, 0, rng.randrange(60)])}
        for _ in range(300)
    ]
    expected = pd.DataFrame(make_restaurant_rows([*overrides, {"city": "Lone"}]))
    expected["pct"] = expected.groupby("city")["votes"].rank(pct=True)
    ranks = percentile_ranks(
        make_restaurants(spark, [*overrides, {"city": "Lone"}]), ["city"], "votes"
    )
    assert_same_rows(
        collect_rows(ranks),
        expected[["city", "votes", "pct"]].drop_duplicates().values.tolist(),
    )


def test_running_max_propagates_across_slices(spark, either_size):
    values = [(n * 37) % 101 for n in range(100)]
    df = spark.range(100).selectExpr("'all' AS scope", "id", "id * 37 % 101 AS value")
    expected = [(n, max(values[:n], default=None), max(values)) for n in range(100)]
    assert_same_rows(
        collect_rows(
            running_max(df, ["scope"], ["id"], F.col("value")),
            "id",
            "before",
            "overall",
        ),
        expected,
    )


def test_large_group_is_split_into_slices(skewed, as_if_large):
    sliced, partition_cols = split_into_ordered_slices(
        skewed.withColumn("scope", F.lit("all")), ["scope"], ["id"]
    )
    assert (
        max(
            count for *_, count in collect_rows(sliced.groupBy(*partition_cols).count())
        )
        < 3_000
    )


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    result = top_per_group(
        skewed.where("key = 0 OR key IS NULL"), ["key"], [F.desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_physical_plan(result)
    assert_same_rows(
        collect_rows(result),
        [(29_997, 0, 1), (29_994, 0, 2), (29_999, None, 1), (29_996, None, 2)],
    )


def test_top_n_avoids_global_sort(skewed):
    result = top_n(skewed.select("id"), [F.desc("id")], 2)
    assert "TakeOrderedAndProject" in get_physical_plan(result)
    assert collect_rows(result) == [(1, 29_999), (2, 29_998)]


def test_first_value_of_empty_input_is_null(spark):
    assert collect_rows(
        spark.range(1).select(first_value(spark.range(0), "id", ["id"]))
    ) == [(None,)]


def test_materialize_reports_row_count_size_and_metrics(spark):
    df = make_text_df(spark, ["x" * 5_000, None]).withColumn(
        "twice", F.array("text", "text")
    )
    result = materialize_with_stats(df, filled=F.count("text"))
    assert (result.count, result.figures) == (2, {"filled": 1})
    assert 15_000 < result.bytes < 15_200


def test_small_aggregate_of_large_table_is_broadcast(spark, skewed):
    with configured(
        spark, {BROADCAST_BYTES.key: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        large_table = materialize_with_stats(skewed)
        summary = large_table.summary(
            large_table.rows.where("key = 0").groupBy("key").count()
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(skewed, summary, ["key"])
        )


def test_materialize_reports_stats_for_empty_result(skewed, labels):
    result = materialize_with_stats(
        skewed.where("string(id) = 'x'").groupBy("key").count().join(labels, "key"),
        most=F.max("count"),
    )
    assert (result.count, result.bytes, result.figures, collect_rows(result.rows)) == (
        0,
        0,
        {"most": None},
        [],
    )


def test_deduplicates_within_partitions_without_shuffle(skewed):
    deduplicated = deduplicate_locally(
        skewed.select("key").where("key = 0 OR key IS NULL")
    )
    assert "Exchange" not in get_physical_plan(deduplicated)
    assert_same_rows(collect_rows(deduplicated), [(0,), (None,)] * 4)


@pytest.mark.parametrize("operator", [home_page, analytics_page, with_unit_deviation])
def test_restaurants_are_scanned_once(spark, operator):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = make_restaurants(spark, [{"votes": n} for n in range(50)])
    assert operator(df.mapInArrow(count_rows, df.schema)).collect()
    assert rows_scanned.value == 50
