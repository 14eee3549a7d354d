"""Labelled datasets and train/test splits for the rating models."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.operators.listings import with_measure
from forkline.plans.stored import MaterializedTable, materialize_with_stats

SEED = 42
FEATURES = ["votes", "cost"]

# The training partition count grows with the square root of the row count, until partitions reach the maximum size.
_FEWEST_PER_TASK = 1_200
_MOST_PER_TASK = 2_000_000


def labelled_listings(listings: DataFrame) -> DataFrame:
    """Select raw listings with a rating, votes and a cost (commas allowed). Other columns are not validated."""
    return (
        listings.transform(with_measure, "rating")
        .transform(with_measure, "votes")
        .transform(with_measure, "cost", "strip_comma")
        .select("restaurant_id", "rating", *FEATURES)
    )


def with_unit_deviation(rows: DataFrame) -> DataFrame:
    """Add `scaled_<feature>`: each feature divided by its sample standard deviation, or 0 if that is zero or null."""
    table = materialize_with_stats(
        rows, **{name: F.stddev_samp(name) for name in FEATURES}
    )
    scaled_cols = {
        f"scaled_{name}": F.try_divide(name, F.lit(table.figures[name]).cast("double"))
        for name in FEATURES
    }
    return table.rows.withColumns(scaled_cols).fillna(0.0, list(scaled_cols))


@contextmanager
def in_fixed_order(
    examples: MaterializedTable, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Cache the examples with deterministic partitioning and ordering so seeded training is reproducible."""
    num_partitions = max(
        math.sqrt(examples.count / _FEWEST_PER_TASK), examples.count / _MOST_PER_TASK
    )
    sorted_df = examples.rows.repartition(
        math.ceil(num_partitions), *keys
    ).sortWithinPartitions(*keys)
    try:
        yield sorted_df.persist()
    finally:
        sorted_df.unpersist()


def assign_fold(num_folds: int) -> Column:
    """Assign a fold from 1 to `num_folds` by hashing the id, so it is stable across repartitioning and retries."""
    return (
        F.pmod(F.xxhash64(F.lit(SEED), "restaurant_id"), F.lit(num_folds)) + 1
    ).cast("int")


def with_test_split(rows: DataFrame) -> DataFrame:
    """Flag a pseudorandom 20% of the rows as `is_test`."""
    return rows.withColumn("is_test", assign_fold(5) == 1)


def get_training_split(rows: DataFrame) -> DataFrame:
    """Return the 80% of rows that `with_test_split` does not flag as test data."""
    return with_test_split(rows).filter("NOT is_test")


def rmse(prediction: Column | str, condition: Column | str = "is_test") -> Column:
    """Return an aggregate expression for the root mean squared error against `rating` where `condition` is true."""
    prediction, condition = (
        F.col(value) if isinstance(value, str) else value
        for value in (prediction, condition)
    )
    return F.sqrt(F.avg(F.when(condition, F.pow(prediction - F.col("rating"), 2))))
