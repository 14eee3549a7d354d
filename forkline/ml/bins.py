"""Binning of votes and cost to define candidate splits for tree models."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.ml.datasets import FEATURES
from forkline.plans.running import running_max, running_total, value_positions

BIN_COLUMNS = [f"{name}_bin" for name in FEATURES]


def fit_bins(df: DataFrame, max_bins: int) -> Bucketizer:
    """Bin each feature as Spark's tree learners do, but using exact counts instead of a sample.

    Low-cardinality features get one bin per value. Otherwise a value starts the next bin if its midpoint
    rank exceeds that bin's quantile, so bins spanned by a very frequent value are reallocated to later values.
    """
    partition_cols = ["feature"]
    order_cols = ["value"]
    positions = value_positions(
        df.unpivot([], FEATURES, "feature", "value"), partition_cols, "value"
    )
    quantile_bins = positions.selectExpr(
        *partition_cols,
        *order_cols,
        f"ceil((before + count / 2) * {max_bins} / overall) - 1 AS level",
    )
    ranked_df = running_total(
        quantile_bins, partition_cols, order_cols, F.lit(1)
    ).selectExpr(
        *partition_cols,
        *order_cols,
        "before AS place",
        f"if(overall > {max_bins}, before - level, 0) AS surplus",
    )
    bin_index = F.expr("place - greatest(before, surplus, 0) AS bin")
    bin_ranges = running_max(
        ranked_df, partition_cols, order_cols, F.col("surplus")
    ).groupBy(*partition_cols, bin_index)
    bin_ranges = sorted(
        bin_ranges.agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        ).collect()
    )

    def compute_splits(feature: str) -> list[float]:
        # Trees send a value equal to the threshold left, whereas a Bucketizer bucket includes its lower bound.
        adjacent_bins = pairwise(
            bin_range for bin_range in bin_ranges if bin_range.feature == feature
        )
        edges = {
            math.nextafter(lower.high / 2 + upper.low / 2, upper.low)
            for lower, upper in adjacent_bins
        }
        return [-math.inf, *sorted(edges or [0.0]), math.inf]

    return Bucketizer(
        splitsArray=[*map(compute_splits, FEATURES)],
        inputCols=FEATURES,
        outputCols=BIN_COLUMNS,
        handleInvalid="keep",
    )
