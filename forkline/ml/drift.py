"""Feature drift between prediction requests and the restaurant training data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forkline.functions.times import utc_day
from forkline.ml.datasets import FEATURES
from forkline.plans.running import value_positions


def compute_input_drift(
    requests: DataFrame, restaurants: DataFrame, num_quantiles: int = 10
) -> DataFrame:
    """Compute the request count, out-of-range count and population stability index (PSI) per day and feature.

    `restaurants` defines the reference range, and its exact quantiles define the bin edges. A value on an edge
    falls into the lower bin. Add-one smoothing is applied to both distributions so no bin is empty.
    """
    positions = value_positions(
        restaurants.unpivot([], FEATURES, "feature", "value"), ["feature"], "value"
    )
    positions = positions.withColumn("reached", F.col("before") + F.col("count"))
    is_cut = F.exists(
        F.sequence(F.lit(1), F.lit(num_quantiles - 1)),
        lambda i: (i * F.col("overall")).between(
            F.col("before") * num_quantiles + 1, F.col("reached") * num_quantiles
        ),
    )
    # Collect only the cut points, minimum and maximum: about a dozen rows per feature.
    boundaries = (
        positions.withColumn("is_cut", is_cut)
        .filter("is_cut OR before = 0 OR reached = overall")
        .collect()
    )

    request_features = requests.distinct().select(
        utc_day("requested_at").alias("day"), "votes", F.expr("cost_for_two AS cost")
    )
    metric_exprs = [
        _drift_metrics(
            name, sorted(row for row in boundaries if row.feature == name)
        ).alias(name)
        for name in FEATURES
    ]
    daily_metrics = (
        request_features.filter(F.lit(bool(boundaries)))
        .groupBy("day")
        .agg(*metric_exprs)
    )
    return daily_metrics.select("day", F.inline(F.array(*FEATURES))).filter(
        "requests > 0"
    )


def _drift_metrics(feature: str, boundaries: list[Row]) -> Column:
    """Return an aggregate expression for a feature's daily drift metrics. `boundaries` must be sorted ascending."""
    value = F.col(feature)
    request_count = F.count(feature)
    cut_points = [row for row in boundaries if row.is_cut]
    min_value, max_value, reference_count = (
        (boundaries[0].value, boundaries[-1].value, boundaries[0].overall)
        if boundaries
        else (0, 0, 0)
    )

    def compute_proportions(cumulative_counts: list) -> list:
        return [
            (upper - lower + 1) / (cumulative_counts[-1] + len(cut_points) + 1)
            for lower, upper in pairwise(cumulative_counts)
        ]

    actual = compute_proportions(
        [0, *(F.count_if(value <= cut.value) for cut in cut_points), request_count]
    )
    expected = compute_proportions(
        [0, *(cut.reached for cut in cut_points), reference_count]
    )
    return F.struct(
        F.lit(feature).alias("feature"),
        request_count.alias("requests"),
        F.count_if(~value.between(min_value, max_value)).alias("out_of_range"),
        sum((p - q) * F.ln(p / q) for p, q in zip(actual, expected, strict=True)).alias(
            "psi"
        ),
    )
