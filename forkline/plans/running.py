"""Running aggregates and ranks over groups of any size.

A plain window sorts each group in a single task. Here a large table is first range-partitioned into
slices. Each slice is sorted independently, and only one summary row per slice is exchanged between them.
Group keys must not be null. Without keys, the whole table is one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forkline.plans.lookup import lookup_join
from forkline.plans.stored import materialize, materialize_with_stats
from forkline.settings import WINDOW_ROWS, shuffle_partitions

_SLICE_COLUMN = "_slice"
# A window hash-partitions slices across tasks, so the load is balanced only if each task gets several.
_SLICES_PER_TASK = 4


def split_into_ordered_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows and the partition columns that keep window partitions from growing too large.

    A small table is partitioned by the keys alone. A larger one also gets a slice id that increases
    with the sort order. The ids are materialized because range boundaries differ between runs.
    """
    table = materialize_with_stats(df)
    max_rows = WINDOW_ROWS.of(df.sparkSession)
    if table.count <= max_rows:
        return table.rows, list(keys)
    num_slices = _SLICES_PER_TASK * min(
        table.count // max(max_rows, 1) + 1, shuffle_partitions(df.sparkSession)
    )
    sliced = table.rows.repartitionByRange(num_slices, *keys, *order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    return materialize(sliced), [*keys, _SLICE_COLUMN]


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the sum of `value` over the group's preceding rows (`before`) and the whole group (`overall`)."""
    totals = _running_aggregate(
        df, keys, order_by, F.sum, value, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )
    return totals.withColumn("before", F.zeroifnull("before"))


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the maximum over preceding rows (`before`, null for the first row) and the whole group (`overall`)."""
    return _running_aggregate(df, keys, order_by, F.max, value, F.greatest)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number within each group as `rank_no`."""
    running_counts = running_total(df, keys, order_by, F.lit(1))
    return running_counts.withColumn("rank_no", F.col("before") + 1).drop(
        "before", "overall"
    )


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """For each group and distinct value, count the rows with an equal (`count`) and a lower (`before`) value."""
    return running_total(
        df.groupBy(*keys, value_col).count(), keys, [value_col], F.col("count")
    )


def percentile_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with ascending rank / group size in `<value_col>_pct`.

    Ties share their average rank: 10, 20, 20, 30 give 0.25, 0.625 and 1.
    """
    pct = (F.col("before") + (F.col("count") + 1) / 2) / F.col("overall")
    return value_positions(df, keys, value_col).select(
        *keys, value_col, pct.alias(f"{value_col}_pct")
    )


def middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's middle value, or both middle values if they differ. Their mean is the exact median."""
    is_middle = (F.col("overall") / 2).between(
        F.col("before"), F.col("before") + F.col("count")
    )
    return (
        value_positions(df, keys, value_col).filter(is_middle).select(*keys, value_col)
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    value: Column,
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    if not keys:
        return _running_aggregate(
            df.withColumn("_all", F.lit(0)),
            ["_all"],
            order_by,
            agg_func,
            value,
            merge_func,
        ).drop("_all")

    df, partition_cols = split_into_ordered_slices(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    local_running_agg = agg_func(value).over(
        _preceding_rows_window(partition_cols, order_by)
    )
    if _SLICE_COLUMN not in partition_cols:
        return df.withColumns(
            {"before": local_running_agg, "overall": agg_func(value).over(group_window)}
        )

    slice_summaries = df.groupBy(*partition_cols).agg(agg_func(value).alias("_summary"))
    prefix_aggregates = slice_summaries.select(
        *partition_cols,
        agg_func("_summary")
        .over(_preceding_rows_window(keys, [_SLICE_COLUMN]))
        .alias("_carried"),
        agg_func("_summary").over(group_window).alias("overall"),
    )
    joined = lookup_join(df, prefix_aggregates, partition_cols).withColumn(
        "before", local_running_agg
    )
    return joined.withColumn(
        "before", merge_func(F.col("_carried"), F.col("before"))
    ).drop(_SLICE_COLUMN, "_carried")
