"""Top-N selection over a whole table or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_no`.

    For limits up to 1000, Spark also applies the limit before the shuffle (a partial WindowGroupLimit),
    so even a very large group shuffles only a few rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= limit)


def top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top `limit` rows, numbered from 1 in `rank_no`. Each task keeps only a bounded heap."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def first_value(df: DataFrame, value_col: str, order_by: Order) -> Column:
    """Return the first row's `value_col` as a scalar subquery, which is null if the table is empty."""
    return df.orderBy(*order_by).limit(1).select(value_col).scalar()
