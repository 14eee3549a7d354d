"""Report jobs. Each writes its rankings to a single table partitioned by `section`."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forkline.operators import insights
from forkline.operators.graph import structure
from forkline.sources.tables import write_table


def insights_report(listings: DataFrame, output: str) -> DataFrame:
    """Write the top-rated cities and cuisine lists, and register the source rows as the temp view `restaurants`."""
    coerced_df = insights.coerce_listing_numbers(listings)
    coerced_df.createOrReplaceTempView("restaurants")
    return write_table(
        insights.rank_by_rating(coerced_df),
        f"{output}/insights_report",
        partition_by="section",
    )


def cuisine_report(listings: DataFrame, output: str) -> DataFrame:
    """Write the three rankings of individual cuisines."""
    return write_table(
        insights.rank_cuisines(listings),
        f"{output}/cuisine_report",
        partition_by="section",
    )


def graph_report(listings: DataFrame, output: str) -> DataFrame:
    """Write the six rankings of the city-to-cuisine graph."""
    rankings_df = structure.compute_rankings(structure.build_listing_edges(listings))
    return write_table(rankings_df, f"{output}/graph_report", partition_by="section")
