"""Deduplicate requests into searches, so that requests with the same filters are evaluated only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The picker option that disables the cuisine filter.
ANY_CUISINE = "All"

SEARCH_KEYS = ["city", "budget", "min_rating", "pattern"]


def with_search_keys(requests: DataFrame) -> DataFrame:
    """Add the `SEARCH_KEYS` columns to the requests. An empty pattern matches any text, so it filters nothing."""
    pattern = F.when(F.col("cuisine") != ANY_CUISINE, F.col("cuisine")).otherwise("")
    limits = {name: F.col(name).cast("double") for name in ("budget", "min_rating")}
    return requests.withColumns({**limits, "pattern": pattern})


def is_answerable() -> Column:
    """Check that a request has a city, budget and minimum rating. If any is missing, it matches nothing."""
    return F.expr(
        "city IS NOT NULL AND nanvl(budget, NULL) IS NOT NULL AND nanvl(min_rating, NULL) IS NOT NULL"
    )


def distinct_searches(requests: DataFrame) -> DataFrame:
    """Group answerable requests by their existing `SEARCH_KEYS` columns, with the count in `requests`."""
    return (
        requests.filter(is_answerable())
        .groupBy(*SEARCH_KEYS)
        .agg(F.count("*").alias("requests"))
    )
