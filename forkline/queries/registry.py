"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forkline.queries import catalog, dashboard, graph, models, serving, streams, topic
from forkline.sources.tables import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (catalog, dashboard, graph, serving, models, topic, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on `data_dir`, writing the result to `<output>/<name>` if `output` is set."""
    if name not in QUERIES:
        raise ValueError(f"There is no query named {name!r}.")
    result = QUERIES[name](spark, data_dir)
    return write_table(result, f"{output}/{name}") if output else result
