"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap the expression in a generator so that it is not recomputed by each pushed-down filter."""
    return F.explode(F.array(expr))
