"""Train/holdout split and bounded, deterministic sampling of quality labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS, HELD_OUT_FOLD = 4, 2


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% held out for model evaluation. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def sample_labels(labels_df: DataFrame, max_rows: int) -> DataFrame:
    """Return `doc_id` and `quality` for at most `max_rows` documents, sampled by a hash of the id.

    Rows with a null id or a quality other than 0 or 1 are dropped. Conflicting labels resolve to the minimum.
    """
    valid_df = labels_df.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    return (
        valid_df.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )


def with_texts(sample_df: DataFrame, documents_df: DataFrame) -> DataFrame:
    """Join one full `text` to each sample row, dropping unmatched rows. The sample must be small enough to broadcast."""
    matched_df = documents_df.select("doc_id", "text").join(
        F.broadcast(sample_df), "doc_id"
    )
    return matched_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text"))
