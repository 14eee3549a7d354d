"""Jobs that build and maintain the stored restaurant tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.operators.listings import clean_restaurants, with_features
from forkline.operators.revisions import (
    to_baseline_catalog,
    is_valid_revision,
    get_superseding_revisions,
)
from forkline.schemas import EXPORT_COLUMNS
from forkline.sources.batch_tables import KeyedTable
from forkline.sources.tables import write_table


def prepare_restaurants(listings: DataFrame, output: str) -> DataFrame:
    """Write the cleaned restaurants with their derived features to `restaurant_features`."""
    return write_table(
        with_features(clean_restaurants(listings)), f"{output}/restaurant_features"
    )


def merge_revisions(
    listings: DataFrame, revisions: DataFrame, output: str
) -> DataFrame:
    """Upsert revisions into `catalog`, initializing it from the listings on the first run.

    Only changed restaurants are written, so stale or already applied revisions are no-ops.
    Revisions missing a restaurant id or timestamp are written to `rejected_revisions`.
    """
    spark = listings.sparkSession
    catalog = KeyedTable(spark, f"{output}/catalog", ["restaurant_id"])
    rejected_revisions = KeyedTable(
        spark, f"{output}/rejected_revisions", ["revision_id"]
    )
    if catalog.last_batch_id() is None:
        catalog.upsert(
            to_baseline_catalog(listings).withColumn("outcome", F.lit("kept")), 0
        )
    batch_id = catalog.last_batch_id() + 1

    rejected_revisions.upsert(
        revisions.filter(~is_valid_revision()).distinct(), batch_id
    )
    in_baseline = F.col("previous.outcome").isin("kept", "updated")
    changes_df = get_superseding_revisions(catalog.read(), revisions)
    changes_df = changes_df.withColumn(
        "outcome", F.when(in_baseline, "updated").otherwise("inserted")
    )
    catalog.upsert(changes_df.drop("previous"), batch_id)
    return catalog.read().select(
        "restaurant_id", *EXPORT_COLUMNS, "revision_id", "outcome"
    )
