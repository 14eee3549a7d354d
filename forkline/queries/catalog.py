"""Queries that load, clean and audit the restaurant listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forkline.jobs import catalog
from forkline.operators import listings, quality, revisions
from forkline.queries import inputs
from forkline.sources import exports
from forkline.sources.storage import scratch_folder
from forkline.streaming.exports import ingest


def ingest_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the delivered CSV exports and load them into a typed table, quarantining bad records."""
    landing_dir = f"{scratch_folder(spark)}/exports"
    exports.unpack_deliveries(
        inputs.load_table(spark, data_dir, "listing_files"), landing_dir
    )
    return ingest(landing_dir, inputs.create_stream_run(spark)).drop("record_no")


def prepare_restaurant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned restaurant table with cost per vote and vote-weighted rating."""
    return catalog.prepare_restaurants(
        inputs.listings(spark, data_dir), scratch_folder(spark)
    )


def load_rated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every listing that has any rating entry, with typed columns and coordinates."""
    return listings.rated_listings(inputs.listings(spark, data_dir))


def explode_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each listing's cuisine list into one row per element."""
    return listings.explode_cuisine_lists(inputs.listings(spark, data_dir))


def merge_listing_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all revisions into the catalog, keeping the latest export for each restaurant."""
    revisions_df = inputs.load_table(spark, data_dir, "listing_revisions")
    return catalog.merge_revisions(
        inputs.listings(spark, data_dir), revisions_df, scratch_folder(spark)
    )


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions that changed a restaurant's rating, with the previous rating."""
    revisions_df = inputs.load_table(spark, data_dir, "listing_revisions")
    return revisions.find_rating_changes(inputs.listings(spark, data_dir), revisions_df)


def export_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered export's accepted and rejected records, and any earlier file it duplicates."""
    files = inputs.load_table(spark, data_dir, "listing_files")
    return quality.build_delivery_report(files, exports.parse_deliveries(files))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered export."""
    return quality.infer_column_types(
        exports.parse_deliveries(inputs.load_table(spark, data_dir, "listing_files"))
    )


def numeric_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the three cleaning rules parse each raw number, and report where they disagree."""
    return quality.compare_cleaning_rules(inputs.listings(spark, data_dir))


def listing_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data quality, including how many listings the strict loader drops because of it."""
    return quality.profile_columns(inputs.listings(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants that are listed more than once."""
    return quality.find_duplicates(inputs.listings(spark, data_dir))


def misplaced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restaurants whose coordinates are far from their city, flagging swapped latitude and longitude."""
    return quality.find_location_outliers(inputs.restaurants(spark, data_dir))


def city_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every city spelling in listings and events to the catalog's canonical spelling."""
    return quality.map_city_spellings(
        inputs.listings(spark, data_dir), inputs.load_events(spark, data_dir, "city")
    )
