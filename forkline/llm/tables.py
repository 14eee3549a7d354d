"""Corpus table schemas and reader. Each table is stored as `<table>.parquet` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's declared columns and cast them to its schema, as files may use narrower or wider numeric types."""
    columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(TABLES[table])
    )
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)
