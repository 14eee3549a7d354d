"""SparkSession setup for the CLI. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

import pyspark
from pyspark.sql import SparkSession

from forkline.settings import SHUFFLE_PARTITIONS, is_local

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "forkline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and cluster shuffle partitions are left to spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(conf or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        # Streams keep one state store per partition, and Spark's default of 200 is too many for local mode.
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
