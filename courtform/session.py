"""Spark session setup for the CLI. Library functions use the session provided by the caller."""

from pyspark.sql import SparkSession

# The queries generate more classes than the default codegen cache holds. DataFrame debugging is
# disabled because it would capture the Python call site of each of their many Column calls.
# Events compress to about 15 bytes each, so the default minimum split and partition sizes would
# leave most cores idle when processing a season.
SPARK_TUNING_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session() -> SparkSession:
    """Get or create a Spark session. Master and resource settings come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("courtform")
        .config(map=SPARK_TUNING_CONF)
        .getOrCreate()
    )
