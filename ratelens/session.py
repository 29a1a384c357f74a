"""Recommended Spark session configuration. The jobs also run with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Intermediate results are checkpointed; let Spark clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, and the code generated for cleaning plus
    # features can exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Model fits and loops run more distinct plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session_builder(app_name: str = "ratelens") -> SparkSession.Builder:
    """Create a session builder with the recommended settings.

    Master, memory and checkpoint directory are left to `spark-submit`.
    """
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to `repartition` stops adaptive query execution (AQE) from coalescing
    partitions that are small now but are about to grow.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
