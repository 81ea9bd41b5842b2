"""SparkSession factory with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use runtime statistics to plan joins against tables that grow with the data, and split skewed
    # partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parquet data expands about 10x in memory, which size estimates for broadcast joins must account for.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Shuffle data is mostly small numbers in wide fixed-size fields, which zstd compresses 3x better.
    "spark.io.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A report generates a few hundred classes, which are reused across its periods and checks.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# In local mode, inputs are small and file listing is cheap.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from spark-submit.

    The defaults only affect performance: jobs return the same results in any other session.
    """
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tallyworks").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
