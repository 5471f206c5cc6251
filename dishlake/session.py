"""SparkSession builder tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Static settings, which Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless overridden by the cluster configuration or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Fallback for skewed keys that are below the salted join's hot key threshold.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding the sort, when every partition of one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Multi-table jobs repeat the same stages; omitting the id lets them share the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streams that accept arbitrarily late data never evict state, so it must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit provides it."""
    settings = STARTUP_SETTINGS | (settings or {})
    builder = SparkSession.builder.appName("dishlake").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
