"""SparkSession setup with tuned defaults. None of these settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STREAM_SETTINGS = {
    # Let AQE coalesce cached partitions, so a small micro-batch runs few tasks and writes few files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep streaming state on executor disks and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Limit Arrow batch size: a Python worker holds several copies of each page batch (input, parsed and output).
PAGE_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

DEFAULT_SETTINGS = {
    **PAGE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Pages can be hundreds of kilobytes each, too large for the default batch size of 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` configuration override the defaults."""
    builder = SparkSession.builder.appName("podium").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_missing_settings(spark, DEFAULT_SETTINGS)
    return spark


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> set[str]:
    """Apply the settings that are not yet set on the session and return their keys."""
    missing_keys = settings.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
