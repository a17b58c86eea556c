"""Tune Spark task sizes for stages whose data is much larger in memory than in compressed files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

TASK_BYTES = 8 << 20

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate ratio of shuffle size to Parquet size.
_SHUFFLE_GROWTH = 3
_UNKNOWN_SIZE = 2**63 - 1


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so that the task count scales with the on-disk size of ``inputs``.

    Each task reads about ``TASK_BYTES`` of file or shuffle data. Session settings that already specify smaller
    tasks are respected, and all settings are restored on exit.
    """
    spark = inputs[0].sparkSession
    original_conf = {
        name: spark.conf.get(name, None)
        for name in (*_TASK_SIZE_SETTINGS, _SHUFFLE_PARTITIONS, _INITIAL_PARTITIONS)
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        name: min(parse_bytes(original_conf[name] or str(TASK_BYTES)), TASK_BYTES)
        for name in _TASK_SIZE_SETTINGS
    }
    partitions_setting = (
        _INITIAL_PARTITIONS
        if original_conf[_INITIAL_PARTITIONS]
        else _SHUFFLE_PARTITIONS
    )
    required_partitions = (
        _SHUFFLE_GROWTH * sum(map(_estimate_source_bytes, inputs)) // TASK_BYTES
    )
    overrides[partitions_setting] = max(
        int(spark.conf.get(partitions_setting)), required_partitions
    )
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known source table sizes of ``rows``; Spark's own estimate for a join would multiply them."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
