"""Scratch storage shared by all executors, and lineage truncation that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from podium.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Folders created by ``materialize`` in this process. ``release`` never deletes anything else.
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the Spark application exits."""
    folder = f"{_get_shared_folder(spark)}/podium-{purpose}-{uuid.uuid4().hex}"
    files.make_temporary_folder(spark, folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a temporary scratch folder if none is given."""
    return output_dir or create_scratch_folder(spark, "output")


def materialize(
    rows: DataFrame, partition_by: str | None = None, **parquet_options: str
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a checkpoint, the table is compressed, supports column pruning and has accurate size statistics.
    Filters on the ``partition_by`` column benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step")
    rows.write.mode("append").options(**parquet_options).parquet(
        path, partitionBy=partition_by
    )
    table = spark.read.schema(rows.schema).parquet(path)
    _TABLE_FOLDERS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        files.remove_temporary_folder(table.sparkSession, _TABLE_FOLDERS.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    This leaves no files behind, so it suits work that is repeated for every streaming micro-batch.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can read and write"
    )
