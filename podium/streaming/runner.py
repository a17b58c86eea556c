"""Shared helpers for Structured Streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.session import STREAM_SETTINGS, apply_missing_settings


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table_path: str,
    every: str | None,
) -> None:
    """Call ``write_batch`` with each micro-batch and its id. The last batch may be replayed after a restart.

    The checkpoint is stored in the table's directory to keep the two in sync. In any session, the state store
    uses executor disk unless the caller has configured another provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _stream_defaults(stream.sparkSession):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{table_path}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Emit one row per id, in the micro-batch where the id first appears. Only the ids are kept in state.

    ``dropDuplicates`` shuffles all rows for an id to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [id_column]
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults. A query copies the config at start, so they can be unset afterwards."""
    added_keys = apply_missing_settings(spark, STREAM_SETTINGS)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)
