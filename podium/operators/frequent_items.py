"""Find frequent items using mergeable Misra-Gries summaries (Agarwal et al., PODS 2012)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from podium.sources.scratch import materialize


def frequent_rows(df: DataFrame, share: float, error: float) -> DataFrame:
    """Return the distinct rows with a frequency of at least ``share``, with an ``estimate`` of their count.

    Each task keeps at most 1 / ``error`` counters and shuffles only those, regardless of cardinality.
    For N rows in any order, an estimate never overcounts and undercounts by at most ``error`` * N. Rows
    with a frequency below ``share`` - ``error`` are never returned. Columns must not contain nulls.
    """
    if not 0 < error < share:
        raise ValueError("the error must lie between 0 and the share")
    schema = StructType([*df.schema.toNullable(), StructField("estimate", LongType())])
    summaries = df.mapInArrow(
        partial(_summarise, counters=math.ceil(1 / error)), schema
    )
    merged = materialize(
        summaries.groupBy(*df.columns).agg(F.sum("estimate").alias("estimate"))
    )
    is_row_count = col(df.columns[0]).isNull()
    row_count = merged.filter(is_row_count).agg(F.sum("estimate")).scalar()
    return merged.filter(
        ~is_row_count & (col("estimate") >= row_count * (share - error))
    )


def _summarise(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's counters, followed by a null-keyed sentinel row holding the input row count."""
    summary, rows_read = None, 0
    for batch in batches:
        rows_read += len(batch)
        incoming = pa.table(batch).append_column(
            "estimate", [np.ones(len(batch), np.int64)]
        )
        combined = (
            incoming
            if summary is None
            else pa.concat_tables([summary, incoming], promote_options="default")
        )
        aggregated = combined.group_by(batch.schema.names, use_threads=False).aggregate(
            [("estimate", "sum")]
        )
        counts = aggregated["estimate_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = (
            aggregated.select(batch.schema.names)
            .append_column("estimate", [counts])
            .filter(counts > 0)
        )
    if summary is not None:
        yield from summary.to_batches()
        yield pa.RecordBatch.from_pylist([{"estimate": rows_read}], summary.schema)
