"""Key lookups with bucket pruning, so that cost scales with the number of keys rather than the table size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from podium.operators.joins import estimated_bytes
from podium.sources import files

BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16


class KeyLookup:
    """A lookup for the values in the ``key`` columns of ``keys_df``."""

    def __init__(self, keys_df: DataFrame, key: Sequence[str]):
        self._wanted, self._key = keys_df, key

    def within(self, stored_df: DataFrame, copy_path: str) -> DataFrame:
        """Return a superset of the rows matching the lookup keys. The data in ``stored_df`` must never change.

        A large dataset is copied to ``copy_path`` once, hash-bucketed by key, on the first lookup that is
        selective enough to benefit. Later lookups read only the buckets for their keys.
        """
        buckets = min(
            1 << (estimated_bytes(stored_df) // BUCKET_BYTES).bit_length(), MAX_BUCKETS
        )
        if (
            buckets == 1
            or len(bucket_ids := {bucket % buckets for bucket in self._finest_buckets})
            > buckets // 2
        ):
            return stored_df
        spark = stored_df.sparkSession
        folder = f"{copy_path}/buckets={buckets}"
        if not files.is_committed(spark, folder):
            bucketed_df = stored_df.withColumn("bucket", self._bucket(buckets)).hint(
                "rebalance", "bucket"
            )
            bucketed_df.write.mode("overwrite").partitionBy("bucket").parquet(folder)
            files.mark_committed(spark, folder)
        paths = [
            path
            for bucket in bucket_ids
            if files.exists(spark, path := f"{folder}/bucket={bucket}")
        ]
        return (
            spark.read.schema(stored_df.schema).parquet(*paths)
            if paths
            else stored_df.limit(0)
        )

    @cached_property
    def _finest_buckets(self) -> list[int]:
        return [
            row[0]
            for row in self._wanted.select(self._bucket(MAX_BUCKETS))
            .distinct()
            .collect()
        ]

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self._key), lit(buckets))
