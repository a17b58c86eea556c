"""Append-only logs of numbered batches with exactly-once writes."""

from bisect import bisect
from collections.abc import Callable, Iterator, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from podium.operators.joins import union_all
from podium.sources import files, key_lookup
from podium.sources.key_lookup import KeyLookup
from podium.sources.schemas import conform_to_schema, empty_dataframe

Transform = Callable[[DataFrame], DataFrame]

FOLDERS_PER_MERGE = 8


class BatchLog:
    """A Parquet dataset with one ``batch=N`` partition folder per batch.

    A batch becomes visible on commit and is immutable afterwards, so readers are isolated from interrupted
    and in-progress writes. An instance sees only the batches that existed when it was created and those
    it appends itself, so only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        folder_names = [
            name for name in files.list_names(spark, path) if name.startswith("batch=")
        ]
        self._begun = sorted(int(name.removeprefix("batch=")) for name in folder_names)
        while self._begun and not files.is_committed(
            spark, self._folder(self._begun[-1])
        ):
            self._begun.pop()
        self._is_committed = cache(
            lambda batch_no: files.is_committed(spark, self._folder(batch_no))
        )
        self._size = cache(
            lambda batch_no: files.size_of(spark, self._folder(batch_no))
        )

    @property
    def last(self) -> int:
        """The latest committed batch number, or -1 if the log is empty."""
        return self._begun[-1] if self._begun else -1

    def after(self, batch_no: int) -> list[int]:
        """Return the committed batch numbers greater than ``batch_no``."""
        return list(
            filter(self._is_committed, self._begun[bisect(self._begun, batch_no) :])
        )

    def read(self, batch_nos: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = f"{self._schema}, batch bigint"
        if not batch_nos:
            return empty_dataframe(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self._folder, batch_nos))
        )

    def search(
        self, batch_nos: Sequence[int], lookup: KeyLookup, transform: Transform
    ) -> DataFrame:
        """Return a superset of the batches' rows matching ``lookup``. ``transform`` must be the same on every call."""
        large_batches = [
            n for n in batch_nos if self._size(n) > key_lookup.BUCKET_BYTES
        ]
        candidate_dfs = [
            lookup.within(transform(self.read([n])), f"{self._path}/lookup-{n}")
            for n in large_batches
        ]
        return union_all(
            [
                transform(self.read([n for n in batch_nos if n not in large_batches])),
                *candidate_dfs,
            ]
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        if batch_no <= self.last:
            raise ValueError(
                f"{self._path} has reached batch {self.last} and cannot take batch {batch_no}"
            )
        # Overwrite mode only ever replaces uncommitted files left by an interrupted write.
        conform_to_schema(df, self._schema).write.mode("overwrite").parquet(
            self._folder(batch_no)
        )
        files.mark_committed(self._spark, self._folder(batch_no))
        self._begun.append(batch_no)

    def size_of(self, batch_nos: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(map(self._size, batch_nos))

    def _folder(self, batch_no: int) -> str:
        return f"{self._path}/batch={batch_no}"


class CompactingLog:
    """A log of the ``batches`` after ``start`` that uses tiered compaction to keep the folder count low.

    When a level reaches eight folders, ``merge`` compacts them into one folder at the next level, stored under
    their highest batch number. Reading n batches therefore opens fewer than 8 log8(n) + 8 folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform,
        start: int = -1,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self.start = start
        self.batches = BatchLog(spark, path, schema)
        self._levels = [self.batches]
        while files.exists(spark, f"{path}/level-{len(self._levels)}"):
            self._add_level()

    @property
    def last(self) -> int:
        return max(self.start, *(level.last for level in self._levels))

    @property
    def folder_count(self) -> int:
        return sum(len(batch_nos) for _, batch_nos in self._live())

    @property
    def size(self) -> int:
        return sum(level.size_of(batch_nos) for level, batch_nos in self._live())

    def read(self) -> DataFrame:
        return union_all(level.read(batch_nos) for level, batch_nos in self._live())

    def search(self, lookup: KeyLookup, transform: Transform) -> DataFrame:
        return union_all(
            level.search(batch_nos, lookup, transform)
            for level, batch_nos in self._live()
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        self.batches.append(df, batch_no)
        while full := [
            (level, batch_nos)
            for level, batch_nos in self._live()
            if len(batch_nos) >= FOLDERS_PER_MERGE
        ]:
            level, batch_nos = full[-1]
            if level is self._levels[-1]:
                self._add_level()
            self._levels[self._levels.index(level) + 1].append(
                self._merge(level.read(batch_nos)), batch_nos[-1]
            )

    def _live(self) -> Iterator[tuple[BatchLog, list[int]]]:
        """Yield each level, highest first, with its batch numbers not yet compacted into a higher level."""
        compacted_through = self.start
        for level in reversed(self._levels):
            yield level, level.after(compacted_through)
            compacted_through = max(compacted_through, level.last)

    def _add_level(self) -> None:
        self._levels.append(
            BatchLog(
                self._spark, f"{self._path}/level-{len(self._levels)}", self._schema
            )
        )
