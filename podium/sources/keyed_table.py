"""Upserts on plain Parquet: a merge-on-read table in which each batch replaces rows by key.

Rewriting a large table for every small batch would cause heavy write amplification. Instead, a batch writes only
the new rows for the affected keys, and reads merge them with the latest snapshot using an anti-join:

    snapshot/batch=0    full snapshot
    changes/batch=1     all rows for the keys affected by batch 1
    changes/batch=2     ...
    snapshot/batch=2    full snapshot after compaction

Between full compactions, change batches are merged with each other so that reads open few folders.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from podium.functions.measures import rank_within
from podium.operators.joins import semi_join, anti_join, prefilter_by_key_range
from podium.operators.latest import latest_per_key, filter_newer_rows
from podium.sources.batch_log import BatchLog, CompactingLog
from podium.sources.key_lookup import KeyLookup
from podium.sources.scratch import cached

# Compaction rewrites the whole table, so defer it until the changes reach this fraction of the snapshot size.
_COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A table in which all rows with the same ``key`` are replaced together. Key matching is null-safe.

    To delete a key, upsert a tombstone: a row matching the SQL predicate ``deleted``. Reads and compaction drop
    tombstones. The table is compacted once the changes are large enough, at most every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        deleted: str = "false",
        compact_every: int = 32,
    ):
        self.path, self.key = path, key
        self._deleted = deleted
        self._compact_every = compact_every
        self._snapshots = BatchLog(spark, f"{path}/snapshot", schema)
        self._changes = CompactingLog(
            spark, f"{path}/changes", schema, self._newest, start=self._snapshots.last
        )

    @property
    def next_batch(self) -> int:
        return self._changes.last + 1

    def read(self) -> DataFrame:
        """Read the table as of the latest batch."""
        rows = self._snapshots.read(self._latest_snapshot())
        if n_folders := self._changes.folder_count:
            changes = self._changes.read()
            rows = anti_join(rows, changes, self.key).unionByName(
                self._newest(changes) if n_folders > 1 else changes
            )
        return rows.filter(f"NOT ({self._deleted})").drop("batch")

    def written_by(self, batch_no: int) -> DataFrame:
        """Return the rows written by the given batch."""
        changes = self._changes.batches
        return (
            (changes if batch_no in changes.after(batch_no - 1) else self._snapshots)
            .read([batch_no])
            .drop("batch")
        )

    def news_in(self, rows: DataFrame, version_cols: Sequence[str]) -> DataFrame:
        """Return the latest row per key by ``version_cols``, unless an equal or newer version is already stored."""
        latest_df = latest_per_key(rows, self.key, version_cols)
        if not self.next_batch:
            return latest_df

        def select_versions(stored_df: DataFrame) -> DataFrame:
            return stored_df.filter(stored_df[version_cols[0]].isNotNull()).select(
                *self.key, *version_cols
            )

        # Superseded rows have lower versions than their replacements, so there is no need to filter them out here.
        lookup = KeyLookup(rows, self.key)
        stored_versions = self._snapshots.search(
            self._latest_snapshot(), lookup, select_versions
        )
        stored_versions = stored_versions.unionByName(
            self._changes.search(lookup, select_versions)
        )
        return filter_newer_rows(
            latest_df,
            semi_join(stored_versions, rows, self.key),
            self.key,
            version_cols,
        )

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Upsert ``rows``, replacing all stored rows for their keys. No-op if the batch is already committed."""
        if not self.next_batch:
            self._add_snapshot(rows, batch_no)
        elif batch_no >= self.next_batch:
            self._changes.append(rows, batch_no)
            if self._compaction_pays():
                self.compact()

    def accumulate(
        self,
        incoming_df: DataFrame,
        batch_no: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union ``incoming_df`` with the stored rows for its keys, apply ``combine`` and upsert the result."""
        if not self.next_batch:
            self.replace(combine(incoming_df), batch_no)
            return
        with cached(incoming_df):
            # Once the batch is materialized, Spark knows its size and can join on a small key set without a shuffle.
            # A replayed batch must be evaluated too, or its streaming state would not advance.
            candidates_df = prefilter_by_key_range(
                self.read(), incoming_df, self.key[0]
            )
            stored_df = semi_join(candidates_df, incoming_df, self.key).select(
                *incoming_df.columns
            )
            self.replace(combine(stored_df.unionByName(incoming_df)), batch_no)

    def compact(self) -> None:
        """Merge all changes into a new snapshot, so that reads are a plain scan again."""
        if self._changes.folder_count:
            self._add_snapshot(self.read(), self._changes.last)

    def _add_snapshot(self, rows: DataFrame, batch_no: int) -> None:
        self._snapshots.append(rows, batch_no)
        self._changes.start = batch_no

    def _latest_snapshot(self) -> list[int]:
        return self._snapshots.after(self._snapshots.last - 1)

    def _newest(self, changes: DataFrame) -> DataFrame:
        return (
            changes.withColumn("age", rank_within(self.key, "batch"))
            .filter("age = 1")
            .drop("age")
        )

    def _compaction_pays(self) -> bool:
        is_due = self._changes.last - self._snapshots.last >= self._compact_every
        return (
            is_due
            and self._changes.size
            >= _COMPACTION_THRESHOLD * self._snapshots.size_of(self._latest_snapshot())
        )
