"""Change log of applied corrections, stored in numbered batches and used to update totals incrementally."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
)

from podium.corrections.updates import UPDATE_ORDER, latest
from podium.operators.joins import semi_join, union_all
from podium.operators.latest import latest_per_key
from podium.sources.batch_log import CompactingLog
from podium.sources.key_lookup import KeyLookup
from podium.sources.scratch import materialize

# Event columns needed to compute totals; event and athlete names are omitted.
_EVENT_COLUMNS = ("edition_id", "discipline_id", "gender")
_RESULT_TYPE = (
    "struct<edition_id: bigint, discipline_id: string, gender: string, "
    "awards: array<struct<medal: string, country: string>>>"
)
_ENTRY_SCHEMA = f"result_id bigint, revised_at timestamp, update_id bigint, stated {_RESULT_TYPE}, replaced {_RESULT_TYPE}, batch_no bigint"


class Journal:
    """Change log that stores each update's result (``stated``) and the previous update's result (``replaced``).

    An event's first entry supersedes its rows in ``medal_rows``, which must not change for the lifetime of the
    journal. Updates that are no newer than one already recorded are ignored, so late and duplicate deliveries
    are safe. Batches are numbered from 1, and each looks up only the events it affects.
    """

    def __init__(self, medal_rows: DataFrame, path: str):
        self.medal_rows, self._path = medal_rows, path
        self._log = CompactingLog(
            medal_rows.sparkSession, path, _ENTRY_SCHEMA, merge=latest
        )

    @property
    def last_batch(self) -> int:
        return max(self._log.last, 0)

    def record(self, updates: DataFrame) -> None:
        """Append the updates as a single batch."""
        batch_no = self.last_batch + 1
        self._log.append(
            self._entries(updates, lit(batch_no)).withColumnRenamed(
                "period", "batch_no"
            ),
            batch_no,
        )

    def record_backlog(self, updates: DataFrame, period: Column) -> None:
        """Backfill one batch per calendar ``period`` in which an update takes effect, using a single write."""
        entries = materialize(self._entries(updates, period))
        if periods := sorted(
            row.period for row in entries.select("period").distinct().collect()
        ):
            batch_no = self.last_batch + array_position(lit(periods), col("period"))
            self._log.append(
                entries.withColumn("batch_no", batch_no), self.last_batch + len(periods)
            )

    def postings(self, since: int) -> DataFrame:
        """Return the medals awarded (``sign`` 1) or retracted (-1) in each batch with ``batch_no >= since``."""
        batches = self._log.batches
        entries = batches.read(batches.after(since - 1)).filter(
            col("batch_no") >= since
        )
        signed_results = explode(
            create_map(lit(1), "stated", lit(-1), "replaced")
        ).alias("sign", "result")
        deltas = (
            entries.select("batch_no", signed_results)
            .select("batch_no", "sign", "result.*")
            .select("batch_no", "sign", *_EVENT_COLUMNS, inline("awards"))
        )
        first_entries = entries.filter(col("replaced.edition_id").isNull()).select(
            "result_id", "batch_no"
        )
        medals = self.medal_rows.filter(isnotnull("result_id")).select(
            "result_id", *_EVENT_COLUMNS, "medal", "country"
        )
        originals = (
            KeyLookup(first_entries, ["result_id"])
            .within(medals, f"{self._path}/originals")
            .join(first_entries, "result_id")
        )
        return deltas.unionByName(
            originals.withColumn("sign", lit(-1)).select(*deltas.columns)
        )

    def _entries(self, updates: DataFrame, period: Column) -> DataFrame:
        """Return the latest update per event and period, if it is newer than all of the event's prior updates."""
        awards = arrays_zip(col("awards.medal"), col("awards.country")).alias("awards")
        columns = ["result_id", *UPDATE_ORDER]
        incoming = updates.select(
            *columns,
            struct(*_EVENT_COLUMNS, awards).alias("stated"),
            period.alias("period"),
        )
        candidates = self._log.search(
            KeyLookup(updates, ["result_id"]),
            lambda entries: entries.select(*columns, "stated"),
        )
        # Existing entries have a null period, so they sort first.
        existing = semi_join(candidates, updates, ["result_id"])
        event_window = Window.partitionBy("result_id").orderBy("period")
        version = struct(*UPDATE_ORDER)
        max_prior_version = F.max(version).over(
            event_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            latest_per_key(
                union_all([existing, incoming]), ["result_id", "period"], UPDATE_ORDER
            )
            .withColumn("is_newer", coalesce(version > max_prior_version, lit(True)))
            .filter("is_newer")
            .withColumn("replaced", lag("stated").over(event_window))
            .filter(col("period").isNotNull())
        )
