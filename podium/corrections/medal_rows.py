"""Persisted medal rows with corrections merged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from podium.corrections.updates import UPDATE_ORDER, to_medal_rows, latest
from podium.sources.keyed_table import KeyedTable
from podium.sources.schemas import RAW_LAYER

_SCHEMA = f"{RAW_LAYER['edition_event_medals']}, update_id bigint, revised_at timestamp, annulled boolean"


class StoredMedalRows:
    """Table of medal rows in which corrected rows record their source update and annulled events leave a tombstone.

    An update is applied only if it is newer than the stored version of its event. Updates can therefore
    arrive late, duplicated or batched in any way, and an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _SCHEMA, ["result_id"])

    @classmethod
    def starting_from(cls, medal_rows: DataFrame, path: str) -> "StoredMedalRows":
        """Open the table at ``path``, initializing it with ``medal_rows`` only if it does not exist yet."""
        instance = cls(medal_rows.sparkSession, path)
        default_metadata = {
            "update_id": lit(None),
            "revised_at": lit(None),
            "annulled": lit(False),
        }
        instance._table.replace(medal_rows.withColumns(default_metadata), batch_no=0)
        return instance

    def read(self) -> DataFrame:
        """Return the current medal rows with their source ``update_id``, which is null for uncorrected rows."""
        return (
            self._table.read().filter(~col("annulled")).drop("revised_at", "annulled")
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert or delete whole events, writing only the rows of the affected events."""
        batch_no = self._table.next_batch
        is_first_merge = batch_no == 1
        newer_updates = (
            latest(updates)
            if is_first_merge
            else self._table.news_in(updates, UPDATE_ORDER)
        )
        self._table.replace(to_medal_rows(newer_updates), batch_no)
