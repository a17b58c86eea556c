"""Persisted totals that are updated incrementally as medal rows are added and retracted."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit

from podium.analysis.medal_layer import BREAKDOWN_COLUMNS, with_discipline_name
from podium.analysis.standings import MEASURES
from podium.analysis.tally import UNKNOWN_YEAR, with_scores, tally_medals, with_games
from podium.corrections.journal import Journal
from podium.functions.measures import rank_within, sum_columns
from podium.functions.medals import (
    COUNT_COLUMNS,
    GAMES_KEY,
    has_country,
    is_award,
    medal_flags,
)
from podium.operators.joins import union_all
from podium.sources.keyed_table import KeyedTable
from podium.sources.schemas import DERIVED
from podium.sources.scratch import materialize


class RunningTotals(ABC):
    table: KeyedTable

    @abstractmethod
    def add(self, signed_rows: DataFrame, batch_no: int) -> None:
        """Add (``sign`` 1) or subtract (-1) medal rows. Idempotent per batch number."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the totals as of the latest batch."""

    def catch_up(self, journal: Journal) -> None:
        """Initialize from the journal's medal rows if needed, then apply its pending batches.

        The totals share the journal's batch numbers, so this also recovers from a failure between the two writes.
        """
        if not self.table.next_batch:
            self.add(journal.medal_rows.withColumn("sign", lit(1)), 0)
        if pending_batches := range(self.table.next_batch, journal.last_batch + 1):
            self._add_batches(
                journal.postings(since=pending_batches[0]), pending_batches
            )

    def _add_batches(self, signed_rows: DataFrame, batches: range) -> None:
        self.add(signed_rows, batches[-1])


class RunningMedalTable(RunningTotals):
    """Incremental medal table. Tracks row counts to keep groups with zero medals but delete those with no rows."""

    _MEASURES = (*COUNT_COLUMNS, "medal_rows")

    def __init__(self, path: str, editions: DataFrame, disciplines: DataFrame):
        schema = f"{DERIVED['medal_table']}, medal_rows bigint"
        self.table = KeyedTable(
            editions.sparkSession,
            path,
            schema,
            [*GAMES_KEY, *BREAKDOWN_COLUMNS],
            deleted="medal_rows = 0",
        )
        self._editions = editions
        self._disciplines = disciplines

    def add(self, signed_rows: DataFrame, batch_no: int) -> None:
        deltas = self._summed(self._counts(signed_rows))
        self.table.accumulate(
            deltas, batch_no, lambda counts: self._table_rows(self._summed(counts))
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("medal_rows")

    def _add_batches(self, signed_rows: DataFrame, batches: range) -> None:
        """Compute running totals for all batches in a single pass, then write the batches in order."""
        deltas = self._summed(self._counts(signed_rows, "batch_no"), "batch_no")
        cumulative_window = Window.partitionBy(*self.table.key).orderBy(
            asc_nulls_first("batch_no")
        )
        running_totals = (
            union_all(
                [self.table.read().select(*self.table.key, *self._MEASURES), deltas]
            )
            .withColumns(
                {name: F.sum(name).over(cumulative_window) for name in self._MEASURES}
            )
            .filter(col("batch_no").isNotNull())
        )
        rows = materialize(self._table_rows(running_totals))
        for batch_no in batches:
            self.table.replace(rows.filter(col("batch_no") == batch_no), batch_no)

    def _counts(self, signed_rows: DataFrame, *extra_keys: str) -> DataFrame:
        sign = col("sign")
        counts = signed_rows.filter(has_country()).select(
            "*", *medal_flags(sign), sign.alias("medal_rows")
        )
        games_counts = with_games(
            counts, self._editions, [*BREAKDOWN_COLUMNS, *extra_keys], self._MEASURES
        )
        return games_counts.fillna(UNKNOWN_YEAR, ["edition_year"])

    def _summed(self, counts: DataFrame, *extra_keys: str) -> DataFrame:
        return counts.groupBy(*self.table.key, *extra_keys).agg(
            *sum_columns(self._MEASURES)
        )

    def _table_rows(self, totals: DataFrame) -> DataFrame:
        return with_discipline_name(with_scores(totals), self._disciplines)


class RunningStandings(RunningTotals):
    """Standings per games. One medal can change every rank, so all rows of an affected games are rewritten."""

    _SCHEMA = (
        "edition_year int, season string, country string, gold bigint, silver bigint, bronze bigint, "
        "total bigint, weighted bigint, weighted_rank int"
    )

    def __init__(self, path: str, editions: DataFrame):
        self.table = KeyedTable(
            editions.sparkSession, path, self._SCHEMA, GAMES_KEY, deleted="total = 0"
        )
        self._editions = editions

    def add(self, signed_rows: DataFrame, batch_no: int) -> None:
        counts = signed_rows.filter(is_award()).select("*", *medal_flags(col("sign")))
        games_counts = with_games(counts, self._editions, ["country"]).filter(
            col("edition_year").isNotNull()
        )
        self.table.accumulate(
            tally_medals(games_counts, [*GAMES_KEY, "country"]),
            batch_no,
            self._table_rows,
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            *GAMES_KEY, "country", *MEASURES, "weighted_rank"
        )

    @staticmethod
    def _table_rows(counts: DataFrame) -> DataFrame:
        return tally_medals(counts, [*GAMES_KEY, "country"]).withColumn(
            "weighted_rank", rank_within(GAMES_KEY, "weighted")
        )
