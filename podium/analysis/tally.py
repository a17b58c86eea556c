"""Aggregate medals into the compact counts that downstream analyses use.

*Counts* are rows with additive ``gold``, ``silver`` and ``bronze`` columns at any grain: individual
medals, partial aggregates or a stored medal table. ``tally_medals`` aggregates them to the required grain.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from podium.functions.measures import sum_columns
from podium.functions.medals import (
    COUNT_COLUMNS,
    GAMES_KEY,
    has_country,
    is_award,
    medal_flags,
    total,
    weighted,
)
from podium.operators.joins import join_additive_facts

UNKNOWN_YEAR = 0


def with_medal_flags(medal_rows: DataFrame) -> DataFrame:
    """Add gold, silver and bronze indicator columns to each medal row."""
    return medal_rows.select("*", *medal_flags())


def awards(medal_rows: DataFrame) -> DataFrame:
    """Return the gold, silver and bronze medals awarded to a country, with indicator columns."""
    return with_medal_flags(medal_rows.filter(is_award()))


def with_scores(counts: DataFrame) -> DataFrame:
    return counts.withColumns({"total": total(), "weighted": weighted()})


def tally_medals(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate counts to one row per group with gold, silver, bronze, total and weighted score."""
    return with_scores(counts.groupBy(*group_cols).agg(*sum_columns(COUNT_COLUMNS)))


def with_games(
    counts: DataFrame,
    editions: DataFrame,
    dimension_cols: Sequence[str],
    measure_cols: Sequence[str] = COUNT_COLUMNS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return counts by ``dimension_cols`` with edition year and season; both are null for unknown editions."""
    join_keys = [*scope, "edition_id"]
    facts = counts.select(*dict.fromkeys([*join_keys, *dimension_cols]), *measure_cols)
    return join_additive_facts(
        facts, editions.select(*join_keys, *GAMES_KEY), join_keys, measure_cols, "left"
    )


def compute_games_counts(
    medal_rows: DataFrame,
    editions: DataFrame,
    dimension_cols: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return scored counts for all rows with a country. As in the medal table, null years become ``UNKNOWN_YEAR``."""
    counts = with_games(
        with_medal_flags(medal_rows.filter(has_country())),
        editions,
        dimension_cols,
        scope=scope,
    )
    return with_scores(counts.fillna(UNKNOWN_YEAR, ["edition_year"]))


def tally_dated_medals(
    medal_rows: DataFrame, editions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate awards that have a known year. ``group_cols`` may include ``edition_year`` and ``season``."""
    counts = with_games(
        awards(medal_rows),
        editions,
        [name for name in group_cols if name not in GAMES_KEY],
    )
    return tally_medals(counts.filter(col("edition_year").isNotNull()), group_cols)
