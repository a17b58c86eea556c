"""Build the two analyst-facing tables: the medal list and the scored medal table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from podium.analysis.tally import UNKNOWN_YEAR, with_medal_flags, tally_medals
from podium.functions.medals import COUNT_COLUMNS, GAMES_KEY, has_country
from podium.operators.joins import join_aggregated

# The grain of the medal table within one games.
BREAKDOWN_COLUMNS = ("discipline_id", "gender", "country")


def medals(
    medal_rows: DataFrame,
    editions: DataFrame,
    disciplines: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return medal rows that have a country, enriched with edition year, season and discipline name."""
    join_keys = [*scope, "edition_id"]
    dated_medals = medal_rows.filter(has_country()).join(
        editions.select(*join_keys, *GAMES_KEY), join_keys, "left"
    )
    return with_discipline_name(dated_medals, disciplines, scope).select(
        *scope,
        *GAMES_KEY,
        "discipline_id",
        "discipline",
        "event_name",
        "gender",
        "medal",
        "country",
        "participant"
    )


def to_medal_counts(medals_df: DataFrame) -> DataFrame:
    """Convert the output of ``medals`` to counts, filling null years with ``UNKNOWN_YEAR``."""
    return with_medal_flags(medals_df).fillna(UNKNOWN_YEAR, ["edition_year"])


def medal_table(
    counts: DataFrame, disciplines: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate medals and scores by games, discipline, gender and country, with each group's top country first."""
    group_cols = [*scope, *GAMES_KEY, "discipline_id", "gender"]
    return (
        with_discipline_name(
            tally_medals(counts, [*group_cols, "country"]), disciplines, scope
        )
        .select(
            *scope,
            *GAMES_KEY,
            "discipline_id",
            "discipline",
            "gender",
            "country",
            *COUNT_COLUMNS,
            "total",
            "weighted"
        )
        .orderBy(*group_cols, desc("total"), desc("weighted"), "country")
    )


def with_discipline_name(
    df: DataFrame, disciplines: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``discipline``, null for unknown codes. Duplicate codes within a site do not cause join fan-out."""
    join_keys = [*scope, "discipline_id"]
    if not scope:
        return df.join(disciplines.select(*join_keys, "discipline"), join_keys, "left")
    return join_aggregated(
        df,
        disciplines.groupBy(*join_keys).agg(F.min("discipline").alias("discipline")),
        join_keys,
        "left",
    )
