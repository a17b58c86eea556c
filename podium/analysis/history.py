"""Historical trends: streaks, droughts, running totals and programme changes.

Time is measured in contested years (years in which a medal was awarded), so cancelled games and years
in which a discipline was not held do not count as gaps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from podium.analysis.tally import tally_dated_medals, with_games
from podium.functions.measures import rank_within
from podium.functions.medals import DISCIPLINE_KEY, GAMES_KEY
from podium.operators.calendar import densify_years, with_calendar, year_at
from podium.operators.latest import first_per_key

_COUNTRY_DISCIPLINE_KEY = ("country", *DISCIPLINE_KEY)


def find_longest_streaks(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the longest medal streak in contested years per country and discipline; ties go to the earliest."""
    streaks = _compute_streaks(
        _get_medal_years(medal_rows, editions, DISCIPLINE_KEY), _COUNTRY_DISCIPLINE_KEY
    )
    return first_per_key(
        streaks, _COUNTRY_DISCIPLINE_KEY, [desc("streak_length"), "first_year"]
    ).drop("position")


def title_runs(
    medal_rows: DataFrame, editions: DataFrame, min_length: int
) -> DataFrame:
    """Return all streaks of at least ``min_length`` consecutive games where a country won gold in the same event."""
    event_key = [*DISCIPLINE_KEY, "event_name"]
    medal_years = _get_medal_years(
        medal_rows.filter(col("event_name").isNotNull()), editions, event_key
    )
    streaks = _compute_streaks(
        medal_years.filter(col("gold") > 0), ["country", *event_key]
    )
    return streaks.filter(col("streak_length") >= min_length).drop("medals")


def find_longest_droughts(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the longest gap after a medal per country and discipline, including ongoing gaps."""
    next_step = lead("step").over(
        Window.partitionBy(*_COUNTRY_DISCIPLINE_KEY).orderBy("step")
    )
    step = col("step")
    next_medal = col("next_medal")
    droughts = (
        _get_medal_years(medal_rows, editions, DISCIPLINE_KEY)
        .withColumn("next_medal", coalesce(next_step, size("calendar") + 1))
        .filter(next_medal > step + 1)
        .select(
            *_COUNTRY_DISCIPLINE_KEY,
            (next_medal - step - 1).cast("bigint").alias("drought_length"),
            year_at(step + 1).alias("first_year"),
            year_at(next_medal - 1).alias("last_year"),
            year_at(next_medal).alias("ended_year"),
        )
    )
    return first_per_key(
        droughts, _COUNTRY_DISCIPLINE_KEY, [desc("drought_length"), "first_year"]
    ).drop("position")


def compute_cumulative_standings(
    medal_rows: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return each country's running total and rank after every games of a season, from its first medal onward."""
    medal_counts = tally_dated_medals(
        medal_rows, editions, [*GAMES_KEY, "country"]
    ).withColumnRenamed("total", "medals")
    country_window = Window.partitionBy("season", "country").orderBy("edition_year")
    return (
        densify_years(medal_counts, ["season"], "country", "edition_year", ["medals"])
        .select(
            "season",
            "edition_year",
            "country",
            "medals",
            F.sum("medals").over(country_window).alias("running_total"),
        )
        .withColumn("running_rank", rank_within(GAMES_KEY, "running_total"))
        .withColumn(
            "places_gained",
            lag("running_rank").over(country_window) - col("running_rank"),
        )
    )


def find_programme_changes(
    edition_disciplines: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return the years in which a discipline was added to, dropped from or reinstated in a season's programme."""
    listings = with_games(
        edition_disciplines.withColumn("links", lit(1)),
        editions,
        ["discipline_id"],
        ["links"],
    )
    discipline_years = (
        listings.filter(col("edition_year").isNotNull())
        .select(*GAMES_KEY, "discipline_id")
        .distinct()
    )
    discipline_window = Window.partitionBy(*DISCIPLINE_KEY).orderBy("step")
    step = col("step")
    prev_step = col("before")
    next_step = col("after")
    addition = struct(
        "edition_year",
        when(prev_step.isNull(), "new")
        .when(prev_step < step - 1, "returned")
        .alias("change_kind"),
        year_at(prev_step).alias("last_held_year"),
    )
    removal = struct(
        year_at(step + 1).alias("edition_year"),
        when(coalesce(next_step, size("calendar") + 1) > step + 1, "dropped").alias(
            "change_kind"
        ),
        col("edition_year").alias("last_held_year"),
    )
    return (
        with_calendar(discipline_years, ["season"], "edition_year")
        .withColumns(
            {
                "before": lag("step").over(discipline_window),
                "after": lead("step").over(discipline_window),
            }
        )
        .select(*DISCIPLINE_KEY, inline(array(addition, removal)))
        .filter(col("change_kind").isNotNull())
        .select(
            "season", "edition_year", "discipline_id", "change_kind", "last_held_year"
        )
    )


def _get_medal_years(
    medal_rows: DataFrame, editions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group, country and medal-winning year, with the group's calendar of contested years."""
    yearly_counts = tally_dated_medals(
        medal_rows, editions, ["country", *group_cols, "edition_year"]
    )
    return with_calendar(yearly_counts, group_cols, "edition_year")


def _compute_streaks(
    medal_years: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    # Gaps and islands: step minus row number is constant within a streak, so it identifies the streak.
    streak_id = col("step") - row_number().over(
        Window.partitionBy(*partition_cols).orderBy("step")
    )
    return (
        medal_years.withColumn("run", streak_id)
        .groupBy(*partition_cols, "run")
        .agg(
            count("*").alias("streak_length"),
            F.min("edition_year").alias("first_year"),
            F.max("edition_year").alias("last_year"),
            F.sum("total").alias("medals"),
            bool_or(col("step") == size("calendar")).alias("ongoing"),
        )
        .drop("run")
    )
