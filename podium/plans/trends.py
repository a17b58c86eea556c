"""Reports on country and discipline trends over time."""

from pyspark.sql import DataFrame, SparkSession

from podium.analysis import history, ratings
from podium.plans.inputs import read_medals_and_editions
from podium.sources.layer import read_tables


def longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's longest streak of consecutive games with a medal, per discipline.

    Only years in which the discipline awarded medals count, so cancelled games do not break a streak.
    """
    return history.find_longest_streaks(*read_medals_and_editions(spark, data_dir))


def title_runs(spark: SparkSession, data_dir: str, shortest: int = 2) -> DataFrame:
    """Find streaks of consecutive games at which one country won gold in the same event."""
    return history.title_runs(*read_medals_and_editions(spark, data_dir), shortest)


def longest_drought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's longest streak of games without a medal, per discipline in which it had won before.

    ``ended_year`` is the year of the next medal, or null if the drought is ongoing.
    """
    return history.find_longest_droughts(*read_medals_and_editions(spark, data_dir))


def cumulative_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's running medal total and all-time rank after every games.

    Starting from its first medal, a country has a row for every games of the season, even if it won nothing there.
    """
    return history.compute_cumulative_standings(
        *read_medals_and_editions(spark, data_dir)
    )


def country_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's Elo rating per discipline after every games.

    Each pair of countries on the same podium counts as a match, won by the country with the better medal.
    """
    return ratings.compute_elo_history(*read_medals_and_editions(spark, data_dir))


def programme_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when disciplines were added to, dropped from or reinstated in each season's programme.

    ``change_kind`` is 'new', 'dropped' or 'returned', relative to the previous games of the season.
    """
    return history.find_programme_changes(
        *read_tables(spark, data_dir, "edition_disciplines", "editions")
    )
