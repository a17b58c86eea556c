"""Reports that compare all countries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from podium.analysis import balance, estimates, ratings, rivalries
from podium.analysis import standings as ranking
from podium.analysis.tally import compute_games_counts
from podium.plans.inputs import (
    aggregate_games_counts,
    medal_rows,
    read_medals_and_editions,
)
from podium.sources.layer import Layer, read_table


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries at each games by gold medals, total medals and weighted score.

    Medals with an unknown year are grouped under year 0 so that they are not dropped.
    """
    raw = Layer.open(spark, data_dir)
    return ranking.standings(aggregate_games_counts(raw, "country"), raw.scope)


def country_group_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings by nation, across country code changes.

    Former codes are mapped to their successor in ``countries``; ``member_codes`` is the number of codes
    merged.
    """
    counts = compute_games_counts(
        *read_medals_and_editions(spark, data_dir), ["country"]
    )
    return ranking.compute_group_standings(
        counts, read_table(spark, data_dir, "countries")
    )


def edition_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner and runner-up of each edition, even where several editions share a year and season.

    Countries are ordered by weighted score, then by code. ``margin`` is the winner's lead, or 0 in a tie.
    """
    return ranking.get_edition_winners(medal_rows(spark, data_dir))


def weighting_comparison(
    spark: SparkSession,
    data_dir: str,
    schemes: Sequence[str] = ("7-4-2", "3-2-1", "5-3-1"),
) -> DataFrame:
    """Compare each country's rank under different gold-silver-bronze weights with its baseline rank under 7-4-2."""
    return ranking.weighting_comparison(
        *read_medals_and_editions(spark, data_dir), schemes
    )


def all_time_medal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-time medal table in gold-first order, including countries without medals.

    Each code is counted separately; former codes are not mapped to their successors.
    """
    return ranking.build_all_time_table(
        *read_medals_and_editions(spark, data_dir, "countries")
    )


def sport_medal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each country's medals by sport, discipline and gender, with subtotals at every level.

    ``grain`` is the aggregation level, and ``parent_share`` is the row's fraction of its parent's medals.
    """
    return ranking.build_sport_rollup(
        medal_rows(spark, data_dir), read_table(spark, data_dir, "disciplines")
    )


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's results at every games by gender.

    Shares are relative to all men's or all women's medals at those games. Mixed and open events are excluded.
    """
    return balance.compute_gender_split(*read_medals_and_editions(spark, data_dir))


def gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's and men's results per country and discipline.

    ``gap`` is the country's share of the women's medals minus its share of the men's, over all years, in
    disciplines that have both.
    """
    return balance.compute_gender_gap(*read_medals_and_editions(spark, data_dir))


def host_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether countries win a larger medal share at the editions they host.

    Returns one row per season and host. ``lift`` is its share at home divided by its share at all other editions.
    """
    return balance.compute_host_advantage(*read_medals_and_editions(spark, data_dir))


def medal_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the medal concentration (Herfindahl-Hirschman index) of each discipline at every games.

    ``concentration`` is the sum of the countries' squared shares: 1 if one country won every medal.
    """
    return balance.concentration(*read_medals_and_editions(spark, data_dir))


def medal_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events in which one country won every medal.

    A sweep requires at least three medals.
    """
    return rivalries.find_sweeps(medal_rows(spark, data_dir))


def country_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per discipline, how often two countries won medals in the same event and which finished ahead.

    A country's finish in an event is its best medal there. Each pair appears once, with the code that sorts first
    as ``country_a``.
    """
    return rivalries.meetings(
        rivalries.pairings(medal_rows(spark, data_dir)), ["discipline_id"]
    )


def similar_countries(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find each country's nearest neighbours by medal distribution across events.

    Uses the cosine similarity of per-event medal counts, so a country's overall medal total does not matter.
    """
    return rivalries.similar_countries(medal_rows(spark, data_dir), limit)


def country_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate countries per discipline, giving more weight to finishing ahead of strong opponents.

    Runs PageRank on the graph of who finished behind whom. Strengths sum to 1 within each discipline.
    """
    return ratings.compute_pagerank_strengths(medal_rows(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of countries' weighted scores per edition, by season and decade.

    Returns the median, 90th and 99th percentiles, with a rank error of at most 0.01%.
    """
    return estimates.estimate_score_quantiles(
        *read_medals_and_editions(spark, data_dir)
    )
