"""Performance reports for a single country."""

from pyspark.sql import DataFrame, SparkSession

from podium.analysis import medal_layer, performance
from podium.plans import DEFAULT_COUNTRY
from podium.plans.inputs import aggregate_games_counts, read_medals_and_editions
from podium.sources import files
from podium.sources.layer import Layer
from podium.sources.scratch import resolve_output_folder


def country_performance_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write the medal table and use it to report the country's finishes, best disciplines and medal shares.

    Returns the union of ``standings_winner``, ``share_of_edition``, ``best_disciplines`` and ``share_of_discipline``.
    ``report`` identifies the section and ``line_no`` gives the row order within it.
    """
    raw = Layer.open(spark, data_dir)
    medal_table = medal_layer.medal_table(
        aggregate_games_counts(raw, *medal_layer.BREAKDOWN_COLUMNS),
        raw.read("disciplines"),
        raw.scope,
    )
    output = Layer.create(spark, resolve_output_folder(spark, output_dir), raw.per_site)
    output.write("medal_table", medal_table)
    return analyse_medal_layer(spark, output.root, country)


def analyse_medal_layer(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Build the country's performance report from an existing medal table, per site if there are several.

    Reads the ``medal_table`` written by an upstream job, falling back to a supplied ``site_medal_table``.
    Stored totals and scores are used as is, and a discipline code with several names gets one row per name.
    """
    layer = Layer.open(spark, data_dir)
    if files.exists(spark, layer.location("medal_table")):
        return performance.report(layer.read("medal_table"), country, layer.scope)
    return performance.report(
        Layer(spark, data_dir).read("site_medal_table"), country, ["site"]
    )


def standings_winner(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the country's finish and the overall winner at each games.

    There is one row per games at which the country has a medal row, oldest first. The winner has the highest
    weighted score, with ties broken by country code.
    """
    raw = Layer.open(spark, data_dir)
    return performance.get_country_finishes(
        aggregate_games_counts(raw, "country"), country, raw.scope
    )


def share_of_edition(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the games at which the country had the highest medal share.

    Shares of gold medals, total medals and weighted score range from 0 to 1, each with the country's rank.
    """
    raw = Layer.open(spark, data_dir)
    return performance.compute_games_shares(
        aggregate_games_counts(raw, "country"), country, raw.scope
    )


def best_disciplines(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the disciplines in which the country has won the most medals.

    There is one row per season and discipline; the season comes from the edition.
    """
    raw = Layer.open(spark, data_dir)
    return performance.best_disciplines(_discipline_counts(raw), country, raw.scope)


def share_of_discipline(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Rank disciplines by the country's medal share, including those in which it has no medals.

    A share is 0 if the country's count is zero, and null if the total across all countries is zero.
    """
    raw = Layer.open(spark, data_dir)
    return performance.compute_discipline_shares(
        _discipline_counts(raw), country, raw.scope
    )


def worst_disciplines(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the country's weakest disciplines and the leading country in each.

    Rank 1 is the smallest medal share; ties go to the discipline with the most medals available.
    """
    return performance.worst_disciplines(
        *read_medals_and_editions(spark, data_dir), country
    )


def event_share(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return the events in which the country has the highest medal share.

    Events are keyed by season, discipline and name, and aggregated over all years.
    """
    return performance.compute_event_shares(
        *read_medals_and_editions(spark, data_dir), country
    )


def dominance_shift(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Find the disciplines in which the country has gained or lost dominance.

    Splits the years in which a discipline was contested into two halves at ``split_year`` and compares the
    country's share in each.
    """
    return performance.dominance_shift(
        *read_medals_and_editions(spark, data_dir), country
    )


def _discipline_counts(raw: Layer) -> DataFrame:
    counts = aggregate_games_counts(raw, "discipline_id", "country")
    return medal_layer.with_discipline_name(counts, raw.read("disciplines"), raw.scope)
