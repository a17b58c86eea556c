"""Rank countries against each other.

Window functions run on aggregated counts, so each partition holds at most one row per country regardless
of the number of medals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    element_at,
    grouping_id,
    inline,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from podium.analysis.tally import awards, tally_dated_medals, tally_medals
from podium.functions.measures import rank_within, sum_columns
from podium.functions.medals import (
    COUNT_COLUMNS,
    GAMES_KEY,
    STANDARD_WEIGHTS,
    Weights,
    weighted,
)
from podium.operators.ordered_groups import rank_overall

MEASURES = ("gold", "total", "weighted")
RANK_COLUMNS = tuple(f"{measure}_rank" for measure in MEASURES)


def standings(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum scored counts per games and country, and rank countries by each of gold, total and weighted score."""
    partition_cols = [*scope, *GAMES_KEY]
    ranks = [
        rank_within(partition_cols, measure).alias(rank_col)
        for measure, rank_col in zip(MEASURES, RANK_COLUMNS)
    ]
    return (
        counts.groupBy(*partition_cols, "country")
        .agg(*sum_columns(MEASURES))
        .select("*", *ranks)
    )


def compute_group_standings(counts: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute standings with former country codes credited to their successors."""
    return (
        with_country_group(tally_medals(counts, [*GAMES_KEY, "country"]), countries)
        .groupBy(*GAMES_KEY, "country_group_id")
        .agg(count("*").alias("member_codes"), *sum_columns(MEASURES))
        .withColumn("weighted_rank", rank_within(GAMES_KEY, "weighted"))
    )


def with_country_group(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_group_id``, falling back to the country code when the lookup has no match."""
    group_lookup = countries.select(
        col("country_id").alias("country"), "country_group_id"
    )
    return df.join(group_lookup, "country", "left").withColumn(
        "country_group_id", coalesce("country_group_id", "country")
    )


def get_edition_winners(medal_rows: DataFrame) -> DataFrame:
    """Return each edition's winner and runner-up by weighted score, breaking ties by country code."""
    score_window = Window.partitionBy("edition_id").orderBy(desc("weighted"))
    rank_window = Window.partitionBy("edition_id").orderBy(desc("weighted"), "country")
    return (
        tally_medals(awards(medal_rows), ["edition_id", "country"])
        .select(
            "edition_id",
            col("country").alias("winner"),
            "weighted",
            lead("country").over(rank_window).alias("runner_up"),
            (col("weighted") - lead("weighted").over(rank_window)).alias("margin"),
            row_number().over(rank_window).alias("position"),
            count("*").over(score_window).alias("tied_leaders"),
        )
        .filter(col("position") == 1)
        .drop("position")
    )


def weighting_comparison(
    medal_rows: DataFrame, editions: DataFrame, schemes: Sequence[str]
) -> DataFrame:
    """Return scores and ranks under each weighting scheme, with places gained relative to the standard weights."""
    scores = {scheme: weighted(Weights.parse(scheme)) for scheme in schemes}
    scheme_results = [
        struct(
            lit(scheme).alias("scheme"),
            score.alias("score"),
            rank_within(GAMES_KEY, score).alias("scheme_rank"),
        )
        for scheme, score in scores.items()
    ]
    places_gained = col("standard_rank") - col("scheme_rank")
    return (
        tally_dated_medals(medal_rows, editions, [*GAMES_KEY, "country"])
        .withColumns(
            {
                "outcomes": array(*scheme_results),
                "standard_rank": rank_within(GAMES_KEY, weighted(STANDARD_WEIGHTS)),
            }
        )
        .select("*", inline("outcomes"))
        .select(
            "scheme",
            *GAMES_KEY,
            "country",
            "score",
            "scheme_rank",
            places_gained.alias("places_gained"),
        )
    )


def build_all_time_table(
    medal_rows: DataFrame, editions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Rank every country that has a medal or appears in ``countries`` by gold, then silver, then bronze."""
    measure_cols = [*COUNT_COLUMNS, "total"]
    country_totals = (
        tally_medals(awards(medal_rows), ["edition_id", "country"])
        .join(editions.select("edition_id", "edition_year"), "edition_id", "left")
        .groupBy("country")
        .agg(
            *sum_columns(measure_cols),
            count("*").alias("editions_with_medal"),
            F.min("edition_year").alias("first_year"),
            F.max("edition_year").alias("last_year"),
        )
    )
    country_names = countries.select(col("country_id").alias("country"), "country_name")
    all_countries = country_names.join(country_totals, "country", "full").fillna(
        0, [*measure_cols, "editions_with_medal"]
    )
    return rank_overall(
        all_countries, [-col(name) for name in COUNT_COLUMNS], ["country"], "place"
    )


def build_sport_rollup(medal_rows: DataFrame, disciplines: DataFrame) -> DataFrame:
    """Roll up medals by country, sport, discipline and gender, with each row's share of its parent level."""
    hierarchy = ["country", "sport_id", "discipline_id", "gender"]
    grains = lit(["country", "sport", "discipline", "gender"])
    depth = col("depth")
    parent_key = [
        depth,
        "country",
        *(
            when(depth > level, col(name))
            for level, name in enumerate(hierarchy[1:], 2)
        ),
    ]
    measure_cols = [*COUNT_COLUMNS, "total", "weighted"]
    return (
        tally_medals(awards(medal_rows), ["country", "discipline_id", "gender"])
        .join(disciplines.select("discipline_id", "sport_id"), "discipline_id", "left")
        .groupingSets(
            [hierarchy[:length] for length in range(1, len(hierarchy) + 1)], *hierarchy
        )
        .agg(
            *sum_columns(measure_cols),
            (len(hierarchy) - bit_count(grouping_id())).alias("depth"),
        )
        .select(
            element_at(grains, depth).alias("grain"),
            *hierarchy,
            *measure_cols,
            when(
                depth > 1,
                col("total") / F.sum("total").over(Window.partitionBy(*parent_key)),
            ).alias("parent_share"),
        )
    )
