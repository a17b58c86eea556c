"""Athlete-level analysis: top medalists, career summaries and entity resolution of name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from podium.analysis.standings import MEASURES, with_country_group
from podium.analysis.tally import awards, with_scores, tally_medals, with_games
from podium.functions.measures import rank_within, sum_if, sum_columns
from podium.functions.text import normalize_name
from podium.operators.components import connected_components
from podium.operators.joins import join_aggregated, union_all
from podium.operators.one_edit import find_one_edit_edges
from podium.operators.task_size import small_tasks
from podium.sources.scratch import materialize


def exclude_teams(medal_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep only named athletes. A participant whose name starts with its country's name is treated as a team."""
    country_names = countries.select(col("country_id").alias("country"), "country_name")
    is_team = col("participant").startswith(col("country_name")).eqNullSafe(True)
    named_rows = medal_rows.filter(col("participant").isNotNull())
    return (
        named_rows.join(country_names, "country", "left")
        .filter(~is_team)
        .drop("country_name")
    )


def get_top_athletes(
    medal_rows: DataFrame, countries: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` athletes per discipline by weighted score, including ties."""
    athlete_key = ["discipline_id", "participant", "country"]
    # Spark applies the rank limit in each task before the shuffle, so large disciplines do not cause skew.
    return (
        tally_medals(awards(exclude_teams(medal_rows, countries)), athlete_key)
        .select(
            *athlete_key,
            *MEASURES,
            rank_within(["discipline_id"], "weighted").alias("weighted_rank"),
        )
        .filter(col("weighted_rank") <= limit)
    )


def summarize_careers(
    medal_rows: DataFrame, editions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one summary row per athlete and country group, so careers span country code changes."""
    athlete_key = ["participant", "country_group_id"]
    dimensions = ["edition_year", "edition_id", "discipline_id"]
    athlete_awards = awards(
        with_country_group(exclude_teams(medal_rows, countries), countries)
    )
    dated_awards = with_games(
        athlete_awards, editions, [*athlete_key, "discipline_id"]
    ).filter(col("edition_year").isNotNull())
    # Grouping sets yield one row per athlete and year, edition or discipline, so row counts are distinct counts.
    by_dimension = with_scores(dated_awards).groupingSets(
        [[*athlete_key, dim] for dim in dimensions], *athlete_key, *dimensions
    )
    year = col("edition_year")
    # Pack (highest score, earliest year) into one number, since comparing structs would make Spark sort all rows.
    peak_sort_key = col("weighted").cast("decimal(20, 0)") * 2**32 - year
    return (
        by_dimension.agg(*sum_columns(MEASURES))
        .groupBy(*athlete_key)
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("edition_id").alias("edition_count"),
            count("discipline_id").alias("discipline_count"),
            sum_if(year.isNotNull(), "gold").alias("gold"),
            sum_if(year.isNotNull(), "total").alias("total"),
            max_by(year, peak_sort_key).alias("peak_year"),
        )
    )


def resolve_identities(medal_rows: DataFrame) -> DataFrame:
    """Map each participant name variant to its canonical identity.

    Within a discipline and country, names match if their edit distance is at most one after normalizing
    case, accents and whitespace. Matches are transitive. The most frequent variant becomes the
    canonical name.
    """
    blocking_key = ["discipline_id", "country"]
    name_variants = (
        medal_rows.dropna(subset=["country", "participant"])
        .groupBy(*blocking_key, "participant")
        .agg(count("*").alias("medal_rows"))
        .withColumns(
            {
                "text": normalize_name(col("participant")),
                "node": monotonically_increasing_id(),
            }
        )
    )
    with small_tasks(medal_rows):
        name_variants = materialize(name_variants, compression="zstd")
        components = connected_components(
            find_one_edit_edges(name_variants, blocking_key)
        )
        names = materialize(
            name_variants.join(components, "node", "left").drop("node", "text"),
            compression="zstd",
        )
    matched_names = names.filter(isnotnull("component"))
    identities = matched_names.groupBy("component").agg(
        min_by("participant", struct(-col("medal_rows"), "participant")).alias(
            "canonical_name"
        ),
        count("*").alias("variants"),
        F.sum("medal_rows").alias("identity_rows"),
    )
    return union_all(
        [
            join_aggregated(matched_names, identities, ["component"]),
            names.filter(isnull("component")),
        ]
    ).select(
        *blocking_key,
        "participant",
        "medal_rows",
        coalesce("canonical_name", "participant").alias("canonical_name"),
        coalesce("variants", lit(1)).alias("variants"),
        coalesce("identity_rows", "medal_rows").alias("identity_rows"),
    )
