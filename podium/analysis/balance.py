"""Medal distribution metrics: gender balance, host advantage and concentration across countries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, try_divide

from podium.analysis.tally import tally_dated_medals
from podium.functions.measures import sign_label, coalesce_zero, share_within, sum_if
from podium.functions.medals import DISCIPLINE_KEY, GAMES_KEY, is_award
from podium.sources.scratch import materialize


def compute_gender_split(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Return men's and women's medal counts and shares per games and country."""
    return _compute_gender_shares(medal_rows, editions, GAMES_KEY)


def compute_gender_gap(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Return each country's women's medal share minus its men's share, per discipline contested by both."""
    gap = col("women_share") - col("men_share")
    return (
        _compute_gender_shares(medal_rows, editions, DISCIPLINE_KEY)
        .filter(gap.isNotNull())
        .select(
            "country", *DISCIPLINE_KEY, "men_share", "women_share", gap.alias("gap")
        )
        .withColumn("stronger", sign_label(col("gap"), "women", "men"))
    )


def compute_host_advantage(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Compare each host's medal share at the editions it hosted with its share at all others, per season."""
    host_key = ["season", "host_country"]
    # Grouping sets compute per-country counts and edition totals (null country) in a single pass.
    medals_by_host = materialize(
        medal_rows.filter(is_award())
        .groupingSets(
            [["edition_id", "country"], ["edition_id"]], "edition_id", "country"
        )
        .agg(count("*").alias("medals"))
        .join(editions.select("edition_id", *host_key), "edition_id")
        .groupBy(*host_key, "country")
        .agg(F.sum("medals").alias("medals"), count("*").alias("editions"))
    )
    medals_available = medals_by_host.filter(col("country").isNull()).select(
        *host_key,
        col("editions").alias("hosted"),
        col("medals").alias("available_home"),
        (F.sum("medals").over(Window.partitionBy("season")) - col("medals")).alias(
            "available_away"
        ),
    )
    is_host = col("country").eqNullSafe(col("host_country"))
    medals_won = (
        medals_by_host.groupBy("season", "country")
        .agg(
            sum_if(is_host, "medals").alias("won_home"),
            sum_if(~is_host, "medals").alias("won_away"),
        )
        .withColumnRenamed("country", "host_country")
    )
    return (
        medals_available.filter(col("host_country").isNotNull())
        .join(medals_won, host_key, "left")
        .select(
            *host_key,
            "hosted",
            (coalesce_zero("won_home") / col("available_home")).alias("home_share"),
            try_divide(coalesce_zero("won_away"), "available_away").alias("away_share"),
        )
        .withColumn("lift", try_divide("home_share", "away_share"))
    )


def concentration(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the Herfindahl-Hirschman index of country shares and the top-three share per games and discipline."""
    group_cols = [*GAMES_KEY, "discipline_id"]
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(desc("total")))
    total_medals = F.sum("total")
    return (
        tally_dated_medals(medal_rows, editions, [*group_cols, "country"])
        .withColumn("position", position)
        .groupBy(*group_cols)
        .agg(
            total_medals.alias("medals"),
            count("*").alias("winning_countries"),
            (F.sum(F.pow("total", 2)) / F.pow(total_medals, 2)).alias("concentration"),
            (sum_if(col("position") <= 3, "total") / total_medals).alias(
                "top_three_share"
            ),
        )
    )


def _compute_gender_shares(
    medal_rows: DataFrame, editions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    gender = col("gender")
    return (
        tally_dated_medals(
            medal_rows.filter(gender.isin("Men", "Women")),
            editions,
            [*group_cols, "country", "gender"],
        )
        .groupBy(*group_cols, "country")
        .agg(
            sum_if(gender == "Men", "total").alias("men_medals"),
            sum_if(gender == "Women", "total").alias("women_medals"),
        )
        .withColumns(
            {
                "men_share": share_within(group_cols, "men_medals"),
                "women_share": share_within(group_cols, "women_medals"),
            }
        )
    )
