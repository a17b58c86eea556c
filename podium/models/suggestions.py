"""Recommend disciplines to a country based on the medals won by similar countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, sqrt

from podium.functions.measures import share_within
from podium.models.clusters import medals_per_discipline
from podium.operators.latest import first_per_key
from podium.operators.similarity import nearest_neighbours
from podium.sources.scratch import materialize


def recommend_disciplines(
    medals: DataFrame, disciplines: DataFrame, limit: int, num_neighbours: int
) -> DataFrame:
    """Return up to ``limit`` disciplines per country in which it has never won a medal, ranked by score.

    ``score`` is the similarity-weighted mean of the discipline's share of each neighbour's medals, over the
    ``num_neighbours`` nearest countries. ``supporters`` counts the neighbours with a medal in the discipline
    and ``example`` is the nearest of them. Unknown and discontinued disciplines are excluded.
    """
    medal_counts = materialize(medals_per_discipline(medals))
    # Take square roots so that one large discipline does not dominate the similarity.
    features = medal_counts.withColumn("strength", sqrt("medals"))
    neighbours = nearest_neighbours(
        features, "country", ["discipline_id"], "strength", num_neighbours
    )
    discipline_share = share_within(["country"], "medals").alias("mix")
    neighbour_shares = medal_counts.select(
        col("country").alias("neighbour"), "discipline_id", discipline_share
    )
    active_disciplines = disciplines.filter(
        ~col("on_programme").eqNullSafe(False)
    ).select("discipline_id", "discipline")
    candidates = (
        neighbours.withColumn("weight", share_within(["country"], "similarity"))
        .join(neighbour_shares, "neighbour")
        .join(medal_counts, ["country", "discipline_id"], "left_anti")
        .groupBy("country", "discipline_id")
        .agg(
            F.round(F.sum(col("weight") * col("mix")), 9).alias("score"),
            count("*").alias("supporters"),
            min_by("neighbour", "neighbour_no").alias("example"),
        )
        .join(active_disciplines, "discipline_id")
    )
    ranked = first_per_key(
        candidates, ["country"], [desc("score"), "discipline_id"], limit
    )
    suggestion_no = col("position").alias("suggestion_no")
    return ranked.select(
        "country",
        suggestion_no,
        "discipline_id",
        "discipline",
        "score",
        "supporters",
        "example",
    )
