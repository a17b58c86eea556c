"""Sketch-based approximations of aggregates that would otherwise shuffle every name or score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from podium.analysis.tally import tally_dated_medals
from podium.functions.medals import GAMES_KEY, is_award
from podium.operators.frequent_items import frequent_rows

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HLL registers give a standard error of 0.8%; a quantile accuracy of 10,000 gives a rank error of 0.01%.
_HLL_LG_CONFIG_K = 14
_QUANTILE_ACCURACY = 10_000
# Error tolerance for a frequent winner's count, as a fraction of the minimum share.
_FREQUENT_TOLERANCE = 0.2

_WINNER_KEY = ("participant", "country")


def estimate_distinct_winners(medal_rows: DataFrame) -> DataFrame:
    """Estimate the number of distinct winners per country and discipline, per country and overall.

    A single scan builds HyperLogLog sketches, which are then merged for the coarser grains.
    """
    sketches = (
        _filter_named_awards(medal_rows)
        .groupBy("country", "discipline_id")
        .agg(
            count("*").alias("medals"),
            hll_sketch_agg(xxhash64(*_WINNER_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    grain = when(col("country").isNull(), "all").when(
        col("discipline_id").isNull(), "country"
    )
    return (
        sketches.rollup("country", "discipline_id")
        .agg(
            F.sum("medals").alias("medals"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("winners"),
        )
        .select(
            grain.otherwise("discipline").alias("grain"),
            "country",
            "discipline_id",
            "medals",
            "winners",
        )
    )


def estimate_score_quantiles(medal_rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Estimate quantiles of countries' per-edition weighted scores, by season and decade."""
    decade = col("edition_year") - pmod("edition_year", lit(10))
    quantiles = percentile_approx(
        "weighted", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        tally_dated_medals(medal_rows, editions, [*GAMES_KEY, "edition_id", "country"])
        .groupBy("season", decade.alias("decade"))
        .agg(
            count("*").alias("scores"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_winners(medal_rows: DataFrame, min_share: float) -> DataFrame:
    """Return all winners with at least ``min_share`` of the medals, and none below 80% of that threshold."""
    winners = _filter_named_awards(medal_rows).select(*_WINNER_KEY)
    return frequent_rows(
        winners, min_share, min_share * _FREQUENT_TOLERANCE
    ).withColumnRenamed("estimate", "medals_estimate")


def _filter_named_awards(medal_rows: DataFrame) -> DataFrame:
    return medal_rows.filter(is_award() & col("participant").isNotNull())
