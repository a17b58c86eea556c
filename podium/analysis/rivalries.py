"""Head-to-head results, podium sweeps and similarity between countries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from podium.functions.measures import sum_columns
from podium.functions.medals import EVENT_KEY, finish, is_award
from podium.operators.joins import prefilter_by_keys
from podium.operators.similarity import nearest_neighbours
from podium.sources.scratch import materialize

PAIR_KEY = ("country_a", "country_b")
OUTCOME_COLUMNS = ("meetings", "a_ahead", "b_ahead", "tied")

# An event must award at least a full podium of medals to count as a sweep.
_SWEEP_MEDALS = 3


def filter_event_awards(medal_rows: DataFrame) -> DataFrame:
    return medal_rows.filter(is_award() & col("result_id").isNotNull())


def find_sweeps(medal_rows: DataFrame) -> DataFrame:
    """Return the events in which one country won every medal. Duplicate scraped rows count once.

    A numeric-only first pass prunes most events, so only the remaining candidates need a sort on string columns.
    """
    event_awards = filter_event_awards(medal_rows)
    country_hash = xxhash64("country")
    is_candidate = (F.min(country_hash) == F.max(country_hash)) & (
        count("*") >= _SWEEP_MEDALS
    )
    candidates = materialize(
        event_awards.groupBy(*EVENT_KEY)
        .agg(is_candidate.alias("may_be_swept"))
        .filter("may_be_swept")
    )
    min_name_aggs = [F.min(name).alias(name) for name in ("event_name", "country")]
    return (
        prefilter_by_keys(event_awards, candidates.select(*EVENT_KEY))
        .groupBy(*EVENT_KEY, "medal", "participant")
        .agg(*min_name_aggs, F.max("country").alias("last_country"))
        .groupBy(*EVENT_KEY)
        .agg(
            *min_name_aggs,
            F.max("last_country").alias("last_country"),
            count("*").alias("medals")
        )
        .filter(
            (col("country") == col("last_country")) & (col("medals") >= _SWEEP_MEDALS)
        )
        .drop("last_country")
    )


def pairings(medal_rows: DataFrame, with_itself: bool = False) -> DataFrame:
    """Return one row per event and pair of medal-winning countries, with ``OUTCOME_COLUMNS`` as 0/1 flags.

    Each event is reduced to the best finish per country before the self-join. The output is meant to be
    aggregated by ``meetings`` in the task that produces it, so individual pairings are never shuffled.
    ``with_itself`` also includes self-pairs, which count as ties.
    """
    best_finishes = (
        filter_event_awards(medal_rows)
        .groupBy(*EVENT_KEY, "country")
        .agg(F.min(finish()))
    )
    country_a, country_b = map(col, PAIR_KEY)
    finish_diff = col("finish_b") - col("finish_a")
    outcomes = [lit(True), finish_diff > 0, finish_diff < 0, finish_diff == 0]
    return (
        best_finishes.toDF(*EVENT_KEY, "country_a", "finish_a")
        .join(best_finishes.toDF(*EVENT_KEY, "country_b", "finish_b"), list(EVENT_KEY))
        .filter(country_a <= country_b if with_itself else country_a < country_b)
        .select(
            *EVENT_KEY,
            *PAIR_KEY,
            *(
                outcome.cast("bigint").alias(name)
                for outcome, name in zip(outcomes, OUTCOME_COLUMNS)
            )
        )
    )


def meetings(pairings_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count shared podiums and head-to-head outcomes per group and country pair."""
    return pairings_df.groupBy(*group_cols, *PAIR_KEY).agg(
        *sum_columns(OUTCOME_COLUMNS)
    )


def similar_countries(medal_rows: DataFrame, limit: int) -> DataFrame:
    """Return each country's nearest neighbours by cosine similarity of per-event medal counts across all editions."""
    event_key = ["discipline_id", "event_name"]
    event_awards = medal_rows.filter(is_award() & col("event_name").isNotNull())
    return nearest_neighbours(
        event_awards.groupBy(*event_key, "country").count(),
        "country",
        event_key,
        "count",
        limit,
    )
