"""Reports on athletes and teams."""

from pyspark.sql import DataFrame, SparkSession

from podium.analysis import estimates, participants
from podium.plans.inputs import medal_rows, read_medals_and_editions
from podium.sources.layer import read_table


def top_participants(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top athletes in each discipline, including ties.

    Athletes are ranked by weighted score, down to rank ``limit``. Teams are excluded.
    """
    return participants.get_top_athletes(
        medal_rows(spark, data_dir), read_table(spark, data_dir, "countries"), limit
    )


def participant_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each athlete's medal career: span, breadth, medals and best year.

    Athletes are identified by name and nation, across country code changes. Teams are excluded.
    """
    return participants.summarize_careers(
        *read_medals_and_editions(spark, data_dir, "countries")
    )


def participant_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants to a canonical name so that each athlete's medals are counted together.

    Returns one row per discipline, country and spelling, with its ``canonical_name`` and the counts of
    spellings and medal rows that share that name.
    """
    return participants.resolve_identities(medal_rows(spark, data_dir))


def approx_distinct_medalists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's distinct medal winner count, per discipline and overall.

    ``grain`` is the aggregation level. ``medals`` is exact; ``winners`` is usually within 1%.
    """
    return estimates.estimate_distinct_winners(medal_rows(spark, data_dir))


def approx_frequent_winners(
    spark: SparkSession, data_dir: str, share: float = 0.0005
) -> DataFrame:
    """Find athletes and teams that hold at least ``share`` of all medals, with estimated counts.

    There are no false negatives, but winners with at least 80% of that share may also be included.
    """
    return estimates.find_frequent_winners(medal_rows(spark, data_dir), share)
