"""Sample events for manual review against the source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from podium.operators.latest import first_per_key


def audit_sample(edition_events: DataFrame, size: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``size`` distinct events per edition, regardless of duplicate listings.

    The events with the lowest seeded hashes are selected, so the sample is independent of row order and task retries.
    """
    events = (
        edition_events.filter(col("result_id").isNotNull())
        .select("edition_id", "result_id")
        .distinct()
    )
    population_sizes = events.groupBy("edition_id").agg(count("*").alias("population"))
    sample_hash = xxhash64(lit(seed), "edition_id", "result_id")
    row_number = F.row_number().over(
        Window.partitionBy("edition_id").orderBy("result_id")
    )
    return (
        first_per_key(events, ["edition_id"], [sample_hash, "result_id"], size)
        .select("edition_id", row_number.alias("draw_no"), "result_id")
        .join(population_sizes, "edition_id")
    )
