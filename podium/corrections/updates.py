"""Apply and analyze corrections. Each one is a full snapshot of an event, and the latest revision takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    inline_outer,
    lit,
    size,
    sort_array,
    to_json,
    when,
)

from podium.functions.measures import rank_within, sum_if
from podium.functions.medals import (
    COUNT_COLUMNS,
    STANDARD_WEIGHTS,
    is_award,
    medal_flags,
)
from podium.functions.text import digest
from podium.operators.joins import join_aggregated, anti_join, union_all
from podium.operators.latest import latest_per_key
from podium.operators.ordered_groups import OrderedGroups

UPDATE_ORDER = ("revised_at", "update_id")


def latest(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates, ["result_id"], UPDATE_ORDER)


def to_medal_rows(updates: DataFrame) -> DataFrame:
    """Explode updates into one row per award. An update with no awards yields a tombstone marked ``annulled``."""
    return updates.select(
        "*", inline_outer("awards"), (size("awards") == 0).alias("annulled")
    ).drop("awards")


def apply_corrections(medal_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace the medal rows of each updated event with the awards from its latest update."""
    corrected_rows = (
        latest(updates).select("*", inline("awards")).select(*medal_rows.columns)
    )
    return anti_join(medal_rows, updates, ["result_id"]).unionByName(corrected_rows)


def compute_reallocations(medal_rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each country's net medal changes per edition, with its rank before and after the corrections."""
    corrected_ids = (
        updates.select("result_id").distinct().withColumn("replaced", lit(True))
    )
    original_rows = join_aggregated(
        medal_rows, corrected_ids, ["result_id"], "left"
    ).withColumns({"before": lit(True), "after": col("replaced").isNull()})
    corrected_rows = to_medal_rows(latest(updates)).withColumns(
        {"before": lit(False), "after": lit(True)}
    )
    states = ("before", "after")
    counts = (
        union_all([original_rows, corrected_rows])
        .filter(is_award())
        .select("edition_id", "country", *states, *medal_flags())
        .groupBy("edition_id", "country")
        .agg(
            *(
                sum_if(col(state), name).alias(f"{name}_{state}")
                for state in states
                for name in COUNT_COLUMNS
            )
        )
    )
    deltas = [
        (col(f"{name}_after") - col(f"{name}_before")).alias(f"{name}_change")
        for name in COUNT_COLUMNS
    ]
    ranks = []
    for state in states:
        score = sum(
            col(f"{name}_{state}") * weight
            for name, weight in zip(COUNT_COLUMNS, STANDARD_WEIGHTS)
        )
        ranks.append(
            when(score > 0, rank_within(["edition_id"], score)).alias(f"rank_{state}")
        )
    reallocations = counts.select("edition_id", "country", *deltas, *ranks)
    return reallocations.filter(
        "gold_change != 0 OR silver_change != 0 OR bronze_change != 0"
    )


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a result's awards, ignoring award order."""
    hashed_updates = updates.select(
        "result_id",
        *UPDATE_ORDER,
        size("awards").alias("award_count"),
        digest(to_json(sort_array("awards"))).alias("content"),
    )
    versions = OrderedGroups.of(
        hashed_updates.distinct(), ["result_id"], UPDATE_ORDER
    ).changes("content")
    return versions.linked().select(
        "result_id",
        col("position").cast("int").alias("version_no"),
        "update_id",
        col("revised_at").alias("valid_from"),
        col("following.revised_at").alias("valid_to"),
        "award_count",
    )
