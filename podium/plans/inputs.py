"""Readers for the input tables shared by most reports."""

from pyspark.sql import DataFrame, SparkSession

from podium.analysis.tally import compute_games_counts
from podium.sources.layer import Layer, read_table, read_tables


def medal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edition_event_medals")


def read_medals_and_editions(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "edition_event_medals", "editions", *extra_tables
    )


def aggregate_games_counts(raw: Layer, *group_cols: str) -> DataFrame:
    """Run ``compute_games_counts`` on a raw layer, per site if it has several."""
    return compute_games_counts(
        raw.read("edition_event_medals"), raw.read("editions"), group_cols, raw.scope
    )
