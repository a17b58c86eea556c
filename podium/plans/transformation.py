"""Jobs that transform the raw layer into analytics tables."""

from pyspark.sql import DataFrame, SparkSession

from podium.analysis import medal_layer
from podium.sources.layer import Layer
from podium.sources.scratch import resolve_output_folder


def medals_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every awarded medal, enriched with its year, season and discipline name.

    Rows without a country represent unawarded medals and are dropped. All other rows are kept, with nulls
    for an unmatched edition or discipline.
    """
    raw = Layer.open(spark, data_dir)
    return medal_layer.medals(
        *map(raw.read, ["edition_event_medals", "editions", "disciplines"]),
        scope=raw.scope
    )


def transform_medal_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and overwrite ``medals`` and the scored ``medal_table``, and return the medal table.

    The medal table has one row per games, discipline, gender and country, and is written with the best country
    first within each games, discipline and gender.
    """
    raw = Layer.open(spark, data_dir)
    output = Layer.create(spark, resolve_output_folder(spark, output_dir), raw.per_site)
    counts = medal_layer.to_medal_counts(
        output.write("medals", medals_detail(spark, data_dir))
    )
    return output.write(
        "medal_table",
        medal_layer.medal_table(counts, raw.read("disciplines"), raw.scope),
    )
