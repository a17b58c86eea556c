"""Curation pipeline: correct, repair and validate the medal rows, then build and analyse the medal layer."""

from pyspark.sql import DataFrame, SparkSession

from podium.corrections.updates import apply_corrections
from podium.plans import DEFAULT_COUNTRY, performance, transformation
from podium.sources.layer import layer_for_copy, read_table, read_tables
from podium.sources.scratch import materialize, resolve_output_folder, release
from podium.validation import integrity, repairs


def curate_medal_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Merge corrections, repair codes, quarantine invalid rows and analyse the valid ones; return the medal table.

    Writes the valid rows to ``output_dir`` as ``edition_event_medals``, with copies of the lookup tables, so that any
    report can use it as input. Also writes ``repairs``, ``rejected_medals``, ``medals``, ``medal_table`` and the
    country's ``performance_report``. Each table is fully overwritten, so an interrupted run is safe to retry.
    """
    output = layer_for_copy(spark, data_dir, resolve_output_folder(spark, output_dir))
    lookups = {
        name: read_table(spark, data_dir, name) for name in integrity.LOOKUP_KEYS
    }
    merged_df = materialize(
        apply_corrections(
            *read_tables(spark, data_dir, "edition_event_medals", "result_updates")
        )
    )
    repairs_df = output.write(
        "repairs",
        repairs.find_repairs(merged_df, lookups["disciplines"], lookups["countries"]),
    )
    accepted_df, rejected_df = integrity.validate_medal_rows(
        repairs.apply_repairs(merged_df, repairs_df),
        lookups["editions"],
        lookups["disciplines"],
    )
    release(merged_df)
    output.write_all(
        {"edition_event_medals": accepted_df, "rejected_medals": rejected_df, **lookups}
    )

    medal_table = transformation.transform_medal_layer(spark, output.root, output.root)
    output.write(
        "performance_report",
        performance.analyse_medal_layer(spark, output.root, country),
    )
    return medal_table
