"""Batch jobs that apply corrections or explain their effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podium.analysis.standings import standings
from podium.analysis.tally import compute_games_counts
from podium.corrections import updates
from podium.corrections.journal import Journal
from podium.corrections.medal_rows import StoredMedalRows
from podium.corrections.totals import RunningMedalTable
from podium.functions.instants import parse_utc_timestamp, utc_month
from podium.plans.inputs import medal_rows
from podium.sources.layer import Layer, read_table, read_tables
from podium.sources.scratch import resolve_output_folder


def merge_result_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge corrected, new and annulled results into the medal rows in ``output_dir`` and return the merged rows.

    The first run initializes the table from ``data_dir``. The merge is idempotent, and the table stays
    readable throughout.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/merged_medal_rows"
    target = StoredMedalRows.starting_from(medal_rows(spark, data_dir), path)
    target.merge(read_table(spark, data_dir, "result_updates"))
    return target.read().drop("update_id")


def refresh_medal_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the medal table in ``output_dir``, batching corrections by month received.

    Each batch rewrites only the affected groups. Batches whose corrections are all already stored or
    superseded are skipped, so reruns are cheap.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/refreshed_medal_table"
    journal = Journal(medal_rows(spark, data_dir), f"{path}/journal")
    journal.record_backlog(
        read_table(spark, data_dir, "result_updates"), utc_month(col("received_at"))
    )
    table = RunningMedalTable(
        f"{path}/medal_table", *read_tables(spark, data_dir, "editions", "disciplines")
    )
    table.catch_up(journal)
    return table.read()


def standings_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2026-03-17 12:00:00"
) -> DataFrame:
    """Compute point-in-time standings, applying only corrections with ``revised_at`` at or before ``instant``.

    ``instant`` is an ISO timestamp, in UTC unless it includes an offset. A correction's arrival time is ignored.
    """
    effective_updates = read_table(spark, data_dir, "result_updates").filter(
        col("revised_at") <= parse_utc_timestamp(instant)
    )
    corrected_df = updates.apply_corrections(
        medal_rows(spark, data_dir), effective_updates
    )
    return standings(
        compute_games_counts(
            corrected_df, read_table(spark, data_dir, "editions"), ["country"]
        )
    )


def medal_reallocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries that gained or lost medals through corrections, with their rank change per edition.

    All countries in an edition are ranked by weighted score; countries without medals are unranked.
    """
    return updates.compute_reallocations(
        *read_tables(spark, data_dir, "edition_event_medals", "result_updates")
    )


def result_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each corrected result, for point-in-time lookups.

    A version is valid from ``valid_from`` until ``valid_to``, which is null for the current version. An update that
    only repeats or reorders the awards does not create a new version.
    """
    history = updates.build_version_history(
        read_table(spark, data_dir, "result_updates")
    )
    return Layer.create(spark, resolve_output_folder(spark, output_dir)).write(
        "result_versions", history
    )
