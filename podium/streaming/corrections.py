"""Streaming jobs that process result corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, unix_micros

from podium.corrections.journal import Journal
from podium.corrections.medal_rows import StoredMedalRows
from podium.corrections.totals import RunningStandings
from podium.functions.instants import MICROS_PER_DAY, utc_day_start
from podium.functions.measures import sum_columns
from podium.sources.keyed_table import KeyedTable
from podium.sources.layer import read_stream, read_table
from podium.sources.scratch import resolve_output_folder
from podium.streaming.runner import deduplicate_stream, run_stream

_DAY_KEY = ("day_start", "discipline_id")
_DAILY_ACTIVITY_SCHEMA = (
    "day_start timestamp, discipline_id string, updates bigint, annulments bigint, late_updates bigint, "
    "last_received_at timestamp"
)


def stream_result_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge incoming corrections into the stored medal rows. Late or duplicate updates never overwrite newer ones."""
    path = f"{resolve_output_folder(spark, output_dir)}/streamed_medal_rows"
    medal_rows = StoredMedalRows.starting_from(
        read_table(spark, data_dir, "edition_event_medals"), path
    )
    updates = read_stream(spark, data_dir, "result_updates", files_per_batch)
    run_stream(updates, lambda batch_df, _: medal_rows.merge(batch_df), path, every)
    return medal_rows.read()


def stream_corrected_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update standings from incoming corrections, retracting the medals that each one supersedes."""
    path = f"{resolve_output_folder(spark, output_dir)}/corrected_standings"
    journal = Journal(
        read_table(spark, data_dir, "edition_event_medals"), f"{path}/journal"
    )
    standings = RunningStandings(
        f"{path}/standings", read_table(spark, data_dir, "editions")
    )
    standings.catch_up(journal)

    def process_batch(updates: DataFrame, _: int) -> None:
        journal.record(updates)
        standings.catch_up(journal)

    run_stream(
        read_stream(spark, data_dir, "result_updates", files_per_batch),
        process_batch,
        path,
        every,
    )
    return standings.read()


def stream_update_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count distinct corrections per UTC revision date and discipline, and how many arrived over a day late.

    Update IDs are kept in streaming state, so redeliveries are deduplicated by a lookup however late they arrive.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/update_activity",
        _DAILY_ACTIVITY_SCHEMA,
        _DAY_KEY,
    )

    def process_batch(activity: DataFrame, batch_no: int) -> None:
        table.accumulate(
            _aggregate_daily_activity(activity), batch_no, _aggregate_daily_activity
        )

    updates = read_stream(spark, data_dir, "result_updates", files_per_batch)
    run_stream(
        deduplicate_stream(_updates_to_activity(updates), "update_id").drop(
            "update_id"
        ),
        process_batch,
        table.path,
        every,
    )
    return table.read()


def _updates_to_activity(updates: DataFrame) -> DataFrame:
    delay_micros = unix_micros("received_at") - unix_micros("revised_at")
    return updates.select(
        "update_id",
        utc_day_start(col("revised_at")).alias("day_start"),
        "discipline_id",
        lit(1).alias("updates"),
        (size("awards") == 0).cast("int").alias("annulments"),
        (delay_micros > MICROS_PER_DAY).cast("int").alias("late_updates"),
        col("received_at").alias("last_received_at"),
    )


def _aggregate_daily_activity(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*_DAY_KEY).agg(
        *sum_columns(["updates", "annulments", "late_updates"]),
        F.max("last_received_at").alias("last_received_at"),
    )
