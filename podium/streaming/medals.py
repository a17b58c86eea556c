"""Streaming jobs over medal rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from podium.analysis.medal_layer import BREAKDOWN_COLUMNS
from podium.corrections.totals import RunningMedalTable
from podium.functions.measures import coalesce_zero
from podium.functions.medals import has_country, is_award
from podium.operators.joins import union_all
from podium.sources.keyed_table import KeyedTable
from podium.sources.layer import read_stream, read_tables
from podium.sources.scratch import resolve_output_folder
from podium.streaming.runner import run_stream

_COUNTRY_TOTALS_SCHEMA = (
    "edition_id bigint, country string, detail bigint, published bigint"
)
_EDITION_STATUS_SCHEMA = "edition_id bigint, detail_total bigint, published_total bigint, differing_countries bigint, agrees boolean"


def stream_medal_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the scored medal table from a stream of medal rows.

    Each micro-batch is aggregated and added to the affected groups. The table always matches the output of
    ``transform_medal_layer`` over the rows processed so far.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/streamed_medal_table"
    totals_table = RunningMedalTable(
        path, *read_tables(spark, data_dir, "editions", "disciplines")
    )
    medal_stream = read_stream(spark, data_dir, "edition_event_medals", files_per_batch)
    # A micro-batch is read before it reaches ``add``, so prune to the required columns here.
    run_stream(
        medal_stream.select(
            "edition_id", *BREAKDOWN_COLUMNS, "medal", lit(1).alias("sign")
        ),
        totals_table.add,
        path,
        every,
    )
    return totals_table.read()


def stream_medal_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Reconcile independent streams of medal rows and published totals to show which editions are complete.

    The streams are unioned rather than joined: each updates its own measure per edition and
    country, so either can arrive first and no rows are buffered in join state.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/reconciliation"
    totals_table = KeyedTable(
        spark, f"{path}/country_totals", _COUNTRY_TOTALS_SCHEMA, ["edition_id"]
    )
    status_table = KeyedTable(
        spark, f"{path}/edition_status", _EDITION_STATUS_SCHEMA, ["edition_id"]
    )

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        totals_table.accumulate(
            _aggregate_country_totals(rows), batch_id, _aggregate_country_totals
        )
        status_table.replace(
            _compute_edition_status(totals_table.written_by(batch_id)), batch_id
        )

    detail_stream = read_stream(
        spark, data_dir, "edition_event_medals", files_per_batch
    ).select("edition_id", "country", is_award().cast("bigint").alias("detail"))
    published_stream = read_stream(
        spark, data_dir, "edition_medal_summary", files_per_batch
    ).select("edition_id", col("noc").alias("country"), col("total").alias("published"))
    run_stream(
        union_all([detail_stream, published_stream]).filter(has_country()),
        write_batch,
        path,
        every,
    )
    return status_table.read()


def _aggregate_country_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("edition_id", "country").agg(
        F.sum("detail").alias("detail"), F.max("published").alias("published")
    )


def _compute_edition_status(country_totals: DataFrame) -> DataFrame:
    detail = coalesce_zero("detail")
    published = coalesce_zero("published")
    mismatch_count = count_if(detail != published)
    return country_totals.groupBy("edition_id").agg(
        F.sum(detail).alias("detail_total"),
        F.sum(published).alias("published_total"),
        mismatch_count.alias("differing_countries"),
        (mismatch_count == 0).alias("agrees"),
    )
