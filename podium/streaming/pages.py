"""Streaming extraction of medal rows from fetched pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from podium.extraction import addresses, discipline_pages
from podium.extraction.fetches import FETCH_ORDER, PAGE_KEY, is_successful_fetch
from podium.operators.joins import union_all
from podium.sources.keyed_table import KeyedTable
from podium.sources.layer import Layer
from podium.sources.schemas import RAW_LAYER
from podium.sources.scratch import resolve_output_folder
from podium.streaming.runner import run_stream

_PAGE_MEDALS_SCHEMA = f"site string, page_path string, fetched_at timestamp, fetch_id bigint, {RAW_LAYER['edition_event_medals']}"


def stream_page_medals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Extract medal rows from discipline pages as they are fetched; a newer version replaces a page's rows.

    Each page also stores a marker row with a null medal that records the source fetch of its medal rows.
    The marker prevents an older, late-arriving fetch from being parsed, even if the newer one had no medals.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/page_medals",
        _PAGE_MEDALS_SCHEMA,
        PAGE_KEY,
    )
    page_path = col("page_path")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        newer_fetches = table.news_in(batch_df, FETCH_ORDER)
        pages = newer_fetches.select(
            "*", *addresses.extract_discipline_page_ids(page_path)
        )
        medals = discipline_pages.extract_medal_holders_from_pages(
            pages, [*PAGE_KEY, "fetch_id", "edition_id", "discipline_id"]
        )
        table.replace(
            union_all([newer_fetches.select(*PAGE_KEY, *FETCH_ORDER), medals]), batch_id
        )

    fetch_stream = Layer(spark, data_dir).read_stream("site_pages", files_per_batch)
    run_stream(
        fetch_stream.filter(
            is_successful_fetch() & addresses.is_discipline_path(page_path)
        ),
        write_batch,
        table.path,
        every,
    )
    return table.read().filter(col("medal").isNotNull()).drop("page_path", "fetched_at")
