"""Reports on the content and fetch history of saved pages."""

from pyspark.sql import DataFrame, SparkSession

from podium.extraction import content, fetches, monitoring
from podium.operators.reachability import EDGES_PER_TASK
from podium.sources.layer import read_pages


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful fetch of each URL, with a summary of its fetch history.

    A fetch is successful if it has status 200 and a response body. ``fetch_id`` is null if no fetch
    succeeded.
    """
    return fetches.summarize_fetch_history(read_pages(spark, data_dir))


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fetch metrics per site, to detect outages and rate limiting."""
    return fetches.compute_daily_health(read_pages(spark, data_dir))


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every table cell, with its section, link, image and icon.

    Tables, rows and columns are numbered from 1 in document order. A spanning cell counts once.
    """
    return content.extract_table_cells(read_pages(spark, data_dir))


def page_table_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract named fields from every table that has a header row.

    Returns one row per table row and column. Spanning cells are repeated, short rows are padded with nulls, and a
    column without a header is named 'Note'.
    """
    return content.extract_table_records(read_pages(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link, with its absolute URL and last path segment."""
    return content.links(read_pages(spark, data_dir))


def page_reach_depth(
    spark: SparkSession, data_dir: str, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute each page's link depth from its site's index pages.

    ``reached_from`` is the page's predecessor on a shortest path. Unreachable pages, such as drafts, have no depth.
    """
    return content.compute_link_depth(read_pages(spark, data_dir), links_per_task)


def page_section_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages missing a section required for extraction, to catch silent data loss.

    ``problem`` is 'no_table' if the expected heading has no table below it, 'renamed' if a heading matches only
    by prefix, or 'no_heading'.
    """
    return monitoring.audit_sections(read_pages(spark, data_dir))


def page_medal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect medal rows added or removed between consecutive fetches of a discipline page.

    ``row_change`` is positive for rows added in the later fetch. Changes that affect only markup or row order
    are ignored.
    """
    return monitoring.detect_medal_changes(read_pages(spark, data_dir))
