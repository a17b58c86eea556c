"""Extract tables and links from any saved page, for exploring sites with an unknown layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    flatten,
    inline,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    substring_index,
    transform,
    try_element_at,
)

from podium.extraction import addresses
from podium.extraction.fetches import PAGE_KEY, get_latest_successful_fetches
from podium.functions import markup
from podium.functions.text import last_segment
from podium.operators.reachability import hops_from_roots

# Default field name for a column with a blank header.
UNNAMED_FIELD = "Note"

_COLUMN_BATCH_SIZE = 4096


def extract_table_cells(site_pages: DataFrame) -> DataFrame:
    """Return one row per HTML cell, without expanding spans. Nested tables are treated as separate tables."""
    tables = markup.tables(
        markup.get_batched_html(site_pages),
        ["is_header", "text", "href", "img_src", "span_class"],
    )
    return (
        get_latest_successful_fetches(site_pages)
        .select(*PAGE_KEY, inline(tables))
        .select(
            *PAGE_KEY,
            "table_no",
            "section",
            posexplode("rows").alias("row_index", "row"),
        )
        .select(
            *PAGE_KEY,
            "table_no",
            "section",
            "row_index",
            posexplode("row").alias("col_index", "cell"),
        )
        .select(
            *PAGE_KEY,
            "table_no",
            (col("row_index") + 1).alias("row_no"),
            (col("col_index") + 1).alias("col_no"),
            "section",
            "cell.is_header",
            col("cell.text").alias("cell_text"),
            "cell.href",
            "cell.img_src",
            "cell.span_class",
        )
    )


def extract_table_records(site_pages: DataFrame) -> DataFrame:
    """Return one row per grid position below the header row, expanding spans and padding short rows."""
    col_index = col("col_index")
    first_index = col("first_index")

    def get_cell_text(row_column: str) -> Column:
        matching_cells = F.filter(
            row_column,
            lambda cell: col_index.between(
                cell["start"], cell["start"] + cell["width"] - 1
            ),
        )
        return try_element_at(matching_cells, lit(-1))["text"]

    last_index = array_max(
        transform(flatten("grid"), lambda cell: cell["start"] + cell["width"] - 1)
    )
    # Generate column indexes in batches so that a very large colspan cannot create an oversized array.
    batch_starts = sequence(lit(0), col("last_index"), lit(_COLUMN_BATCH_SIZE))
    col_indexes = sequence(
        first_index, least(first_index + _COLUMN_BATCH_SIZE - 1, col("last_index"))
    )
    table_columns = [*PAGE_KEY, "table_no", "header"]
    return (
        get_latest_successful_fetches(site_pages)
        .select(
            *PAGE_KEY,
            inline(
                markup.parse_grids_with_headers(markup.get_batched_html(site_pages))
            ),
        )
        .withColumns({"header": col("grid")[0], "last_index": last_index})
        .select(
            *table_columns, "last_index", posexplode("grid").alias("row_index", "row")
        )
        .filter(col("row_index") > 0)
        .withColumn("first_index", explode(batch_starts))
        .select(
            *table_columns, "row_index", "row", explode(col_indexes).alias("col_index")
        )
        .select(
            *PAGE_KEY,
            "table_no",
            (col("row_index") + 1).alias("row_no"),
            (col_index + 1).try_cast("int").alias("col_no"),
            coalesce(
                nullif(get_cell_text("header"), lit("")), lit(UNNAMED_FIELD)
            ).alias("field_name"),
            get_cell_text("row").alias("field_value"),
        )
    )


def links(site_pages: DataFrame) -> DataFrame:
    """Return one row per link with an href, numbered in document order."""
    href = col("link.href")
    return (
        get_latest_successful_fetches(site_pages)
        .select(
            *PAGE_KEY,
            posexplode(markup.links(markup.get_batched_html(site_pages))).alias(
                "index", "link"
            ),
        )
        .select(
            *PAGE_KEY,
            (col("index") + 1).alias("link_no"),
            href,
            "link.link_text",
            addresses.target_url(href).alias("target_url"),
            last_segment(href).alias("last_segment"),
        )
    )


def compute_link_depth(site_pages: DataFrame, links_per_task: int) -> DataFrame:
    """Return each page's link distance from its site's index pages, and its predecessor on that path."""
    hrefs = markup.links(markup.get_batched_html(site_pages))["href"]
    paths = transform(
        hrefs, lambda href: substring_index(substring_index(href, "#", 1), "?", 1)
    )
    pages = get_latest_successful_fetches(site_pages).select(
        col("site").alias("graph"),
        col("page_path").alias("node"),
        col("page_path").isin(*addresses.INDEX_PATHS).alias("is_root"),
        array_distinct(paths).alias("targets"),
    )
    return hops_from_roots(pages, links_per_task).toDF(
        *PAGE_KEY, "depth", "reached_from"
    )
