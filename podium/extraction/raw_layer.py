"""Extract all eight raw datasets in a single pass over the saved pages.

Each page's path determines how it is parsed. Links are resolved afterwards by joining the parsed tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, when

from podium.extraction import (
    addresses,
    discipline_pages,
    edition_pages,
    fetches,
    index_pages,
)
from podium.extraction.fetches import PAGE_KEY
from podium.functions import markup
from podium.sources.scratch import materialize


def extract_raw_datasets(site_pages: DataFrame) -> dict[str, DataFrame]:
    """Extract the raw datasets, keyed by name, from the latest successful fetch of each page."""
    latest = fetches.get_latest_successful_fetches(site_pages.filter(is_result_page()))
    return build_datasets(
        materialize(
            latest.select(
                *PAGE_KEY, *parse_page_tables(markup.get_batched_html(latest))
            )
        )
    )


def is_result_page() -> Column:
    path = col("page_path")
    return (
        path.isin(*addresses.INDEX_PATHS)
        | addresses.is_edition_path(path)
        | addresses.is_discipline_path(path)
    )


def parse_page_tables(html: Column) -> list[Column]:
    """Return one column of parsed tables per page type; only the one matching the page's type is non-empty."""
    path = col("page_path")
    is_edition = addresses.is_edition_path(path)
    is_discipline = addresses.is_discipline_path(path)
    return [
        markup.tables(
            when(path.isin(*addresses.INDEX_PATHS), html), index_pages.FIELDS
        ).alias("index_tables"),
        markup.parse_section_tables(
            when(is_edition, html), edition_pages.SECTIONS
        ).alias("edition_tables"),
        markup.parse_section_tables(
            when(is_discipline, html), discipline_pages.SECTIONS
        ).alias("discipline_tables"),
    ]


def build_datasets(parsed_pages: DataFrame) -> dict[str, DataFrame]:
    """Build the datasets, keyed by name, from materialized ``parse_page_tables`` output. Unlinked pages add no rows."""

    def explode_tables(column: str) -> DataFrame:
        return parsed_pages.select(*PAGE_KEY, inline(column))

    index_tables = explode_tables("index_tables")
    editions = index_pages.editions(index_tables)
    edition_tables = materialize(
        explode_tables("edition_tables").join(
            edition_pages.links(editions), list(PAGE_KEY)
        )
    )
    edition_disciplines = edition_pages.disciplines(edition_tables)
    linked_tables = explode_tables("discipline_tables").join(
        discipline_pages.links(edition_disciplines), list(PAGE_KEY)
    )
    discipline_tables = discipline_pages.repeat_per_link(linked_tables)
    return {
        "disciplines": index_pages.disciplines(index_tables),
        "countries": index_pages.countries(index_tables),
        "editions": edition_pages.with_facts(editions, edition_tables),
        "edition_disciplines": edition_disciplines,
        "edition_medal_summary": edition_pages.medal_summary(edition_tables),
        "edition_events": discipline_pages.events(discipline_tables),
        "edition_discipline_medal_summary": discipline_pages.extract_medal_summary(
            discipline_tables
        ),
        "edition_event_medals": discipline_pages.extract_medal_holders(
            discipline_tables
        ),
    }
