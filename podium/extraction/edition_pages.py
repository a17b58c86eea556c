"""Extract facts, medal disciplines and the published medal table from edition pages."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, flatten, inline

from podium.extraction import addresses
from podium.extraction.linked_pages import extract_linked_sections
from podium.extraction.tables import explode_body_rows, cell, lookup_fact
from podium.functions.medals import COUNT_COLUMNS
from podium.functions.text import (
    extract_inner_number,
    last_segment,
    extract_leading_number,
    parse_integer,
)

FACTS = "Facts"
MEDAL_DISCIPLINES = "Medal Disciplines"
MEDAL_TABLE = "Medal table"

# Cell fields to parse for each section heading.
SECTIONS = {
    FACTS: ["text"],
    MEDAL_DISCIPLINES: ["is_header", "hrefs"],
    MEDAL_TABLE: ["text"],
}


def links(editions: DataFrame) -> DataFrame:
    """Return one row per distinct page of the given editions."""
    valid_editions = editions.filter(col("edition_id").isNotNull())
    return valid_editions.groupBy(
        "site", addresses.edition_path().alias("page_path")
    ).agg(F.min("edition_id").alias("edition_id"))


def sections(
    site_pages: DataFrame, editions: DataFrame, headings: Iterable[str] = SECTIONS
) -> DataFrame:
    """Extract the tables under ``headings`` from the pages of the given editions."""
    pages = site_pages.filter(addresses.is_edition_path(col("page_path")))
    return extract_linked_sections(
        pages, links(editions), {heading: SECTIONS[heading] for heading in headings}
    )


def with_facts(editions: DataFrame, tables: DataFrame) -> DataFrame:
    """Add the published notes and their parsed counts. Values are null if the page, table or row is missing."""
    notes = tables.filter(col("section") == FACTS).select(
        "site",
        "edition_id",
        lookup_fact("Participants").alias("participant_note"),
        lookup_fact("Medal events").alias("medal_events_note"),
    )
    return editions.join(notes, ["site", "edition_id"], "left").withColumns(
        {
            "participant_count": extract_leading_number(col("participant_note")),
            "country_count": extract_inner_number(col("participant_note")),
            "medal_event_count": extract_leading_number(col("medal_events_note")),
            "discipline_count": extract_inner_number(col("medal_events_note")),
        }
    )


def disciplines(tables: DataFrame) -> DataFrame:
    """Return one row per link in the data cells of the medal disciplines table. A cell may contain several links."""
    return (
        tables.filter(col("section") == MEDAL_DISCIPLINES)
        .select("site", "edition_id", inline(flatten("rows")))
        .filter(~col("is_header"))
        .select("site", "edition_id", explode("hrefs").alias("href"))
        .select("site", "edition_id", last_segment(col("href")).alias("discipline_id"))
    )


def medal_summary(tables: DataFrame) -> DataFrame:
    rows = explode_body_rows(tables.filter(col("section") == MEDAL_TABLE))
    return rows.select(
        "site", "edition_id", cell(2)["text"].alias("noc"), *extract_published_counts()
    )


def extract_published_counts() -> list[Column]:
    """Parse the gold, silver, bronze and total counts that follow the country name and code in a medal table row."""
    return [
        parse_integer(cell(col_no)["text"]).alias(name)
        for col_no, name in enumerate([*COUNT_COLUMNS, "total"], 3)
    ]
