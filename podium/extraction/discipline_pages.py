"""Extract events, medal holders and the published medal table from each edition's discipline pages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    try_mod,
    when,
)

from podium.extraction import addresses
from podium.extraction.edition_pages import MEDAL_TABLE, extract_published_counts
from podium.extraction.linked_pages import extract_linked_sections
from podium.extraction.tables import explode_body_rows, cell
from podium.functions import markup
from podium.functions.medals import MEDALS
from podium.functions.text import (
    substring_after_last,
    last_segment,
    trim_whitespace,
    parse_integer,
)

EVENTS = "Events"
MEDAL_HOLDERS = "Medals"

# Cell fields to parse for each section heading.
SECTIONS = {
    EVENTS: ["text", "href"],
    MEDAL_HOLDERS: ["entries", "href", "link_text"],
    MEDAL_TABLE: ["text"],
}

# Placeholder shown instead of a name when a medal was not awarded.
NOT_AWARDED = "—"

_PARENT_KEY = ("site", "edition_id", "discipline_id")


def links(edition_disciplines: DataFrame) -> DataFrame:
    """Return one row per discipline page linked from the editions, with its link count in ``times_linked``."""
    valid_disciplines = edition_disciplines.filter(col("discipline_id").isNotNull())
    return valid_disciplines.groupBy(
        "site", addresses.discipline_path().alias("page_path")
    ).agg(
        F.min("edition_id").alias("edition_id"),
        F.min("discipline_id").alias("discipline_id"),
        count("*").alias("times_linked"),
    )


def extract_sections(
    site_pages: DataFrame,
    edition_disciplines: DataFrame,
    headings: Iterable[str] = SECTIONS,
) -> DataFrame:
    """Extract the tables under ``headings`` from linked pages. Each is parsed once but returned once per link."""
    pages = site_pages.filter(addresses.is_discipline_path(col("page_path")))
    tables = extract_linked_sections(
        pages,
        links(edition_disciplines),
        {heading: SECTIONS[heading] for heading in headings},
    )
    return repeat_per_link(tables)


def repeat_per_link(tables: DataFrame) -> DataFrame:
    """Repeat each table ``times_linked`` times. The input must already be joined to ``links``."""
    repeated_tables = tables.withColumn(
        "link_no", explode(sequence(lit(1), "times_linked"))
    )
    return repeated_tables.select(*_PARENT_KEY, "section", "rows")


def events(tables: DataFrame) -> DataFrame:
    rows = explode_body_rows(tables.filter(col("section") == EVENTS), footer=True)
    name = cell(1)["text"]
    return rows.select(
        *_PARENT_KEY,
        _extract_result_id(),
        name.alias("event_name"),
        _extract_gender(name),
    )


def extract_medal_summary(tables: DataFrame) -> DataFrame:
    rows = explode_body_rows(tables.filter(col("section") == MEDAL_TABLE))
    return rows.select(
        *_PARENT_KEY,
        cell(1)["text"].alias("country_name"),
        cell(2)["text"].alias("country"),
        *extract_published_counts(),
    )


def extract_medal_holders(
    tables: DataFrame, passthrough_columns: Sequence[str] = _PARENT_KEY
) -> DataFrame:
    """Return one row per name in an event's medal cells. Ties and pairs produce multiple rows per medal.

    The event cell is followed by two cells per medal: names and country codes. These are matched by
    position, cycling through the codes if there are fewer codes than names (e.g. a pair from one country).
    """
    medal_cells = array(
        *(
            struct(
                lit(medal).alias("medal"),
                cell(2 * place)["entries"].alias("names"),
                cell(2 * place + 1)["entries"].alias("codes"),
            )
            for place, medal in enumerate(MEDALS, 1)
        )
    )
    is_awarded = col("name") != NOT_AWARDED
    country_code = get("codes", try_mod("index", size("codes")))
    return (
        explode_body_rows(tables.filter(col("section") == MEDAL_HOLDERS))
        .select(
            *passthrough_columns,
            _extract_result_id(),
            cell(1)["link_text"].alias("event_name"),
            medal_cells.alias("podium"),
        )
        .select("*", inline("podium"))
        .select("*", posexplode("names").alias("index", "name"))
        .select(
            *passthrough_columns,
            "result_id",
            "event_name",
            "medal",
            when(is_awarded, col("name")).alias("participant"),
            when(is_awarded, country_code).alias("country"),
            _extract_gender(col("event_name")),
        )
    )


def extract_medal_holders_from_pages(
    pages: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Extract medal holders from each of the given fetches, including pages with no inbound links."""
    table = markup.parse_section_tables(
        markup.get_batched_html(pages), {MEDAL_HOLDERS: SECTIONS[MEDAL_HOLDERS]}
    )
    return extract_medal_holders(
        pages.select(*passthrough_columns, inline(table)), passthrough_columns
    )


def _extract_result_id() -> Column:
    return parse_integer(last_segment(cell(1)["href"])).alias("result_id")


def _extract_gender(event_name: Column) -> Column:
    """Extract the gender suffix from an event name, e.g. 'Men' from '100 metres, Men'."""
    return trim_whitespace(substring_after_last(event_name, ",")).alias("gender")
