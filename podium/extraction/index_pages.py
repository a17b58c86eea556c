"""Extract disciplines, countries and editions from a site's three index pages."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, element_at, inline, lit

from podium.extraction import addresses, fetches
from podium.extraction.tables import (
    explode_body_rows,
    cell,
    header_position,
    has_ok_icon,
)
from podium.functions import markup
from podium.functions.text import extract_group_or_original, parse_integer

# Maps each historical country code to the code of the country treated as its successor.
SUCCESSORS = {
    "URS": "RUS",
    "EUN": "RUS",
    "ROC": "RUS",
    "SAA": "GER",
    "GDR": "GER",
    "FRG": "GER",
    "BOH": "CZE",
    "TCH": "CZE",
    "ANZ": "AUS",
}

# Seasons of the first tables on the editions index, in order, and the date placeholder for editions not held.
SEASONS = ("Summer", "Winter")
NOT_HELD = "—"

# Cell fields to parse.
FIELDS = ("text", "href", "img_src", "span_class")

# URL patterns that capture the sport code and the country code.
_SPORT_URL_PATTERN = "/sport_groups/([A-Z0-9]+)"
_FLAG_URL_PATTERN = r"/images/flags/([A-Z]+)\.png"


def index_tables(
    site_pages: DataFrame, paths: Sequence[str] = addresses.INDEX_PATHS
) -> DataFrame:
    """Return (site, page_path, table_no, rows) from the latest successful fetch of each index page in ``paths``."""
    tables = markup.tables(markup.get_batched_html(site_pages), FIELDS)
    pages = fetches.get_latest_successful_fetches(
        site_pages.filter(col("page_path").isin(*paths))
    )
    return pages.select(*fetches.PAGE_KEY, inline(tables)).drop("section")


def disciplines(tables: DataFrame) -> DataFrame:
    return explode_body_rows(_get_first_tables(tables, addresses.SPORTS_INDEX)).select(
        "site",
        cell(1)["text"].alias("discipline_id"),
        cell(2)["text"].alias("discipline"),
        cell(3)["text"].alias("sport"),
        cell(4)["text"].alias("season"),
        has_ok_icon(cell(5)).alias("on_programme"),
        extract_group_or_original(cell(3)["href"], _SPORT_URL_PATTERN).alias(
            "sport_id"
        ),
    )


def countries(tables: DataFrame) -> DataFrame:
    country_code = cell(1)["text"]
    successor_map = create_map(*map(lit, chain.from_iterable(SUCCESSORS.items())))
    return explode_body_rows(
        _get_first_tables(tables, addresses.COUNTRIES_INDEX)
    ).select(
        "site",
        country_code.alias("country_id"),
        cell(2)["text"].alias("country_name"),
        has_ok_icon(cell(3)).alias("competed_in_modern_games"),
        coalesce(successor_map[country_code], country_code).alias("country_group_id"),
    )


def editions(tables: DataFrame) -> DataFrame:
    """Extract the editions that were held. Date columns vary by site, so cells are looked up by header."""
    season_tables = _get_first_tables(
        tables, addresses.EDITIONS_INDEX, len(SEASONS)
    ).withColumns(
        {
            "season": element_at(lit(list(SEASONS)), col("table_no")),
            "year_at": header_position("Year"),
            "competition_at": header_position("Competition"),
            "note_at": header_position(""),
        }
    )
    url = cell(1)["href"]
    all_editions = explode_body_rows(season_tables).select(
        "site",
        addresses.extract_edition_id(url).alias("edition_id"),
        parse_integer(cell(col("year_at"))["text"], "int").alias("edition_year"),
        "season",
        extract_group_or_original(cell(4)["img_src"], _FLAG_URL_PATTERN).alias(
            "host_country"
        ),
        cell(col("competition_at"))["text"].alias("competition"),
        cell(col("note_at"))["text"].alias("note"),
        url.alias("url"),
    )
    return all_editions.filter(col("competition") != NOT_HELD)


def _get_first_tables(tables: DataFrame, path: str, count: int = 1) -> DataFrame:
    return tables.filter((col("page_path") == path) & (col("table_no") <= count))
