"""Build and parse the URLs and page paths of a results site."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_extract, when

from podium.functions.text import extract_number

SPORTS_INDEX = "/sports"
COUNTRIES_INDEX = "/countries"
EDITIONS_INDEX = "/editions"
INDEX_PATHS = (SPORTS_INDEX, COUNTRIES_INDEX, EDITIONS_INDEX)

_EDITION_PATH_PATTERN = r"\A/editions/([0-9]+)\z"
_DISCIPLINE_PATH_PATTERN = r"\A/editions/([0-9]+)/sports/([^/]+)\z"


def page_url() -> Column:
    return concat("site", "page_path")


def target_url(href: Column) -> Column:
    """Resolve ``href`` against the row's site. Return null unless it is root-relative or an absolute HTTP(S) URL."""
    return when(href.rlike(r"\A/(?!/)"), concat("site", href)).when(
        href.rlike(r"\Ahttps?://"), href
    )


def edition_path() -> Column:
    return concat(lit("/editions/"), col("edition_id").cast("string"))


def discipline_path() -> Column:
    return concat(edition_path(), lit("/sports/"), "discipline_id")


def is_edition_path(path: Column) -> Column:
    return path.rlike(_EDITION_PATH_PATTERN)


def is_discipline_path(path: Column) -> Column:
    return path.rlike(_DISCIPLINE_PATH_PATTERN)


def extract_edition_id(path: Column) -> Column:
    """Extract the ID from an edition page path. Return null for any other path."""
    return extract_number(path, _EDITION_PATH_PATTERN)


def extract_discipline_page_ids(path: Column) -> list[Column]:
    """Extract ``edition_id`` and ``discipline_id`` from a discipline page path."""
    return [
        extract_number(path, _DISCIPLINE_PATH_PATTERN).alias("edition_id"),
        regexp_extract(path, _DISCIPLINE_PATH_PATTERN, 2).alias("discipline_id"),
    ]
