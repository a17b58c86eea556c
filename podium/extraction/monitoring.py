"""Monitor saved pages for layout and content changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    exists,
    explode,
    inline,
    lit,
    map_from_entries,
    rlike,
    struct,
    when,
)

from podium.extraction import addresses, discipline_pages, edition_pages
from podium.extraction.fetches import (
    FETCH_ORDER,
    PAGE_KEY,
    get_latest_successful_fetches,
    is_successful_fetch,
)
from podium.functions import markup
from podium.functions.text import digest
from podium.operators.ordered_groups import OrderedGroups


def audit_sections(site_pages: DataFrame) -> DataFrame:
    """Return the required sections that extraction would fail to find, with the reason for each."""
    path = col("page_path")
    section = col("section")
    is_edition = addresses.is_edition_path(path)
    is_discipline = addresses.is_discipline_path(path)
    required = when(is_edition, lit(list(edition_pages.SECTIONS))).otherwise(
        lit(list(discipline_pages.SECTIONS))
    )

    def starts_with_section(heading: Column) -> Column:
        return rlike(heading["text"], concat(lit(r"(?i)\A\Q"), section, lit(r"\E")))

    has_table = map_from_entries("headings")[section]
    problem = (
        when(~has_table, "no_table")
        .when(exists("headings", starts_with_section), "renamed")
        .otherwise("no_heading")
    )
    return (
        get_latest_successful_fetches(site_pages.filter(is_edition | is_discipline))
        .select(
            *PAGE_KEY,
            markup.headings(markup.get_batched_html(site_pages)).alias("headings")
        )
        .withColumn("section", explode(required))
        .filter(~has_table.eqNullSafe(True))
        .select(*PAGE_KEY, "section", problem.alias("problem"))
    )


def detect_medal_changes(site_pages: DataFrame) -> DataFrame:
    """Return the medal rows added or removed between consecutive fetches of each discipline page.

    Fetches are sorted without their HTML, and only those directly before or after a content change are parsed.
    """
    pages = site_pages.filter(
        is_successful_fetch() & addresses.is_discipline_path(col("page_path"))
    )
    page_hashes = pages.select(
        *PAGE_KEY, *FETCH_ORDER, digest(col("html")).alias("document")
    )
    changed_fetches = (
        OrderedGroups.of(page_hashes, PAGE_KEY, FETCH_ORDER)
        .linked("document")
        .filter("document != previous.document")
    )

    # A fetch's rows count as +1 in its own diff and as -1 in the next fetch's diff.
    diff_sides = array(
        struct(col("fetch_id").alias("parsed_id"), lit(1).alias("sign")),
        struct(col("previous.fetch_id").alias("parsed_id"), lit(-1).alias("sign")),
    )
    diffs_by_fetch = (
        changed_fetches.select("fetch_id", inline(diff_sides))
        .groupBy("parsed_id")
        .agg(collect_list(struct("fetch_id", "sign")).alias("uses"))
    )
    pages_to_parse = pages.withColumnRenamed("fetch_id", "parsed_id").join(
        diffs_by_fetch, "parsed_id"
    )
    return (
        discipline_pages.extract_medal_holders_from_pages(
            pages_to_parse, [*PAGE_KEY, "uses"]
        )
        .select("*", inline("uses"))
        .groupBy(
            *PAGE_KEY,
            "fetch_id",
            "result_id",
            "event_name",
            "medal",
            "participant",
            "country"
        )
        .agg(F.sum("sign").alias("row_change"))
        .filter(col("row_change") != 0)
    )
