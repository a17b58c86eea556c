"""Discover the pages required for extraction and fetch any that are missing."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from podium.extraction import (
    addresses,
    discipline_pages,
    edition_pages,
    fetches,
    index_pages,
)
from podium.extraction.fetches import FETCH_ORDER, PAGE_KEY
from podium.functions.measures import coalesce_zero
from podium.operators.joins import union_all
from podium.operators.latest import first_per_key
from podium.sources.layer import Layer
from podium.sources.scratch import materialize, release

# Maps requests (site, page_path) to responses (site, page_path, fetched_at, http_status, html).
Fetcher = Callable[[DataFrame], DataFrame]


def get_required_pages(site_pages: DataFrame) -> DataFrame:
    """Return (site, page_path, page_kind) for every page currently known to be required for extraction."""
    editions = materialize(_get_listed_editions(site_pages))
    levels = [
        _get_index_pages(site_pages),
        _get_edition_pages(editions),
        _get_discipline_pages(site_pages, editions),
    ]
    return union_all(levels).select(*PAGE_KEY, "page_kind")


def find_missing_pages(site_pages: DataFrame) -> DataFrame:
    """Return required pages with no successful fetch. Pages linked only from these cannot be discovered yet."""
    required_pages = fetches.with_attempts(get_required_pages(site_pages), site_pages)
    return required_pages.filter(~col("saved")).select(
        *PAGE_KEY, "url", "page_kind", "attempts", "last_status"
    )


def crawl(
    sites: DataFrame, store: Layer, fetch: Fetcher, pages_per_commit: int | None = None
) -> DataFrame:
    """Fetch missing pages into the ``site_pages`` table of ``store`` and return the status of each required page.

    Crawls breadth-first: index pages, then the editions they list, then the disciplines those link to. All
    responses, including failures, are committed after each level or about every ``pages_per_commit`` pages.
    The fetch log alone determines what to request, so rerunning the crawl resumes it: successfully fetched
    pages are skipped and failed ones are retried.
    """
    store.make_appendable("site_pages")
    max_fetch_id = _get_max_fetch_id(store.read("site_pages"))

    def read_fetch_log() -> DataFrame:
        return store.read("site_pages")

    def crawl_level(pages: DataFrame) -> DataFrame:
        nonlocal max_fetch_id
        statuses = materialize(
            fetches.with_attempts(pages, read_fetch_log()).select(
                *pages.columns, "saved"
            )
        )
        for requests in _split_into_batches(
            statuses.filter(~col("saved")).select(*PAGE_KEY), pages_per_commit
        ):
            responses = materialize(
                fetch(requests).withColumn(
                    "fetch_id", max_fetch_id + 1 + _unique_row_id()
                )
            )
            store.append("site_pages", responses)
            max_fetch_id = max(max_fetch_id, _get_max_fetch_id(responses))
            release(responses)
        return statuses.drop("saved")

    indexes = crawl_level(_get_index_pages(sites))
    editions = crawl_level(
        _get_edition_pages(
            _get_listed_editions(read_fetch_log()).join(indexes, "site", "left_semi")
        )
    )
    disciplines = crawl_level(_get_discipline_pages(read_fetch_log(), editions))
    report = fetches.with_attempts(
        union_all([indexes, editions, disciplines]), read_fetch_log()
    )
    return report.select(
        *PAGE_KEY, "url", "page_kind", "attempts", "last_status", "saved"
    )


def make_archive_fetcher(archive: DataFrame) -> Fetcher:
    """Create a fetcher that replays responses from another fetch log instead of using the network.

    It returns each page's latest fetch, preferring successful ones, and omits pages that are not in the archive.
    """
    priority_order = [fetches.is_successful_fetch().desc(), *map(desc, FETCH_ORDER)]

    def fetch(requests: DataFrame) -> DataFrame:
        responses = first_per_key(
            archive.join(requests, list(PAGE_KEY), "left_semi"),
            PAGE_KEY,
            priority_order,
        )
        return responses.select(*PAGE_KEY, "fetched_at", "http_status", "html")

    return fetch


def _split_into_batches(requests: DataFrame, batch_size: int | None) -> list[DataFrame]:
    """Hash-partition requests into batches of about ``batch_size``, each spanning all sites and stored separately."""
    num_requests = requests.count()
    num_batches = (
        math.ceil(num_requests / batch_size) if batch_size else min(num_requests, 1)
    )
    if num_batches <= 1:
        return [requests] * num_batches
    partitioned = requests.withColumn(
        "portion", pmod(F.hash(*PAGE_KEY), lit(num_batches))
    ).repartition("portion")
    materialized = materialize(partitioned, partition_by="portion")
    return [
        materialized.filter(col("portion") == batch_no).select(*PAGE_KEY)
        for batch_no in range(num_batches)
    ]


def _get_max_fetch_id(site_pages: DataFrame) -> int:
    return site_pages.agg(coalesce_zero(F.max("fetch_id"))).first()[0]


def _unique_row_id() -> Column:
    """Generate a unique row ID with the partition ID in the lower bits.

    ``monotonically_increasing_id`` puts it in the upper bits, so fetch IDs would overflow during a long crawl.
    """
    return monotonically_increasing_id() % 2**33 * 2**20 + spark_partition_id()


def _get_listed_editions(site_pages: DataFrame) -> DataFrame:
    tables = index_pages.index_tables(site_pages, [addresses.EDITIONS_INDEX])
    return index_pages.editions(tables).select("site", "edition_id")


def _get_index_pages(sites: DataFrame) -> DataFrame:
    paths = explode(lit(list(addresses.INDEX_PATHS)))
    return _with_page_kind(
        sites.select("site").distinct().withColumn("page_path", paths), "index"
    )


def _get_edition_pages(editions: DataFrame) -> DataFrame:
    return _with_page_kind(edition_pages.links(editions), "edition")


def _get_discipline_pages(site_pages: DataFrame, editions: DataFrame) -> DataFrame:
    tables = edition_pages.sections(
        site_pages, editions, [edition_pages.MEDAL_DISCIPLINES]
    )
    return _with_page_kind(
        discipline_pages.links(edition_pages.disciplines(tables)), "discipline"
    )


def _with_page_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.withColumn("page_kind", lit(kind))
