"""Jobs that ingest saved pages into the raw layer, either per dataset or all at once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from podium.extraction import (
    addresses,
    crawl,
    discipline_pages,
    edition_pages,
    index_pages,
)
from podium.extraction.raw_layer import extract_raw_datasets
from podium.extraction.refresh import IncrementalRawLayer
from podium.operators.joins import union_all
from podium.operators.latest import first_per_key
from podium.sources import files
from podium.sources.layer import Layer, layer_for_copy, read_pages
from podium.sources.schemas import RAW_LAYER
from podium.sources.scratch import materialize, resolve_output_folder
from podium.sources.web import HttpFetcher
from podium.validation.integrity import LOOKUP_KEYS

# Approximate upper bound on the pages that an interrupted crawl has to refetch.
_LIVE_PAGES_PER_COMMIT = 250_000


def acquire_raw_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract and overwrite all eight raw datasets, and return their row counts per site.

    Extraction follows links from index pages to edition pages to discipline pages; unlinked pages are ignored. A
    missing page or section affects only the rows that would have been extracted from it.
    """
    raw = Layer.create(spark, resolve_output_folder(spark, output_dir), per_site=True)
    raw.write_all(extract_raw_datasets(read_pages(spark, data_dir)))
    tagged_dfs = (
        raw.read(name).select(lit(name).alias("dataset"), "site")
        for name in raw.names()
        if name in RAW_LAYER
    )
    return (
        union_all(tagged_dfs)
        .groupBy("dataset", "site")
        .agg(count("*").alias("row_count"))
    )


def refresh_raw_layer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the raw layer in ``output_dir`` in monthly batches and return the changes per batch.

    After each batch, the datasets match the output of ``acquire_raw_layer`` for the fetches so far. Only new and
    changed pages are parsed, and later runs resume from the stored layer. An updated row counts as added and removed.
    """
    layer = IncrementalRawLayer(spark, resolve_output_folder(spark, output_dir))
    layer.load(read_pages(spark, data_dir))
    return layer.changes()


def acquire_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each site's disciplines, with their sport and whether they are still contested."""
    return index_pages.disciplines(
        index_pages.index_tables(read_pages(spark, data_dir), [addresses.SPORTS_INDEX])
    )


def acquire_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each site's countries, mapping former codes to their successors.

    ``country_group_id`` is the successor's code, or the country's own if it has none.
    """
    return index_pages.countries(
        index_pages.index_tables(
            read_pages(spark, data_dir), [addresses.COUNTRIES_INDEX]
        )
    )


def acquire_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the summer and winter editions that each site lists as held, with id, year and host.

    The first table of the index contains the summer editions and the second the winter ones. Cancelled editions
    have a dash for their dates and are excluded.
    """
    return index_pages.editions(
        index_pages.index_tables(
            read_pages(spark, data_dir), [addresses.EDITIONS_INDEX]
        )
    )


def acquire_edition_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the participant, country, event and discipline counts from each edition page.

    Returns one row per site and edition, with nulls where the page or the fact is missing. The counts are parsed
    from notes such as '241 from 14 countries', which are also returned.
    """
    editions = materialize(
        edition_pages.links(acquire_editions(spark, data_dir)).drop("page_path")
    )
    tables = edition_pages.sections(
        read_pages(spark, data_dir), editions, [edition_pages.FACTS]
    )
    return edition_pages.with_facts(editions, tables)


def acquire_edition_disciplines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the medal disciplines linked from each edition page.

    Returns one row per link, so duplicate links show up in the count check.
    """
    return edition_pages.disciplines(
        _read_edition_section(spark, data_dir, edition_pages.MEDAL_DISCIPLINES)
    )


def acquire_edition_medal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the published medal table from each edition page.

    Counts are kept as published and validated later. Values that are not plain digits become null.
    """
    return edition_pages.medal_summary(
        _read_edition_section(spark, data_dir, edition_pages.MEDAL_TABLE)
    )


def acquire_edition_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the events of every edition and discipline, with result id and gender.

    The gender is the text after the last comma in the event name.
    """
    return discipline_pages.events(
        _read_discipline_section(spark, data_dir, discipline_pages.EVENTS)
    )


def acquire_discipline_medal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the published medal table from each edition's discipline pages."""
    return discipline_pages.extract_medal_summary(
        _read_discipline_section(spark, data_dir, discipline_pages.MEDAL_TABLE)
    )


def acquire_event_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per medal holder, including ties, pairs and unawarded medals.

    An unawarded medal has no participant or country.
    """
    return discipline_pages.extract_medal_holders(
        _read_discipline_section(spark, data_dir, discipline_pages.MEDAL_HOLDERS)
    )


def missing_child_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages required for acquisition that were never fetched successfully.

    Includes the attempt count and the last status, to distinguish dead links from transient failures.
    """
    return crawl.find_missing_pages(read_pages(spark, data_dir))


def crawl_result_sites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    mirror_dir: str | None = None,
) -> DataFrame:
    """Append missing pages to the fetch log and return the state of every page required for acquisition.

    A new fetch log in ``output_dir`` starts as a copy of the one in ``data_dir``, and reruns resume it. Pass the same
    directory for both to update a log in place. With ``live``, missing pages are fetched over HTTP; otherwise they
    are replayed from the log in ``mirror_dir`` where available. With neither, nothing is fetched or logged.
    """
    store = Layer(spark, resolve_output_folder(spark, output_dir))
    if mirror_dir and files.qualify_path(spark, mirror_dir) == files.qualify_path(
        spark, store.root
    ):
        raise ValueError(f"{mirror_dir} cannot be replayed into itself")
    if "site_pages" not in store.names() and files.qualify_path(
        spark, data_dir
    ) != files.qualify_path(spark, store.root):
        store.write("site_pages", read_pages(spark, data_dir))
    store.make_appendable("site_pages")
    sites = read_pages(spark, data_dir)
    if live:
        return crawl.crawl(sites, store, HttpFetcher(), _LIVE_PAGES_PER_COMMIT)
    mirror_pages = read_pages(spark, mirror_dir) if mirror_dir else sites.limit(0)
    return crawl.crawl(sites, store, crawl.make_archive_fetcher(mirror_pages))


def crawl_new_site(spark: SparkSession, data_dir: str, site: str) -> DataFrame:
    """Crawl the base URL ``site`` over HTTP into the fetch log in ``data_dir``, creating the log if needed."""
    sites = spark.range(1).select(lit(site.rstrip("/")).alias("site"))
    return crawl.crawl(
        sites, Layer(spark, data_dir), HttpFetcher(), _LIVE_PAGES_PER_COMMIT
    )


def export_site(
    spark: SparkSession, data_dir: str, output_dir: str, site: str
) -> DataFrame:
    """Export one site from an acquired raw layer as input for any report, and return its editions.

    Editions, disciplines and countries are deduplicated by id and rows with a null id are
    dropped, because reports use the id as a lookup key.
    """
    raw = Layer(spark, data_dir, per_site=True)
    datasets = {name: raw.read(name).filter(col("site") == site) for name in RAW_LAYER}
    for name, key in LOOKUP_KEYS.items():
        lookup_df = datasets[name].dropna(subset=[key])
        datasets[name] = first_per_key(
            lookup_df, [key], [asc_nulls_last(column) for column in lookup_df.columns]
        )
    output = layer_for_copy(spark, data_dir, output_dir)
    output.write_all(datasets)
    return output.read("editions")


def _read_edition_section(
    spark: SparkSession, data_dir: str, heading: str
) -> DataFrame:
    return edition_pages.sections(
        read_pages(spark, data_dir), acquire_editions(spark, data_dir), [heading]
    )


def _read_discipline_section(
    spark: SparkSession, data_dir: str, heading: str
) -> DataFrame:
    edition_disciplines = acquire_edition_disciplines(spark, data_dir)
    return discipline_pages.extract_sections(
        read_pages(spark, data_dir), edition_disciplines, [heading]
    )
