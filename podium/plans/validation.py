"""Validation of the raw layer. A check passes if it returns no rows.

On a layer that was acquired from pages, every check works per site and its rows start with the site.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from podium.operators.joins import union_all
from podium.operators.profile import profile_columns
from podium.plans import acquisition
from podium.sources.layer import (
    Layer,
    layer_for_copy,
    read_table,
    read_tables,
    run_concurrently,
)
from podium.sources.schemas import RAW_LAYER
from podium.sources.scratch import resolve_output_folder
from podium.validation import integrity, repairs, sampling, totals


def validate_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discipline, event and medal count that differs from the published one; per site if there are several.

    One row per number that disagrees, from ``check_discipline_counts``, ``check_event_counts`` and
    ``check_medal_totals``. Findings are returned, not raised.
    """
    inputs = [
        "editions",
        "edition_disciplines",
        "edition_events",
        "edition_event_medals",
        "edition_medal_summary",
    ]
    return _run_check(totals.findings, spark, data_dir, *inputs)


def audit_acquired_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Acquire the raw layer, run all nine checks on every site, and count the findings per site, check and edition.

    ``output_dir`` gets the layer as ``raw`` and the full rows of each check under its name, replacing earlier ones.
    The findings of ``check_references`` belong to no edition.
    """
    output = Layer.create(
        spark, resolve_output_folder(spark, output_dir), per_site=True
    )
    acquisition.acquire_raw_layer(spark, data_dir, f"{output.root}/raw")
    checks = [
        check_discipline_counts,
        check_event_counts,
        check_uncompared_counts,
        check_medal_totals,
        check_discipline_medal_totals,
        check_summary_levels,
        check_event_medal_sets,
        check_references,
        check_repeated_keys,
    ]

    def store(check: Callable[[SparkSession, str], DataFrame]) -> None:
        output.write(check.__name__, check(spark, f"{output.root}/raw"))

    run_concurrently(spark, [partial(store, check) for check in checks])
    stored = union_all(
        output.read(check.__name__).withColumn("check_name", lit(check.__name__))
        for check in checks
    )
    return stored.groupBy("site", "check_name", "edition_id").agg(
        count("*").alias("findings")
    )


def check_discipline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editions whose number of discipline rows differs from the published count.

    Editions that lack one of the two numbers are left to ``check_uncompared_counts``.
    """
    return _run_check(
        partial(totals.count_mismatches, "disciplines"),
        spark,
        data_dir,
        "edition_disciplines",
        "editions",
    )


def check_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editions whose number of event rows differs from the published count.

    Editions that lack one of the two numbers are left to ``check_uncompared_counts``.
    """
    return _run_check(
        partial(totals.count_mismatches, "events"),
        spark,
        data_dir,
        "edition_events",
        "editions",
    )


def check_uncompared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editions that the two count checks pass over because one side is missing."""
    return union_all(
        _run_check(
            partial(totals.uncompared_counts, check),
            spark,
            data_dir,
            detail,
            "editions",
        )
        for check, detail in {
            "disciplines": "edition_disciplines",
            "events": "edition_events",
        }.items()
    )


def check_medal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries whose medal rows at an edition do not add up to its published medal table.

    The counted numbers end in ``_calc``. A missing side is 0, and a country that is published twice is compared
    twice. Medals without a country match nothing, so they are always reported.
    """
    return _run_check(
        totals.medal_mismatches,
        spark,
        data_dir,
        "edition_event_medals",
        "edition_medal_summary",
    )


def explain_medal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likely cause of each finding of ``check_medal_totals``, so that only the unexplained need a person."""
    return totals.explain_mismatches(
        *read_tables(spark, data_dir, "edition_event_medals", "edition_medal_summary")
    )


def check_discipline_medal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries whose medal rows in a discipline do not add up to the table on its page."""
    tables = ["edition_event_medals", "edition_discipline_medal_summary"]
    return _run_check(totals.discipline_medal_mismatches, spark, data_dir, *tables)


def check_summary_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the published tables of the disciplines do not add up to that of the whole edition."""
    tables = ["edition_discipline_medal_summary", "edition_medal_summary"]
    return _run_check(totals.summary_level_mismatches, spark, data_dir, *tables)


def check_event_medal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed events without medals, medals of unlisted events, and unusual sets of medals.

    Usual are one medal of each colour, two bronzes, and a tie for gold or for silver.
    """
    return _run_check(
        integrity.event_medal_sets,
        spark,
        data_dir,
        "edition_events",
        "edition_event_medals",
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edition ids, discipline codes and country codes that are used but not listed.

    One row per dataset, column and unknown value, with the number of rows that hold it.
    """
    raw = Layer.open(spark, data_dir)
    return integrity.find_orphan_keys(
        {name: raw.read(name) for name in RAW_LAYER}, raw.scope
    )


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition, the datasets with rows that were scraped twice or contradict each other.

    ``surplus_rows`` could go if each key were kept once; ``conflicting_keys`` need a decision first.
    """
    raw = Layer.open(spark, data_dir)
    return integrity.repeated_keys(
        {name: raw.read(name) for name in RAW_LAYER}, raw.scope
    )


def quarantine_medal_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the medal rows as accepted or rejected, replacing earlier ones; return the rejected with their reason."""
    tables = read_tables(
        spark, data_dir, "edition_event_medals", "editions", "disciplines"
    )
    accepted, rejected = integrity.validate_medal_rows(*tables)
    output = Layer.create(spark, resolve_output_folder(spark, output_dir))
    output.write_all({"accepted_medals": accepted, "rejected_medals": rejected})
    return output.read("rejected_medals")


def repair_medal_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the medal rows with misspelt codes and labels mended, such as ' usa' or 'gold'; return the repairs."""
    medal_rows, *lookups = read_tables(
        spark, data_dir, "edition_event_medals", "disciplines", "countries"
    )
    output = Layer.create(spark, resolve_output_folder(spark, output_dir))
    found = output.write("repairs", repairs.find_repairs(medal_rows, *lookups))
    output.write("repaired_medals", repairs.apply_repairs(medal_rows, found))
    return found


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """A repeatable random sample of each edition's events, for checking by eye.

    The same ``seed`` draws the same events whatever the order of the rows.
    """
    return sampling.audit_sample(
        read_table(spark, data_dir, "edition_events"), size, seed
    )


def dataset_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a copy of the raw layer and describe it: rows, nulls and distinct values of every column."""
    copy = layer_for_copy(spark, data_dir, resolve_output_folder(spark, output_dir))
    copy.write_all(dict(zip(RAW_LAYER, read_tables(spark, data_dir, *RAW_LAYER))))
    return profile_columns(
        {name: copy.read(name) for name in copy.names() if name in RAW_LAYER}
    )


def _run_check(
    check: Callable[..., DataFrame], spark: SparkSession, data_dir: str, *datasets: str
) -> DataFrame:
    raw = Layer.open(spark, data_dir)
    return check(*map(raw.read, datasets), scope=raw.scope)
