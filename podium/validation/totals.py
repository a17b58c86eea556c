"""Reconcile detail rows against the totals published by the source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
)

from podium.analysis.tally import with_medal_flags, with_scores
from podium.functions.measures import coalesce_zero, sum_if, sum_columns
from podium.functions.medals import COUNT_COLUMNS, MEDALS, has_country, is_award
from podium.operators.joins import join_aggregated, prefilter_by_keys, union_all
from podium.operators.reconcile import (
    any_measure_differs,
    compare_counts,
    find_measure_mismatches,
)
from podium.sources.scratch import materialize

MEASURES = (*COUNT_COLUMNS, "total")

# Maps each count check to the editions column that holds its published count.
PUBLISHED_COUNTS = {"disciplines": "discipline_count", "events": "medal_event_count"}
CHECKS = (*PUBLISHED_COUNTS, "medals")

# Approximate number of published rows a task holds in memory during deduplication.
ROWS_PER_TASK = 1_000_000


def count_mismatches(
    check: str, detail: DataFrame, editions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return editions whose detail row count differs from the published count, where both are present."""
    compared = _reconcile_counts(check, detail, editions, scope)
    return compared.filter(col("calculated") != col("published")).drop("claimed")


def uncompared_counts(
    check: str, detail: DataFrame, editions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return editions that ``count_mismatches`` skips because one side is missing, with the reason."""
    reason = (
        when(col("claimed").isNull(), "no_edition")
        .when(col("published").isNull(), "no_published_count")
        .when(col("calculated").isNull(), "no_detail_rows")
    )
    return (
        _reconcile_counts(check, detail, editions, scope)
        .select(
            *scope,
            lit(check).alias("check_name"),
            "edition_id",
            reason.alias("reason"),
            coalesce_zero("calculated").alias("calculated"),
            "published",
        )
        .filter(col("reason").isNotNull())
    )


def medal_mismatches(
    medal_rows: DataFrame, summary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return countries whose calculated medal counts for an edition differ from its published medal table.

    Medals without a country form a group that matches nothing, so they are always reported.
    """
    return _find_medal_differences(medal_rows, summary, scope).drop("claimed")


def explain_mismatches(medal_rows: DataFrame, summary: DataFrame) -> DataFrame:
    """Return the ``medal_mismatches`` with a likely ``cause``, inferred by recounting under alternative rules."""
    key_columns = ["edition_id", "country"]
    mismatches = materialize(_find_medal_differences(medal_rows, summary))
    medal_conditions = [col("medal") == medal for medal in MEDALS]
    recounts = (
        prefilter_by_keys(
            medal_rows.filter(is_award()), mismatches.select(*key_columns)
        )
        .distinct()
        .groupBy(*medal_rows.drop("participant").columns)
        .agg(count("*").alias("holders"))
        .groupBy(*key_columns)
        .agg(
            array(
                *(sum_if(condition, "holders") for condition in medal_conditions)
            ).alias("without_repeats"),
            array(*map(count_if, medal_conditions)).alias("once_per_event"),
        )
    )
    published = array(*COUNT_COLUMNS)
    calculated = array(*(f"{name}_calc" for name in COUNT_COLUMNS))
    zero_counts = lit([0, 0, 0])
    cause = (
        when(~has_country(), "no_country")
        .when(published == calculated, "wrong_total")
        .when(~col("claimed"), "not_published")
        .when(published == zero_counts, "published_as_none")
        .when(calculated == zero_counts, "no_medal_rows")
        .when(published == col("without_repeats"), "repeated_rows")
        .when(published == col("once_per_event"), "shared_medals")
        .otherwise("unexplained")
    )
    return join_aggregated(mismatches, recounts, key_columns, "left").select(
        *key_columns,
        cause.alias("cause"),
        col("total_calc").alias("calculated"),
        col("total").alias("published"),
    )


def discipline_medal_mismatches(
    medal_rows: DataFrame, discipline_summary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return medal mismatches per discipline to identify the faulty page. Rows without a country are ignored."""
    key_columns = [*scope, "edition_id", "discipline_id", "country"]
    detail = with_scores(with_medal_flags(medal_rows.filter(has_country())))
    return find_measure_mismatches(
        detail, discipline_summary.filter(has_country()), key_columns, MEASURES
    ).drop("claimed")


def summary_level_mismatches(
    discipline_summary: DataFrame, summary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return countries whose published discipline totals do not sum to their published edition totals.

    Rows scraped more than once are deduplicated, and totals are summed as published.

    Each row takes only a few bytes on disk, so an input partition may not fit in memory. The data is first
    repartitioned based on its row count. To guard against hot keys, duplicates from the same input partition
    are dropped before shuffling by key alone.
    """
    key_columns = [*scope, "edition_id", "country"]
    column_renames = {name: f"{name}_calc" for name in MEASURES}
    discipline_totals = discipline_summary.withColumnsRenamed(column_renames)
    edition_totals = summary.withColumnRenamed("noc", "country")
    measure_columns = [*column_renames.values(), *MEASURES]
    combined = union_all([discipline_totals, edition_totals]).filter(has_country())
    num_partitions = max(
        combined.count() // ROWS_PER_TASK + 1,
        combined.sparkSession.sparkContext.defaultParallelism,
    )
    partially_deduplicated = (
        combined.withColumn("reader", spark_partition_id())
        .repartition(num_partitions, *key_columns, "reader")
        .distinct()
    )
    deduplicated = (
        partially_deduplicated.drop("reader")
        .repartition(num_partitions, *key_columns)
        .distinct()
    )
    return (
        deduplicated.groupBy(*key_columns)
        .agg(*sum_columns(measure_columns))
        .fillna(0, measure_columns)
        .filter(any_measure_differs(MEASURES))
    )


def findings(
    editions: DataFrame,
    edition_disciplines: DataFrame,
    edition_events: DataFrame,
    medal_rows: DataFrame,
    summary: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Combine the discipline, event and medal checks into one report, with a row per mismatched measure."""
    count_findings = [
        count_mismatches(check, detail, editions, scope).withColumns(
            {"check_name": lit(check), "measure": lit("count")}
        )
        for check, detail in {
            "disciplines": edition_disciplines,
            "events": edition_events,
        }.items()
    ]
    measure_structs = array(
        *(
            struct(
                lit(name).alias("measure"),
                col(f"{name}_calc").alias("calculated"),
                col(name).alias("published"),
            )
            for name in MEASURES
        )
    )
    medal_findings = (
        medal_mismatches(medal_rows, summary, scope)
        .select(
            *scope,
            lit("medals").alias("check_name"),
            "edition_id",
            "country",
            inline(measure_structs),
        )
        .filter(col("calculated") != col("published"))
    )
    return union_all([medal_findings, *count_findings])


def _reconcile_counts(
    check: str, detail: DataFrame, editions: DataFrame, scope: Sequence[str]
) -> DataFrame:
    key_columns = [*scope, "edition_id"]
    published_column = PUBLISHED_COUNTS[check]
    if scope:
        # A site may list an edition twice, or without an id.
        editions = (
            editions.dropna(subset=key_columns)
            .select(*key_columns, published_column)
            .distinct()
        )
    return compare_counts(detail, editions, key_columns, published_column)


def _find_medal_differences(
    medal_rows: DataFrame, summary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    key_columns = [*scope, "edition_id", "country"]
    return find_measure_mismatches(
        with_scores(with_medal_flags(medal_rows)),
        summary.withColumnRenamed("noc", "country"),
        key_columns,
        MEASURES,
    )
