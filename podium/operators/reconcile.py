"""Reconcile aggregates calculated from detail rows with the totals reported by a source."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from podium.functions.measures import sum_columns
from podium.operators.joins import union_all
from podium.sources.scratch import materialize


def compare_counts(
    detail: DataFrame, reported: DataFrame, key_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the ``calculated`` detail row count and the ``published`` count for every key on either side.

    Each is null where its side is missing; ``claimed`` is true where the key exists in ``reported``.
    A downstream filter that rejects those nulls lets Spark simplify the outer join automatically.
    """
    calculated = detail.groupBy(*key_cols).agg(count("*").alias("calculated"))
    published = reported.select(
        *key_cols, col(count_col).alias("published"), lit(True).alias("claimed")
    )
    return calculated.join(published, list(key_cols), "full")


def find_measure_mismatches(
    detail: DataFrame,
    reported: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return reported rows that differ from their key's ``detail`` sums, and non-zero sums with no reported row.

    The sums are returned as ``<measure>_calc``. A missing side or null measure is treated as 0, and keys
    containing nulls never match. ``claimed`` distinguishes a reported zero from a missing row.

    This is equivalent to a full outer join, for which Spark cannot split skewed keys. Instead, both sides are
    unioned and aggregated, which resolves every key with at most one reported row in a single shuffle. Only
    reported rows with duplicate keys are then joined to their sums.
    """
    calculated_cols = [f"{name}_calc" for name in measures]
    value_cols = [*calculated_cols, *measures]
    has_key = reduce(operator.and_, (col(name).isNotNull() for name in key_cols))
    is_duplicate = col("claims") > 1

    detail = detail.select(*key_cols, *measures).toDF(*key_cols, *calculated_cols)
    reported = reported.select(*key_cols, *measures)
    candidates = materialize(
        union_all([detail, reported.filter(has_key).withColumn("claim", lit(1))])
        .groupBy(*key_cols)
        .agg(
            *sum_columns(calculated_cols),
            *(F.max(name).alias(name) for name in measures),
            count("claim").alias("claims"),
        )
        .fillna(0, value_cols)
        .filter(is_duplicate | any_measure_differs(measures))
    )
    reported_with_sums = reported.join(
        candidates.filter(is_duplicate).drop(*measures), list(key_cols), "left"
    )
    compared = union_all(
        [
            candidates.filter(~is_duplicate),
            reported_with_sums.filter(is_duplicate | ~has_key),
        ]
    )
    is_reported = ~col("claims").eqNullSafe(0)
    return (
        compared.fillna(0, value_cols)
        .filter(any_measure_differs(measures))
        .select(*key_cols, *value_cols, is_reported.alias("claimed"))
    )


def any_measure_differs(measures: Sequence[str]) -> Column:
    return reduce(operator.or_, (col(f"{name}_calc") != col(name) for name in measures))
