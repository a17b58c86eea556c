"""Join helpers that handle skewed keys.

None of these helpers force a broadcast. Spark broadcasts a side it estimates to be small enough and
shuffles it otherwise; the helpers prevent that shuffle from concentrating a hot key in a single task.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from podium.functions.measures import sum_columns


def join_additive_facts(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    measures: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` to facts whose ``measures`` will be summed downstream.

    A lookup small enough to broadcast is joined without shuffling the facts. Otherwise the facts are
    pre-aggregated, which shrinks the join and collapses hot keys. Downstream sums are the same either way.
    """
    if not fits_broadcast(lookup):
        facts = facts.groupBy(
            *(name for name in facts.columns if name not in measures)
        ).agg(*sum_columns(measures))
    return facts.join(lookup, list(on), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, which for file-backed data is its share of the source file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter an aggregation input to a superset of the rows matching ``keys``.

    The filter applies only if ``keys`` can be broadcast; a shuffle would send all raw rows of a hot key to one task.
    """
    return df.join(keys, keys.columns, "left_semi") if fits_broadcast(keys) else df


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was just aggregated by the join key."""
    return df.join(_reset_partitioning(aggregated), list(on), how)


def semi_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return _null_safe_join(df, other, key_cols, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using null-safe equality."""
    return _null_safe_join(df, other, key_cols, "left_anti")


def prefilter_by_key_range(df: DataFrame, other: DataFrame, key_col: str) -> DataFrame:
    """Prefilter a join input to a superset of the rows whose ``key_col`` value exists in ``other``.

    IDs and years tend to be stored in order, so filtering on their range in ``other`` lets the scan skip most
    files. ``other`` is fully evaluated to find that range.
    """
    key = col(key_col)
    min_key, max_key, has_null = other.agg(
        F.min(key), F.max(key), bool_or(key.isNull())
    ).first()
    if not isinstance(min_key, int):
        return df
    return df.filter(key.between(min_key, max_key) | (key.isNull() & has_null))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _null_safe_join(
    df: DataFrame, other: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    keys = other.select(
        *(col(name).alias(f"other_{name}") for name in key_cols)
    ).distinct()
    return df.join(
        _reset_partitioning(keys),
        [col(name).eqNullSafe(col(f"other_{name}")) for name in key_cols],
        how,
    )


def _reset_partitioning(aggregated: DataFrame) -> DataFrame:
    """Discard the output partitioning of an aggregation.

    Adaptive query execution splits a skewed join key only if each side comes directly from its own shuffle.
    A side already partitioned by the join key is not reshuffled, so the hot key would stay in one task.
    """
    return aggregated.hint("rebalance")
