"""Deduplicate rows and select the top N per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based ``position``.

    Spark applies the limit both before and after the shuffle, so each task shuffles only a few
    rows for a hot key.
    """
    position = row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``version_cols``."""
    return first_per_key(df, key_cols, [desc(name) for name in version_cols]).drop(
        "position"
    )


def filter_newer_rows(
    df: DataFrame,
    existing: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the rows that are newer by ``version_cols`` than every ``existing`` row with the same key."""
    max_versions = existing.groupBy(*key_cols).agg(
        F.max(struct(*version_cols)).alias("known_version")
    )
    is_newer = col("known_version").isNull() | (
        struct(*version_cols) > col("known_version")
    )
    return (
        df.join(max_versions, list(key_cols), "left")
        .filter(is_newer)
        .drop("known_version")
    )
