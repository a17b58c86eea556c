"""Aggregate and window expressions for counts: sums, shares and ranks."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, rank, try_divide, when


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows that match ``condition``; 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def coalesce_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def share_within(partition_by: Sequence[Column | str], measure: str) -> Column:
    """Return each row's share of its partition's total ``measure``, or null if the total is 0."""
    return try_divide(measure, F.sum(measure).over(Window.partitionBy(*partition_by)))


def rank_within(partition_by: Sequence[str], measure: Column | str) -> Column:
    """Rank rows within each partition by descending ``measure``, leaving gaps after ties."""
    return rank().over(Window.partitionBy(*partition_by).orderBy(desc(measure)))


def sign_label(difference: Column, positive_label: str, negative_label: str) -> Column:
    """Label a difference by its sign, using 'level' for zero."""
    return (
        when(difference > 0, positive_label)
        .when(difference < 0, negative_label)
        .otherwise("level")
    )
