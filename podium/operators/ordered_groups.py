"""Compute row numbers, lag/lead and ranks within groups of any size.

A window sorts each group in a single task. Groups too large for that are range-partitioned into slices,
the window runs per slice, and each slice's size, first row and last row are used to correct the
results across slice boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from podium.functions.measures import coalesce_zero
from podium.operators.joins import join_aggregated
from podium.sources.scratch import materialize

LARGE_GROUP_ROWS = 100_000


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted ascending by ``order``.

    These columns must not contain nulls, and ``order`` must be unique within each group.
    """

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        large_group_rows: int = LARGE_GROUP_ROWS,
    ) -> "OrderedGroups":
        df = materialize(df.withColumn("slice", lit(0)))
        large_groups = df.groupBy(*key).count().filter(col("count") > large_group_rows)
        if large_groups.isEmpty():
            return cls(df, key, order, sliced=False)
        # Range bounds are sampled, so materialize the slices to keep them consistent across reads.
        partitioned = df.repartitionByRange(*key, *order).withColumn(
            "slice", spark_partition_id()
        )
        return cls(materialize(partitioned), key, order, sliced=True)

    def linked(self, *extra_cols: str) -> DataFrame:
        """Add each row's 1-based ``position`` and its ``previous`` and ``following`` rows.

        The adjacent rows are structs of the order columns and ``extra_cols``, or null at group boundaries.
        """
        return self._linked(extra_cols).drop("slice")

    def changes(self, column: str) -> "OrderedGroups":
        """Keep the first row of each group and every row whose ``column`` differs from the previous row."""
        is_changed = col("previous").isNull() | ~col("previous")[column].eqNullSafe(
            col(column)
        )
        changed_rows = (
            self._linked([column]).filter(is_changed).select(*self.rows.columns)
        )
        return replace(
            self, rows=materialize(changed_rows) if self.sliced else changed_rows
        )

    def ranked(self, order_by: Sequence[str], name: str) -> DataFrame:
        """Add the rank over ``order_by``, a prefix of the order columns; ties share a rank and leave gaps."""
        if not self.sliced:
            rank = F.rank().over(
                Window.partitionBy(*self.key, "slice").orderBy(*order_by)
            )
            return self.rows.withColumn(name, rank).drop("slice")
        ranks = (
            self.linked()
            .groupBy(*self.key, *order_by)
            .agg(F.min("position").cast("int").alias(name))
        )
        return join_aggregated(self.rows.drop("slice"), ranks, [*self.key, *order_by])

    def _linked(self, extra_cols: Sequence[str]) -> DataFrame:
        row_struct = struct(*self.order, *extra_cols)
        slice_window = Window.partitionBy(*self.key, "slice").orderBy(*self.order)
        windowed = self.rows.withColumns(
            {
                "position": row_number().over(slice_window).cast("bigint"),
                "previous": lag(row_struct).over(slice_window),
                "following": lead(row_struct).over(slice_window),
            }
        )
        if not self.sliced:
            return windowed

        group_window = Window.partitionBy(*self.key).orderBy("slice")
        boundaries = (
            self.rows.groupBy(*self.key, "slice")
            .agg(
                count("*").alias("size"),
                F.min(row_struct).alias("head"),
                F.max(row_struct).alias("tail"),
            )
            .select(
                *self.key,
                "slice",
                (F.sum("size").over(group_window) - col("size")).alias("rows_before"),
                lag("tail").over(group_window).alias("row_before"),
                lead("head").over(group_window).alias("row_after"),
            )
            .filter(col("row_before").isNotNull() | col("row_after").isNotNull())
        )
        corrected = {
            "position": col("position") + coalesce_zero("rows_before"),
            "previous": coalesce("previous", "row_before"),
            "following": coalesce("following", "row_after"),
        }
        return (
            windowed.join(boundaries, [*self.key, "slice"], "left")
            .withColumns(corrected)
            .select(*windowed.columns)
        )


def rank_overall(
    df: DataFrame,
    order_by: Sequence[Column],
    unique: Sequence[str],
    name: str,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add a global rank, ascending by ``order_by``; the ``unique`` columns must uniquely identify each row."""
    sort_cols = {f"criterion_{index}": column for index, column in enumerate(order_by)}
    global_group = OrderedGroups.of(
        df.withColumns(sort_cols), [], [*sort_cols, *unique], large_group_rows
    )
    return global_group.ranked(list(sort_cols), name).select(*df.columns, name)
