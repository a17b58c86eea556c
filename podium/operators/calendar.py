"""Index time by the years present in the data, so that gaps between years are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    lead,
    sequence,
    size,
    sort_array,
    try_element_at,
    when,
)


def with_calendar(df: DataFrame, group_cols: Sequence[str], year_col: str) -> DataFrame:
    """Add ``calendar``, the group's sorted distinct years, and ``step``, the 1-based index of the row's year.

    Intended for data already aggregated by year; the array has one entry per year, not per row.
    """
    calendar = sort_array(collect_set(year_col).over(Window.partitionBy(*group_cols)))
    step = array_position("calendar", col(year_col)).cast("int")
    return df.withColumn("calendar", calendar).withColumn("step", step)


def year_at(step: Column) -> Column:
    """Return the year at ``step`` in the row's calendar, or null if it is past the end."""
    return try_element_at("calendar", step)


def densify_years(
    df: DataFrame,
    group_cols: Sequence[str],
    entity_col: str,
    year_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Return a row per entity for every year in its group, starting from the entity's first year.

    Missing years are forward-filled from the entity's previous row, with ``measures`` set to 0. The
    result includes the columns added by ``with_calendar``.
    """
    next_step = lead("step").over(
        Window.partitionBy(*group_cols, entity_col).orderBy("step")
    )
    exploded = (
        with_calendar(df, group_cols, year_col)
        .withColumn("last_step", coalesce(next_step - 1, size("calendar")))
        .withColumn("covered", explode(sequence("step", "last_step")))
    )
    is_observed = col("covered") == col("step")
    filled = {name: when(is_observed, col(name)).otherwise(0) for name in measures}
    return exploded.withColumns(
        {**filled, year_col: year_at(col("covered")), "step": col("covered")}
    ).drop("last_step", "covered")
