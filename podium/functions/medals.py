"""Medal definitions, filters and scoring weights."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when

# Medal values in the raw layer, in rank order, and their count columns.
MEDALS = ("Gold", "Silver", "Bronze")
COUNT_COLUMNS = ("gold", "silver", "bronze")

# Key columns for an event at one edition, a single Games, and a discipline across editions.
EVENT_KEY = ("edition_id", "discipline_id", "result_id")
GAMES_KEY = ("edition_year", "season")
DISCIPLINE_KEY = ("season", "discipline_id")


class Weights(NamedTuple):
    """Points per medal."""

    gold: int
    silver: int
    bronze: int

    @classmethod
    def parse(cls, scheme: str) -> "Weights":
        """Parse a scoring scheme such as '3-2-1'."""
        points = scheme.split("-")
        if len(points) != len(cls._fields) or not all(
            value.isdecimal() for value in points
        ):
            raise ValueError(
                f"a scheme is three whole numbers such as '3-2-1', not {scheme!r}"
            )
        return cls(*map(int, points))


STANDARD_WEIGHTS = Weights(gold=7, silver=4, bronze=2)


def has_country() -> Column:
    """Check that ``country`` is not null, which excludes placeholder rows for unawarded medals."""
    return col("country").isNotNull()


def is_award() -> Column:
    """Check whether the row is a gold, silver or bronze medal awarded to a country."""
    return has_country() & col("medal").isin(*MEDALS)


def medal_flags(worth: Column | int = 1) -> list[Column]:
    """Return ``gold``, ``silver`` and ``bronze`` columns set to ``worth`` for the row's medal and 0 otherwise.

    Summing them pivots medal rows in a single aggregation. A row with any other medal value gets all
    zeros, so its group is preserved.
    """
    return [
        when(col("medal") == medal, worth).otherwise(0).cast("bigint").alias(name)
        for medal, name in zip(MEDALS, COUNT_COLUMNS)
    ]


def finish() -> Column:
    """Return the finishing position: 1 for gold, 2 for silver and 3 for bronze."""
    return array_position(lit(list(MEDALS)), col("medal")).cast("int")


def total() -> Column:
    return col("gold") + col("silver") + col("bronze")


def weighted(weights: Weights = STANDARD_WEIGHTS) -> Column:
    return (
        col("gold") * weights.gold
        + col("silver") * weights.silver
        + col("bronze") * weights.bronze
    )
