"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce_empty(text), lit(WORD_PATTERN)).cast("bigint")


def gaps_and_matches(text: Column, pattern: Column, **groups: int) -> Column:
    """Return (gap, match) for each leftmost non-overlapping match, where gap is the text since the previous match.

    Spark only reports the position of a pattern's first match. Cumulative sums of these segments' lengths give all
    positions in linear time. Each entry in ``groups`` adds a field with the text of that capture group.
    """
    fields = {"match": 0, **groups}
    captures = [
        regexp_extract_all(text, pattern, group).alias(name)
        for name, group in fields.items()
    ]
    segments = arrays_zip(split(text, pattern).alias("gap"), *captures)
    return F.filter(segments, lambda segment: segment["match"].isNotNull())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often lambdas in ``body`` reference it."""
    return transform(array(value), lambda x: body(x))[0]
