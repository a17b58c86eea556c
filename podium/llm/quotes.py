"""Column expressions that split a message into original and quoted text.

A quoted line starts with one ``>`` per nesting level. Quotes get truncated and rewrapped, so texts are
compared by passage: each sentence and each line, ignoring case, punctuation and whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    coalesce,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from podium.functions.text import trim_whitespace
from podium.llm.expressions import let, coalesce_empty

_QUOTE_PREFIX_PATTERN = r"^[ \t]{0,3}>[ \t>]*"
# A short line introducing a quote, such as "On Monday, Ana wrote:". The end-of-line check rejects most lines early.
_ATTRIBUTION_PATTERN = (
    r"(?md)^(?=.*+(?<=[: \t]))"
    r".{0,160}\b(?:wrote|writes|schrieb|a écrit|escribió)(?: [^\n:]{0,80})?:[ \t]*\n\n?(?=[ \t]{0,3}>)"
)
_SENTENCE_END_PATTERN = r"[.!?]\s+|\n[ \t]*\n"


def strip_attributions(text: Column) -> Column:
    """Normalize line endings and remove quote attribution lines. Null becomes an empty string."""
    normalized = regexp_replace(coalesce_empty(text), r"\r\n?", "\n")
    return when(
        text.contains(">"), regexp_replace(normalized, _ATTRIBUTION_PATTERN, "")
    ).otherwise(normalized)


def strip_quoted_lines(message: Column) -> Column:
    """Remove quoted lines and any blank lines that follow them."""
    return trim_whitespace(
        regexp_replace(message, rf"(?md){_QUOTE_PREFIX_PATTERN}.*\n*", "")
    )


def extract_quoted_passages(message: Column) -> Column:
    """Return (hash, chars, depth) for the passages at each quote depth."""

    def parse_line(line: Column) -> Column:
        depth = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            depth.alias("depth"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("words"),
        )

    def extract_at_depth(lines: Column, depth: Column) -> Column:
        line_texts = transform(
            lines,
            lambda line: when(line["depth"] == depth, line["words"]).otherwise(""),
        )
        return passages(array_join(line_texts, "\n"), depth)

    def extract_all_depths(lines: Column) -> Column:
        depths = array_remove(array_distinct(lines["depth"]), 0)
        return flatten(transform(depths, lambda depth: extract_at_depth(lines, depth)))

    parsed = when(
        message.contains(">"),
        let(transform(split(message, "\n"), parse_line), extract_all_depths),
    )
    return coalesce(parsed, array())


def passages(text: Column, depth: Column) -> Column:
    """Return (hash, chars, depth) for each distinct sentence and line that contains a letter or digit."""
    segments = let(
        F.lower(text),
        lambda lower: array_union(
            split(lower, _SENTENCE_END_PATTERN), split(lower, "\n")
        ),
    )
    # Remove spaces first so the slower regex does not match after every word.
    normalized = transform(
        segments,
        lambda seg: regexp_replace(replace(seg, lit(" ")), r"[^\p{L}\p{N}]+", ""),
    )
    return transform(
        array_remove(array_distinct(normalized), ""),
        lambda seg: struct(
            xxhash64(seg).alias("hash"),
            length(seg).alias("chars"),
            depth.alias("depth"),
        ),
    )
