"""Infer each host's page template from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of the host. Frequent tokens with the same vector come
from the same template fragment and form an equivalence class. A class is valid to the extent that it includes
markup, has the same token order on every page, and is nested: each text token is inside an element of the same
class or of a class on the same pages. Any other text inside the elements of the nested classes is slot content.

Vectors are stored as order-independent hashes, so a large host's pages never need to be in one partition. Each
page is joined only to its own tokens, so row size does not grow with the host's number of pages or layouts.
"""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    explode,
    isnotnull,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from podium.functions.measures import coalesce_zero, sum_if, sum_columns
from podium.llm.page_outline import Outline
from podium.llm.slices import map_slices, to_python_strings
from podium.sources.scratch import materialize, release

_TOKEN_TYPE = pa.struct(
    {name: pa.int64() for name in ("token", "count", "holder", "container", "chars")}
)
_TOKEN_FIELD = "tokens array<struct<token: bigint, count: bigint, holder: bigint, container: bigint, chars: bigint>>"
_CONTENT_STATS = ("distinct_chars", "all_chars", "own_chars")
# A slot may be boilerplate if its ratio of page-unique text is below this fraction of the largest slot's ratio.
_BOILERPLATE_RATIO = 0.1


class TemplateToken(NamedTuple):
    """A recurring token with its equivalence class (``vector``, None if rare or out of order) and page count.

    For an element, ``spread`` is the range of its count across pages and ``contained_chars`` is the length of the
    distinct text it is the container for. The last three fields measure the text directly inside it: counting each
    distinct text once, counting it once per page, and counting only text unique to one page.
    """

    token: int
    holder: int | None
    is_text: bool
    vector: int | None
    support: int
    spread: int
    contained_chars: int
    distinct_chars: int
    all_chars: int
    own_chars: int


class Template:
    """A page's nested classes: ``elements`` and ``texts`` by token, and boilerplate slot roles in ``stock_slots``.

    ``pages_with`` maps each member token to the number of the host's pages that contain it.
    """

    def __init__(self, members: Iterable[TemplateToken] = ()):
        members = list(members)
        self.pages_with = {member.token: member.support for member in members}
        valid_members = [member for member in members if member.vector is not None]
        self.elements = {
            member.token: member for member in valid_members if not member.is_text
        }
        classes = {element.vector for element in self.elements.values()}
        self.texts = {
            member.token: member
            for member in valid_members
            if member.is_text
            and member.vector in classes
            and member.support == self.pages_with[member.holder]
        }
        slots = [element for element in self.elements.values() if element.all_chars]
        unique_ratios = {slot.token: slot.own_chars / slot.all_chars for slot in slots}
        largest_slot = max(slots, key=lambda slot: slot.distinct_chars, default=None)
        threshold = (
            _BOILERPLATE_RATIO * unique_ratios[largest_slot.token]
            if largest_slot
            else 0
        )
        self.stock_slots = {
            role for role, ratio in unique_ratios.items() if ratio < threshold
        }


def with_source_hash(pages: DataFrame) -> DataFrame:
    """Add ``source``, a hash of the HTML used with ``host`` as the join key between a page and its template."""
    return pages.withColumn("source", xxhash64("html"))


def infer_templates(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Return (host, source, members) for the distinct ``pages`` (host, html) that have a template.

    A token is frequent if it occurs on at least ``min_pages`` of its host's pages, regardless of host size. The
    members are the page's frequent tokens, which always form complete classes, plus any text tokens it shares with
    another page. Duplicate pages are counted once. See ``with_source_hash`` and ``TemplateToken``.
    """
    tokenized = map_slices(
        with_source_hash(pages.select("host", "html")),
        "html",
        _TOKEN_FIELD,
        lambda: _extract_page_tokens,
    )
    tokenized = materialize(tokenized)
    unique_pages = materialize(
        tokenized.drop("source")
        .distinct()
        .withColumn("page", xxhash64("host", "tokens"))
    )
    occurrences = unique_pages.select(
        "host", "page", posexplode("tokens").alias("place", "found")
    )
    occurrences = occurrences.select("host", "page", "place", "found.*")

    tokens = materialize(_build_token_vectors(occurrences, min_pages))
    recurring = materialize(tokens.filter(isnotnull("token")).drop(*_CONTENT_STATS))
    frequent = recurring.filter(col("support") >= min_pages)
    members = materialize(
        recurring.join(
            _check_token_order(occurrences, frequent), ["host", "token"], "left"
        )
        .join(_aggregate_content_stats(tokens), ["host", "token"], "left")
        .withColumns(
            {
                "is_text": isnotnull("container"),
                "vector": when(col("in_order"), col("vector")),
            }
        )
        .withColumns(
            {name: coalesce_zero(name) for name in ("contained_chars", *_CONTENT_STATS)}
        )
        .select("host", *TemplateToken._fields)
    )
    release(unique_pages, tokens, recurring)

    templates = materialize(
        tokenized.select("host", "source", explode("tokens.token").alias("token"))
        .join(members, ["host", "token"])
        .groupBy("host", "source")
        .agg(sort_array(collect_set(struct(*TemplateToken._fields))).alias("members"))
    )
    release(tokenized, members)
    return templates


def _extract_page_tokens(pages: pa.Array) -> list[pa.Array]:
    """Return each page's distinct tokens in order of first occurrence. Only text tokens have a container."""

    def to_token_rows(outline: Outline) -> list[tuple]:
        metadata = {
            element.role: (element.parent and element.parent.role, None, 0)
            for element in outline.elements
        }
        for block in outline.blocks:
            metadata[block.token] = (
                block.holder.role,
                block.holder.container.role,
                block.prose_chars,
            )
        return [
            (token, count, *metadata[token]) for token, count in outline.tokens.items()
        ]

    return [
        pa.array(
            [to_token_rows(Outline(html)) for html in to_python_strings(pages)],
            pa.list_(_TOKEN_TYPE),
        )
    ]


def _build_token_vectors(occurrences: DataFrame, min_pages: int) -> DataFrame:
    """Compute vectors and character counts per token. Rare elements and page-unique texts roll up to a null token."""
    support, chars = col("support"), col("chars")
    is_recurring = (support >= min_pages) | (isnotnull("container") & (support > 1))
    page_count_hash = when(col("count") == 1, col("page")).otherwise(
        xxhash64("page", "count")
    )
    # An element that occurs k times on each of its pages is treated as k positional roles that each occur once.
    vector = when(col("spread") == 0, col("pages")).otherwise(col("counts"))
    return (
        occurrences.groupBy("host", "holder", "container", "token")
        .agg(
            F.count("*").alias("support"),
            bit_xor("page").alias("pages"),
            bit_xor(page_count_hash).alias("counts"),
            (F.max("count") - F.min("count")).alias("spread"),
            F.max(chars).alias("chars"),
        )
        .groupBy(
            "host",
            "holder",
            "container",
            when(is_recurring, col("token")).alias("token"),
        )
        .agg(
            F.max(vector).alias("vector"),
            F.max(support).alias("support"),
            F.max("spread").alias("spread"),
            F.sum(chars).alias("distinct_chars"),
            F.sum(chars * support).alias("all_chars"),
            sum_if(support == 1, "chars").alias("own_chars"),
        )
    )


def _check_token_order(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """Check whether each frequent token has the same position within its equivalence class on every page."""
    position = row_number().over(Window.partitionBy("page", "vector").orderBy("place"))
    return (
        occurrences.join(frequent.select("host", "token", "vector"), ["host", "token"])
        .withColumn("place", position)
        .groupBy("host", "token")
        .agg((F.min("place") == F.max("place")).alias("in_order"))
    )


def _aggregate_content_stats(tokens: DataFrame) -> DataFrame:
    """Sum the character counts of the text in each element, grouped by host and element token."""
    texts = tokens.filter(isnotnull("container"))
    direct_stats = texts.select("host", col("holder").alias("token"), *_CONTENT_STATS)
    container_stats = texts.select("host", "container", "distinct_chars").toDF(
        "host", "token", "contained_chars"
    )
    combined = direct_stats.unionByName(container_stats, allowMissingColumns=True)
    return combined.groupBy("host", "token").agg(
        *sum_columns(["contained_chars", *_CONTENT_STATS])
    )
