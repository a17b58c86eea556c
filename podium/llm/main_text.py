"""Extract each page's article text from the main content slot of its host's template, removing boilerplate."""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, filterfalse, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, nullif, regexp_extract
from pyspark.sql.types import StringType, StructField, StructType

from podium.functions.text import ascii_lower
from podium.llm.page_outline import Block, Element, Outline, ElementKind
from podium.llm.page_templates import (
    TemplateToken,
    Template,
    infer_templates,
    with_source_hash,
)
from podium.llm.slices import (
    bounded_ranges,
    value_lengths,
    map_slices,
    to_python_strings,
)

_HEADINGS = {f"h{level}" for level in range(1, 7)}
_PROSE_TAGS = {"blockquote", "p", "pre", *_HEADINGS}
_STRUCTURE_TAGS = {
    "blockquote",
    "dl",
    "li",
    "ol",
    "pre",
    "table",
    "td",
    "th",
    "ul",
    *_HEADINGS,
}
_MENU_LINK_SHARE = 0.8
# Text among an article's paragraphs counts as template text only if it appears on at least this many pages.
_CONFIDENT_SUPPORT = 10
# Allowed variation in the number of unnamed siblings, caused by optional elements such as notices.
_OPTIONAL_SIBLINGS = 2
# Score multiplier for containers holding the headline or the block after it, used when choosing the main slot.
_HEADLINE_WEIGHT = 4
_HTML_BATCH_SIZE = 1 << 21


def extract_main_text(pages: DataFrame, min_pages: int = 4) -> DataFrame:
    """Return (page_id, url, text) for each row of ``pages`` (page_id, url, html).

    The text is the article's blocks in page order, joined by one space, with character references decoded and
    whitespace collapsed. It is empty if the page has no article or the html is null. If there is no template,
    because the url has no host or fewer than ``min_pages`` of the host's pages share the layout, extraction falls
    back to the page's own markup and text length. Ties go to the first candidate article.
    """
    pages_with_host = pages.select(
        "page_id", "url", _extract_host(col("url")).alias("host"), "html"
    )
    templates = infer_templates(pages_with_host.filter(isnotnull("host")), min_pages)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in bounded_ranges(
                batch["html_bytes"].to_numpy(), _HTML_BATCH_SIZE
            ):
                chunk = batch[start:end]
                outlines = (
                    Outline(zlib.decompress(html).decode())
                    for html in chunk["deflated"].to_pylist()
                )
                texts = list(
                    map(article_text, outlines, map(_build_template, chunk["members"]))
                )
                yield chunk.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

    schema = StructType(
        [*pages_with_host.schema[:2], StructField("text", StringType())]
    )
    # The template join shuffles every page, and deflated HTML uses less disk than Spark's own compression.
    compressed_pages = map_slices(
        with_source_hash(pages_with_host),
        "html",
        "deflated binary, html_bytes bigint",
        lambda: _compress_pages,
    )
    # Force a sort-merge join: stored templates compress so well that Spark would broadcast more than fits in memory.
    return compressed_pages.join(
        templates.hint("merge"), ["host", "source"], "left"
    ).mapInArrow(extract_batches, schema)


def article_text(page: Outline, template: Template) -> str:
    """Return the text of the page's main slot, excluding template text and elements marked up as boilerplate."""
    main_container = _find_main_container(page, template)
    if main_container is None:
        return ""
    region = _find_main_region(page, template, main_container)
    region_blocks = page.blocks[region.first : region.end]
    structures = _map_enclosing_structures(page, region)
    boilerplate_roles = template.stock_slots - _find_paragraph_roles(
        template, region, main_container, region_blocks
    )
    copied_roles = _find_copied_roles(
        template,
        main_container,
        [
            block
            for block in region_blocks
            if block.holder.role not in boilerplate_roles
        ],
    )
    boilerplate_roles -= copied_roles

    def is_title(block: Block) -> bool:
        """Check for the article's title, which is kept even if it is in its own header or other articles share it."""
        tags = _HEADINGS if block.holder.part == ElementKind.HEADER else {"h1"}
        return (
            block.holder.tag in tags
            and block.holder.part != ElementKind.FURNITURE
            and region.parent is not None
        )

    def is_boilerplate(block: Block) -> bool:
        """Check for recurring boilerplate. Body text, however frequent, and text unique to this page never count."""
        is_recurring = template.pages_with.get(block.token, 1) > 1
        return (
            block.holder.role in boilerplate_roles
            and is_recurring
            and not structures.get(block.holder)
        )

    def is_template_text(block: Block) -> bool:
        template_text = template.texts.get(block.token)
        if template_text is None or template_text.holder in copied_roles:
            return False
        return (
            template_text.support >= _CONFIDENT_SUPPORT
            or template_text.holder in boilerplate_roles
        )

    def is_non_content(block: Block) -> bool:
        return is_boilerplate(block) or (
            block.holder.role in boilerplate_roles and is_template_text(block)
        )

    appended_roles = _find_appended_roles(
        page, template, main_container, list(filterfalse(is_non_content, region_blocks))
    )
    excluded_roles = _find_menu_roles(region_blocks) | appended_roles

    def is_slot_content(block: Block) -> bool:
        return (
            block.holder.part == ElementKind.CONTENT
            and block.holder.role not in excluded_roles
            and not is_boilerplate(block)
        )

    blocks = list(filter(is_slot_content, _find_preceding_title(page, region)))
    blocks += [
        block for block in region_blocks if is_title(block) or is_slot_content(block)
    ]
    body_blocks = {block for block in blocks if not is_title(block)}
    article_blocks = set(filterfalse(is_template_text, body_blocks))
    # If every page of a host shows the same article, it looks like template text but must still be kept.
    template_blocks = (
        body_blocks
        - article_blocks
        - _find_label_blocks(page, structures, article_blocks)
        if article_blocks
        else set()
    )
    return " ".join(block.text for block in blocks if block not in template_blocks)


def _find_main_container(page: Outline, template: Template) -> Element | None:
    """Find the container with the most text across the host, scoring those not in the template by this page alone."""
    content_blocks = [
        block for block in page.blocks if block.holder.part == ElementKind.CONTENT
    ]
    chars_by_container = Counter()
    chars_by_role = Counter()
    for block in content_blocks:
        non_template_chars = 0 if block.token in template.texts else block.prose_chars
        chars_by_container[block.holder.container] += non_template_chars
        chars_by_role[block.holder.container.role] += non_template_chars
    headline_containers = {
        block.holder.container
        for pair in pairwise(content_blocks)
        for block in pair
        if _is_headline(pair[0]) and pair[0].token not in template.texts
    }

    def score_container(container: Element) -> tuple[float, int]:
        slot = template.elements.get(container.role)
        chars = (
            slot.contained_chars / slot.support
            if slot
            else chars_by_role[container.role]
        )
        return (
            chars * (_HEADLINE_WEIGHT if container in headline_containers else 1),
            chars_by_container[container],
        )

    return max(chars_by_container, key=score_container, default=None)


def _find_main_region(
    page: Outline, template: Template, main_container: Element
) -> Element:
    """Expand the main container to the element that holds the whole article."""
    if article := _find_enclosing_element(main_container, "article"):
        return article
    region = (
        main_container.parent.container
        if _is_data_cell(page, template, main_container)
        else main_container
    )
    while region.parent and _is_repeated(page, template, region):
        region = region.parent.container
    has_title = _has_title(page, region)
    # Prefer a sole <article> over a container with more text, unless the headline or template indicates a teaser.
    articles = [
        element
        for element in page.elements
        if element.tag == "article" and element.part == ElementKind.CONTENT
    ]
    if len(articles) == 1:
        may_be_teaser = has_title or articles[0].role in template.elements
        if _has_title(page, articles[0]) or not may_be_teaser:
            return articles[0]
    return region if has_title else _find_enclosing_element(region, "main") or region


def _map_enclosing_structures(
    page: Outline, region: Element
) -> dict[Element, Element | None]:
    """Map each element in the region to its outermost enclosing heading, list, table, quotation or code block."""
    structures = {region: None}
    for element in page.elements:
        if element.parent in structures:
            enclosing = structures[element.parent]
            # A table or list that contains the title is treated as page layout.
            starts_structure = not enclosing and element.tag in _STRUCTURE_TAGS
            starts_structure = starts_structure and (
                element.tag in _HEADINGS or not _has_title(page, element)
            )
            structures[element] = element if starts_structure else enclosing
    return structures


def _find_label_blocks(
    page: Outline, structures: dict[Element, Element | None], article_blocks: set[Block]
) -> set[Block]:
    """Find blocks that are headings for any of ``article_blocks`` or share a table or list with them."""
    prefix_counts = [0, *accumulate(block in article_blocks for block in page.blocks)]
    labels = set()
    for block in page.blocks:
        if structure := structures.get(block.holder):
            scope = structure
            while (
                structure.tag in _HEADINGS
                and scope.parent
                and scope.end == structure.end
            ):
                scope = scope.parent
            if prefix_counts[scope.end] > prefix_counts[structure.first]:
                labels.add(block)
    return labels


def _find_paragraph_roles(
    template: Template, region: Element, main_container: Element, blocks: list[Block]
) -> set[int]:
    """Find the article's plain paragraph roles, plus the role with the most main-container text across the host."""
    elements = [
        block.holder
        for block in blocks
        if block.holder.container.role in (main_container.role, region.role)
    ]
    slots = [
        template.elements[element.role]
        for element in elements
        if element.role in template.elements
    ]
    dominant_roles = (
        {max(slots, key=lambda slot: slot.distinct_chars).token} if slots else set()
    )
    return dominant_roles | {
        element.role for element in elements if element.tag == "p" and not element.name
    }


def _find_copied_roles(
    template: Template, main_container: Element, blocks: list[Block]
) -> set[int]:
    """Find roles that appear in the template only because most pages containing them duplicate this article."""
    chars_by_support = Counter()
    for block in blocks:
        if (
            block.holder.container.role == main_container.role
            and block.token not in template.texts
        ):
            chars_by_support[
                template.pages_with.get(block.token, 1)
            ] += block.prose_chars
    # Estimate the article's copy count as the number of pages that share over half of its text.
    supports = sorted(chars_by_support, reverse=True)
    half_chars = chars_by_support.total() / 2
    n_copies = next(
        (
            n
            for n, chars in zip(
                supports, accumulate(map(chars_by_support.get, supports))
            )
            if chars > half_chars
        ),
        1,
    )
    support_threshold = min(
        2 * n_copies, template.pages_with.get(main_container.role, 0)
    )
    return {
        role
        for role, element in template.elements.items()
        if element.support < support_threshold
    }


def _find_appended_roles(
    page: Outline, template: Template, main_container: Element, blocks: list[Block]
) -> set[int]:
    """Find roles in repeated records, such as reader comments, that form a separate list after the main content."""
    blocks = [block for block in blocks if block.prose_chars]
    last_main_index = max(
        (
            i
            for i, block in enumerate(blocks)
            if block.holder.container.role == main_container.role
        ),
        default=len(blocks),
    )
    preceding_roles = {
        block.holder.container.role for block in blocks[: last_main_index + 1]
    }
    trailing_containers = {
        block.holder.container.role: block.holder.container
        for block in blocks[last_main_index + 1 :]
    }
    record_roles = {
        role
        for role, container in trailing_containers.items()
        if role not in preceding_roles
        and container.tag != "td"
        and container.parent not in (None, main_container, main_container.parent)
        if _is_repeated(page, template, container)
    }
    return {
        block.holder.role
        for block in blocks
        if block.holder.container.role in record_roles
    }


def _is_repeated(page: Outline, template: Template, element: Element) -> bool:
    """Return whether an element is part of a series, like paragraphs or sections, rather than a layout column."""
    is_likely_series = (
        bool(element.name)
        or element.tag == "section"
        or element.end - element.first == 1
    )
    if slot := template.elements.get(element.role):
        return slot.spread > (0 if is_likely_series else _OPTIONAL_SIBLINGS)
    return is_likely_series and page.tokens[element.role] > 1


def _is_data_cell(page: Outline, template: Template, element: Element) -> bool:
    """Return whether an element is one of many cells in a data table rather than the main column of a layout."""
    if element.tag != "td" or element.end - element.first != 1:
        return False
    chars_by_container = Counter()
    for block in page.blocks:
        if (
            block.holder.container.role == element.role
            and block.token not in template.texts
        ):
            chars_by_container[block.holder.container] += block.prose_chars
    return chars_by_container[element] < chars_by_container.total() / 2


def _find_enclosing_element(element: Element | None, tag: str) -> Element | None:
    while element and element.tag != tag:
        element = element.parent
    return element


def _has_title(page: Outline, region: Element) -> bool:
    return any(
        block.holder.tag == "h1" for block in page.blocks[region.first : region.end]
    )


def _find_preceding_title(page: Outline, region: Element) -> list[Block]:
    """Find the nearest preceding headline within the region's parent, if the region has no title of its own."""
    if region.parent is None or _has_title(page, region):
        return []
    return [
        block
        for block in page.blocks[region.parent.first : region.first]
        if _is_headline(block)
    ][-1:]


def _is_headline(block: Block) -> bool:
    return block.holder.tag == "h1" and block.prose_chars > 0


def _find_menu_roles(blocks: list[Block]) -> set[int]:
    """Find non-prose roles with high link density."""
    excess_link_chars = Counter()
    for block in blocks:
        if block.holder.tag not in _PROSE_TAGS:
            excess_link_chars[
                block.holder.role
            ] += block.link_chars - _MENU_LINK_SHARE * len(block.text)
    return set(+excess_link_chars)


def _compress_pages(pages: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [zlib.compress(html.encode()) for html in to_python_strings(pages)],
            pa.binary(),
        ),
        pa.array(value_lengths(pages)),
    ]


def _build_template(members: pa.ListScalar) -> Template:
    return Template(TemplateToken(**member) for member in members.as_py() or ())


def _extract_host(url: Column) -> Column:
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(ascii_lower(host), lit(""))
