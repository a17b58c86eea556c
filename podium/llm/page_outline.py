"""Parse a page into nested elements and text blocks, with tokens that are stable across pages of the same layout.

An element's token (its role) is a hash of its path of tags and classes from the root. A block's token is a
hash of its text and the role of its enclosing element.
"""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum

import xxhash

from podium.functions.document import parse_attributes, tokenize_html

_INLINE_TAGS = {
    *"a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt ruby s samp".split(),
    *"small span strike strong sub sup time tt u var".split(),
}
_IGNORED_TAGS = {
    *"area base body col embed head html img input link meta param source track wbr".split()
}
# Controls and embedded media, which may appear inside a paragraph.
_CONTROL_TAGS = {
    *"audio button canvas iframe label noscript object select svg template video".split()
}
_CONTAINER_TAGS = {"article", "center", "div", "main", "section", "td"}
_IMPLIED_ENDS = {
    "li": {"li"},
    "option": {"option"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
}

_BOILERPLATE_TAGS = {
    *"aside dialog footer form menu nav".split(),
    *_CONTROL_TAGS,
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = {
    *"ad ads adsbygoogle advert adverts advertisement advertising banner promo sponsor sponsored".split(),
    *"alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe".split(),
    *"breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination search toolbar".split(),
    *"aside complementary recommended related share sharing sidebar social".split(),
    *"comment comments contentinfo copyright disqus footer replies".split(),
}
_HEADER_WORDS = {"header", "masthead", "topbar"}
# Modifier classes such as has-sidebar or tag-social do not indicate the element's own kind.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"[-_]\d{3,}")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MIN_WRAPPED_CHARS = 200


class ElementKind(IntEnum):
    """Element classification based on markup. An element inherits its parent's kind if that value is higher."""

    CONTENT = 0
    HEADER = 1
    FURNITURE = 2


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning ``blocks[first:end]``. ``container`` is the nearest element that can contain an article."""

    tag: str
    name: str
    role: int
    part: ElementKind
    first: int
    end: int = 0
    parent: "Element | None" = None
    container: "Element | None" = None


@dataclass(slots=True, eq=False)
class Block:
    holder: Element
    text: str
    link_chars: int
    token: int

    @property
    def prose_chars(self) -> int:
        """Number of characters of potential article text, excluding links, headers and boilerplate."""
        return (
            max(len(self.text) - self.link_chars, 0)
            if self.holder.part == ElementKind.CONTENT
            else 0
        )


class Outline:
    """A parsed page: ``elements`` (root first), text ``blocks`` and ``tokens`` with counts, in document order."""

    def __init__(self, html: str):
        self._current = root = Element("", "", 0, ElementKind.CONTENT, 0)
        root.container = root
        self.elements = [root]
        self.blocks = []
        self.tokens = Counter([root.role])
        self._open: list[tuple[str, Element | None]] = []
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

        for tag, attributes, text in zip(*tokenize_html(html, plain_text=False)):
            if tag is not None:
                self._take(tag, attributes)
            if text:
                self._pieces.append(text)
                self._link_chars += len(text) * self._in_link
        while self._open:
            self._pop()
        self._finish_block()
        root.end = len(self.blocks)
        self._settle_parts()

    def _take(self, tag: str, attributes: str) -> None:
        if tag in ("a", "/a"):
            self._in_link = tag == "a" and "href" in attributes.lower()
        elif tag in ("br", "/br", "hr") or (tag == "/p" and not self._open_tags["p"]):
            self._pieces.append(" ")
        elif tag[0] == "/":
            self._end(tag[1:])
        elif tag not in _IGNORED_TAGS and not (
            tag == "svg" and attributes.endswith("/")
        ):
            self._start(tag, *_classify_element(tag, attributes))

    def _start(self, tag: str, name: str, kind: ElementKind) -> None:
        element = None
        if tag not in _INLINE_TAGS:
            if (
                tag not in _CONTROL_TAGS
                and self._current.tag not in _CONTROL_TAGS
                and not self._open_tags["svg"]
            ):
                self._end("p")
            while self._current.tag in _IMPLIED_ENDS.get(tag, ()):
                self._end(self._current.tag)
        if tag not in _INLINE_TAGS or (
            kind == ElementKind.FURNITURE and self._current.tag != "pre"
        ):
            self._finish_block()
            parent = self._current
            # A nested article is a comment or a teaser, so treat it as boilerplate.
            kind = (
                ElementKind.FURNITURE
                if tag == "article" and self._open_tags[tag]
                else kind
            )
            element = Element(
                tag,
                name,
                _hash_token(f"<{tag}.{name}", parent.role),
                kind,
                len(self.blocks),
                parent=parent,
            )
            element.container = element if tag in _CONTAINER_TAGS else parent.container
            self.elements.append(element)
            self.tokens[element.role] += 1
            self._current = element
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close a tag. A block-level tag also closes any tags open inside it; an inline tag closes only itself."""
        if self._open_tags[tag] and (
            tag not in _INLINE_TAGS or self._open[-1][0] == tag
        ):
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, element = self._open.pop()
        self._open_tags[tag] -= 1
        if element:
            self._finish_block()
            element.end, self._current, self._in_link = (
                len(self.blocks),
                element.parent,
                False,
            )
        return tag

    def _finish_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = _hash_token(text, self._current.role + 1)
            self.tokens[token] += 1
            self.blocks.append(Block(self._current, text, self._link_chars, token))
        self._pieces, self._link_chars = [], 0

    def _settle_parts(self) -> None:
        """Reclassify article wrappers, such as a page-wide form, as content, then propagate kinds to children."""
        char_offsets = [0]
        for block in self.blocks:
            char_offsets.append(char_offsets[-1] + len(block.text))
        main_ancestors, title_ancestors = set(), set()
        for element in reversed(self.elements):
            if element.tag == "main" or element in main_ancestors:
                main_ancestors.add(element.parent)
                element.part = ElementKind.CONTENT
            if element.tag == "h1" or element in title_ancestors:
                title_ancestors.add(element.parent)
                n_chars = char_offsets[element.end] - char_offsets[element.first]
                if element.tag == "article" or n_chars > max(
                    char_offsets[-1] / 2, _MIN_WRAPPED_CHARS
                ):
                    element.part = ElementKind.CONTENT
        for element in self.elements[1:]:
            element.part = max(element.part, element.parent.part)


def _classify_element(tag: str, raw_attributes: str) -> tuple[str, ElementKind]:
    """Return a name that distinguishes the element from its siblings, and the kind implied by its markup."""
    kind = (
        ElementKind.FURNITURE
        if tag in _BOILERPLATE_TAGS
        else ElementKind.HEADER if tag == "header" else ElementKind.CONTENT
    )
    if not raw_attributes:
        return "", kind
    attributes = parse_attributes(raw_attributes)
    # Ignore the id of a heading or section, since it is usually generated from the title.
    name_keys = (
        ("class", "role")
        if tag == "section" or tag[1:].isdigit()
        else ("class", "id", "role")
    )
    names = " ".join(attributes.get(key, "") for key in name_keys)
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    }
    if (
        words & _BOILERPLATE_WORDS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", ""))
    ):
        kind = ElementKind.FURNITURE
    elif words & _HEADER_WORDS:
        kind = max(kind, ElementKind.HEADER)
    return _SERIAL_NUMBER.sub("", next(iter(names.split()), "")), kind


def _hash_token(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
