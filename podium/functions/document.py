"""Locate the elements of an HTML page, tolerating malformed markup as browsers do.

Spark's XPath functions reject anything that is not well-formed XML, so this is the only extraction
step that runs in Python. It only locates tables, rows, cells, headings and links; they are
interpreted in Spark.
"""

import re
from collections import defaultdict
from html import unescape
from html.entities import html5

from podium.functions.text import ASCII_WHITESPACE

_RAW_TEXT_PATTERN = "|".join(
    rf"{tag}(?=[\s/>]).*?(?:</{tag}(?=[\s/>])[^>]*|\Z)" for tag in ("script", "style")
)
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?: (textarea|title)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?=</\1[\s/>]|\Z)   # an element that holds plain text,
            | (?: !(?=--).*?(?:--(?=>)|\Z)                                      # a comment,
                | {_RAW_TEXT_PATTERN}                                                     # an element that holds code,
                | [!?][^>]*                                                     # a declaration,
                | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})                             # or a tag and its attributes
              )(?:>|\Z)
          )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")
# Python's int() rejects strings with thousands of digits. Eight digits are enough to exceed the Unicode range.
_LONG_NUMERIC_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# None covers comments and scripts, which are tokenized without a tag.
_VOID_TAGS = {
    None,
    *"area base br col embed hr img input link meta source track wbr".split(),
}
_BLOCK_TAGS = {
    *"article aside blockquote div dl footer form h1 h2 h3 h4 header main nav ol p section ul".split()
}
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_CELL_TAGS = {"td", "th"}
_ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
_ROW_END_TAGS = {"/tr", *_ROW_GROUP_TAGS, *(f"/{tag}" for tag in _ROW_GROUP_TAGS)}
_CELL_SCOPE_TAGS = {"table", "caption", *_CELL_TAGS}
# Opening one of these table elements closes everything still open inside its nearest allowed parent.
_ALLOWED_PARENTS = {
    **dict.fromkeys(_CELL_TAGS, {"tr", "table", *_ROW_GROUP_TAGS}),
    "tr": {"table", *_ROW_GROUP_TAGS},
    **dict.fromkeys({"caption", *_ROW_GROUP_TAGS}, {"table"}),
}
# Any other start tag can implicitly close only the open elements listed here.
_IMPLIED_ENDS = {
    "a": ("a",),
    "li": ("li",),
    "table": ("table", "p"),
    **dict.fromkeys(_BLOCK_TAGS, ("p",)),
}
# The document root, which contains all elements. It has no tag, so it indexes the None sentinel ending the tag list.
_ROOT_INDEX = -1


def tokenize_html(
    html: str, plain_text: bool = True
) -> tuple[list[str | None], list[str | None], list[str]]:
    """Split HTML into lowercase tags, their raw attributes, and the decoded text that follows each tag.

    The first entry has no tag and holds the text before any markup. Comments, scripts, and title and textarea
    start tags also have no tag. If ``plain_text`` is false, title and textarea content is omitted.
    """
    parts = _MARKUP.split(html)
    tags = [None, *(tag and tag.lower() for tag in parts[3::5])]
    texts = [
        parts[0],
        *(
            content if content and plain_text else text
            for content, text in zip(parts[2::5], parts[5::5])
        ),
    ]
    return (
        tags,
        [None, *parts[4::5]],
        [_decode(text) if "&" in text else text for text in texts],
    )


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Map lowercase attribute names to undecoded values, keeping the first of any duplicates."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


class Document:
    """An HTML page stored as a flat list of tags. Each element is identified by the index of its start tag."""

    def __init__(self, html: str):
        tags, self._attributes, self._texts = (
            entries[1:] for entries in tokenize_html(html)
        )
        self.tags = [*tags, None]
        self._stray_ends: set[int] = set()
        self._ends = [len(self.tags)] * len(self.tags)
        self.parents: dict[int, int] = {}
        self._opened = [_ROOT_INDEX]
        self._started: dict[str, list[int]] = defaultdict(list)
        self._nest()

    def _nest(self) -> None:
        """Compute the end index of each element, in time linear in the number of tags."""
        tags, stack = self.tags, self._opened
        for index, tag in enumerate(tags):
            if tag in _VOID_TAGS:
                continue
            current_tag = tags[stack[-1]]
            if tag[0] == "/":
                if current_tag == tag[1:]:
                    self._ends[stack.pop()] = index
                else:
                    self._end(tag[1:], index)
                continue
            if parent_tags := _ALLOWED_PARENTS.get(tag):
                if current_tag in _CELL_TAGS:
                    self._ends[stack.pop()] = index
                if tags[stack[-1]] not in parent_tags and not self._return_to(
                    parent_tags, index
                ):
                    continue
            else:
                for unclosed_tag in (
                    () if current_tag in _CELL_TAGS else _IMPLIED_ENDS.get(tag, ())
                ):
                    self._end_within(_CELL_SCOPE_TAGS, unclosed_tag, index)
                self.parents[index] = stack[-1]
            stack.append(index)
            self._started[tag].append(index)

    def _end(self, tag: str, index: int) -> None:
        """Handle an end tag that does not match the current element.

        Only table-related end tags can close elements outside the current cell. Rows and table bodies can be
        closed without a start tag. A heading end tag of any level closes the open heading.
        """
        scope_tags = (
            {"table"} if tag == "table" or tag in _ALLOWED_PARENTS else _CELL_SCOPE_TAGS
        )
        if self._end_within(
            scope_tags,
            max(_HEADING_TAGS, key=self._innermost) if tag in _HEADING_TAGS else tag,
            index,
        ):
            return
        if tag in ("tr", "tbody"):
            self._return_to(_ALLOWED_PARENTS[tag], index)
        elif tag not in ("br", "p", "textarea", "title"):
            self._stray_ends.add(index)

    def _end_within(self, scope_tags: set[str], tag: str, index: int) -> bool:
        """Close the innermost open ``tag``; return False if there is none in the scope bounded by ``scope_tags``."""
        element = self._innermost(tag)
        if element == _ROOT_INDEX or element < max(map(self._innermost, scope_tags)):
            return False
        self._end_from(element, index)
        return True

    def _return_to(self, parent_tags: set[str], index: int) -> bool:
        """Close everything inside the innermost open element in ``parent_tags``; return False if there is none."""
        parent = max(map(self._innermost, parent_tags))
        if parent != _ROOT_INDEX:
            self._end_from(parent + 1, index)
        return parent != _ROOT_INDEX

    def _end_from(self, element: int, index: int) -> None:
        while self._opened[-1] >= element:
            self._ends[self._opened.pop()] = index

    def _innermost(self, tag: str) -> int:
        start_indices = self._started[tag]
        while start_indices and self._ends[start_indices[-1]] < len(self.tags):
            start_indices.pop()
        return start_indices[-1] if start_indices else _ROOT_INDEX

    def find_all(self, tag: str, ancestor: int | None = None) -> list[int]:
        start, end = (
            (0, len(self.tags))
            if ancestor is None
            else (ancestor, self._ends[ancestor])
        )
        return [
            index
            for index, candidate in enumerate(self.tags[start:end], start)
            if candidate == tag
        ]

    def find(self, tag: str, ancestor: int) -> int | None:
        subtree_tags = self.tags[ancestor : self._ends[ancestor]]
        return ancestor + subtree_tags.index(tag) if tag in subtree_tags else None

    def rows(self, table: int) -> list[list[int]]:
        """Return a table's cells grouped by row, excluding the cells of nested tables."""
        rows, row, index = [], None, table + 1
        while index < self._ends[table]:
            tag = self.tags[index]
            if tag == "tr" or (row is None and tag in _CELL_TAGS):
                rows.append(row := [])
            elif tag in _ROW_END_TAGS:
                row = None
            if tag in _CELL_TAGS:
                row.append(index)
            index = self._ends[index] if tag in _CELL_SCOPE_TAGS else index + 1
        return rows

    def text(self, element: int | None) -> str | None:
        if element is None:
            return None
        return "".join(self._texts[element : self._ends[element]]).strip(
            ASCII_WHITESPACE
        )

    def text_nodes(self, element: int) -> list[str]:
        """Return the trimmed, non-blank text nodes of an element.

        A stray end tag does not split a text node.
        """
        nodes = []
        for index, text in enumerate(
            self._texts[element : self._ends[element]], element
        ):
            if index in self._stray_ends:
                nodes[-1].append(text)
            else:
                nodes.append([text])
        return [
            node
            for fragments in nodes
            if (node := "".join(fragments).strip(ASCII_WHITESPACE))
        ]

    def attribute(self, element: int | None, name: str) -> str | None:
        if element is None:
            return None
        value = parse_attributes(self._attributes[element]).get(name)
        return (
            _ENTITY.sub(_decode_in_attribute, value)
            if value and "&" in value
            else value
        )


def _decode(text: str) -> str:
    return unescape(_LONG_NUMERIC_ENTITY.sub(r"&#\1", text))


def _decode_in_attribute(entity: re.Match) -> str:
    """Decode complete entities only, so that query strings such as '?a=1&copy=2' are preserved."""
    return (
        _decode(entity[0]) if entity[1][0] == "#" or entity[1] in html5 else entity[0]
    )
