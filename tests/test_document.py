"""Unit tests for the HTML document parser. All malformed markup is synthetic."""

import time
from html import escape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from podium.functions.document import Document
from podium.functions.text import ASCII_WHITESPACE

TAGS = [
    f"<{slash}{tag}>"
    for tag in "table tr td th tbody a p h2 div".split()
    for slash in ("", "/")
]


def table_texts(html):
    page = Document(html)
    return [
        [[page.text(cell) for cell in row] for row in page.rows(table)]
        for table in page.find_all("table")
    ]


@pytest.mark.parametrize(
    ("html", "tables"),
    [
        ("", []),
        ("<td>outside<tr><table><td>a<td>b</tr><td>c", [[["a", "b"], ["c"]]]),
        (
            "<TABLE><THEAD><TR><TH>a<TBODY><TD>b<TFOOT><TR><TD>c</TABLE>after",
            [[["a"], ["b"], ["c"]]],
        ),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            [[["abc", "d"]], [["b"]]],
        ),
        ("<table><tr><td>a</td></tr><table><tr><td>b</table>", [[["a"]], [["b"]]]),
        ("<div><table><tr><td>a</div>b</b><td><b>c<td>d", [[["ab", "c", "d"]]]),
        ("<table><caption>title<tr><td>a", [[["a"]]]),
        (
            "<table><td>1 < 2 <3<!-- <td>no -->!<script>'<td>'</SCRIPT ><style>td{}</style>",
            [[["1 < 2 <3!"]]],
        ),
        ("<!--><table><td>a<!-- never closed <td>b", [[["a"]]]),
        ("<table><td title='<td>' class=it's>a<td", [[["a", ""]]]),
        (
            "<table><td>&lt;b&gt; &#x41;&eacute;&amp;amp; &unknown;",
            [[["<b> Aé&amp; &unknown;"]]],
        ),
        ("<table><td>a<textarea rows='>'><td>b&amp;</TEXTAREA>c", [[["a<td>b&c"]]]),
        ("<title>a <table><td>b</title><table><td>c", [[["c"]]]),
    ],
)
def test_table_parsing_matches_browser(html, tables):
    assert table_texts(html) == tables


@pytest.mark.parametrize(
    ("tag", "href"),
    [
        ('<a href="/x" href="/second">', "/x"),
        ("<A data-href='/no' HREF = '/it\"s'>", '/it"s'),
        ('<a title="href=/no" href=/bare>', "/bare"),
        ('<a href="?a=1&copy=2&amp;b=&#233;&notes">', "?a=1&copy=2&b=é&notes"),
        ("<a href>", ""),
        ("<a name=top>", None),
    ],
)
def test_parses_attributes(tag, href):
    assert Document(tag).attribute(0, "href") == href


@given(st.lists(st.lists(st.text(), max_size=4), max_size=4), st.booleans())
def test_rendered_table_round_trips(rows, use_end_tags):
    cell_template, row_template = (
        ("<td>{}</td>", "<tr>{}</tr>") if use_end_tags else ("<TD>{}", "<TR>{}")
    )
    html = "".join(
        row_template.format("".join(cell_template.format(escape(text)) for text in row))
        for row in rows
    )

    assert table_texts(f"<table>{html}</table>") == [
        [[text.strip(ASCII_WHITESPACE) for text in row] for row in rows]
    ]


@given(st.lists(st.sampled_from(TAGS)))
def test_each_cell_belongs_to_at_most_one_table_for_any_tag_sequence(tags):
    page = Document("x".join(tags))
    cells = [
        cell
        for table in page.find_all("table")
        for row in page.rows(table)
        for cell in row
    ]

    assert len(cells) == len(set(cells))


@pytest.mark.parametrize(
    "piece",
    ["<a ", '<a x="', "<!--", "<script>", "<", "<b></i>", "<div>", "<b><td>", "<b><a>"],
)
def test_repeated_unclosed_markup_parses_within_time_limit(piece):
    start_time = time.process_time()
    table_texts(piece * 50_000)

    assert time.process_time() - start_time < 5


def test_oversized_character_reference_does_not_corrupt_adjacent_text():
    ((row,),) = table_texts(
        f"<table><td>a &amp; b &#{'1' * 5000}; &#{'0' * 5000}65;<td>c &amp; d"
    )

    assert row == ["a & b \N{REPLACEMENT CHARACTER} A", "c & d"]


def test_mismatched_heading_end_tag_closes_open_heading():
    page = Document("<h2>Medals</h3><table><td>a</table>")

    assert page.text(0) == "Medals"
    assert page.parents[0] == page.parents[page.find_all("table")[0]]


def test_ignored_tags_do_not_split_text_nodes():
    page = Document("<table><td>Ana</b> Lee<br>Bo</br>Ray <b>Cy</b> Day")

    assert page.text_nodes(1) == ["Ana Lee", "Bo", "Ray", "Cy", "Day"]
