import html
import re

import pytest

from podium.llm import jobs
from podium.llm.main_text import article_text, extract_main_text
from podium.llm.page_outline import Outline
from podium.llm.page_templates import (
    TemplateToken,
    Template,
    infer_templates,
    with_source_hash,
)
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.support.tables import assert_same_rows, make_dataframe, read_records

# The sites, articles and reader comments in this file are synthetic test data.
MENU = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("home", "world", "sport")
)
LAYOUTS = {
    "declared": (
        "<header><h1>The Site</h1><ul>{menu}</ul></header>{optional}<main><article><header><h1>{title}</h1></header>"
        '{paragraphs}<div class="ad-slot">{stock}</div><form><label>Mail</label></form></article>'
        '<section id="comments">{comments}</section></main><aside>{fixed}</aside><footer>{stock}</footer>'
    ),
    "cryptic": (
        '<div class="k1"><ul>{menu}</ul></div>{optional}<div class="k2"><div class="k3"><h1>{title}</h1>{paragraphs}'
        '<div class="k4">{stock}</div><p>Please read us daily.</p></div><div class="k5">{fixed}</div>'
        '<div class="k6">{comments}</div></div><div class="k7">{stock}</div>'
    ),
    "discussed": '<div class="z"><h1>{title}</h1>{paragraphs}<div class="y">{comments}</div><i>{fixed}</i></div>',
    "bare": "<div><ul>{menu}</ul></div>{optional}<div><h1>{title}</h1>{paragraphs}</div><div><p>{fixed}</p></div>",
    "tabled": "<table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{lines}<td>{fixed}<tr><td>{stock}</table>",
    "boxed": '<div class="q">{fixed}</div><div class="w"><h1>{title}</h1><div class="e">{boxes}</div></div>',
}


def build_page(layout, page_no):
    title, *lines = generate_prose(f"{layout}{page_no}", 12 * (3 + page_no % 6)).split(
        "\n"
    )
    page = LAYOUTS[layout].format(
        menu=MENU,
        title=title,
        paragraphs="".join(f"<p>{line}" for line in lines),
        lines="<br>".join(lines),
        boxes="".join(f'<div class="r">{line}</div>' for line in lines),
        optional="<div>This site stores small files.</div>" * (page_no % 2),
        fixed=generate_prose(layout, 150),
        stock=generate_prose(page_no % 3, 10),
        comments="".join(
            f'<div class="k8"><p>{generate_prose(100 + 10 * page_no + n, 15)}</p></div>'
            for n in range(page_no % 4)
        ),
    )
    return page, " ".join([title, *lines])


def assert_extracted_text(spark, rows):
    pages = table(spark, "pages", [row[:3] for row in rows])
    assert_same_rows(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_job_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page in read_records(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))

    assert_same_rows(jobs.page_articles(spark, medium_dir), expected)


def test_templates_locate_article_without_semantic_markup(spark):
    rows = [
        (n, f"https://{layout}.example/{n}", *build_page(layout, n))
        for layout in LAYOUTS
        for n in range(14)
    ]
    duplicate_page, duplicate_text = build_page("declared", 1)
    long_text = generate_prose("long", 100_000)
    edge_cases = [
        *rows[14:17],
        *(
            (n, "http://copies.example", f"<i>{n}</i>{duplicate_page}", duplicate_text)
            for n in range(12)
        ),
        *(
            (
                n,
                "http://daily.example",
                f"<article><h1>Today</h1><p>Day {n}",
                f"Today Day {n}",
            )
            for n in range(12)
        ),
        (None, None, "<p>No address", "No address"),
        (1, "https://bare.example/null", None, ""),
        (2, "HTTPS://user@BARE.example:80/empty", "", ""),
        (3, "nonsense", f"<pre>{long_text}</pre>", " ".join(long_text.split())),
    ]
    pages = with_conflicting_columns(
        table(spark, "pages", [row[:3] for row in rows + edge_cases]),
        "host",
        "members",
        "text",
    )

    assert_same_rows(
        extract_main_text(pages),
        [(page_id, url, text) for page_id, url, _, text in rows + edge_cases],
    )
    template_dependent_pages = [
        row[2:] for row in rows if "cryptic" in row[1] or "discussed" in row[1]
    ]
    assert all(
        article_text(Outline(page), Template()) != text
        for page, text in template_dependent_pages
    )


def test_infers_template_for_each_layout_of_large_host(spark):
    def build_restyled_page(style, page_no):
        page, text = build_page("cryptic", 14 * style + page_no)
        return page.replace('class="k', f'class="s{style}k'), text

    page_counts = {"declared": 300, "cryptic": 14, "discussed": 14}
    rows = [
        (n, "https://large.example", *build_page(layout, n))
        for layout, count in page_counts.items()
        for n in range(count)
    ]
    rows += [
        (n, "https://varied.example", *build_restyled_page(style, n))
        for style in range(12)
        for n in range(14)
    ]

    assert_extracted_text(spark, rows)


def test_preserves_content_shared_only_by_near_duplicates(spark):
    page, text = build_page("cryptic", 20)
    page = page.replace(
        '<div class="k4">',
        '<div class="v">Only this story says so.</div><div class="k4">',
    )
    rows = [(n, "https://large.example", *build_page("cryptic", n)) for n in range(150)]
    rows += [
        (
            n,
            "https://large.example",
            f"<i>{n}</i>{page}",
            f"{text} Only this story says so.",
        )
        for n in range(12)
    ]

    assert_extracted_text(spark, rows)


def test_preserves_recurring_body_text_on_large_host(spark):
    def build_report_page(tag, page_no):
        title, lead, story = generate_prose(f"report{page_no}", 36).split("\n")
        heading, name, item, quote, listing = (
            generate_prose(f"{part}{page_no % 5}", 3) for part in range(5)
        )
        # One advert appears on only two pages, and one page has unique article text in the ad slot.
        correction = "Corrected at noon." * (page_no == 7)
        advert = generate_prose("rare" if page_no < 2 else page_no % 3, 10)
        page = (
            f'<{tag} class="k1"><h1>{title}</h1><p>{lead}<h2>Results</h2><table><tr><th>Name<th>Points'
            f'<tr><td>{name}<td>{page_no % 4}</table><div class="k2">{correction or advert}</div><h2>{heading}</h2>'
            f"<ul><li>Salt<li>{item}</ul><blockquote><p>{quote}</blockquote><pre>{listing}</pre>"
            f'<div class="k3"><h3>Our offer</h3><ul><li>Read us daily</ul></div><p>{story}<h3>Pass it on</h3></{tag}>'
        )
        results = f"Results Name Points {name} {page_no % 4}"
        parts = [
            title,
            lead,
            results,
            correction,
            heading,
            "Salt",
            item,
            quote,
            listing,
            story,
        ]
        return page, " ".join(filter(None, parts))

    rows = [
        (n, f"https://{tag}.example", *build_report_page(tag, n))
        for tag in ("article", "div")
        for n in range(120)
    ]

    assert_extracted_text(spark, rows)


def test_preserves_table_with_same_structure_on_every_page(spark):
    def build_table_page(page_no):
        title, *cells = generate_prose(f"cells{page_no}", 12 * 13).split("\n")
        rows_html = "".join(
            f"<tr><td>{left}<td>{right}" for left, right in zip(cells[::2], cells[1::2])
        )
        return (
            f'<div class="k1"><h1>{title}</h1><table>{rows_html}</table></div>',
            " ".join([title, *cells]),
        )

    assert_extracted_text(
        spark, [(n, "https://tables.example", *build_table_page(n)) for n in range(14)]
    )


def test_preserves_all_lists_when_near_duplicates_share_long_list(spark):
    def build_list_page(page_no, n_items):
        page, text = build_page("cryptic", page_no)
        items = generate_prose(f"items{page_no}", 12 * n_items).split("\n")
        items_html = "".join(f"<li>{item}" for item in items)
        return page.replace(
            '<div class="k4">', f'<ul>{items_html}</ul><div class="k4">'
        ), " ".join([text, *items])

    page, text = build_list_page(42, 60)
    rows = [(n, "https://lists.example", *build_list_page(n, 1)) for n in range(40)]
    rows += [
        (n, "https://lists.example", f"<i>{n}</i>{page}", text) for n in range(200)
    ]

    assert_extracted_text(spark, rows)


def test_page_template_contains_only_tokens_from_that_page(spark):
    sources = [
        build_page(layout, page_no)[0] for layout in LAYOUTS for page_no in range(5)
    ]
    pages = make_dataframe(
        spark, [("host", source) for source in sources], "host string, html string"
    )

    joined_rows = (
        with_source_hash(pages)
        .join(infer_templates(pages), ["host", "source"])
        .collect()
    )

    assert sorted(row.html for row in joined_rows) == sorted(sources)
    assert all(
        {member.token for member in row.members} <= set(Outline(row.html).tokens)
        for row in joined_rows
    )


def test_equivalence_class_contains_only_consistently_ordered_and_nested_tokens(spark):
    def build_html(page_no):
        swapped = "".join(
            f"<h3>{word}</h3>"
            for word in ("left", "right")[:: 1 if page_no % 2 else -1]
        )
        optional = "<h4>Offer</h4><p>Chance</p>" * (page_no < 5)
        return f"<h2>Fixed</h2>{swapped}{optional}" + f"<p>{page_no}</p>" * (
            1 + page_no
        )

    pages = make_dataframe(
        spark,
        [("host", build_html(page_no)) for page_no in range(8)],
        "host string, html string",
    )

    first_page = (
        with_source_hash(pages.filter(pages.html == build_html(0)))
        .join(infer_templates(pages), ["host", "source"])
        .first()
    )
    template = Template(TemplateToken(*member) for member in first_page.members)

    assert [
        block.text
        for block in Outline(build_html(0)).blocks
        if block.token in template.texts
    ] == ["Fixed", "Offer"]


@pytest.mark.parametrize(
    "page, text",
    [
        ("just  text", "just text"),
        (
            "<title>T</title><p>a<b>b</b> <a href=x>c</a>&amp;&#233;&lt;p&gt;<br>d<p>\n e",
            "ab c&é<p> d e",
        ),
        (
            "<p>a<script>'</p>'</script>b<!-- <p>c --><style>p{}</style><textarea>d</textarea>",
            "ab",
        ),
        (
            "<nav>a</nav><footer>b</footer><div hidden>c</div><div style='display: none'>d</div>",
            "",
        ),
        ("<form><main><p>wrapped</p></main></form>", "wrapped"),
        (
            "<div class='has-sidebar'><h2 id='related-work'>a</h2><p>b<span class=ad>x</span></div>",
            "a b",
        ),
        (
            "<article><h1>a</h1><ul><li>b<li>c</ul><table><tr><td>d<td>e</table><article>f</article>",
            "a b c d e",
        ),
        (
            "<article><p><a href=x>a</a></p><ul><li><a href=y>more</a></ul></article><div>a longer aside</div>",
            "a",
        ),
        (
            "<div><section><p>first part</p><p>b</p></section><section><p>c</p></section></div>",
            "first part b c",
        ),
        (
            "<div class=a><h1>Title</h1><p>Short</p></div><article>A longer teaser</article>",
            "Title Short",
        ),
        (
            "<div class=a><h1>a</h1><p>body<div class=b><div class=c>first</div><div class=c>second</div>",
            "a body",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extraction_falls_back_to_markup_without_template(page, text):
    assert article_text(Outline(page), Template()) == text
