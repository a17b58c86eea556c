"""Reference page extraction: process one page at a time, using a DOM tree built with the stdlib HTML parser."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser
from itertools import count, cycle, pairwise

from tests.support.tables import read_records

WHITESPACE = " \t\n\v\f\r"
INDEX_PATHS = ["/sports", "/countries", "/editions"]
DISCIPLINE_PAGE = re.compile("/editions/([0-9]+)/sports/([^/]+)")
FORMER_CODES = {
    "RUS": "URS EUN ROC",
    "GER": "SAA GDR FRG",
    "CZE": "BOH TCH",
    "AUS": "ANZ",
}


class Node:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def walk(self):
        for child in self.children:
            yield child
            if isinstance(child, Node):
                yield from child.walk()

    def all(self, *tags):
        return [
            node for node in self.walk() if isinstance(node, Node) and node.tag in tags
        ]

    def first(self, tag):
        return next(iter(self.all(tag)), MISSING_NODE)

    def above(self, *tags):
        return self if self.tag in tags else self.parent and self.parent.above(*tags)

    def __getitem__(self, name):
        return self.attributes.get(name)

    @property
    def texts(self):
        return [node for node in self.walk() if isinstance(node, str)]

    @property
    def text(self):
        return "".join(self.texts).strip(WHITESPACE) if self.tag else None

    @property
    def rows(self):
        return [row for row in self.all("tr") if row.above("table") is self]

    @property
    def cells(self):
        return [cell for cell in self.all("td", "th") if cell.parent is self]

    def cell(self, position):
        return dict(enumerate(self.cells, 1)).get(position, MISSING_NODE)

    def section(self, heading):
        for table in self.all("table"):
            preceding = table.parent.children[: table.parent.children.index(table)]
            if any(
                isinstance(node, Node) and node.tag == "h2" and node.text == heading
                for node in preceding
            ):
                return table
        return MISSING_NODE


MISSING_NODE = Node()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.at = Node("root")

    def handle_starttag(self, tag, attributes):
        if tag in ("td", "th"):
            self.at = self.at.above("tr", "table")
            if self.at.tag == "table":
                self.handle_starttag("tr", [])
        elif tag == "tr":
            self.at = self.at.above("table")
        elif (self.at.tag, tag) in (("a", "a"), ("p", "table"), ("p", "h2")):
            self.at = self.at.parent
        node = Node(tag, attributes, self.at)
        self.at.children.append(node)
        if tag not in ("br", "img", "meta"):
            self.at = node

    def handle_endtag(self, tag):
        if node := self.at.above(tag):
            self.at = node.parent

    def handle_data(self, data):
        if self.at.tag != "script":
            self.at.children.append(data)


def parse(html):
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def parse_int(text, pattern="([0-9]+)", bits=63):
    match = re.fullmatch(pattern, text or "", re.DOTALL)
    return int(match[1]) if match and int(match[1]) < 2**bits else None


def extract_or_keep(text, pattern):
    match = re.fullmatch(pattern, text or "")
    return match[1] if match else text


def last_part(text, separator):
    return (text or "").split(separator)[-1] or None


def is_ok(cell):
    suffix = last_part(cell.first("span")["class"], "-")
    return suffix and suffix == "ok"


def gender(name):
    return name and name.split(",")[-1].strip(WHITESPACE)


def result_id(row):
    return parse_int(last_part(row.cell(1).first("a")["href"], "/"))


def published(row):
    return (
        row.cell(1).text,
        row.cell(2).text,
        *(parse_int(row.cell(col_no).text) for col_no in (3, 4, 5, 6)),
    )


def holders(page):
    for row in page.section("Medals").rows[1:]:
        event = row.cell(1).first("a").text
        for medal, col_no in (("Gold", 2), ("Silver", 4), ("Bronze", 6)):
            names, codes = (
                [t.strip(WHITESPACE) for t in row.cell(i).texts if t.strip(WHITESPACE)]
                for i in (col_no, col_no + 1)
            )
            for name, code in zip(names, cycle(codes or [None])):
                yield result_id(row), event, medal, *(
                    (None, None) if name == "—" else (name, code)
                ), gender(event)


class ReferencePageJobs:
    """Pure-Python reference implementations of the page jobs. Each job's method produces its expected rows."""

    def __init__(self, data_dir):
        self.log = defaultdict(list)
        self.good = defaultdict(list)
        for fetch in sorted(
            read_records(data_dir, "site_pages"),
            key=lambda f: (f.fetched_at, f.fetch_id),
        ):
            self.log[fetch.site, fetch.page_path].append(fetch)
            if fetch.http_status == 200 and fetch.html is not None:
                self.good[fetch.site, fetch.page_path].append(
                    (fetch.fetch_id, parse(fetch.html))
                )
        self.pages = {
            page_key: versions[-1][1] for page_key, versions in self.good.items()
        }
        self.sites = {site for site, _ in self.log}

    def page(self, site, path):
        return self.pages.get((site, path), MISSING_NODE)

    def edition_pages(self):
        for site, edition_id in {
            row[:2] for row in self.acquire_editions() if row[1] is not None
        }:
            yield (site, edition_id), self.page(site, f"/editions/{edition_id}")

    def discipline_pages(self):
        for site, edition_id, code in self.acquire_edition_disciplines():
            if code is not None:
                yield (site, edition_id, code), self.page(
                    site, f"/editions/{edition_id}/sports/{code}"
                )

    def acquire_disciplines(self):
        for site in self.sites:
            for row in self.page(site, "/sports").first("table").rows[1:]:
                sport_id = extract_or_keep(
                    row.cell(3).first("a")["href"], "/sport_groups/([A-Z0-9]+)"
                )
                yield site, *(row.cell(col_no).text for col_no in (1, 2, 3, 4)), is_ok(
                    row.cell(5)
                ), sport_id

    def acquire_countries(self):
        successors = {
            former: code
            for code, codes in FORMER_CODES.items()
            for former in codes.split()
        }
        for site in self.sites:
            for row in self.page(site, "/countries").first("table").rows[1:]:
                code = row.cell(1).text
                yield site, code, row.cell(2).text, is_ok(row.cell(3)), successors.get(
                    code, code
                )

    def acquire_editions(self):
        for site in self.sites:
            for season, table in zip(
                ["Summer", "Winter"], self.page(site, "/editions").all("table")
            ):
                for row in table.rows[1:]:
                    record = {
                        name.text: cell.text
                        for name, cell in reversed(
                            list(zip(table.rows[0].cells, row.cells))
                        )
                    }
                    url = row.cell(1).first("a")["href"]
                    dates = record.get("Competition")
                    host = extract_or_keep(
                        row.cell(4).first("img")["src"], r"/images/flags/([A-Z]+)\.png"
                    )
                    year = parse_int(record.get("Year"), bits=31)
                    if dates not in (None, "—"):
                        yield site, parse_int(
                            url, "/editions/([0-9]+)"
                        ), year, season, host, dates, record.get(""), url

    def acquire_edition_facts(self):
        for key, page in self.edition_pages():
            facts = {
                row.cell(1).text: row.cell(2).text
                for row in reversed(page.section("Facts").rows)
            }
            notes = [
                facts.get(label) and facts[label].replace("\n", " ")
                for label in ("Participants", "Medal events")
            ]
            yield *key, *notes, *(
                parse_int(note, regex)
                for note in notes
                for regex in ("([0-9]+).*", ".*? ([0-9]+) .*")
            )

    def acquire_edition_disciplines(self):
        for key, page in self.edition_pages():
            links = [
                link
                for link in page.section("Medal Disciplines").all("a")
                if link.above("td")
            ]
            yield from ((*key, last_part(link["href"], "/")) for link in links)

    def acquire_edition_medal_summary(self):
        for key, page in self.edition_pages():
            yield from (
                (*key, *published(row)[1:])
                for row in page.section("Medal table").rows[1:]
            )

    def acquire_edition_events(self):
        for key, page in self.discipline_pages():
            for row in page.section("Events").rows[1:-1]:
                yield *key, result_id(row), row.cell(1).text, gender(row.cell(1).text)

    def acquire_discipline_medal_summary(self):
        for key, page in self.discipline_pages():
            yield from (
                (*key, *published(row)) for row in page.section("Medal table").rows[1:]
            )

    def acquire_event_medals(self):
        for key, page in self.discipline_pages():
            yield from ((*key, *medalist) for medalist in holders(page))

    def missing_child_pages(self):
        required = {
            (site, path, "index") for site in self.sites for path in INDEX_PATHS
        }
        required |= {
            (site, f"/editions/{edition}", "edition")
            for (site, edition), _ in self.edition_pages()
        }
        required |= {
            (s, f"/editions/{e}/sports/{code}", "discipline")
            for (s, e, code), _ in self.discipline_pages()
        }
        for site, path, kind in required:
            attempts = self.log.get((site, path), [])
            if (site, path) not in self.pages:
                yield site, path, site + path, kind, len(attempts), (
                    attempts[-1].http_status if attempts else None
                )

    def page_table_cells(self):
        for page_key, page in self.pages.items():
            section, table_numbers = None, count(1)
            for node in page.all("h2", "table"):
                if node.tag == "h2":
                    section = node.text
                    continue
                table_no = next(table_numbers)
                for row_no, row in enumerate(node.rows, 1):
                    for col_no, cell in enumerate(row.cells, 1):
                        attributes = (
                            cell.first("a")["href"],
                            cell.first("img")["src"],
                            cell.first("span")["class"],
                        )
                        yield *page_key, table_no, row_no, col_no, section, cell.tag == "th", cell.text, *attributes

    def page_table_records(self):
        for page_key, page in self.pages.items():
            for table_no, table in enumerate(page.all("table"), 1):
                rows, grid = table.rows, {}
                if not rows or {cell.tag for cell in rows[0].cells} != {"th"}:
                    continue
                for row_no, row in enumerate(rows, 1):
                    for cell in row.cells:
                        col_no = next(
                            column
                            for column in count(1)
                            if (row_no, column) not in grid
                        )
                        for row_offset in range(parse_int(cell["rowspan"]) or 1):
                            for col_offset in range(parse_int(cell["colspan"]) or 1):
                                grid[row_no + row_offset, col_no + col_offset] = (
                                    cell.text
                                )
                for row_no in range(2, len(rows) + 1):
                    for col_no in range(1, max(column for _, column in grid) + 1):
                        name = grid.get((1, col_no)) or "Note"
                        yield *page_key, table_no, row_no, col_no, name, grid.get(
                            (row_no, col_no)
                        )

    def page_links(self):
        for (site, path), page in self.pages.items():
            for link_no, link in enumerate(
                (link for link in page.all("a") if link["href"] is not None), 1
            ):
                href = link["href"]
                absolute_url = (
                    href if href.startswith(("http://", "https://")) else None
                )
                target_url = (
                    site + href
                    if href.startswith("/") and not href.startswith("//")
                    else absolute_url
                )
                yield site, path, link_no, href, link.text, target_url, last_part(
                    href, "/"
                )

    def page_reach_depth(self):
        links = sorted(
            (site, path, re.split("[#?]", href)[0])
            for site, path, _, href, *_ in self.page_links()
        )
        visited = {
            page_key: (0, None) for page_key in self.pages if page_key[1] in INDEX_PATHS
        }
        for depth in range(len(self.pages)):
            for site, path, target in links:
                if (site, target) in self.pages and visited.get((site, path), (None,))[
                    0
                ] == depth:
                    visited.setdefault((site, target), (depth + 1, path))
        return [
            (*page_key, *visited.get(page_key, (None, None))) for page_key in self.pages
        ]

    def page_section_audit(self):
        for (site, path), page in self.pages.items():
            required = (
                ["Facts", "Medal Disciplines", "Medal table"]
                if re.fullmatch("/editions/[0-9]+", path)
                else []
            )
            required += (
                ["Events", "Medals", "Medal table"]
                if DISCIPLINE_PAGE.fullmatch(path)
                else []
            )
            headings = [heading.text for heading in page.all("h2")]
            for name in required:
                if name not in headings:
                    is_renamed = any(
                        text.lower().startswith(name.lower()) for text in headings
                    )
                    yield site, path, name, "renamed" if is_renamed else "no_heading"
                elif page.section(name) is MISSING_NODE:
                    yield site, path, name, "no_table"

    def page_medal_changes(self):
        for (site, path), versions in self.good.items():
            if DISCIPLINE_PAGE.fullmatch(path):
                for (_, previous_page), (fetch_id, current_page) in pairwise(versions):
                    changes = Counter(
                        medalist[:-1] for medalist in holders(current_page)
                    )
                    changes.subtract(
                        medalist[:-1] for medalist in holders(previous_page)
                    )
                    yield from (
                        (site, path, fetch_id, *row, change)
                        for row, change in changes.items()
                        if change
                    )

    def stream_page_medals(self):
        for (site, path), versions in self.good.items():
            if match := DISCIPLINE_PAGE.fullmatch(path):
                fetch_id, page = versions[-1]
                yield from (
                    (site, fetch_id, int(match[1]), match[2], *medalist)
                    for medalist in holders(page)
                )

    def pages_to_country_finish(self, country="USA"):
        games_by_edition = defaultdict(list)
        medals_by_games = defaultdict(lambda: defaultdict(Counter))
        for site, edition_id, year, season, *_ in self.acquire_editions():
            games_by_edition[site, edition_id].append((site, year or 0, season))
        for site, edition_id, *_, medal, _, code, _ in self.acquire_event_medals():
            for games in games_by_edition[site, edition_id] if code is not None else []:
                medals_by_games[games][code][medal] += 1
        for games, medals in medals_by_games.items():
            scores = {
                code: (
                    counts["Gold"],
                    counts.total(),
                    7 * counts["Gold"] + 4 * counts["Silver"] + 2 * counts["Bronze"],
                )
                for code, counts in medals.items()
            }
            if country_scores := scores.get(country):
                ranks = [
                    1 + sum(other[i] > country_scores[i] for other in scores.values())
                    for i in range(3)
                ]
                yield *games, country, *country_scores, *ranks, min(
                    scores, key=lambda code: (-scores[code][2], code)
                )
