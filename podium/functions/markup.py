"""Column expressions that parse a page's HTML into arrays of tables, headings or links.

Each expression parses a page once, in Arrow batches. A table is returned as an array of rows, each an
array of cells, so headers, footers and adjacent cells are accessible without a shuffle. Only the cell
fields that the caller requests are extracted.

A default Arrow batch byte limit is set on sessions that have none. It is left in place because Spark reads it
only at execution time. A Column is not bound to a session, so an expression can set the limit only on the
active session; ``get_batched_html`` sets it on the session that owns the pages DataFrame.
"""

from bisect import bisect
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from podium.functions.document import Document
from podium.session import PAGE_SETTINGS, apply_missing_settings

# Maps each field name to its Spark type and the function that extracts it from a cell.
CELL_FIELDS: dict[str, tuple[str, Callable[[Document, int], object]]] = {
    "is_header": ("boolean", lambda page, cell: page.tags[cell] == "th"),
    "text": ("string", Document.text),
    "entries": ("array<string>", Document.text_nodes),
    "href": ("string", lambda page, cell: page.attribute(page.find("a", cell), "href")),
    "link_text": ("string", lambda page, cell: page.text(page.find("a", cell))),
    "hrefs": (
        "array<string>",
        lambda page, cell: [
            page.attribute(a, "href") for a in page.find_all("a", cell)
        ],
    ),
    "img_src": (
        "string",
        lambda page, cell: page.attribute(page.find("img", cell), "src"),
    ),
    "span_class": (
        "string",
        lambda page, cell: page.attribute(page.find("span", cell), "class"),
    ),
}

# Column indices are 32-bit integers.
_MAX_COLUMN = 2**31 - 1
_PAGE_BATCH_SIZE = 32


def get_batched_html(pages: DataFrame) -> Column:
    """Return the ``html`` column, defaulting to small Arrow batches on the session of ``pages``, active or not."""
    apply_missing_settings(pages.sparkSession, PAGE_SETTINGS)
    return col("html")


def tables(html: Column, fields: Sequence[str]) -> Column:
    """Parse every table into (table_no, section, rows), where section is the text of the nearest preceding h2."""

    def extract(page: Document) -> list[tuple]:
        heading_indices = page.find_all("h2")
        sections = [None, *map(page.text, heading_indices)]
        return [
            (
                table_no,
                sections[bisect(heading_indices, table)],
                _read_rows(page, table, fields),
            )
            for table_no, table in enumerate(page.find_all("table"), 1)
        ]

    return _make_page_udf(
        extract, f"struct<table_no: int, section: string, rows: {_rows_type(fields)}>"
    )(html)


def parse_section_tables(
    html: Column, fields_by_section: Mapping[str, Sequence[str]]
) -> Column:
    """Return (section, rows) for the first sibling table after each requested h2.

    ``fields_by_section`` maps each heading to the cell fields to extract. Fields requested only by other
    sections are null.
    """
    fields = sorted(
        {
            field
            for section_fields in fields_by_section.values()
            for field in section_fields
        }
    )

    def extract(page: Document) -> list[tuple]:
        return [
            (section, _read_rows(page, table, fields_by_section[section]))
            for section, table in _find_sibling_tables(page).items()
            if section in fields_by_section and table is not None
        ]

    return _make_page_udf(
        extract, f"struct<section: string, rows: {_rows_type(fields)}>"
    )(html)


def headings(html: Column) -> Column:
    """Return (text, has_table) for each distinct h2 text; has_table is true if a sibling table follows."""

    def extract(page: Document) -> list[tuple]:
        return [
            (text, table is not None)
            for text, table in _find_sibling_tables(page).items()
        ]

    return _make_page_udf(extract, "struct<text: string, has_table: boolean>")(html)


def links(html: Column) -> Column:
    """Return (href, link_text) for every link that has an href, in document order."""

    def extract(page: Document) -> list[tuple]:
        hrefs = ((link, page.attribute(link, "href")) for link in page.find_all("a"))
        return [(href, page.text(link)) for link, href in hrefs if href is not None]

    return _make_page_udf(extract, "struct<href: string, link_text: string>")(html)


def parse_grids_with_headers(html: Column) -> Column:
    """Return (table_no, grid) for each table that starts with a row of header cells.

    Each grid row lists the (start, width, text) of the cells that span it, in document order.
    A span that is not a positive integer is treated as 1, as is a colspan that would overflow the column index.
    """

    def extract(page: Document) -> list[tuple]:
        return [
            (table_no, _build_grid(page, rows))
            for table_no, rows in enumerate(map(page.rows, page.find_all("table")), 1)
            if rows and {page.tags[cell] for cell in rows[0]} == {"th"}
        ]

    cell_type = "struct<start: bigint, width: bigint, text: string>"
    return _make_page_udf(
        extract, f"struct<table_no: int, grid: array<array<{cell_type}>>>"
    )(html)


def _make_page_udf(
    extract: Callable[[Document], list], element_type: str
) -> Callable[[Column], Column]:
    apply_missing_settings(SparkSession.active(), PAGE_SETTINGS)
    data_type = DataType.fromDDL(f"array<{element_type}>")
    arrow_type = to_arrow_type(data_type)

    def parse_pages(batch: pa.Array) -> pa.Array:
        # Python objects use far more memory than Arrow data, so convert only a few pages at a time.
        chunks = (
            batch[i : i + _PAGE_BATCH_SIZE].to_pylist()
            for i in range(0, len(batch) or 1, _PAGE_BATCH_SIZE)
        )
        parsed = pa.concat_arrays(
            [
                pa.array(
                    [extract(Document(html)) if html else [] for html in pages],
                    arrow_type,
                )
                for pages in chunks
            ]
        )
        # Arrow's allocator would otherwise retain freed buffers for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return parsed

    return arrow_udf(parse_pages, data_type)


def _rows_type(fields: Sequence[str]) -> str:
    fields_ddl = ", ".join(f"{name}: {CELL_FIELDS[name][0]}" for name in fields)
    return f"array<array<struct<{fields_ddl}>>>"


def _read_rows(page: Document, table: int, fields: Sequence[str]) -> list[list[dict]]:
    extractors = [(name, CELL_FIELDS[name][1]) for name in fields]
    return [
        [{name: extract(page, cell) for name, extract in extractors} for cell in row]
        for row in page.rows(table)
    ]


def _find_sibling_tables(page: Document) -> dict[str, int | None]:
    first_table: dict[str, int | None] = {}
    pending_headings: dict[int, list[str]] = {}
    for element, parent in page.parents.items():
        if page.tags[element] == "h2":
            text = page.text(element)
            first_table.setdefault(text, None)
            pending_headings.setdefault(parent, []).append(text)
        elif page.tags[element] == "table":
            first_table.update(
                {
                    text: element
                    for text in pending_headings.pop(parent, ())
                    if first_table[text] is None
                }
            )
    return first_table


def _build_grid(
    page: Document, rows: list[list[int]]
) -> list[list[tuple[int, int, str]]]:
    grid = [[] for _ in rows]
    for row_no, row in enumerate(rows):
        column = 0
        rowspan_cells = sorted(grid[row_no], reverse=True)
        for cell in row:
            while rowspan_cells and rowspan_cells[-1][0] <= column:
                start, width, _ = rowspan_cells.pop()
                column = max(column, start + width)
            width = _parse_span(page, cell, "colspan")
            grid_cell = (
                column,
                width if column + width <= _MAX_COLUMN else 1,
                page.text(cell),
            )
            for grid_row in grid[row_no : row_no + _parse_span(page, cell, "rowspan")]:
                grid_row.append(grid_cell)
            column += grid_cell[1]
    return grid


def _parse_span(page: Document, cell: int, name: str) -> int:
    try:
        return max(int(page.attribute(cell, name) or 1), 1)
    except ValueError:
        return 1
