"""Column expressions for parsed HTML tables, represented as arrays of rows, each an array of cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    explode,
    get,
    greatest,
    lit,
    nullif,
    size,
    translate,
)

from podium.functions.text import substring_after_last


def explode_body_rows(tables: DataFrame, footer: bool = False) -> DataFrame:
    """Explode ``rows`` into a ``row`` column, skipping the header and, if ``footer`` is set, the last row."""
    body_length = greatest(size("rows") - (2 if footer else 1), lit(0))
    return tables.withColumn("row", explode(F.slice("rows", 2, body_length))).drop(
        "rows"
    )


def cell(position: Column | int, row: Column | str = "row") -> Column:
    """Return the cell at the 1-based ``position``, or null if the row is too short."""
    return get(row, position - 1)


def header_position(name: str) -> Column:
    """Return the 1-based position of the first header cell with text ``name``, or 0 (no cell) if it is missing."""
    return array_position(get("rows", 0)["text"], name).cast("int")


def lookup_fact(label: str) -> Column:
    """Return the first value for ``label`` in a key-value table, with newlines replaced by spaces."""

    def get_cell_text(position: int, row: Column) -> Column:
        return translate(cell(position, row)["text"], "\n", " ")

    return get_cell_text(
        2, get(F.filter("rows", lambda row: get_cell_text(1, row) == label), 0)
    )


def has_ok_icon(icon_cell: Column) -> Column:
    """Check whether the CSS class of the cell's status icon ends in 'ok'; null if there is no icon."""
    return nullif(substring_after_last(icon_cell["span_class"], "-"), lit("")) == "ok"
