"""Helpers for writing, reading and comparing small test tables."""

import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from podium.catalog import load_sql_statements
from podium.sources.schemas import SCHEMAS

POINTS = {"Gold": 7, "Silver": 4, "Bronze": 2}


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts and a DDL schema. Missing columns are filled with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir, **tables):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, SCHEMAS[table_name]), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def append_file(data_dir, table_name, rows):
    """Atomically add a Parquet part file to a table's directory. The file stays hidden until fully written."""
    table_dir = Path(data_dir, table_name)
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, SCHEMAS[table_name]), table_dir / ".arriving")
    (table_dir / ".arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_dicts(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_records(data_dir, table_name):
    return [SimpleNamespace(**row) for row in read_dicts(data_dir, table_name)]


def read_awards(data_dir, dated=False):
    """Return rows with a valid medal and a non-null country, enriched with ``year`` and ``season``.

    If ``dated`` is true, drop rows with a null year.
    """
    games_by_edition = {
        row.edition_id: (row.edition_year, row.season)
        for row in read_records(data_dir, "editions")
    }
    rows = read_records(data_dir, "edition_event_medals")
    for row in rows:
        row.year, row.season = games_by_edition.get(row.edition_id, (None, None))
    awards = [row for row in rows if row.country is not None and row.medal in POINTS]
    return [row for row in awards if row.year is not None or not dated]


def run_reference_sql(data_dir, job, replacement=("", "")):
    """Run a job's reference SQL in DuckDB, optionally applying an ``(old, new)`` replacement to the query text."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(
            connection.sql(load_sql_statements()[job].replace(*replacement))
        )


def to_tuples(result):
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal as multisets, or as lists if ``ordered``, comparing floats with a tolerance."""
    actual = to_tuples(actual)
    expected = to_tuples(expected)
    actual_counts = Counter(map(_without_floats, actual))
    expected_counts = Counter(map(_without_floats, expected))
    assert (
        actual_counts == expected_counts
    ), f"surplus {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"
    if not ordered:
        sort_order = {row: index for index, row in enumerate(expected_counts)}
        for rows in (actual, expected):
            rows.sort(key=lambda row: (sort_order[_without_floats(row)], _floats(row)))
    for row, other in zip(actual, expected):
        is_close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(_floats(row), _floats(other))
        )
        assert is_close and _without_floats(row) == _without_floats(
            other
        ), f"{row} is not {other}"


def _floats(row):
    return [value for value in row if isinstance(value, float)]


def _without_floats(row):
    return tuple(float if isinstance(value, float) else value for value in row)
