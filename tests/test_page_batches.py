"""Tests that Arrow batches of pages sent to Python workers are limited to a few MB. Uses synthetic padded pages."""

from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from podium.catalog import jobs
from podium.functions import markup
from tests.support.tables import assert_same_rows, write_tables

SITE = "https://padded.example"
DISCIPLINES = [f"D{i}" for i in range(40)]
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def padded_dir(spark, tmp_path_factory):
    """Write one edition with 16 MB of discipline pages, each containing one gold medal."""
    index_html = '<table><tr><th>#<th>Year<th>Competition<tr><td><a href="/editions/1">I</a><td>2000<td>May</table>'
    links = "".join(
        f'<a href="/editions/1/sports/{code}">{code}</a>' for code in DISCIPLINES
    )
    medals_html = '<h2>Medals</h2><table><tr><th>Event<tr><td><a href="/results/1">Run, Men</a><td>Bo Ray<td>USA</table>'
    pages = {
        "/editions": index_html,
        "/editions/1": f"<h2>Medal Disciplines</h2><table><tr><td>{links}</table>",
        **{
            f"/editions/1/sports/{code}": medals_html + "x" * 400_000
            for code in DISCIPLINES
        },
    }
    fetched_at = datetime(2026, 3, 1, tzinfo=timezone.utc)
    fetches = [
        (fetch_id, SITE, path, fetched_at, 200, html)
        for fetch_id, (path, html) in enumerate(pages.items())
    ]
    return write_tables(tmp_path_factory.mktemp("padded"), site_pages=fetches)


@pytest.fixture
def small_workers(spark, configure, monkeypatch):
    """Unset the session's batch size limit, use one shuffle partition and fail Arrow UDFs on batches over 5 MB."""
    configure({"spark.sql.shuffle.partitions": "1", BATCH_BYTES_KEY: "64m"})
    spark.conf.unset(BATCH_BYTES_KEY)
    original_arrow_udf = arrow_udf

    def make_size_limited_udf(func, return_type):
        def call_with_size_check(batch: pa.Array) -> pa.Array:
            if batch.nbytes > 5_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            return func(batch)

        return original_arrow_udf(call_with_size_check, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_size_limited_udf)


@pytest.fixture
def other_session(spark, small_workers):
    """Return a second, non-active session with its own config and the ``small_workers`` batch size check."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def test_explicit_session_batch_limit_is_preserved(spark, configure):
    configure({BATCH_BYTES_KEY: "1m"})

    markup.links(col("html"))

    assert spark.conf.get(BATCH_BYTES_KEY) == "1m"


def test_audit_parses_all_pages_in_small_batches(spark, padded_dir, small_workers):
    findings_df = jobs()["audit_acquired_sites"](spark, padded_dir)

    missing_totals_df = findings_df.filter(
        "check_name = 'check_discipline_medal_totals'"
    ).drop("check_name")
    assert_same_rows(missing_totals_df, [(SITE, 1, len(DISCIPLINES))])


def test_pipeline_parses_all_pages_in_small_batches(spark, padded_dir, small_workers):
    finishes_df = jobs()["pages_to_country_finish"](spark, padded_dir)

    assert_same_rows(
        finishes_df, [(SITE, 2000, "Summer", "USA", 40, 40, 280, 1, 1, 1, "USA")]
    )


def test_medal_extraction_parses_all_linked_pages_in_small_batches(
    spark, padded_dir, small_workers
):
    medals_df = jobs()["acquire_event_medals"](spark, padded_dir)

    assert_same_rows(
        medals_df,
        [
            (SITE, 1, code, 1, "Run, Men", "Gold", "Bo Ray", "USA", "Men")
            for code in DISCIPLINES
        ],
    )


def test_pipeline_limits_batch_size_in_non_active_session(other_session, padded_dir):
    finishes_df = jobs()["pages_to_country_finish"](other_session, padded_dir)

    assert_same_rows(
        finishes_df, [(SITE, 2000, "Summer", "USA", 40, 40, 280, 1, 1, 1, "USA")]
    )


def test_medal_extraction_limits_batch_size_in_non_active_session(
    other_session, padded_dir
):
    medals_df = jobs()["acquire_event_medals"](other_session, padded_dir)

    assert_same_rows(
        medals_df,
        [
            (SITE, 1, code, 1, "Run, Men", "Gold", "Bo Ray", "USA", "Men")
            for code in DISCIPLINES
        ],
    )


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        ("page_table_cells", 167),
        ("page_table_records", 123),
        ("page_links", 81),
        ("page_section_audit", 82),
    ],
)
def test_page_reports_limit_batch_size_in_non_active_session(
    other_session, padded_dir, job, row_count
):
    assert len(jobs()[job](other_session, padded_dir).collect()) == row_count
