from datetime import datetime

import pytest

from podium.catalog import jobs
from podium.plans import acquisition
from tests.support.awkward_pages import OTHER_SITE, SITE
from tests.support.plain_pages import ReferencePageJobs
from tests.support.tables import assert_same_rows, write_tables

PAGE_JOBS = [
    "acquire_disciplines",
    "acquire_countries",
    "acquire_editions",
    "acquire_edition_facts",
    "acquire_edition_disciplines",
    "acquire_edition_medal_summary",
    "acquire_edition_events",
    "acquire_discipline_medal_summary",
    "acquire_event_medals",
    "missing_child_pages",
    "page_table_cells",
    "page_table_records",
    "page_links",
    "page_reach_depth",
    "page_section_audit",
    "page_medal_changes",
    "stream_page_medals",
]


@pytest.mark.parametrize("job", PAGE_JOBS)
def test_job_matches_reference_implementation(spark, data_dir, job):
    expected = list(getattr(ReferencePageJobs(data_dir), job)())

    assert expected
    assert_same_rows(jobs()[job](spark, data_dir), expected)


def test_country_codes_are_assigned_to_medalists_round_robin(spark, awkward_dir):
    medalists_df = acquisition.acquire_event_medals(spark, awkward_dir).filter(
        f"site = '{OTHER_SITE}'"
    )

    assert_same_rows(
        medalists_df.drop("site", "edition_id", "discipline_id"),
        [
            (11, "Sprint, Men", "Gold", "Ana Lee", "USA", "Men"),
            (11, "Sprint, Men", "Gold", "Bo Ray", "ZZZ", "Men"),
            (11, "Sprint, Men", "Silver", None, None, "Men"),
            (11, "Sprint, Men", "Bronze", "Cy Fox", "—", "Men"),
            (None, "Relay", "Gold", "A", "USA", "Relay"),
            (None, "Relay", "Gold", "B", "ZZZ", "Relay"),
            (None, "Relay", "Gold", "C", "USA", "Relay"),
            (None, "Relay", "Silver", "D", None, "Relay"),
            (None, None, "Gold", "Di Oak", "ZZZ", None),
            (None, None, "Silver", "\N{NO-BREAK SPACE}", None, None),
        ],
    )


def test_edition_facts_are_parsed_literally_and_null_when_missing(spark, awkward_dir):
    facts_df = acquisition.acquire_edition_facts(spark, awkward_dir).filter(
        f"site = '{SITE}'"
    )

    assert_same_rows(
        facts_df.drop("site", "medal_events_note"),
        [
            (1, "1,204 from 31 countries", 1, 31, None, 2),
            (5, "about 300 from 9 countries", None, 300, None, None),
            *((edition_id, None, None, None, None, None) for edition_id in (2, 6, 7)),
        ],
    )


def test_large_colspan_fills_every_spanned_column(spark, tmp_path):
    html = "<table><tr><th>a<tr><td colspan=1500>x<td rowspan=99999>y<tr><td colspan=5000>z</table>"
    data_dir = write_tables(
        tmp_path, site_pages=[(1, SITE, "/wide", datetime(2026, 1, 1), 200, html)]
    )

    records_df = jobs()["page_table_records"](spark, data_dir).select(
        "row_no", "col_no", "field_value"
    )

    expected = {2: ["x"] * 1500 + ["y"] + [None] * 3499, 3: ["z"] * 5000}
    assert_same_rows(
        records_df,
        [
            (row_no, *field)
            for row_no, row in expected.items()
            for field in enumerate(row, 1)
        ],
    )


def test_reach_depth_follows_long_link_chain_across_partitions(spark, tmp_path):
    chain = ["/sports", *(f"/news/{i * 7 % 10}" for i in range(10))]
    links = [f'<a href="{path}">older</a>' for path in [*chain[1:], chain[1]]]
    pages = [
        (i, SITE, path, datetime(2026, 1, 1), 200, links[i])
        for i, path in enumerate(chain)
    ]

    depths_df = jobs()["page_reach_depth"](
        spark, write_tables(tmp_path, site_pages=pages), links_per_task=4
    )

    assert_same_rows(
        depths_df,
        [(SITE, *page) for page in zip(chain, range(len(chain)), [None, *chain])],
    )
