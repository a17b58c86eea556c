"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from podium.catalog import jobs
from podium.extraction import raw_layer
from podium.sources.layer import read_pages
from podium.sources.scratch import materialize

REPORTS = [
    "standings_winner",
    "share_of_edition",
    "share_of_discipline",
    "medals_detail",
    "longest_streak",
]


@pytest.fixture
def plan_of(spark, awkward_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain_job(job):
        jobs()[job](spark, awkward_dir).explain()
        return capsys.readouterr().out

    return explain_job


def find_file_scans(table, plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("job", REPORTS)
def test_report_scans_medals_once_without_python_udfs(plan_of, job):
    plan = plan_of(job)

    assert len(find_file_scans("edition_event_medals", plan)) == 1
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "job",
    [*REPORTS, "country_head_to_head", "validate_raw_layer", "acquire_event_medals"],
)
def test_joins_do_not_require_broadcast_or_cartesian_product(plan_of, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    assert not re.search("Broadcast|Cartesian", plan_of(job))


def test_country_strength_scans_medals_once(spark, awkward_dir, configure, capsys):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    strengths_df = jobs()["country_strength"](spark, awkward_dir)

    strengths_df.collect()
    strengths_df.explain()

    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(find_file_scans("edition_event_medals", final_plan)) == 1


def test_country_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    (scan,) = find_file_scans("edition_event_medals", plan_of("best_disciplines"))

    assert "EqualTo(country,USA)" in scan
    assert scan.endswith(
        "struct<edition_id:bigint,discipline_id:string,medal:string,country:string>"
    )


def test_standings_partially_aggregates_medals_before_shuffle(plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    plan_above_scan = plan_of("standings").partition("/edition_event_medals.parquet")[0]

    assert "partial_sum" in plan_above_scan.rpartition("Exchange")[2]


def test_acquisition_scans_site_pages_once(
    spark, awkward_dir, configure, capsys, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    monkeypatch.setattr(
        raw_layer, "materialize", lambda df: df.explain() or materialize(df)
    )

    for df in raw_layer.extract_raw_datasets(read_pages(spark, awkward_dir)).values():
        df.explain()

    assert len(find_file_scans("site_pages", capsys.readouterr().out)) == 1


def test_pages_are_deduplicated_before_single_shuffle_and_parsed_after(plan_of):
    post_shuffle, pre_shuffle = plan_of("page_table_cells").split("Exchange")

    assert "WindowGroupLimit" in pre_shuffle and "Python" not in pre_shuffle
    assert post_shuffle.count("ArrowEvalPython") == 1
