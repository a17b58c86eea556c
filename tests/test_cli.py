import re
from pathlib import Path

import pytest

from podium import cli
from podium.catalog import jobs, load_sql_statements
from podium.functions.medals import Weights
from tests.support.tables import assert_same_rows, run_reference_sql, write_tables


def test_every_job_has_a_command_and_every_sql_statement_has_a_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    assert (
        set(load_sql_statements())
        <= set(jobs())
        <= set(capsys.readouterr().out.split())
    )


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1] / "README.md"

    assert set(jobs()) <= set(re.findall(r"`(\w+)`", readme.read_text("utf-8")))


def test_save_option_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    assert (
        cli.main(
            [
                "top_participants",
                awkward_dir,
                "--limit",
                "1",
                "--save",
                f"{tmp_path}/top",
            ]
        )
        == 0
    )

    expected = [
        row
        for row in run_reference_sql(awkward_dir, "top_participants").to_pylist()
        if row["weighted_rank"] == 1
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/top"), [row.values() for row in expected]
    )


def test_country_option_overrides_default(spark, awkward_dir, capsys):
    cli.main(["share_of_edition", awkward_dir, "--country", "RUS"])

    stdout = capsys.readouterr().out
    assert "RUS" in stdout and "USA" not in stdout


def test_existing_spark_config_is_preserved_unless_overridden(
    spark, configure, awkward_dir
):
    configure(
        {
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "4",
        }
    )

    cli.main(
        ["check_event_counts", awkward_dir, "--conf", "spark.sql.shuffle.partitions=3"]
    )

    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_fail_on_rows_exits_nonzero_when_check_returns_rows(
    spark, awkward_dir, tmp_path
):
    editions = [{"edition_id": 1, "medal_event_count": 1}]
    clean_dir = write_tables(tmp_path, editions=editions, edition_events=[(1, "RUN")])

    assert cli.main(["check_event_counts", awkward_dir, "--fail-on-rows"]) == 1
    assert cli.main(["check_event_counts", clean_dir, "--fail-on-rows"]) == 0


@pytest.mark.parametrize("scheme", ["3-2", "3-2-x", "3-2--1", ""])
def test_rejects_malformed_weighting_scheme(scheme):
    with pytest.raises(ValueError, match="three whole numbers"):
        Weights.parse(scheme)
