"""Tests that each job with a SQL equivalent returns the same result as its reference query."""

import pytest

from podium.catalog import jobs, load_sql_statements
from tests.support.tables import assert_same_rows, run_reference_sql

ORDERED_REPORTS = {
    "standings_winner",
    "share_of_edition",
    "best_disciplines",
    "share_of_discipline",
    "country_performance_report",
    "analyse_medal_layer",
}


@pytest.mark.parametrize("job", load_sql_statements())
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_reference_sql(data_dir, job)
    result_df = jobs()[job](spark, data_dir)

    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected, ordered=job in ORDERED_REPORTS)
