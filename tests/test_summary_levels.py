"""Tests that published medal summaries are reconciled in partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from podium.validation import totals
from tests.support.tables import assert_same_rows, make_dataframe


def test_summary_reconciliation_limits_rows_per_task(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(totals, "ROWS_PER_TASK", 200, raising=False)
    discipline_totals = [
        (edition, code, "USA", 1, None, 0, 1)
        for edition in range(500)
        for code in ("RUN", "SKI")
    ]
    edition_totals = [
        (edition, "USA", 1, silver, None, 2)
        for edition in range(500)
        for silver in (0, None)
    ]
    discipline_totals = make_dataframe(
        spark, discipline_totals, "edition_discipline_medal_summary"
    )
    edition_totals = make_dataframe(spark, edition_totals, "edition_medal_summary")

    mismatches_df = totals.summary_level_mismatches(
        discipline_totals.union(discipline_totals), edition_totals.union(edition_totals)
    )

    result = mismatches_df.withColumn("task", spark_partition_id()).toArrow()
    assert_same_rows(
        result.drop_columns("task"),
        [(edition, "USA", 2, 0, 0, 2, 2, 0, 0, 4) for edition in range(500)],
    )
    assert max(result["task"].value_counts().field("counts").to_pylist()) < 50
