"""Data skew tests in which one hot key holds a third of the rows and broadcast joins are disabled.

Results must stay correct, and no single task may receive all of the hot key's rows.
"""

import re

import pytest

from podium.catalog import jobs
from podium.sources.schemas import RAW_LAYER
from tests.support.tables import (
    assert_same_rows,
    append_file,
    read_dicts,
    run_reference_sql,
    write_tables,
)

NUM_FILES = 12

# Simulate a cluster at small scale: one task per file, and a partition of a few kilobytes counts as large.
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "100",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_dirs(spark, medium_dir, tmp_path_factory):
    """Write the skewed dataset twice: one file per table for the reference SQL, and large tables split for Spark."""
    tables = {
        name: read_dicts(medium_dir, name) for name in [*RAW_LAYER, "result_updates"]
    }
    event_key = {
        name: tables["edition_event_medals"][0][name]
        for name in ("edition_id", "discipline_id", "result_id")
    }
    summary_key = {"edition_id": event_key["edition_id"], "noc": "USA"}
    hot_keys = {"edition_event_medals": event_key, "edition_medal_summary": summary_key}
    split_dir = tmp_path_factory.mktemp("split")
    for name, key in hot_keys.items():
        rows = tables[name]
        rows[: len(rows) // 3] = [row | key for row in rows[: len(rows) // 3]]
        for file_no in range(NUM_FILES):
            append_file(split_dir, name, rows[file_no::NUM_FILES])
    other_tables = {name: rows for name, rows in tables.items() if name not in hot_keys}
    return write_tables(tmp_path_factory.mktemp("whole"), **tables), write_tables(
        split_dir, **other_tables
    )


@pytest.mark.parametrize("job", ["medal_sweeps", "explain_medal_mismatches"])
def test_first_shuffle_key_includes_participant_without_forced_skew_join(
    spark, configure, hot_dirs, capsys, job
):
    configure(SETTINGS | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    reference_dir, split_dir = hot_dirs

    result_df = jobs()[job](spark, split_dir)

    result_df.explain()
    plan_above_scan, _ = capsys.readouterr().out.split("/edition_event_medals]")
    first_shuffle = plan_above_scan.rpartition("Exchange ")[2]
    assert (
        re.match(r"hashpartitioning\([^)]*participant", first_shuffle)
        and "Aggregate" in first_shuffle
    )
    assert_same_rows(result_df, run_reference_sql(reference_dir, job))
