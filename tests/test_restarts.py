"""Tests that incremental jobs produce the same output regardless of batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

import pytest

from podium.catalog import jobs
from podium.corrections.journal import Journal
from podium.corrections.totals import RunningMedalTable
from podium.sources.batch_log import BatchLog
from podium.sources.layer import read_tables
from tests.support.tables import (
    assert_same_rows,
    append_file,
    read_dicts,
    run_reference_sql,
    write_tables,
)

# Streaming job -> (source tables, ordinal of a write within its second micro-batch).
STREAMS = {
    "stream_medal_table": (["edition_event_medals"], 2),
    "stream_medal_reconciliation": (
        ["edition_event_medals", "edition_medal_summary"],
        3,
    ),
    "stream_page_medals": (["site_pages"], 2),
    "stream_result_updates": (["result_updates"], 3),
    "stream_corrected_standings": (["result_updates"], 5),
    "stream_update_activity": (["result_updates"], 2),
}


@pytest.fixture(autouse=True)
def without_success_markers(configure):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})


@contextmanager
def stopped_after_write(number):
    """Simulate a crash right after the given ``BatchLog.append`` call, before the write is recorded elsewhere."""
    original_append = BatchLog.append
    write_counter = count(1)

    def append_then_fail(*args):
        original_append(*args)
        if next(write_counter) == number:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(BatchLog, "append", append_then_fail)
        yield


def test_small_correction_batch_reads_few_stored_files(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("podium.sources.batch_log.FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr("podium.sources.key_lookup.BUCKET_BYTES", 2000)
    job = "stream_corrected_standings"
    updates = read_dicts(small_dir, "result_updates")[:9]
    tables = {
        name: read_dicts(small_dir, name)
        for name in ("edition_event_medals", "editions")
    }
    input_dir = write_tables(tmp_path / "in", **tables)
    for start in range(0, 8, 2):
        append_file(input_dir, "result_updates", updates[start : start + 3])
    original_postings = Journal.postings
    files_read = []

    def spy_on_postings(journal, since):
        files_read.append(original_postings(journal, since).inputFiles())
        return original_postings(journal, since)

    monkeypatch.setattr(Journal, "postings", spy_on_postings)
    standings_df = jobs()[job](
        spark, input_dir, str(tmp_path / "out"), files_per_batch=1
    )

    assert_same_rows(
        standings_df,
        run_reference_sql(
            write_tables(tmp_path / "all", **tables, result_updates=updates), job
        ),
    )
    assert (
        len(files_read) == 4 and len(list(tmp_path.rglob("originals/*/bucket=*"))) > 10
    )
    assert all(
        len(files) <= 4 and "edition_event_medals" not in "".join(files)
        for files in files_read
    )


def test_stream_uses_rocksdb_state_store_and_restores_session_conf(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll

    jobs()["stream_update_activity"](spark, awkward_dir, str(tmp_path))

    assert (
        "spark.sql.streaming.stateStore.providerClass" not in original_conf
        and spark.conf.getAll == original_conf
    )
    assert "RocksDB" in next(tmp_path.rglob("offsets/0")).read_text()


def test_running_stream_processes_new_files(spark, awkward_dir, tmp_path):
    updates = read_dicts(awkward_dir, "result_updates")
    job = "stream_update_activity"
    append_file(tmp_path, "result_updates", updates[:60])

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs()[job],
            spark,
            str(tmp_path),
            str(tmp_path / "out"),
            every="100 milliseconds",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                append_file(tmp_path, "result_updates", updates[30:])
                query.processAllAvailable()
            finally:
                query.stop()

    assert_same_rows(future.result(), run_reference_sql(awkward_dir, job))


def write_source_with_updates(source_dir, target_dir, updates):
    tables = {
        name: read_dicts(source_dir, name)
        for name in ("edition_event_medals", "editions", "disciplines")
    }
    return write_tables(target_dir, result_updates=updates, **tables)


def test_refresh_is_idempotent_after_crash_following_first_month(
    spark, awkward_dir, tmp_path
):
    refresh = jobs()["refresh_medal_table"]
    expected = run_reference_sql(awkward_dir, "refresh_medal_table")
    january_updates = [
        row
        for row in read_dicts(awkward_dir, "result_updates")
        if row["received_at"].month == 1
    ]
    january_dir = write_source_with_updates(
        awkward_dir, tmp_path / "january", january_updates
    )
    lookups = read_tables(spark, awkward_dir, "editions", "disciplines")
    with stopped_after_write(3):
        refresh(spark, awkward_dir, str(tmp_path))

    partial_table = RunningMedalTable(
        f"{tmp_path}/refreshed_medal_table/medal_table", *lookups
    )
    assert january_updates
    assert_same_rows(
        partial_table.read(), run_reference_sql(january_dir, "refresh_medal_table")
    )
    assert_same_rows(refresh(spark, awkward_dir, str(tmp_path)), expected)

    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(refresh(spark, awkward_dir, str(tmp_path)), expected)
    assert set(tmp_path.rglob("*")) == files_before


def test_refresh_applies_late_corrections_to_processed_months(
    spark, awkward_dir, tmp_path
):
    refresh = jobs()["refresh_medal_table"]
    updates = read_dicts(awkward_dir, "result_updates")
    refresh(
        spark,
        write_source_with_updates(awkward_dir, tmp_path / "first", updates[::2]),
        str(tmp_path),
    )

    result_df = refresh(
        spark,
        write_source_with_updates(awkward_dir, tmp_path / "second", updates[1::2]),
        str(tmp_path),
    )

    assert_same_rows(result_df, run_reference_sql(awkward_dir, "refresh_medal_table"))


def test_merge_ignores_stale_corrections(spark, awkward_dir, tmp_path):
    merge = jobs()["merge_result_updates"]
    output_dir = str(tmp_path / "out")
    updates = sorted(
        read_dicts(awkward_dir, "result_updates"),
        key=lambda row: (row["revised_at"], row["update_id"]),
    )
    stale_dir = write_tables(
        tmp_path / "older", result_updates=updates[:40], edition_event_medals=[]
    )

    merge(spark, awkward_dir, output_dir)

    assert_same_rows(
        merge(spark, stale_dir, output_dir),
        run_reference_sql(awkward_dir, "merge_result_updates"),
    )
