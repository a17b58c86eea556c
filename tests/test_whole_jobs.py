"""End-to-end tests for jobs that write layers, covering persisted output and rerun behavior."""

from collections import Counter
from datetime import timedelta
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from podium.catalog import jobs
from podium.plans import (
    acquisition,
    curation,
    end_to_end,
    performance,
    transformation,
    validation,
)
from podium.sources.keyed_table import KeyedTable
from podium.sources.layer import Layer
from podium.sources.schemas import PER_SITE_SCHEMAS
from tests.support.awkward_pages import OTHER_SITE, SITE
from tests.support.plain_pages import ReferencePageJobs
from tests.support.tables import (
    arrow_table,
    assert_same_rows,
    read_dicts,
    run_reference_sql,
    to_tuples,
    write_tables,
)

EXTRACT_JOB_BY_TABLE = {
    "disciplines": "acquire_disciplines",
    "countries": "acquire_countries",
    "editions": "acquire_editions",
    "edition_disciplines": "acquire_edition_disciplines",
    "edition_medal_summary": "acquire_edition_medal_summary",
    "edition_events": "acquire_edition_events",
    "edition_discipline_medal_summary": "acquire_discipline_medal_summary",
    "edition_event_medals": "acquire_event_medals",
}


@pytest.fixture(scope="module")
def resumed_run(spark, awkward_dir, tmp_path_factory):
    """Return the output directory and result of a pipeline run resumed after a failure in its third stage."""
    output_dir = str(tmp_path_factory.mktemp("run"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(
            transformation,
            "transform_medal_layer",
            Mock(side_effect=RuntimeError("power cut")),
        )
        end_to_end.pages_to_country_finish(
            spark, awkward_dir, output_dir, run_id="night"
        )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            acquisition,
            "acquire_raw_layer",
            Mock(side_effect=AssertionError("acquired twice")),
        )
        return output_dir, end_to_end.pages_to_country_finish(
            spark, awkward_dir, output_dir, run_id="night"
        )


def test_resumed_run_returns_finishes_for_all_sites(resumed_run, awkward_dir):
    expected = sorted(ReferencePageJobs(awkward_dir).pages_to_country_finish())

    assert {site for site, *_ in expected} == {SITE, OTHER_SITE}
    assert_same_rows(resumed_run[1], expected, ordered=True)


def test_completed_run_can_report_on_another_country(spark, resumed_run, awkward_dir):
    expected = sorted(ReferencePageJobs(awkward_dir).pages_to_country_finish("AAA"))

    finishes_df = end_to_end.pages_to_country_finish(
        spark, awkward_dir, resumed_run[0], country="AAA", run_id="night"
    )

    assert expected
    assert_same_rows(finishes_df, expected, ordered=True)


def test_reports_on_exported_site_match_multi_site_results(
    spark, resumed_run, tmp_path
):
    output_dir, finishes_df = resumed_run
    site_filter = f"site = '{OTHER_SITE}'"
    findings_df = (
        Layer.open(spark, output_dir).read("findings").filter(site_filter).drop("site")
    )

    editions_df = acquisition.export_site(
        spark, f"{output_dir}/raw", str(tmp_path), OTHER_SITE
    )

    assert sorted(row.edition_id for row in editions_df.collect()) == [1, 2, 5, 6, 7]
    assert_same_rows(
        performance.standings_winner(spark, str(tmp_path)),
        finishes_df.filter(site_filter).drop("site"),
    )
    assert not findings_df.isEmpty()
    assert_same_rows(validation.validate_raw_layer(spark, str(tmp_path)), findings_df)
    assert_same_rows(
        performance.country_performance_report(spark, str(tmp_path)),
        performance.analyse_medal_layer(spark, output_dir)
        .filter(site_filter)
        .drop("site"),
        ordered=True,
    )


def build_reference_layer(data_dir):
    reference_jobs = ReferencePageJobs(data_dir)
    layer = {
        name: list(getattr(reference_jobs, job)())
        for name, job in EXTRACT_JOB_BY_TABLE.items()
    }
    facts_by_edition = {
        row[:2]: row[2:] for row in reference_jobs.acquire_edition_facts()
    }
    return layer | {
        "editions": [
            row + facts_by_edition.get(row[:2], (None,) * 6)
            for row in layer["editions"]
        ]
    }


def write_site_tables(output_dir, layer, site):
    site_rows = {
        name: [row for row in rows if row[0] == site] for name, rows in layer.items()
    }
    return write_tables(
        output_dir,
        **{
            name: arrow_table(site_rows[name], PER_SITE_SCHEMAS[name]).to_pylist()
            for name in site_rows
        },
    )


def test_incremental_refresh_matches_full_load_after_crash_and_reruns(
    spark, awkward_dir, tmp_path
):
    fetches = read_dicts(awkward_dir, "site_pages")
    for fetch in fetches:
        fetch["fetched_at"] += timedelta(
            days=31
            * (fetch["fetched_at"].day > 2 or fetch["page_path"] == "/editions/2")
        )
    index_fetch = next(fetch for fetch in fetches if fetch["page_path"] == "/editions")
    overrides = {
        "html": index_fetch["html"].replace("/editions/1", "/editions/3"),
        "fetch_id": 1000,
    }
    fetches.append(
        index_fetch
        | overrides
        | {"fetched_at": index_fetch["fetched_at"].replace(month=5, day=31, hour=23)}
    )
    input_dirs = []
    expected = []
    previous_counts = dict.fromkeys(EXTRACT_JOB_BY_TABLE, Counter())
    for month in (3, 4, 5):
        fetches_to_date = [
            fetch for fetch in fetches if fetch["fetched_at"].month <= month
        ]
        input_dirs.append(
            write_tables(tmp_path / str(month), site_pages=fetches_to_date)
        )
        for name, rows in build_reference_layer(input_dirs[-1]).items():
            current_counts = Counter(rows)
            counters = (
                current_counts - previous_counts[name],
                previous_counts[name] - current_counts,
                current_counts,
            )
            added, removed, total = (
                Counter(row[0] for row in counter.elements()) for counter in counters
            )
            for site in added + removed:
                expected.append(
                    (
                        f"2026-0{month}",
                        name,
                        site,
                        added[site],
                        removed[site],
                        total[site],
                    )
                )
            previous_counts[name] = current_counts
    output_dir = str(tmp_path / "out")
    original_replace = KeyedTable.replace

    def fail_on_april_batch(table, df, batch_no):
        if table.path.endswith("edition_events") and batch_no == 1:
            raise RuntimeError("power cut")
        original_replace(table, df, batch_no)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="power cut"
    ):
        patch.setattr(KeyedTable, "replace", fail_on_april_batch)
        acquisition.refresh_raw_layer(spark, input_dirs[1], output_dir)
    acquisition.refresh_raw_layer(spark, input_dirs[2], output_dir)

    assert_same_rows(
        acquisition.refresh_raw_layer(spark, input_dirs[0], output_dir), expected
    )
    assert any(
        month == "2026-05" and added and removed
        for month, _, _, added, removed, _ in expected
    )
    for name, rows in previous_counts.items():
        assert_same_rows(Layer.open(spark, output_dir).read(name), rows.elements())


def test_curation_row_counts_reconcile_and_stored_report_matches(
    spark, awkward_dir, tmp_path
):
    medal_table_df = curation.curate_medal_layer(
        spark, awkward_dir, str(tmp_path), country="AAA"
    )

    accepted_count, rejected_count = (
        len(pq.read_table(tmp_path / name))
        for name in ("edition_event_medals", "rejected_medals")
    )
    assert accepted_count + rejected_count == len(
        run_reference_sql(awkward_dir, "merge_result_updates")
    )
    assert medal_table_df.groupBy().sum("total").first()[0] == accepted_count
    report_df = performance.country_performance_report(
        spark, str(tmp_path), country="AAA"
    )
    assert_same_rows(pq.read_table(tmp_path / "performance_report"), report_df)


def test_acquisition_fully_overwrites_existing_layer(
    spark, small_dir, awkward_dir, tmp_path
):
    expected = build_reference_layer(awkward_dir)
    acquisition.acquire_raw_layer(spark, small_dir, str(tmp_path))

    row_counts_df = acquisition.acquire_raw_layer(spark, awkward_dir, str(tmp_path))

    expected_counts = Counter(
        (name, row[0]) for name, rows in expected.items() for row in rows
    )
    assert_same_rows(
        row_counts_df, [(*key, row_count) for key, row_count in expected_counts.items()]
    )
    for name, rows in expected.items():
        assert_same_rows(pq.read_table(tmp_path / name), rows)


def test_quarantine_preserves_all_rows_and_clean_rerun_clears_rejects(
    spark, awkward_dir, tmp_path
):
    rejected = to_tuples(
        validation.quarantine_medal_rows(spark, awkward_dir, str(tmp_path)).drop(
            "reason"
        )
    )
    accepted = pq.read_table(tmp_path / "accepted_medals")

    assert_same_rows(
        rejected + to_tuples(accepted),
        pq.read_table(f"{awkward_dir}/edition_event_medals.parquet"),
    )

    lookups = {
        name: read_dicts(awkward_dir, name) for name in ("editions", "disciplines")
    }
    clean_dir = write_tables(
        tmp_path / "clean", edition_event_medals=accepted.to_pylist(), **lookups
    )
    assert validation.quarantine_medal_rows(spark, clean_dir, str(tmp_path)).isEmpty()


def test_repair_normalizes_only_unambiguous_values(spark, tmp_path):
    def make_row(discipline_id, medal, country, gender):
        return 1, discipline_id, 7, "Sprint", medal, "ana lee", country, gender

    unchanged_rows = [
        make_row("RUN", "Gold", "USA", "Men"),
        make_row("Ski", "Diploma", "zzz", ""),
        make_row("ski", "?", None, None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        edition_event_medals=[
            *unchanged_rows,
            *[make_row("run", "GOLD ", "\tusa", "women")] * 2,
        ],
        disciplines=[("RUN",), ("SKI",), ("ski",)],
        countries=[("USA",)],
    )

    repairs_df = validation.repair_medal_rows(spark, data_dir, str(tmp_path))

    repaired_rows = [make_row("RUN", "Gold", "USA", "Women")] * 2
    assert_same_rows(
        pq.read_table(tmp_path / "repaired_medals"), unchanged_rows + repaired_rows
    )
    assert_same_rows(
        repairs_df.select("found", "row_count"),
        [("run", 2), ("GOLD ", 2), ("\tusa", 2), ("women", 2)],
    )
