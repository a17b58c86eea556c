"""Crawler tests with the network mocked. All sites and responses are synthetic."""

from email.message import Message
from io import BytesIO
from itertools import product
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from podium.extraction import crawl
from podium.plans import acquisition
from podium.sources import web
from podium.sources.layer import Layer, read_pages
from tests.support.awkward_pages import OTHER_SITE
from tests.support.plain_pages import INDEX_PATHS, ReferencePageJobs
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    read_dicts,
    read_records,
    to_tuples,
    write_tables,
)


def test_interrupted_crawl_resumes_and_saves_required_pages(
    spark, awkward_dir, tmp_path
):
    archive_df = read_pages(spark, awkward_dir)
    store = Layer(spark, str(tmp_path))
    fetchers = iter(
        [
            crawl.make_archive_fetcher(archive_df),
            Mock(side_effect=RuntimeError("power cut")),
        ]
    )
    with pytest.raises(RuntimeError, match="power cut"):
        crawl.crawl(archive_df, store, lambda requests_df: next(fetchers)(requests_df))

    report = acquisition.crawl_result_sites(
        spark, awkward_dir, str(tmp_path), mirror_dir=awkward_dir
    ).collect()

    reference = ReferencePageJobs(awkward_dir)
    fetch_ids = to_tuples(store.read("site_pages").select("fetch_id"))
    assert {row[:4] for row in report if not row.saved} == {
        row[:4] for row in reference.missing_child_pages()
    }
    for row in report:
        expected_attempts = 2 if row.page_kind == "index" and not row.saved else 1
        assert row.attempts == (expected_attempts if reference.log.get(row[:2]) else 0)
    assert len(set(fetch_ids)) == len(fetch_ids) == sum(row.attempts for row in report)
    assert_same_rows(
        acquisition.acquire_event_medals(spark, str(tmp_path)),
        reference.acquire_event_medals(),
    )


def test_batched_crawl_keeps_committed_batches_after_failure(
    spark, awkward_dir, tmp_path
):
    archive_df = read_pages(spark, awkward_dir)
    store = Layer(spark, str(tmp_path))
    request_batches = []

    def fetch(requests_df):
        if len(request_batches) == 3:
            raise RuntimeError("power cut")
        request_batches.append(to_tuples(requests_df))
        return crawl.make_archive_fetcher(archive_df)(requests_df)

    with pytest.raises(RuntimeError, match="power cut"):
        crawl.crawl(archive_df, store, fetch, pages_per_commit=3)

    index_pages = [
        (site, path)
        for site in ReferencePageJobs(awkward_dir).sites
        for path in INDEX_PATHS
    ]
    archived_pages = set(index_pages) & ReferencePageJobs(awkward_dir).log.keys()
    assert max(map(len, request_batches)) < len(index_pages) == 9
    assert_same_rows(
        [request for batch in request_batches for request in batch], index_pages
    )
    assert_same_rows(
        store.read("site_pages").select("site", "page_path"), archived_pages
    )
    assert store.read("site_pages").select("fetch_id").distinct().count() == len(
        archived_pages
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_live_crawl_log_has_existing_pages_and_new_responses(
    spark, awkward_dir, tmp_path, monkeypatch, in_place
):
    existing_pages = read_dicts(awkward_dir, "site_pages")
    data_dir = write_tables(tmp_path / "in", site_pages=existing_pages)
    output_dir = data_dir if in_place else str(tmp_path / "out")

    def download(url, timeout, reachable_site=OTHER_SITE):
        return (200, "fresh") if url.startswith(reachable_site) else (None, None)

    monkeypatch.setattr(
        acquisition, "HttpFetcher", lambda: web.HttpFetcher(pause=0, download=download)
    )
    acquisition.crawl_result_sites(spark, data_dir, output_dir, live=True)

    log_df = read_pages(spark, output_dir)
    new_pages = [
        row[:2]
        for row in ReferencePageJobs(awkward_dir).missing_child_pages()
        if row[0] == OTHER_SITE
    ]
    assert new_pages and log_df.select("fetch_id").distinct().count() == len(
        existing_pages
    ) + len(new_pages)
    assert_same_rows(
        log_df.filter("NOT html <=> 'fresh'"), [row.values() for row in existing_pages]
    )
    assert_same_rows(
        log_df.filter("html = 'fresh'").select("site", "page_path"), new_pages
    )


def test_offline_crawl_logs_no_new_fetches_and_rejects_output_dir_as_mirror(
    spark, awkward_dir, tmp_path
):
    report_df = acquisition.crawl_result_sites(spark, awkward_dir, str(tmp_path))

    assert_same_rows(read_pages(spark, str(tmp_path)), read_pages(spark, awkward_dir))
    assert_same_rows(
        report_df.filter("NOT saved").drop("saved"),
        ReferencePageJobs(awkward_dir).missing_child_pages(),
    )
    with pytest.raises(ValueError, match="into itself"):
        acquisition.crawl_result_sites(
            spark, awkward_dir, str(tmp_path), mirror_dir=f"{tmp_path}/"
        )


def test_crawls_new_site_from_base_url(spark, awkward_dir, tmp_path, monkeypatch):
    responses = {
        row.site + row.page_path: (200, row.html)
        for row in read_records(awkward_dir, "site_pages")
    }
    fetcher = web.HttpFetcher(
        pause=0, download=lambda url, timeout: responses.get(url, (404, None))
    )
    monkeypatch.setattr(acquisition, "HttpFetcher", lambda: fetcher)

    acquisition.crawl_new_site(spark, str(tmp_path), f"{OTHER_SITE}/")

    expected = [
        row
        for row in ReferencePageJobs(awkward_dir).acquire_event_medals()
        if row[0] == OTHER_SITE
    ]
    assert expected
    assert_same_rows(acquisition.acquire_event_medals(spark, str(tmp_path)), expected)


def test_fetcher_logs_every_attempt_and_retries_only_transient_failures(spark):
    responses = {
        "https://a.example/fine": [(200, "page")],
        "https://a.example/flaky": [(None, None), (429, None), (200, "at last")],
        "https://a.example/gone": [(404, None)],
        "https://a.example/down": [(503, None)] * 3,
    }
    fetch = web.HttpFetcher(
        pause=0, download=lambda url, timeout: responses.get(url, [(404, None)]).pop(0)
    )
    requests = [
        ("https://a.example", url.removeprefix("https://a.example"))
        for url in responses
    ]

    log_df = fetch(
        make_dataframe(spark, requests, "site string, page_path string")
    ).filter("fetched_at IS NOT NULL")

    expected = [
        (*request, *response)
        for request in requests
        for response in responses["".join(request)]
    ]
    assert_same_rows(log_df.drop("fetched_at"), expected)


def test_fetcher_skips_paths_disallowed_by_robots_txt(spark):
    robots_by_url = {
        "https://a.example/robots.txt": "User-agent: *\nDisallow: /private"
    }
    fetch = web.HttpFetcher(
        pause=0, download=lambda url, timeout: (200, robots_by_url.get(url, ""))
    )
    requests = list(
        product(["https://a.example", "https://b.example"], ["/private/1", "/public"])
    )

    log_df = fetch(make_dataframe(spark, requests, "site string, page_path string"))

    assert_same_rows(log_df.select("site", "page_path"), requests[1:])


@pytest.mark.parametrize("status", [None, 429, 501])
def test_fetcher_skips_site_when_robots_txt_is_unreachable(spark, status):
    fetch = web.HttpFetcher(
        pause=0,
        download=lambda url, timeout: (status, None) if "robots" in url else (200, ""),
    )

    assert (
        fetch(
            make_dataframe(
                spark, [("https://a.example", "/page")], "site string, page_path string"
            )
        ).collect()
        == []
    )


def test_download_decodes_pages_and_maps_errors_to_statuses(monkeypatch):
    headers = Message()
    headers["Content-Type"] = "text/html; charset=latin-1"
    response = addinfourl(BytesIO("Zoë".encode("latin-1")), headers, "", 200)
    monkeypatch.setattr(
        web,
        "urlopen",
        Mock(
            side_effect=[
                response,
                HTTPError("", 404, "", headers, None),
                TimeoutError(),
            ]
        ),
    )

    assert [web.download("https://a.example/", 1) for _ in range(3)] == [
        (200, "Zoë"),
        (404, None),
        (None, None),
    ]
    assert web.download("file:///etc/hostname", 1) == (None, None)
