"""Fetch pages over HTTP on the executors, with per-site rate limiting."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen
from urllib.robotparser import RobotFileParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

USER_AGENT = "podium"

_RESPONSE_SCHEMA = pa.schema(
    {
        "site": pa.string(),
        "page_path": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "html": pa.string(),
    }
)
# No response, rate limiting and transient server errors.
_RETRYABLE_STATUSES = {None, 429, 500, 502, 503, 504}


def download(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Return the HTTP status and body of a page, or ``(None, None)`` if there is no usable response."""
    if not url.startswith(("http://", "https://")):
        return None, None
    try:
        with urlopen(
            Request(url, headers={"User-Agent": USER_AGENT}), timeout=timeout
        ) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, LookupError, ValueError):
        return None, None


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches each requested (site, page_path) and returns one row per attempt.

    A site's pages are hash-partitioned across up to ``connections_per_site`` tasks. Each task sleeps ``pause``
    seconds after a request, doubling the delay on every retry of a page (exponential backoff). Pages disallowed
    by the site's robots.txt are skipped and produce no rows. If robots.txt is unreachable, all of the site's
    pages are skipped and left for a later run.
    """

    connections_per_site: int = 4
    pause: float = 0.25
    attempts: int = 3
    timeout: float = 30.0
    download: Callable[[str, float], tuple[int | None, str | None]] = download

    def __call__(self, requests: DataFrame) -> DataFrame:
        connection_id = pmod(xxhash64("page_path"), lit(self.connections_per_site))
        # Requests are tiny but slow, so set an explicit partition count to stop AQE from coalescing by size.
        n_partitions = int(
            requests.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned_df = requests.repartition(
            n_partitions, "site", connection_id
        ).sortWithinPartitions("site")
        return partitioned_df.mapInArrow(
            self._answer, from_arrow_schema(_RESPONSE_SCHEMA)
        )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_robots_rules = lru_cache(maxsize=1)(self._rules)
        for batch in batches:
            for request in batch.to_pylist():
                if get_robots_rules(request["site"]).can_fetch(
                    USER_AGENT, request["site"] + request["page_path"]
                ):
                    yield pa.RecordBatch.from_pylist(
                        list(self._attempts(request)), _RESPONSE_SCHEMA
                    )

    def _rules(self, site: str) -> RobotFileParser:
        origin = "/".join(site.split("/")[:3])
        status, text = self.download(f"{origin}/robots.txt", self.timeout)
        rules = RobotFileParser()
        rules.parse(text.splitlines() if status == 200 else [])
        rules.disallow_all = status in _RETRYABLE_STATUSES or status >= 500
        return rules

    def _attempts(self, request: dict) -> Iterator[dict]:
        for attempt in range(self.attempts):
            status, html = self.download(
                request["site"] + request["page_path"], self.timeout
            )
            yield {
                **request,
                "fetched_at": datetime.now(timezone.utc),
                "http_status": status,
                "html": html,
            }
            time.sleep(self.pause * 2**attempt)
            if status not in _RETRYABLE_STATUSES:
                return
