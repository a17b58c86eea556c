"""Query the fetch log for each page's latest successful fetch and for fetch statistics."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from podium.extraction.addresses import page_url
from podium.functions.instants import MICROS_PER_DAY, utc_day_start
from podium.functions.measures import coalesce_zero, sum_if
from podium.functions.text import digest
from podium.operators.latest import latest_per_key

PAGE_KEY = ("site", "page_path")
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_successful_fetch() -> Column:
    """Check for an HTTP 200 response with non-null HTML. An empty body counts as successful."""
    return col("http_status").eqNullSafe(HTTPStatus.OK.value) & col("html").isNotNull()


def get_latest_successful_fetches(site_pages: DataFrame) -> DataFrame:
    """Return the latest successful fetch of each page, ignoring any later failures."""
    return latest_per_key(
        site_pages.filter(is_successful_fetch()), PAGE_KEY, FETCH_ORDER
    )


def summarize_fetch_history(site_pages: DataFrame) -> DataFrame:
    """Return each page's latest successful fetch and its counts of fetches, failures and distinct HTML versions."""
    document_stats = site_pages.groupBy(
        *PAGE_KEY, when(is_successful_fetch(), digest(col("html"))).alias("document")
    ).agg(count("*").alias("fetches"), F.max(struct(*FETCH_ORDER)).alias("latest"))
    is_failure = col("document").isNull()
    latest_success = F.max(when(~is_failure, col("latest")))
    return document_stats.groupBy(*PAGE_KEY).agg(
        page_url().alias("url"),
        latest_success["fetch_id"].alias("fetch_id"),
        latest_success["fetched_at"].alias("fetched_at"),
        F.sum("fetches").alias("fetches"),
        sum_if(is_failure, "fetches").alias("failed_fetches"),
        count("document").alias("versions"),
    )


def compute_daily_health(site_pages: DataFrame) -> DataFrame:
    """Count fetch outcomes per site and UTC day, and compute the trailing seven-day success rate."""
    status = col("http_status")
    rolling_window = (
        Window.partitionBy("site")
        .orderBy(unix_micros("day_start"))
        .rangeBetween(-6 * MICROS_PER_DAY, 0)
    )
    return (
        site_pages.groupBy("site", utc_day_start(col("fetched_at")).alias("day_start"))
        .agg(
            count("*").alias("fetches"),
            count_if(is_successful_fetch()).alias("good"),
            count_if(status.isNull()).alias("unanswered"),
            count_if(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias("throttled"),
            count_if(status >= HTTPStatus.INTERNAL_SERVER_ERROR.value).alias(
                "server_errors"
            ),
        )
        .withColumn(
            "week_success_rate",
            F.sum("good").over(rolling_window) / F.sum("fetches").over(rolling_window),
        )
    )


def with_attempts(pages: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Add ``url``, ``attempts``, ``last_status`` and ``saved`` (true if any fetch succeeded) to each page."""
    attempts = site_pages.groupBy(*PAGE_KEY).agg(
        count("*").alias("attempts"),
        max_by("http_status", struct(*FETCH_ORDER)).alias("last_status"),
        bool_or(is_successful_fetch()).alias("saved"),
    )
    return pages.join(attempts, list(PAGE_KEY), "left").withColumns(
        {
            "url": page_url(),
            "attempts": coalesce_zero("attempts"),
            "saved": coalesce("saved", lit(False)),
        }
    )
