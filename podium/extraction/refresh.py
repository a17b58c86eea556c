"""Incrementally load the raw layer from the fetch log in monthly batches.

Parsed pages are stored alongside the datasets, so each page version is parsed once and an unlinked page is
available if a link to it appears later. Each batch recomputes the datasets for the sites whose pages changed
and upserts only the editions and disciplines whose rows differ. The batches of a load are computed together
but written sequentially.

Writing a batch's pages commits it. Everything else is derived from them and is recovered after an interruption.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from podium.extraction.fetches import FETCH_ORDER, PAGE_KEY, is_successful_fetch
from podium.extraction.raw_layer import (
    build_datasets,
    is_result_page,
    parse_page_tables,
)
from podium.functions import markup
from podium.functions.instants import utc_month
from podium.functions.measures import sum_columns
from podium.functions.text import digest
from podium.operators.joins import semi_join, union_all
from podium.operators.latest import latest_per_key
from podium.operators.task_size import small_tasks
from podium.sources.batch_log import BatchLog
from podium.sources.keyed_table import KeyedTable
from podium.sources.layer import UPSERT_KEY, Layer, run_concurrently
from podium.sources.schemas import RAW_LAYER, empty_dataframe
from podium.sources.scratch import materialize, release

# Each page has two rows: one for its latest fetch, and one with the parsed tables from its last content change.
_VERSION_SCHEMA = "site string, page_path string, has_tables boolean, month int, fetched_at timestamp, fetch_id bigint"
_LOG_SCHEMA = "month int, dataset string, site string, rows_added bigint, rows_removed bigint, row_count bigint"


class IncrementalRawLayer:
    """Incrementally loaded per-site raw layer under ``root``. Other jobs read it the same way as a full load."""

    def __init__(self, spark: SparkSession, root: str):
        layer = Layer.create(spark, root, per_site=True)
        tables_ddl = (
            empty_dataframe(spark, "page_path string, html string")
            .select(*parse_page_tables(col("html")))
            .schema.toDDL()
        )
        self._spark = spark
        self._datasets = {name: layer.keyed(name) for name in RAW_LAYER}
        self._pages = KeyedTable(
            spark,
            f"{root}/pages",
            f"{_VERSION_SCHEMA}, content binary, {tables_ddl}",
            [*PAGE_KEY, "has_tables"],
        )
        self._log = BatchLog(spark, f"{root}/load_log", _LOG_SCHEMA)

    def load(self, site_pages: DataFrame) -> None:
        """Apply the fetches that are newer than the stored ones, in one batch per UTC month."""
        last_batch = self._pages.next_batch - 1
        if any(table.next_batch <= last_batch for table in self._datasets.values()):
            self._apply(self._pages.written_by(last_batch), last_batch)
        with small_tasks(site_pages):
            backlog = materialize(self._backlog(site_pages), partition_by="month")
        self._apply(backlog, last_batch + 1)
        release(backlog)

    def changes(self) -> DataFrame:
        """Return the added and removed row counts across all loads, per month, dataset and site."""
        month = format_string(
            "%04d-%02d", floor(col("month") / 100), col("month") % 100
        )
        return (
            self._log.read(self._log.after(-1))
            .groupBy(month.alias("batch_month"), "dataset", "site")
            .agg(
                *sum_columns(["rows_added", "rows_removed"]),
                max_by("row_count", "batch").alias("row_count"),
            )
        )

    def _backlog(self, site_pages: DataFrame) -> DataFrame:
        """Return the pending rows for each page's latest successful fetch per month."""
        version = struct(*FETCH_ORDER)
        stored = self._pages.read().filter(~col("has_tables"))
        stored = stored.select(
            *PAGE_KEY,
            version.alias("stored_version"),
            col("content").alias("stored_content"),
        )
        fetches = site_pages.filter(
            is_successful_fetch() & is_result_page()
        ).withColumn("month", utc_month(col("fetched_at")))
        previous_hash = coalesce(
            lag("content").over(Window.partitionBy(*PAGE_KEY).orderBy("month")),
            "stored_content",
        )
        has_tables_flags = when(
            col("content") == previous_hash, lit([False])
        ).otherwise(lit([False, True]))
        html = when(col("has_tables"), markup.get_batched_html(fetches))
        return (
            latest_per_key(fetches, [*PAGE_KEY, "month"], FETCH_ORDER)
            .join(stored, list(PAGE_KEY), "left")
            .filter(isnull("stored_version") | (version > col("stored_version")))
            .withColumn("content", digest(col("html")))
            .withColumn("kinds", has_tables_flags)
            .withColumn("has_tables", explode("kinds"))
            .select(
                *PAGE_KEY,
                "has_tables",
                "month",
                *FETCH_ORDER,
                "content",
                *parse_page_tables(html),
            )
        )

    def _apply(self, backlog: DataFrame, first_batch: int) -> None:
        """Write each month's pages, log rows and dataset changes in that order, skipping completed writes."""
        months = sorted(
            row.month for row in backlog.select("month").distinct().collect()
        )
        if not months:
            return
        row_counts = self._copies(backlog.filter("has_tables"))
        with small_tasks(row_counts):
            log = materialize(_build_log_rows(row_counts))
            changes = materialize(_get_changed_rows(row_counts), partition_by="month")
        for batch_no, month in enumerate(months, first_batch):
            in_month = col("month") == month
            self._pages.replace(backlog.filter(in_month), batch_no)
            if self._log.last < batch_no:
                self._log.append(log.filter(in_month), batch_no)
            writes = [
                partial(
                    table.replace,
                    changes.filter(in_month & (col("dataset") == name)),
                    batch_no,
                )
                for name, table in self._datasets.items()
            ]
            run_concurrently(self._spark, writes)
        release(row_counts, log, changes)

    def _copies(self, changed_pages: DataFrame) -> DataFrame:
        """Count the occurrences of each distinct row ``before`` and ``after`` each month in which its site changed.

        Returns a scratch table. Uses small tasks because counting needs about 40 times the space of the stored pages.
        """
        site_window = Window.partitionBy("site").orderBy("month")
        order_columns = {
            "next_month": lead("month").over(site_window),
            "is_first": lag("month").over(site_window).isNull(),
        }
        site_months = materialize(
            changed_pages.select("site", "month").distinct().withColumns(order_columns)
        )
        stored = _union_datasets(
            {
                name: table.read().drop("removed")
                for name, table in self._datasets.items()
            }
        )
        stored = stored.join(
            site_months.filter("is_first").select("site", "month"), "site"
        )

        # Add the month to the site key so that each snapshot is extracted as a separate site.
        snapshots = self._pages_at(site_months, changed_pages).withColumn(
            "site", struct("site", "month", "next_month")
        )
        with small_tasks(snapshots):
            snapshots = materialize(snapshots)
        with small_tasks(snapshots, stored):
            return materialize(_count_row_copies(stored, snapshots))

    def _pages_at(self, site_months: DataFrame, changed_pages: DataFrame) -> DataFrame:
        """Return a month-end snapshot of the site's parsed pages for each (site, month) in ``site_months``."""
        month = col("month")
        stored = (
            self._pages.read()
            .filter("has_tables")
            .join(site_months, "site", "left_semi")
            .withColumn("month", lit(0))
        )
        versions = union_all([stored, changed_pages]).withColumnRenamed(
            "month", "since"
        )
        versions = versions.withColumn(
            "until", lead("since").over(Window.partitionBy(*PAGE_KEY).orderBy("since"))
        )
        is_current = (col("since") <= month) & (
            isnull("until") | (month < col("until"))
        )
        return versions.join(site_months, "site").filter(is_current)


def _union_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        df.withColumn("dataset", lit(name)) for name, df in datasets.items()
    )


def _count_row_copies(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the occurrences of each row before and after each month.

    Snapshot rows count as ``after`` for their own month and ``before`` for the next. Rows in ``stored`` count as
    ``before`` for the first month.
    """
    month_by_side = create_map(
        lit("after"), "site.month", lit("before"), "site.next_month"
    )
    snapshot_rows = (
        _union_datasets(build_datasets(snapshots))
        .select("*", explode(month_by_side).alias("side", "month"))
        .filter(isnotnull("month"))
        .withColumn("site", col("site.site"))
    )
    all_rows = union_all([stored.withColumn("side", lit("before")), snapshot_rows])
    counts = [count_if(col("side") == side).alias(side) for side in ("before", "after")]
    return all_rows.groupBy(*stored.columns).agg(*counts)


def _build_log_rows(row_counts: DataFrame) -> DataFrame:
    delta = col("after") - col("before")
    totals = row_counts.groupBy("month", "dataset", "site").agg(
        F.sum(greatest(delta, lit(0))).alias("rows_added"),
        F.sum(greatest(-delta, lit(0))).alias("rows_removed"),
        F.sum("after").alias("row_count"),
    )
    return totals.filter("rows_added + rows_removed > 0")


def _get_changed_rows(row_counts: DataFrame) -> DataFrame:
    """Return all rows for the changed keys. Deleted rows become tombstones so that their keys are replaced too."""
    join_key = ["month", "dataset", *UPSERT_KEY]
    removed_flags = when(
        col("after") > 0, array_repeat(lit(False), col("after").cast("int"))
    )
    changed_rows = semi_join(row_counts, row_counts.filter("before != after"), join_key)
    return changed_rows.withColumn(
        "removed", explode(removed_flags.otherwise(lit([True])))
    )
