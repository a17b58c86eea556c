"""A layer is a folder of named datasets, each with a declared schema."""

import secrets
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podium.sources import files
from podium.sources.keyed_table import KeyedTable
from podium.sources.schemas import PER_SITE_SCHEMAS, SCHEMAS, conform_to_schema

# Key columns for incremental upserts. Each dataset uses those that are present in its schema.
UPSERT_KEY = ("site", "edition_id", "discipline_id")

_PER_SITE_MARKER = "_PER_SITE"


@dataclass(frozen=True)
class Layer:
    """Reads and writes the datasets under ``root``.

    Each dataset is written to a folder named after it. An externally supplied dataset may instead be a file
    or folder called ``<name>.<format>``. The format is the session's ``spark.sql.sources.default``,
    which defaults to Parquet.

    Sites assign edition and result IDs independently, so in a ``per_site`` layer every dataset
    has a ``site`` column that is part of all its keys.
    """

    spark: SparkSession
    root: str
    per_site: bool = False

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Layer":
        """Open an existing layer, detecting whether it is per-site from its marker file."""
        return cls(spark, root, files.exists(spark, f"{root}/{_PER_SITE_MARKER}"))

    @classmethod
    def create(cls, spark: SparkSession, root: str, per_site: bool = False) -> "Layer":
        """A layer to write to. A folder that holds several sites never changes its kind."""
        if per_site:
            files.write_text_file(
                spark,
                f"{root}/{_PER_SITE_MARKER}",
                "Every dataset here has a site column.\n",
            )
        elif cls.open(spark, root).per_site:
            raise ValueError(
                f"{root} holds datasets of several sites; write to another folder"
            )
        return cls(spark, root, per_site)

    @property
    def scope(self) -> list[str]:
        """The columns that prefix every key."""
        return ["site"] if self.per_site else []

    @property
    def format(self) -> str:
        return self.spark.conf.get("spark.sql.sources.default")

    def schema(self, name: str) -> str:
        return (PER_SITE_SCHEMAS if self.per_site else SCHEMAS)[name]

    def location(self, name: str) -> str:
        folder = f"{self.root}/{name}"
        return next(
            (
                path
                for path in (folder, f"{folder}.{self.format}")
                if files.exists(self.spark, path)
            ),
            folder,
        )

    def names(self) -> list[str]:
        """List the datasets in this layer, excluding partially written ones."""
        stored_names = {
            name.removesuffix(f".{self.format}")
            for name in files.list_names(self.spark, self.root)
        }
        return [
            name
            for name in SCHEMAS
            if name in stored_names and not self._is_half_written(name)
        ]

    def read(self, name: str) -> DataFrame:
        if self._is_keyed(name):
            return self.keyed(name).read().drop("removed")
        self._require_whole(name)
        return self.spark.read.schema(self.schema(name)).load(self.location(name))

    def keyed(self, name: str) -> KeyedTable:
        """Open the dataset as a ``KeyedTable`` for upserts by site, edition and discipline, where present."""
        if files.exists(self.spark, self.location(name)) and not self._is_keyed(name):
            raise FileExistsError(
                f"{self.location(name)} was stored in one go; write to another folder"
            )
        columns = StructType.fromDDL(self.schema(name)).names
        key = [column for column in UPSERT_KEY if column in columns]
        return KeyedTable(
            self.spark,
            f"{self.root}/{name}",
            f"{self.schema(name)}, removed boolean",
            key,
            "removed",
        )

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the dataset as a stream of existing and newly arriving files."""
        # The file source requires a directory or a glob; braces turn even a single file path into a glob.
        parent, _, basename = self.location(name).rpartition("/")
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            self.spark.readStream.schema(self.schema(name))
            .options(**options)
            .load(f"{parent}/{{{basename}}}")
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the dataset and read it back. Raise if the target folder contains unmanaged files."""
        folder = f"{self.root}/{name}"
        if files.has_unmanaged_files(self.spark, folder):
            raise FileExistsError(
                f"{folder} holds files that Spark did not write; write to another folder"
            )
        df = conform_to_schema(df, self.schema(name))
        files.mark_write_started(self.spark, folder)
        df.write.mode("overwrite").save(folder)
        files.mark_committed(self.spark, folder)
        return self.read(name)

    def write_all(self, datasets: Mapping[str, DataFrame]) -> None:
        """Overwrite several datasets concurrently, so that small writes do not leave the cluster idle."""
        run_concurrently(
            self.spark, [partial(self.write, name, df) for name, df in datasets.items()]
        )

    def make_appendable(self, name: str) -> None:
        """Ensure the dataset is a folder. An external single file is copied into one, leaving the original intact."""
        folder = f"{self.root}/{name}"
        file_path = f"{folder}.{self.format}"
        if files.is_file(self.spark, file_path) and (
            self.location(name) == file_path or self._is_half_written(name)
        ):
            self.write(name, self.spark.read.schema(self.schema(name)).load(file_path))
        self._require_whole(name)
        # Mark the existing data as committed so that it stays readable if an append is interrupted.
        files.mark_committed(self.spark, self.location(name))

    def append(self, name: str, df: DataFrame) -> None:
        self.make_appendable(name)
        # A unique attempt ID prevents this write from committing files left by an interrupted one.
        options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        conform_to_schema(df, self.schema(name)).write.mode("append").options(
            **options
        ).save(self.location(name))

    def _is_keyed(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{name}/snapshot")

    def _require_whole(self, name: str) -> None:
        if self._is_half_written(name):
            raise RuntimeError(
                f"{self.root}/{name} is half written; wait for the job that writes it or run it again"
            )

    def _is_half_written(self, name: str) -> bool:
        return files.is_partially_written(self.spark, f"{self.root}/{name}")


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run Spark jobs concurrently. If one fails, the others still run to completion."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for job in futures:
        job.result()


def layer_for_copy(spark: SparkSession, data_dir: str, output_dir: str) -> Layer:
    """Create an output layer for datasets named like those in ``data_dir``, refusing to overwrite the input."""
    if files.qualify_path(spark, data_dir) == files.qualify_path(spark, output_dir):
        raise ValueError(
            f"{output_dir} is the input folder; the copy needs one of its own"
        )
    return Layer.create(spark, output_dir)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read datasets from a single-site layer, for jobs that assume IDs and codes are unambiguous."""
    layer = _open_single_site_layer(spark, data_dir)
    return [layer.read(name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _open_single_site_layer(spark, data_dir).read(name)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    return _open_single_site_layer(spark, data_dir).read_stream(name, files_per_batch)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetch log, which may span multiple sites regardless of the layer type."""
    return Layer(spark, data_dir).read("site_pages")


def _open_single_site_layer(spark: SparkSession, data_dir: str) -> Layer:
    layer = Layer.open(spark, data_dir)
    if layer.per_site:
        raise ValueError(
            f"{data_dir} holds several sites, whose ids clash; pick one with export_site"
        )
    return layer
