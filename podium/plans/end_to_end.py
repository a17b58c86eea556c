"""End-to-end pipeline: acquisition, validation, transformation and analysis."""

import logging

from pyspark.sql import DataFrame, SparkSession

from podium.analysis import performance
from podium.plans import DEFAULT_COUNTRY, acquisition, transformation, validation
from podium.sources import files
from podium.sources.layer import Layer
from podium.sources.scratch import resolve_output_folder
from podium.validation.totals import CHECKS

log = logging.getLogger(__name__)


def pages_to_country_finish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full pipeline on saved pages and return the country's finish per site and games.

    Writes ``raw``, ``findings``, ``medals`` and ``medal_table`` to ``output_dir``. Validation findings are reported
    but do not fail the run. Each stage fully overwrites its output, so an interrupted run is safe to retry.
    Retrying with the same ``run_id`` skips completed stages.
    """
    output = Layer.create(
        spark, resolve_output_folder(spark, output_dir), per_site=True
    )
    raw_dir = f"{output.root}/raw"

    def validate() -> None:
        findings = output.write(
            "findings", validation.validate_raw_layer(spark, raw_dir)
        )
        counts_by_check = dict(findings.groupBy("check_name").count().collect())
        for check in CHECKS:
            log.info(
                "check of %s: %d findings in %s",
                check,
                counts_by_check.get(check, 0),
                output.location("findings"),
            )

    stages = {
        "acquire": lambda: acquisition.acquire_raw_layer(spark, data_dir, raw_dir),
        "validate": validate,
        "transform": lambda: transformation.transform_medal_layer(
            spark, raw_dir, output.root
        ),
    }
    progress = _RunProgress(spark, f"{output.root}/_PROGRESS", run_id)
    for name, stage in stages.items():
        if name not in progress.finished:
            log.info("starting stage %s", name)
            stage()
            progress.finish(name)
    return performance.get_country_finishes(
        output.read("medal_table"), country, output.scope
    )


class _RunProgress:
    """Checkpoint file with the id of the last run to write to a directory, followed by its completed stages."""

    def __init__(self, spark: SparkSession, path: str, run_id: str | None):
        self._spark = spark
        self._path = path
        self._run_id = run_id or ""
        saved_run_id, *saved_stages = (files.read_text_file(spark, path) or "").split(
            "\n"
        )
        self.finished = saved_stages if run_id and saved_run_id == run_id else []
        self._save()

    def finish(self, stage: str) -> None:
        self.finished.append(stage)
        self._save()

    def _save(self) -> None:
        files.write_text_file(
            self._spark, self._path, "\n".join([self._run_id, *self.finished])
        )
