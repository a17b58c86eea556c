"""Machine learning jobs on historical medal data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from podium.models import repeat_medal, share_forecast, suggestions
from podium.models.clusters import cluster_countries
from podium.plans.inputs import medal_rows, read_medals_and_editions
from podium.sources.layer import Layer, read_table
from podium.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)


def forecast_medal_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each country's medal share per discipline at the latest games, using earlier games.

    Writes the forecasts and ``share_forecast_errors``, which compares their error with a naive baseline that
    repeats the previous share.
    """
    output = Layer.create(spark, resolve_output_folder(spark, output_dir))
    forecasts = output.write(
        "share_forecasts",
        share_forecast.forecast(*read_medals_and_editions(spark, data_dir)),
    )
    _write_and_log_metrics(
        output,
        "share_forecast_errors",
        share_forecast.compute_forecast_errors(forecasts),
    )
    return forecasts


def predict_repeat_medal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which medallists from the second-to-last games won again at the latest games.

    Writes the predictions and ``repeat_prediction_quality``, their evaluation metrics on the held-out games.
    """
    output = Layer.create(spark, resolve_output_folder(spark, output_dir))
    predictions = repeat_medal.predict(
        *read_medals_and_editions(spark, data_dir, "countries")
    )
    saved_predictions = output.write("repeat_predictions", predictions)
    _write_and_log_metrics(
        output, "repeat_prediction_quality", repeat_medal.quality(saved_predictions)
    )
    return saved_predictions


def country_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster countries by their medal distribution across disciplines.

    ``distance`` measures how atypical a country is of its cluster. Results are deterministic for a given ``seed``.
    """
    return cluster_countries(medal_rows(spark, data_dir), clusters, seed)


def suggest_disciplines(
    spark: SparkSession, data_dir: str, limit: int = 5, neighbours: int = 20
) -> DataFrame:
    """Recommend disciplines in which a country has no medals but similar countries do.

    Returns up to ``limit`` per country, scored by the fraction of its nearest ``neighbours``' medals won there.
    """
    disciplines = read_table(spark, data_dir, "disciplines")
    return suggestions.recommend_disciplines(
        medal_rows(spark, data_dir), disciplines, limit, neighbours
    )


def _write_and_log_metrics(output: Layer, name: str, season_metrics: DataFrame) -> None:
    for row in output.write(name, season_metrics).collect():
        log.info("%s: %s", name, row.asDict())
