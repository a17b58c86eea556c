"""Forecast each country's medal share in a discipline's latest games from earlier games.

The forecast is a weighted average of the previous share, the recent mean and the long-run mean. The
weights come from a ridge regression whose normal equations are aggregated per year. Cumulative sums
give each target year its own fit, trained on prior years only, in a single pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    size,
    try_divide,
    when,
)

from podium.analysis.tally import tally_dated_medals
from podium.functions.measures import coalesce_zero, share_within
from podium.functions.medals import DISCIPLINE_KEY, GAMES_KEY
from podium.operators.calendar import densify_years
from podium.sources.scratch import materialize

MIN_YEARS = 4
RECENT_YEARS = 4
# L2 penalty that shrinks the fit towards equal weights when there is little training data.
RIDGE = 0.1

_MOMENTS = {
    "xx": ("x", "x"),
    "xz": ("x", "z"),
    "zz": ("z", "z"),
    "xy": ("x", "y"),
    "zy": ("z", "y"),
}
# Moments are summed as fixed-point integers so that the weights do not depend on row order.
_FIXED_POINT_UNIT = 1e-12


def forecast(medals: DataFrame, editions: DataFrame) -> DataFrame:
    """Return previous, actual and predicted shares for countries that won in a discipline before its target year."""
    examples = materialize(_build_training_examples(medals, editions))
    prediction = (
        col("even_blend") + col("x_weight") * col("x") + col("z_weight") * col("z")
    )
    return (
        examples.filter(col("is_latest") & (col("step") >= MIN_YEARS))
        .join(_fit_weights_on_prior_years(examples), list(GAMES_KEY))
        .select(
            *DISCIPLINE_KEY,
            "country",
            "edition_year",
            "previous_share",
            col("share").alias("actual_share"),
            least(greatest(prediction, lit(0.0)), lit(1.0)).alias("predicted_share"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the sum of squared errors per season for the model and the previous-share baseline."""

    def sum_squared_errors(column: str) -> Column:
        return F.sum(F.pow(col(column) - col("actual_share"), 2))

    return forecasts.groupBy("season").agg(
        count("*").alias("forecasts"),
        sum_squared_errors("predicted_share").alias("model_error"),
        sum_squared_errors("previous_share").alias("previous_share_error"),
    )


def _build_training_examples(medals: DataFrame, editions: DataFrame) -> DataFrame:
    """Build one example per discipline, year and country with a prior medal in that discipline.

    The label ``y`` is the residual of the equal-weight average. The features ``x`` and ``z`` are the
    deviations of the previous and recent shares from the long-run share.
    """
    medal_counts = tally_dated_medals(
        medals, editions, [*DISCIPLINE_KEY, "edition_year", "country"]
    )
    shares = medal_counts.withColumn(
        "share", share_within([*DISCIPLINE_KEY, "edition_year"], "total")
    )
    history_window = Window.partitionBy(*DISCIPLINE_KEY, "country").orderBy("step")
    num_prior_years = col("step") - 1
    recent_sum = F.sum("share").over(history_window.rowsBetween(-RECENT_YEARS, -1))
    cumulative_sum = F.sum("share").over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    previous = col("previous_share")
    recent = col("recent_share")
    long_run = col("long_run_share")
    return (
        densify_years(shares, DISCIPLINE_KEY, "country", "edition_year", ["share"])
        .select(
            *DISCIPLINE_KEY,
            "country",
            "edition_year",
            "step",
            "share",
            (col("step") == size("calendar")).alias("is_latest"),
            lag("share").over(history_window).alias("previous_share"),
            try_divide(recent_sum, least(num_prior_years, lit(RECENT_YEARS))).alias(
                "recent_share"
            ),
            try_divide(cumulative_sum, num_prior_years).alias("long_run_share"),
        )
        .filter(previous.isNotNull())
        .withColumn("even_blend", (previous + recent + long_run) / 3)
        .withColumns(
            {
                "x": previous - long_run,
                "z": recent - long_run,
                "y": col("share") - col("even_blend"),
            }
        )
    )


def _fit_weights_on_prior_years(examples: DataFrame) -> DataFrame:
    products = {
        name: (col(a) * col(b) / _FIXED_POINT_UNIT).cast("bigint")
        for name, (a, b) in _MOMENTS.items()
    }
    yearly_moments = examples.groupBy(*GAMES_KEY).agg(
        *(
            F.sum(when(~col("is_latest"), product)).alias(name)
            for name, product in products.items()
        )
    )
    prior_years = (
        Window.partitionBy("season")
        .orderBy("edition_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    xx, xz, zz, xy, zy = (
        coalesce_zero(F.sum(name).over(prior_years)) * _FIXED_POINT_UNIT
        for name in _MOMENTS
    )
    xx, zz = xx + RIDGE, zz + RIDGE
    determinant = xx * zz - xz * xz
    return yearly_moments.select(
        *GAMES_KEY,
        ((zz * xy - xz * zy) / determinant).alias("x_weight"),
        ((xx * zy - xz * xy) / determinant).alias("z_weight"),
    )
