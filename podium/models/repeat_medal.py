"""Estimate the probability that a medallist wins again at the next games of the same season.

Each athlete's history is encoded as binary features. There are few distinct feature vectors regardless of the
number of athletes, so the logistic regression is fitted on the distinct vectors, weighted by their counts.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    first,
    lag,
    lead,
    least,
    lit,
    row_number,
    size,
    try_divide,
)

from podium.analysis.participants import exclude_teams
from podium.analysis.tally import tally_dated_medals
from podium.functions.measures import sum_columns
from podium.functions.medals import GAMES_KEY
from podium.operators.calendar import with_calendar
from podium.operators.joins import join_aggregated, union_all
from podium.sources.scratch import materialize

# Model features and the upper bound each is clipped to.
FEATURE_CAPS = {
    "extra_medals": 4,
    "golds": 3,
    "earlier_games": 4,
    "games_since_debut": 5,
    "won_last_time": 1,
}
REGULARISATION = 1e-3

_ATHLETE_KEY = ("season", "participant", "country")


def predict(
    medals_df: DataFrame, editions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the actual outcome and predicted probability for medallists at each season's second-to-last games.

    The latest games are held out. Seasons end in different years, so a separate model is trained for each season,
    using only that season's earlier outcomes.
    """
    history = materialize(
        _build_medal_history(exclude_teams(medals_df, countries), editions)
    )
    history_counts = materialize(
        history.groupBy(*history.drop("participant", "country").columns).count()
    )
    games = materialize(
        with_calendar(
            history_counts.select(*GAMES_KEY).distinct(), ["season"], "edition_year"
        )
    )

    features_df = _with_features_and_label(history_counts, games)
    games_left = col("games_left")
    feature_key = ["season", *FEATURE_CAPS]
    train_df = materialize(
        features_df.filter(games_left > 1)
        .groupBy(*feature_key, "won_again")
        .agg(*sum_columns(["count"]))
    )
    test_df = materialize(
        features_df.filter(games_left == 1).select(*feature_key).distinct()
    )
    season_filters = [
        col("season") == row.season
        for row in test_df.select("season").distinct().collect()
    ]
    probabilities = union_all(
        _fit_and_predict(train_df.filter(in_season), test_df.filter(in_season))
        for in_season in season_filters or [lit(False)]
    )
    predictions = join_aggregated(
        _with_features_and_label(history, games).filter(games_left == 1),
        probabilities,
        feature_key,
    )
    return predictions.select(*_ATHLETE_KEY, "edition_year", "won_again", "probability")


def quality(predictions: DataFrame) -> DataFrame:
    """Compute the observed repeat rate, mean predicted probability and ROC AUC for each season."""
    counts_by_score = predictions.groupBy("season", "probability").agg(
        count_if("won_again").alias("won"), count_if(~col("won_again")).alias("lost")
    )
    positives, negatives = col("won"), col("lost")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("season").orderBy("probability"))
        - negatives / 2
    )
    n_athletes = F.sum(positives + negatives)
    n_pairs = F.sum(positives) * F.sum(negatives.cast("double"))
    return (
        counts_by_score.withColumn("outranked", negatives_below)
        .groupBy("season")
        .agg(
            n_athletes.alias("athletes"),
            (F.sum(positives) / n_athletes).alias("repeat_rate"),
            (F.sum((positives + negatives) * col("probability")) / n_athletes).alias(
                "mean_probability"
            ),
            try_divide(F.sum(positives * col("outranked")), n_pairs).alias(
                "area_under_roc"
            ),
        )
    )


def _build_medal_history(athlete_medals: DataFrame, editions: DataFrame) -> DataFrame:
    """Return one row per athlete and medal-winning games, with the years of their first, previous and next win."""
    athlete_window = Window.partitionBy(*_ATHLETE_KEY).orderBy("edition_year")
    year = col("edition_year")
    return tally_dated_medals(
        athlete_medals, editions, [*_ATHLETE_KEY, "edition_year"]
    ).select(
        *_ATHLETE_KEY,
        year,
        (col("total") - 1).alias("extra_medals"),
        col("gold").alias("golds"),
        (row_number().over(athlete_window) - 1).alias("earlier_games"),
        first(year).over(athlete_window).alias("debut_year"),
        lag(year).over(athlete_window).alias("previous_win"),
        lead(year).over(athlete_window).alias("next_win"),
    )


def _with_features_and_label(history: DataFrame, games: DataFrame) -> DataFrame:
    """Add point-in-time features, the ``won_again`` label and ``games_left``."""

    def games_since(year_col: str) -> Column:
        return col("step") - array_position("calendar", col(year_col))

    calendar_cols = {
        "games_left": size("calendar") - col("step"),
        "won_again": games_since("next_win").eqNullSafe(-1),
        "games_since_debut": games_since("debut_year"),
        "won_last_time": games_since("previous_win").eqNullSafe(1).cast("int"),
    }
    capped_features = {
        name: least(name, lit(cap)) for name, cap in FEATURE_CAPS.items()
    }
    return (
        history.join(games, list(GAMES_KEY))
        .withColumns(calendar_cols)
        .withColumns(capped_features)
    )


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a count-weighted logistic regression on ``train_df`` and add predicted probabilities to ``test_df``."""
    indicators = [
        col(name) > threshold
        for name, cap in FEATURE_CAPS.items()
        for threshold in range(cap)
    ]
    features = array_to_vector(array(*indicators).cast("array<double>")).alias(
        "features"
    )
    if train_df.isEmpty():
        return test_df.withColumn("probability", lit(0.5))
    examples = train_df.select(
        features, col("won_again").cast("double").alias("label"), "count"
    )
    model = LogisticRegression(
        family="binomial", weightCol="count", regParam=REGULARISATION
    ).fit(examples)
    scored = model.transform(test_df.select("*", features))
    return scored.select(
        *test_df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
