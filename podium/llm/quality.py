"""Score document quality with two heuristic rules and a boosted tree model over document statistics.

The model is trained on a bounded sample of labelled documents. Scoring is a single pass with no shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from podium.llm import boosted_trees
from podium.llm.boosted_trees import BoostedTrees, BoostingParams
from podium.llm.document_stats import STATS, measure
from podium.llm.slices import map_slices

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio features as (numerator, denominator, monotonic constraint): 1 increasing, -1 decreasing, 0 unconstrained.
FEATURES = (
    ("n_fresh_words", "n_words", 1),
    ("n_doubled_words", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_symbols", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_STAT_FIELDS = ", ".join(f"{name} bigint" for name in STATS)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Train the model on at most ``max_training_rows`` of ``docs`` that have ``labels`` (doc_id, quality 0 or 1).

    Sampling uses a hash of the id, so it is deterministic. Null ids, null labels and texts below the minimum word
    count are excluded. Conflicting labels for an id resolve to the lowest, and documents are deduplicated by id.
    With no training examples, the model accepts every document.
    """
    sample = (
        labels.groupBy("doc_id")
        .agg(F.min(col("quality") > 0).alias("good"))
        .filter(col("good").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    examples = (
        map_slices(labelled, "text", _STAT_FIELDS, lambda: _compute_stat_columns)
        .filter(col("n_words") >= MIN_WORDS)
        .groupBy("doc_id", "good")
        .agg(F.min(struct(*STATS)).alias("stats"))
        .select("doc_id", "good", "stats.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = _build_features({name: examples[name].to_numpy() for name in STATS})
    monotone_constraints = [direction for _, _, direction in FEATURES]
    return boosted_trees.fit(
        features,
        examples["good"].to_numpy().astype(float),
        monotone_constraints,
        params,
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Replace ``text`` with its statistics, ``base_failed``, the model ``score`` and the ``kept`` flag.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or more than half
    of its words are in repeated windows. It is kept if it passes both rules and scores at least ``min_score``.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        stats = measure(texts)
        return [
            *(stats[name] for name in STATS),
            *_predict_quality(stats, model, min_score),
        ]

    return map_slices(
        docs,
        "text",
        f"{_STAT_FIELDS}, base_failed boolean, score double, kept boolean",
        lambda: score_batch,
    )


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``score_quality`` marks as kept."""

    def compute_keep_mask(texts: pa.Array) -> list[np.ndarray]:
        return [_predict_quality(measure(texts), model, min_score)[-1]]

    # Make the temporary column name longer than any existing one to avoid a collision.
    keep_col = "kept" + "_" * max(map(len, docs.columns))
    flagged = map_slices(
        docs, "text", f"{keep_col} boolean", lambda: compute_keep_mask, keep_column=True
    )
    return flagged.filter(keep_col).drop(keep_col)


def _compute_stat_columns(texts: pa.Array) -> list[np.ndarray]:
    stats = measure(texts)
    return [stats[name] for name in STATS]


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [stats[num] / np.maximum(stats[denom], 1) for num, denom, _ in FEATURES]
    )


def _predict_quality(
    stats: Mapping[str, np.ndarray], model: BoostedTrees, min_score: float
) -> tuple[np.ndarray, ...]:
    n_words = stats["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    score = model.probability(_build_features(stats))
    return base_failed, score, ~base_failed & (score >= min_score)
