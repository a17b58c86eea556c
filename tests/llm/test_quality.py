from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from podium.llm import boosted_trees, jobs
from podium.llm.boosted_trees import BoostingParams
from podium.llm.document_stats import measure
from podium.llm.quality import score_quality, filter_by_quality, train_quality_model
from podium.llm.tables import read_corpus
from tests.llm.corpus import generate_prose, table, with_conflicting_columns
from tests.support.tables import assert_same_rows

BASE_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_stats(text):
    content = (text or "").encode()
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(content.count, b"#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é#\n\r\v\u00a0😀") | st.text("a \n"),
        min_size=1,
        max_size=5,
    )
)
def test_document_stats_match_reference(texts):
    stats = measure(pa.array(texts, pa.string()))

    assert list(zip(*(stats[name].tolist() for name in BASE_STATS))) == list(
        map(plain_stats, texts)
    )


def test_job_applies_base_rules(spark, texts, texts_dir):
    actual = jobs.quality_verdicts(spark, texts_dir).collect()

    stats = map(plain_stats, texts)
    expected = [
        (doc_id, *counts, counts[0] < 50 or 2 * counts[-1] > counts[0])
        for doc_id, counts in enumerate(stats)
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(row.kept == (not row.base_failed and row.score >= 0.5) for row in actual)


def test_model_is_accurate_on_held_out_documents(spark, large_dir):
    docs, labels = (
        read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0

    model = train_quality_model(
        docs, labels.filter(~is_held_out), max_training_rows=1500
    )

    scored = score_quality(
        docs.join(labels.filter(is_held_out), "doc_id"), model
    ).filter("n_words >= 50")
    pass_rates = dict(
        scored.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.03


def test_score_is_monotonic_in_constrained_features():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    signal = (
        np.sin(9 * features[:, 0])
        + 2 * features[:, 0]
        - 2 * features[:, 1]
        + np.sin(9 * features[:, 2])
    )
    labels = (signal + rng.normal(0, 0.3, 2000) > 0).astype(float)

    def compute_score_deltas(model, feature_index):
        grid = np.repeat(features[:50], 100, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 100), 50)
        return np.diff(model.log_odds(grid).reshape(50, 100))

    unconstrained, constrained = (
        boosted_trees.fit(features, labels, monotone, BoostingParams())
        for monotone in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        compute_score_deltas(unconstrained, 0).min() < -0.1
        and compute_score_deltas(constrained, 2).min() < -0.1
    )
    assert (
        compute_score_deltas(constrained, 0).min() >= -1e-12
        and compute_score_deltas(constrained, 1).max() <= 1e-12
    )
    assert ((constrained.probability(features) > 0.5) == labels).mean() > 0.8


def test_training_ignores_unusable_labels_and_filter_preserves_passing_rows(spark):
    passing_rows = [
        (1, generate_prose(1, 50)),
        (1, generate_prose(1, 50)),
        (None, generate_prose(2, 80)),
    ]
    rows = [
        *passing_rows,
        (3, generate_prose(3, 49)),
        (4, None),
        (5, "again and " * 40),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", rows), "kept", "good", "n_words"
    )
    labels = table(spark, "labels", [(None, 0), (1, None), (3, 0), (3, 1), (99, 0)])

    filtered = filter_by_quality(docs, train_quality_model(docs, labels))

    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id", "text", "kept"),
        [(*row, "clash") for row in passing_rows],
    )
