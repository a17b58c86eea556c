import struct
from collections import Counter, defaultdict
from math import log1p

import pytest
import xxhash
from pyspark.sql.functions import col, least, lit, repeat

from podium.llm import jobs
from podium.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows

# Document count per source, ordered by the code points of the source name.
SOURCES = {"": 5, "B": 900, "a": 300, "é": 40, "\uffff": 200, "😀": 70, None: 150}
ROWS = [
    (1000 * source_index + n, "w " * (1 + n * 37 % 90), None, source)
    for source_index, (source, count) in enumerate(SOURCES.items())
    for n in range(count)
] + [
    (-1 - n, text, None, "a")
    for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 20_000])
]


def size_of(text):
    return len((text or "").encode().split())


def reference_targets(sizes, weights, total):
    capped = set()
    while True:
        scale = (total - sum(2 * sizes[name] for name in capped)) / sum(
            weights[name] for name in sizes.keys() - capped
        )
        if not (
            over_cap := {
                name
                for name in sizes.keys() - capped
                if scale * weights[name] > 2 * sizes[name]
            }
        ):
            return {
                name: 2.0 * sizes[name] if name in capped else scale * weights[name]
                for name in sizes
            }
        capped |= over_cap


def reference_copies(sizes, target):
    """Return copies per document, sampling in Pareto rank order while that brings the source closer to its target."""
    base_copies, remainder = divmod(target, sum(sizes.values()))
    weighted_size = sum(size * log1p(size) for size in sizes.values())

    def compute_pareto_rank(doc_id):
        hashed = 42
        for value in (
            struct.pack("<i", 0),
            struct.pack("<q", doc_id),
            struct.pack("<q", sizes[doc_id]),
        ):
            hashed = xxhash.xxh64_intdigest(value, hashed)
        uniform = ((hashed >> 12) + 0.5) / 2**52
        inclusion_prob = min(remainder * log1p(sizes[doc_id]) / weighted_size, 1)
        return uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob

    copies = dict.fromkeys(sizes, int(base_copies))
    cumulative_size = 0
    for doc_id in sorted(
        (doc_id for doc_id in sizes if remainder and sizes[doc_id]),
        key=compute_pareto_rank,
    ):
        copies[doc_id] += cumulative_size + sizes[doc_id] / 2 <= remainder
        cumulative_size += sizes[doc_id]
    return copies


def test_job_matches_full_sort_reference(spark, tmp_path):
    sizes_by_source = defaultdict(dict)
    for doc_id, text, _, source in ROWS:
        sizes_by_source[source][doc_id] = size_of(text)
    totals = {
        source: sum(doc_sizes.values()) for source, doc_sizes in sizes_by_source.items()
    }
    targets = reference_targets(
        totals, dict(zip(SOURCES, [3, 1, 2] * 3)), 1.5 * sum(totals.values())
    )
    expected = [
        (
            doc_id,
            doc_sizes[doc_id],
            totals[source],
            targets[source],
            copies * doc_sizes[doc_id],
            source,
            copies,
        )
        for source, doc_sizes in sizes_by_source.items()
        for doc_id, copies in reference_copies(doc_sizes, targets[source]).items()
    ]

    assert_same_rows(
        jobs.source_mix(spark, write_corpus(tmp_path, documents=ROWS)), expected
    )
    assert {row[-1] for row in expected} == {0, 1, 2}
    for source, doc_sizes in sizes_by_source.items():
        sampled_size = sum(row[4] for row in expected if row[5] == source)
        assert abs(sampled_size - targets[source]) <= max(doc_sizes.values()) / 2


def test_samples_documents_in_proportion_to_importance(spark):
    size = lit([1, 4, 40])[(col("id") % 3).cast("int")]
    docs = spark.range(9000).select(
        col("id").alias("doc_id"), repeat(lit("w "), size).alias("text")
    )
    config = MixConfig(volume=41.7 / 45, importance=lambda size: least(size, lit(10)))

    rates = (
        allocate_copies(docs.withColumn("source", lit("s")), config)
        .groupBy("size")
        .avg("copies")
        .collect()
    )

    assert dict(rates) == pytest.approx({1: 0.1, 4: 0.4, 40: 1.0}, abs=0.02)


def test_mix_upsamples_rows_by_source_weight_and_preserves_columns(spark):
    rows = [
        (1, "a b", "en", "kept"),
        (1, "a b", "en", "kept"),
        (None, "c", None, None),
        (3, "d e f g", "de", "other"),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", [*rows, (4, None, None, "blank")]),
        "size",
        "copies",
        "row",
        "rank",
    )

    mixed = mix_sources(
        docs, MixConfig({"kept": 1, None: 1, "blank": 1}, volume=10, max_copies=3)
    )

    assert mixed.columns == docs.columns
    assert Counter(row[:4] for row in mixed.collect()) == {rows[0]: 6, rows[2]: 3}


@pytest.mark.parametrize(
    "options",
    [{"weights": ()}, {"weights": {"a": -1}}, {"volume": -1}, {"max_copies": 0}],
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
