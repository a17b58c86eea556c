import random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from podium.llm import jobs
from podium.llm.groups import UnionFind
from podium.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from tests.llm.corpus import (
    reference_components,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, make_dataframe


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_job_matches_all_pairs_comparison(spark, texts, texts_dir):
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_components(range(len(texts)), within(fingerprints, 4))

    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, (value, component) in enumerate(zip(fingerprints, components))
    ]
    assert_same_rows(jobs.simhash_duplicates(spark, texts_dir), expected)
    assert len(set(components)) < len(texts)


@pytest.mark.parametrize("distance, tile_size", [(4, 1024), (4, 16), (2, 64)])
def test_connected_components_match_brute_force_for_any_tile_size(
    spark, distance, tile_size
):
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(100)]
    fingerprints += [fingerprints[0] ^ rng.getrandbits(18) for _ in range(500)]
    for _ in range(600):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice(fingerprints[1:100] + fingerprints[600:]) ^ flip_mask
        )
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    edges = find_near_duplicate_edges(
        make_dataframe(spark, [(value,) for value in signed], "node bigint"),
        distance,
        tile_size,
    ).collect()

    union_find = UnionFind(len(fingerprints))
    index_by_node = {value: i for i, value in enumerate(signed)}
    union_find.unite(
        *np.array([[index_by_node[node] for node in edge] for edge in edges]).T
    )
    assert union_find.roots.tolist() == reference_components(
        range(len(fingerprints)), within(fingerprints, distance)
    )
    assert len(edges) < 6 * len(fingerprints)


@given(
    st.sets(st.integers(0, 63), max_size=4),
    st.sampled_from([0, 10**3, 10**6, 10**8, 10**11]),
)
def test_near_duplicates_share_blocking_key_at_any_corpus_size(
    flipped_bits, n_fingerprints
):
    masks = block_masks(4, n_fingerprints).view(np.uint64)

    assert (masks & np.uint64(sum(1 << bit for bit in flipped_bits)) == 0).any()
    assert 2 ** np.bitwise_count(masks).mean() >= n_fingerprints


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose("original", 3000)
    expected = [(2, text), (5, None), (7, "repeated row"), (None, "without an id")]
    duplicates = [
        (3, text.replace("a", "A")),
        (4, f"{text} more"),
        (6, " "),
        (7, "repeated row"),
    ]
    docs = with_conflicting_columns(
        table(spark, "documents", duplicates + expected),
        "fingerprint",
        "component_id",
        "row",
        "key",
    )

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)
