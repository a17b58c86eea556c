"""Cluster near-duplicates using SimHash fingerprints and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When split into b blocks, two fingerprints within Hamming distance d match on at least b - d blocks. Each combination
of b - d blocks is used as a join key, so every near-duplicate pair shares a bucket, where its distance is verified.

Fingerprints are deduplicated first. The block count grows with the corpus so that unrelated fingerprints rarely
share a bucket, and skewed buckets are split into tiles that are compared in separate tasks.
Neither optimization changes the result. Tasks emit a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from podium.llm.groups import UnionFind, with_component_ids
from podium.llm.slices import (
    bounded_ranges,
    value_lengths,
    map_slices,
    sizes_to_offsets,
)
from podium.operators.joins import join_aggregated
from podium.sources.scratch import materialize

BITS = 64
SEED = 42

_MAX_KEY_BLOCKS = 6
_SHINGLES_PER_BATCH = 65_535
_MEMBERS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 19


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in more than half
    of the shingles' XXH64 hashes, so ties give 0. Text shorter than ``shingle_words`` forms a single shingle; text
    with no words has fingerprint 0, which is matched like any other. ``component_id`` is the minimum doc_id in the
    connected component, where edges join fingerprints within Hamming distance ``max_distance``. It is null only if
    every doc_id in the component is null.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        fingerprints = [
            _compute_fingerprint(text or b"", shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.frombuffer(b"".join(fingerprints), "<i8")]

    hashed_docs = materialize(
        map_slices(
            docs.select("doc_id", "text"),
            "text",
            "fingerprint bigint",
            lambda: compute_fingerprints,
        )
    )
    nodes = materialize(
        hashed_docs.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("least_id")
        )
    )
    components = with_component_ids(
        nodes, find_near_duplicate_edges(nodes, max_distance, tile_size)
    )
    components = components.select(col("node").alias("fingerprint"), "component_id")
    return join_aggregated(hashed_docs, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum doc_id in each ``simhash_groups`` component, unchanged.

    Rows with the same id and text are deduplicated. Different texts that share an id, including a null id, cannot
    be distinguished: all are kept if any of them is the representative of its component.
    """
    components = simhash_groups(docs, shingle_words, max_distance)
    representatives = materialize(
        components.filter(col("doc_id").eqNullSafe(col("component_id"))).select(
            "component_id"
        )
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("content")
    )
    # A struct key makes the join null-safe and lets the window reuse the join's shuffle.
    keyed_docs = keyed_docs.withColumn("key", struct("doc_id"))
    representatives = representatives.select(
        struct(col("component_id").alias("doc_id")).alias("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "content").orderBy("content")
    )
    ranked_docs = keyed_docs.join(representatives, "key", "left_semi").withColumn(
        "repeat_no", row_number
    )
    return ranked_docs.filter(col("repeat_no") == 1).select("row.*")


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return (node, other) edges between the distinct fingerprints in the ``node`` column.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = block_masks(max_distance, nodes.count())
    bucketed_nodes = nodes.select("node", explode(lit(masks)).alias("mask")).select(
        "node", xxhash64("mask", col("node").bitwiseAND(col("mask"))).alias("bucket")
    )
    candidate_buckets = (
        bucketed_nodes.groupBy("bucket").count().filter(col("count") > 1)
    )
    candidate_buckets = candidate_buckets.select(
        "bucket", ceil(col("count") / tile_size).alias("n_tiles")
    )
    tiles = materialize(
        join_aggregated(bucketed_nodes, candidate_buckets, ["bucket"])
        .withColumn("tile", pmod(xxhash64("node"), col("n_tiles")))
        .repartition("bucket", "tile")
        .groupBy("bucket", "tile", "n_tiles")
        .agg(collect_list("node").alias("members"))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in bounded_ranges(
                value_lengths(batch["members"]), _MEMBERS_PER_BATCH
            ):
                yield _find_spanning_edges(
                    batch["members"][start:end],
                    batch["others"][start:end],
                    max_distance,
                )

    return _build_tile_pairs(tiles).mapInArrow(
        verify_candidates, "node bigint, other bigint"
    )


def block_masks(max_distance: int, n_fingerprints: int) -> np.ndarray:
    """Return one bitmask per block combination, using the fewest blocks whose key space covers ``n_fingerprints``."""
    if not 0 <= max_distance <= BITS - _MAX_KEY_BLOCKS:
        raise ValueError(
            f"the distance must be from 0 to {BITS - _MAX_KEY_BLOCKS} bits"
        )
    n_key_blocks = 1
    while (
        n_key_blocks < _MAX_KEY_BLOCKS
        and 2 ** (BITS * n_key_blocks / (n_key_blocks + max_distance)) < n_fingerprints
    ):
        n_key_blocks += 1
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(range(BITS), n_key_blocks + max_distance)
    ]
    return np.array(
        [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)],
        np.uint64,
    ).view(np.int64)


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Pair each tile with itself and with every later tile in its bucket, returning (members, others)."""
    tile = col("tile")
    last_tile = col("n_tiles") - 1
    left_tiles = tiles.filter(tile < last_tile).select(
        "bucket",
        tile.alias("first"),
        explode(sequence(tile + 1, last_tile)).alias("second"),
        "members",
    )
    right_tiles = tiles.filter(tile > 0).select(
        "bucket",
        explode(sequence(lit(0), tile - 1)).alias("first"),
        tile.alias("second"),
        col("members").alias("others"),
    )
    cross_tile_pairs = left_tiles.join(
        right_tiles, ["bucket", "first", "second"]
    ).select("members", "others")
    return tiles.select("members", col("members").alias("others")).unionByName(
        cross_tile_pairs
    )


def _find_spanning_edges(
    left_tiles: pa.Array, right_tiles: pa.Array, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the matches in the tile pairs, vectorizing over pairs of the same shape."""
    fingerprints, node_indices = np.unique(
        np.concatenate([left_tiles.flatten(), right_tiles.flatten()]),
        return_inverse=True,
    )
    shapes = np.stack([value_lengths(left_tiles), value_lengths(right_tiles)])
    starts = sizes_to_offsets(shapes.ravel())[:-1].reshape(shapes.shape)
    forest = UnionFind(len(fingerprints))
    for left_size, right_size in np.unique(shapes, axis=1).T.tolist():
        same_shape_rows = np.flatnonzero(
            (shapes[0] == left_size) & (shapes[1] == right_size)
        )
        batch_size = max(_PAIRS_PER_BATCH // (left_size * right_size), 1)
        for rows in np.split(
            same_shape_rows, range(batch_size, len(same_shape_rows), batch_size)
        ):
            left = node_indices[starts[0, rows, None] + np.arange(left_size)]
            right = node_indices[starts[1, rows, None] + np.arange(right_size)]
            distances = np.bitwise_count(
                (fingerprints[left][:, :, None] ^ fingerprints[right][:, None, :]).view(
                    np.uint64
                )
            )
            row, left_idx, right_idx = np.nonzero(distances <= max_distance)
            forest.unite(left[row, left_idx], right[row, right_idx])
    is_non_root = forest.roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {
            "node": fingerprints[is_non_root],
            "other": fingerprints[forest.roots[is_non_root]],
        }
    )
