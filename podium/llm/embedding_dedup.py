"""Cluster near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated first, then each label is hash-partitioned into shards of bounded size. The task that
builds a shard's graph also queries it with the shard's own vectors. If the label has several shards, the graphs are
stored and each shard pair is searched in its own task. Tasks emit link counts and a spanning forest, not every match.

A label with s shards needs s(s - 1) / 2 cross-shard searches, so keep labels granular enough that s is in the hundreds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from podium.functions.measures import coalesce_zero
from podium.llm import hnsw
from podium.llm.groups import UnionFind, with_component_ids
from podium.llm.slices import value_lengths, sizes_to_offsets
from podium.llm.vector_shard import SearchConfig, VectorShard
from podium.operators.joins import join_aggregated
from podium.sources.scratch import materialize

_VECTOR_SPACE_KEY = ["label", "dimensions"]
_FLOATS_PER_SHARD = 1 << 22


def cluster_embeddings(
    embeddings: DataFrame,
    config: SearchConfig = SearchConfig(),
    shard_size: int = 16_384,
) -> DataFrame:
    """Return (vec_id, n_links, component_id) for every row of ``embeddings`` (vec_id, embedding, label).

    Two rows are linked if they share a label and dimension and their double-precision cosine similarity meets the
    threshold. Rows with a null label, or a vector that is null, empty, zero or contains a null or non-finite value,
    are never linked. Identical vectors are linked, including duplicate rows. ``n_links`` counts the other directly
    linked rows; ``component_id`` is the minimum vec_id in the connected component, and null only if all its ids are.
    """
    vector = col("vector")
    # Upcast floats to doubles only inside tasks, which halves the shuffle size.
    precision = (
        "float" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "double"
    )
    df = embeddings.select(
        "vec_id", "label", col("embedding").cast(f"array<{precision}>").alias("vector")
    )
    content_hash = struct(
        *(xxhash64(lit(seed), "label", vector).alias(f"hash_{seed}") for seed in (1, 2))
    )
    df = df.withColumn("content", content_hash)
    nodes = materialize(
        df.filter(isnotnull("label") & _is_finite_nonzero(vector))
        .groupBy("label", "content", vector)
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size(vector)}
        )
    )
    graphs = materialize(_build_and_search_graphs(nodes, shard_size, config))
    matches = graphs.filter(col("n_links") > 0).select("node", "n_links", "other")
    matches = matches.unionByName(materialize(_search_other_shards(graphs, config)))

    edges = matches.filter(col("node") != col("other"))
    components = with_component_ids(
        nodes.select("node", "least_id", "content", "copies"), edges
    )
    components = components.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    return df.join(components, "content", "left").select(
        "vec_id",
        (coalesce_zero("n_links") + coalesce_zero(col("copies") - 1)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )


def _build_and_search_graphs(
    nodes: DataFrame, shard_size: int, config: SearchConfig
) -> DataFrame:
    """Index and search each shard, returning every node's shard, ``slot`` and within-shard ``n_links`` and ``other``.

    ``vector``, ``floor`` and ``neighbours`` (bottom layer first) are null unless needed for a cross-shard search.
    """
    capacity = least(lit(shard_size), ceil(_FLOATS_PER_SHARD / col("dimensions")))
    spaces = nodes.groupBy(*_VECTOR_SPACE_KEY).agg(
        ceil(count("*") / capacity).alias("n_shards"), F.min("node").alias("space")
    )
    sharded = join_aggregated(nodes, spaces, _VECTOR_SPACE_KEY).select(
        "space",
        "n_shards",
        pmod("content.hash_1", "n_shards").alias("shard"),
        "node",
        "copies",
        "vector",
        col("content.hash_2").alias("slot"),
    )

    def build_and_search(members: pa.Table) -> pa.Table:
        members = members.sort_by("slot")
        vectors = _normalize_vectors(members)
        graph = hnsw.build(vectors, config.threshold)
        matches = _find_shard_matches(VectorShard(vectors, graph, config), members)
        index = {
            "vector": members["vector"],
            "floor": pa.array(graph.floors),
            "neighbours": _serialize_layers(graph.layers),
        }
        if members["n_shards"][0].as_py() == 1:
            index = {
                name: pa.nulls(len(members), values.type)
                for name, values in index.items()
            }
        return pa.table(
            {name: members[name] for name in members.column_names} | index | matches
        )

    new_fields = StructType.fromDDL(
        "floor float, neighbours array<int>, n_links bigint, other bigint"
    )
    return sharded.groupBy("space", "shard").applyInArrow(
        build_and_search, StructType([*sharded.schema, *new_fields])
    )


def _search_other_shards(graphs: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the linked nodes for each shard pair, querying the higher-numbered shard's graph with the lower one."""
    shard = col("shard")
    last_shard = col("n_shards") - 1
    pair_keys = ["space", "asked", "asking"]
    node_columns = ["slot", "node", "copies", "vector"]
    index_columns = ["floor", "neighbours"]
    lower_shard = explode(sequence(lit(0), shard - 1))
    higher_shard = explode(sequence(shard + 1, last_shard))
    members = graphs.filter(shard > 0).select(
        "space", shard, lower_shard, *node_columns, *index_columns
    )
    queries = graphs.filter(shard < last_shard).select(
        "space", higher_shard, shard, *node_columns
    )

    def search_shard_pair(members: pa.Table, queries: pa.Table) -> pa.Table:
        members = members.sort_by("slot")
        vectors = _normalize_vectors(members)
        layers = _deserialize_layers(members["neighbours"].combine_chunks())
        graph = hnsw.Graph(
            vectors.astype(np.float32), members["floor"].to_numpy(), layers
        )
        matches = _find_shard_matches(
            VectorShard(vectors, graph, config), members, queries.sort_by("slot")
        )
        return pa.table(matches).filter(matches["n_links"] > 0)

    return (
        members.toDF(*pair_keys, *node_columns, *index_columns)
        .groupBy(*pair_keys)
        .cogroup(queries.toDF(*pair_keys, *node_columns).groupBy(*pair_keys))
        .applyInArrow(search_shard_pair, "node bigint, n_links bigint, other bigint")
    )


def _find_shard_matches(
    shard: VectorShard, members: pa.Table, queries: pa.Table | None = None
) -> dict[str, np.ndarray]:
    """Return each ``node``, its ``n_links`` and its component's minimum node, ``other``. Queries default to members."""
    is_self_join = queries is None
    tables = [members] if is_self_join else [members, queries]
    nodes, copies = (
        np.concatenate([table[name].to_numpy() for table in tables])
        for name in ("node", "copies")
    )
    union_find = UnionFind(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for query_idx, match_idx in shard.links(
        shard.vectors if is_self_join else _normalize_vectors(queries), is_self_join
    ):
        query_idx = query_idx + len(nodes) - len(tables[-1])
        np.add.at(n_links, query_idx, copies[match_idx])
        np.add.at(n_links, match_idx, copies[query_idx])
        union_find.unite(query_idx, match_idx)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, union_find.roots, nodes)
    return {"node": nodes, "n_links": n_links, "other": min_nodes[union_find.roots]}


def _serialize_layers(layers: list[np.ndarray]) -> pa.Array:
    node_idx = np.concatenate([np.arange(len(layer)) for layer in reversed(layers)])
    neighbours = np.concatenate(layers[::-1])[
        np.argsort(node_idx, kind="stable")
    ].ravel()
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(node_idx) * hnsw.DEGREE).astype(np.int32),
        neighbours,
    )


def _deserialize_layers(neighbours: pa.Array) -> list[np.ndarray]:
    rows = neighbours.flatten().to_numpy().reshape(-1, hnsw.DEGREE)
    levels = value_lengths(neighbours) // hnsw.DEGREE
    row_offsets = sizes_to_offsets(levels)[:-1]
    return [
        rows[row_offsets[levels > level] + level]
        for level in reversed(range(levels.max()))
    ]


def _normalize_vectors(shard: pa.Table) -> np.ndarray:
    vectors = (
        shard["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(shard), -1)
        .astype(np.float64)
    )
    # Scale by the maximum absolute value first to avoid overflow or underflow when squaring.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
