"""Compute shortest-path hop counts from the roots of many directed graphs.

One join per hop would need a Spark job for every edge on the longest path. Instead, each task searches as
far as it can locally, over either a whole small graph or one slice (range partition) of a large graph.
Slices exchange their frontier nodes until the depths converge. Each iteration reads only the slices with
unexpanded nodes and writes only the paths it found.
"""

import heapq
import math
from collections import defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id, struct, when

from podium.operators.joins import semi_join, anti_join, union_all
from podium.sources.scratch import materialize, release

EDGES_PER_TASK = 1_000_000

_NODE_KEY = ["graph", "node"]
_SLICE_KEY = ["graph", "slice"]
# A path to a node. ``followed`` is true once the node's outgoing edges have been expanded at that depth.
_PATHS_SCHEMA = (
    "graph string, node string, depth int, via string, followed boolean, slice int"
)
_TABLES_PER_MERGE = 4


def hops_from_roots(
    nodes: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (graph, node, depth, via) for each row of ``nodes`` (graph, node, is_root, targets).

    ``via`` is the node's smallest predecessor on a shortest path from a root. Both ``via`` and ``depth``
    are null for unreachable nodes. Targets that are not nodes of the same graph are ignored.
    """
    nodes = materialize(nodes)
    edges = nodes.select(*_NODE_KEY, explode("targets").alias("target"))
    edges = materialize(
        edges.join(
            nodes.select(_NODE_KEY).toDF("graph", "target"),
            ["graph", "target"],
            "left_semi",
        )
    )
    roots = nodes.filter("is_root").select(
        *_NODE_KEY, lit(0).alias("depth"), lit(False).alias("followed")
    )

    large_graphs = edges.groupBy("graph").count().filter(col("count") > edges_per_task)
    paths = []
    if large_graph_edge_count := large_graphs.agg(F.sum("count")).first()[0]:
        num_slices = math.ceil(large_graph_edge_count / edges_per_task)
        paths.append(
            _search_in_slices(
                *(semi_join(df, large_graphs, ["graph"]) for df in (edges, roots)),
                num_slices,
            )
        )
        edges, roots = (anti_join(df, large_graphs, ["graph"]) for df in (edges, roots))
    edges, roots = (
        df.withColumns({"slice": lit(0), "target_slice": lit(0)})
        for df in (edges, roots)
    )
    paths.append(
        edges.groupBy(_SLICE_KEY)
        .cogroup(roots.groupBy(_SLICE_KEY))
        .applyInArrow(_expand_paths, _PATHS_SCHEMA)
    )
    return nodes.select(_NODE_KEY).join(
        union_all(paths).select(*_NODE_KEY, "depth", "via"), _NODE_KEY, "left"
    )


def _search_in_slices(links: DataFrame, roots: DataFrame, num_slices: int) -> DataFrame:
    # Similarly named nodes tend to be adjacent, so range partitioning cuts fewer edges than hash partitioning.
    partitioned = materialize(
        links.repartitionByRange(num_slices, *_NODE_KEY).withColumn(
            "slice", spark_partition_id()
        )
    )
    node_slices = materialize(partitioned.select(*_NODE_KEY, "slice").distinct())
    links = _materialize_by_slice(
        partitioned.join(
            node_slices.toDF("graph", "target", "target_slice"),
            ["graph", "target"],
            "left",
        )
    )
    tables = [
        latest_paths := _materialize_by_slice(
            roots.join(node_slices, _NODE_KEY, "left").withColumn(
                "via", lit(None).cast("string")
            )
        )
    ]
    release(partitioned, node_slices)

    for iteration in count(1):
        active_slices = (
            latest_paths.filter("NOT followed AND slice IS NOT NULL")
            .select("slice")
            .distinct()
            .collect()
        )
        if not active_slices:
            release(links)
            return _keep_shortest_paths(union_all(tables))
        _compact_recent_tables(tables, iteration)
        is_active = col("slice").isin([row.slice for row in active_slices])
        known_paths = _keep_shortest_paths(union_all(tables).filter(is_active)).groupBy(
            _SLICE_KEY
        )
        latest_paths = _materialize_by_slice(
            links.filter(is_active)
            .groupBy(_SLICE_KEY)
            .cogroup(known_paths)
            .applyInArrow(_expand_paths, _PATHS_SCHEMA)
        )
        tables.append(latest_paths)


def _materialize_by_slice(df: DataFrame) -> DataFrame:
    return materialize(df.hint("rebalance", "slice"), partition_by="slice")


def _compact_recent_tables(tables: list[DataFrame], iteration: int) -> None:
    """Apply tiered compaction in place to limit both the number of tables and write amplification."""
    while iteration % _TABLES_PER_MERGE == 0:
        recent = tables[-_TABLES_PER_MERGE:]
        tables[-_TABLES_PER_MERGE:] = [
            _materialize_by_slice(_keep_shortest_paths(union_all(recent)))
        ]
        release(*recent)
        iteration //= _TABLES_PER_MERGE


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    min_depth = F.min("depth")
    shortest_path = F.min(when(col("via").isNotNull(), struct("depth", "via")))
    min_expanded_depth = F.min(when(col("followed"), col("depth")))
    return paths.groupBy(*_NODE_KEY, "slice").agg(
        min_depth.alias("depth"),
        when(min_depth > 0, shortest_path["via"]).alias("via"),
        min_expanded_depth.eqNullSafe(min_depth).alias("followed"),
    )


def _expand_paths(key: tuple, links: pa.Table, known: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm from the unexpanded ``known`` paths; return those and the paths found."""
    adjacency = defaultdict(list)
    for node, target in zip(links["node"].to_numpy(), links["target"].to_numpy()):
        adjacency[node].append(target)
    depths = dict(zip(known["node"].to_numpy(), known["depth"].to_pylist()))
    predecessors = {}
    frontier = known["node"].to_numpy()[~known["followed"].to_numpy()]
    queue = sorted((depths[node], node) for node in frontier)
    while queue:
        depth, node = heapq.heappop(queue)
        for target in adjacency.get(node, ()) if depth == depths[node] else ():
            if depth + 1 < depths.get(target, math.inf):
                depths[target], predecessors[target] = depth + 1, node
                heapq.heappush(queue, (depth + 1, target))
            elif depth + 1 == depths[target]:
                predecessors.setdefault(target, node)
    reached = list({*frontier, *predecessors})
    current_slice = key[1].as_py()
    node_slices = dict(
        zip(links["target"].to_numpy(), links["target_slice"].to_pylist())
    )
    return pa.table(
        {
            "graph": pa.repeat(key[0], len(reached)),
            "node": pa.array(reached, pa.string()),
            "depth": pa.array([depths[node] for node in reached], pa.int32()),
            "via": pa.array([predecessors.get(node) for node in reached], pa.string()),
            "followed": pa.array([node in adjacency for node in reached], pa.bool_()),
            "slice": pa.array(
                [node_slices.get(node, current_slice) for node in reached], pa.int32()
            ),
        }
    )
