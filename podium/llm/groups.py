"""Group linked near-duplicates into connected components, first within a task and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from podium.operators.components import connected_components
from podium.operators.joins import join_aggregated
from podium.sources.scratch import materialize


class UnionFind:
    """Vectorized union-find over the integers in ``range(size)`` that processes edges in batches.

    A task that finds many edges among n nodes only needs to emit at most n - 1: one from each node to its root.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        while True:
            src, dst = self.roots[src], self.roots[dst]
            roots_differ = src != dst
            if not roots_differ.any():
                return
            src, dst = src[roots_differ], dst[roots_differ]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes`` (node, least_id): the minimum least_id reachable via ``edges`` (node, other)."""
    components = materialize(
        nodes.select("node", "least_id").join(connected_components(edges), "node")
    )
    component_ids = components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = join_aggregated(components, component_ids, ["component"]).select(
        "node", "component_id"
    )
    return nodes.join(assignments, "node", "left").withColumn(
        "component_id", coalesce("component_id", "least_id")
    )
