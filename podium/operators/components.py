"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from podium.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the undirected ``edges`` (node, other), both bigint.

    Each iteration merges every node into its minimum neighbour, itself included. The first iteration
    compares raw node IDs, which immediately resolves any star centred on its minimum node. Later iterations
    compare a hash with a new salt each time, so even a long chain shrinks by a constant factor and the
    iteration count is logarithmic in component size. Each component is labelled with one of its node IDs.

    Each iteration materializes only the remaining edges and releases those of the previous iteration.
    """
    mappings = []
    edges = materialize(edges.select("node", "other").distinct())
    while not edges.isEmpty():
        mappings.append(materialize(_find_merge_targets(edges, salt=len(mappings))))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        release(previous_edges)
    if not mappings:
        return edges.select("node", col("node").alias("component"))

    release(edges)
    components = mappings.pop()
    for mapping in reversed(mappings):
        later_mapping = components.toDF("component", "later_component")
        components = mapping.join(later_mapping, "component", "left").select(
            "node", coalesce("later_component", "component").alias("component")
        )
    return components


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    endpoints = array("node", "other")
    candidates = edges.select(
        endpoints.alias("ends"), explode(endpoints).alias("node")
    ).withColumn("choice", explode("ends"))
    sort_key = xxhash64("choice", lit(salt)) if salt else col("choice")
    return candidates.groupBy("node").agg(min_by("choice", sort_key).alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    endpoints = ("component", "other_component")
    return (
        edges.join(mapping, "node")
        .join(mapping.toDF("other", "other_component"), "other")
        .select(greatest(*endpoints).alias("node"), least(*endpoints).alias("other"))
        .filter(col("node") != col("other"))
        .distinct()
    )
