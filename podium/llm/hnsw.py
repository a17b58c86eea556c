"""Hierarchical navigable small-world (HNSW) graphs (Malkov and Yashunin, 2018), built and searched in batches.

Vectors must be unit length and randomly ordered, so a node's level can be derived from its index: each layer
holds the first 1 / ``FANOUT`` of the nodes of the layer below. The graph is built once, and the upper layers are
snapshots taken at those sizes. A layer is an adjacency array with one row per node, padded with ``NO_NODE``.

A large cluster of near duplicates would saturate the beam of every search that reaches it. To prevent this, a near
duplicate of an earlier node gets a similarity floor: it only enters the beams of queries at least that similar to it.
"""

from typing import NamedTuple

import numpy as np

FANOUT = 16
# The last neighbour of each node is the next node, forming a ring that keeps every node reachable.
DEGREE = 2 * FANOUT + 1
NO_NODE = -1

_EF_CONSTRUCTION = 48
# Angle of the similarity floor, as a multiple of the near-duplicate threshold angle.
_FLOOR_ANGLES = 2.5
_INSERT_BATCH_SIZE = 256
_FLOATS_PER_BATCH = 1 << 21
_FLOATS_IN_CACHE = 1 << 16
_VISITS_PER_BATCH = 1 << 22
_UNEXPANDED_FLAG = 1


class Graph(NamedTuple):
    """An HNSW index: float32 ``vectors``, their similarity ``floors``, and the ``layers`` from top to bottom."""

    vectors: np.ndarray
    floors: np.ndarray
    layers: list[np.ndarray]


def build(vectors: np.ndarray, duplicate_threshold: float) -> Graph:
    """Index ``vectors``, treating a cosine similarity of at least ``duplicate_threshold`` as a near duplicate."""
    vectors, floors = vectors.astype(np.float32), np.full(
        len(vectors), -np.inf, np.float32
    )
    layer_sizes = [len(vectors)]
    while layer_sizes[0] > FANOUT:
        layer_sizes.insert(0, -(-layer_sizes[0] // FANOUT))
    links = np.full((len(vectors), DEGREE - 1), NO_NODE, np.int32)
    layers, n_inserted = [], 1
    for size in layer_sizes:
        while n_inserted < size:
            batch = np.arange(
                n_inserted, min(size, 2 * n_inserted, n_inserted + _INSERT_BATCH_SIZE)
            )
            nearest, nearest_sims = search(
                Graph(vectors, floors, [*layers, links[:n_inserted]]),
                vectors[batch],
                _EF_CONSTRUCTION,
            )
            peer_sims = vectors[batch] @ vectors[batch].T
            is_duplicate = (
                np.hstack([nearest_sims, np.tril(peer_sims, -1)]).max(axis=1)
                >= duplicate_threshold
            )
            floors[batch[is_duplicate]] = np.cos(
                min(_FLOOR_ANGLES * np.arccos(duplicate_threshold), np.pi)
            )
            peers = batch[
                _top_k_indices(
                    np.where(peer_sims >= floors[batch], peer_sims, -np.inf), FANOUT
                )
            ]
            candidates = np.hstack(
                [nearest, np.where(peers == batch[:, None], NO_NODE, peers)]
            )
            links[batch, :FANOUT] = _select_diverse_neighbours(
                vectors, batch, candidates, FANOUT
            )
            _add_reverse_links(
                vectors, links, batch, np.append(floors > -np.inf, False)
            )
            n_inserted += len(batch)
        layers.append(
            np.column_stack(
                [links[:size], (np.arange(size, dtype=np.int32) + 1) % size]
            )
        )
    return Graph(vectors, floors, layers)


def search(
    graph: Graph, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``beam_width`` approximate nearest neighbours, unordered, and their similarities."""
    batch_size = max(
        min(
            _FLOATS_IN_CACHE // (_expansions_per_step(beam_width) * DEGREE),
            _VISITS_PER_BATCH // len(graph.vectors),
        ),
        1,
    )
    results = []
    for batch in np.split(
        queries.astype(np.float32), range(batch_size, len(queries), batch_size)
    ):
        entry_points = np.zeros(len(batch), np.int32)
        for layer in graph.layers[:-1]:
            entry_points = _search_layer(graph, layer, batch, entry_points, 1)[0][:, 0]
        results.append(
            _search_layer(graph, graph.layers[-1], batch, entry_points, beam_width)
        )
    nodes, similarities = map(np.concatenate, zip(*results))
    return nodes, similarities


def _expansions_per_step(beam_width: int) -> int:
    """Return the number of nodes to expand per step, scaled so that a wider beam needs no extra steps."""
    return max(beam_width // 12, 1)


def _search_layer(
    graph: Graph,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run beam search on one layer, expanding each beam's best nodes until none are left unexpanded."""
    beams = np.zeros((len(queries), beam_width), np.int64)
    beams[:, -1:] = _pack_candidates(
        entry_points[:, None],
        _compute_similarities(graph.vectors, entry_points[:, None], queries),
    )
    # Each query has one visited flag per node, preceded by a sentinel slot for NO_NODE.
    visited = np.zeros(len(queries) * (len(links) + 1), bool)
    visited_offsets = np.arange(1, len(visited), len(links) + 1)
    visited[visited_offsets + entry_points] = True

    while len(active := np.flatnonzero((beams & _UNEXPANDED_FLAG).any(axis=1))):
        active_beams = beams[active]
        to_expand = np.sort(active_beams * (active_beams & _UNEXPANDED_FLAG), axis=1)[
            :, -_expansions_per_step(beam_width) :
        ]
        active_beams -= (
            active_beams & _UNEXPANDED_FLAG & (active_beams >= to_expand[:, :1])
        )
        neighbours = links[_unpack_nodes(to_expand)]
        neighbours[to_expand == 0] = NO_NODE
        neighbours = np.sort(neighbours.reshape(len(active), -1), axis=1)
        visited_indices = neighbours + visited_offsets[active, None]
        is_new = ~visited.take(visited_indices)
        is_new[:, 1:] &= neighbours[:, 1:] != neighbours[:, :-1]
        visited[visited_indices] = True

        neighbours = np.sort((neighbours - NO_NODE) * is_new + NO_NODE, axis=1)
        neighbours = neighbours[:, (neighbours[:, :-1].max(axis=0) == NO_NODE).sum() :]
        neighbour_sims = _compute_similarities(
            graph.vectors, neighbours, queries[active]
        )
        is_eligible = (neighbours != NO_NODE) & (
            neighbour_sims >= graph.floors.take(neighbours)
        )
        beams[active] = np.sort(
            np.hstack(
                [
                    active_beams,
                    _pack_candidates(neighbours, neighbour_sims) * is_eligible,
                ]
            ),
            axis=1,
        )[:, -beam_width:]
    return _unpack_nodes(beams), np.where(
        beams > 0, (beams >> 32).astype(np.int32).view(np.float32) - 2, -np.inf
    )


def _pack_candidates(nodes: np.ndarray, similarities: np.ndarray) -> np.ndarray:
    """Pack the similarity, node id and unexpanded flag into one integer, so that a single sort ranks a beam.

    Adding 2 makes a cosine positive, and positive floats sort like their bit patterns. An empty slot is 0.
    """
    return (similarities + 2).view(np.int32).astype(np.int64) << 32 | (
        (nodes - NO_NODE) << 1 | _UNEXPANDED_FLAG
    )


def _unpack_nodes(packed: np.ndarray) -> np.ndarray:
    return (packed.astype(np.int32) >> 1) + NO_NODE


def _add_reverse_links(
    vectors: np.ndarray,
    links: np.ndarray,
    new_nodes: np.ndarray,
    is_duplicate: np.ndarray,
) -> None:
    """Link neighbours back to new nodes. Non-duplicates limit their links to duplicates, leaving room for other edges."""
    sources = np.repeat(new_nodes, FANOUT)
    targets = links[new_nodes, :FANOUT].ravel()
    is_allowed = (
        ~is_duplicate[sources]
        | is_duplicate[targets]
        | (is_duplicate[links[targets]].sum(axis=1) < FANOUT // 2)
    )
    needs_link = (
        (targets != NO_NODE)
        & is_allowed
        & (links[targets] != sources[:, None]).all(axis=1)
    )
    order = np.argsort(targets[needs_link], kind="stable")
    sources = sources[needs_link][order]
    targets = targets[needs_link][order]
    nodes, first_indices, rows = np.unique(
        targets, return_index=True, return_inverse=True
    )
    slots = (
        (links[nodes] != NO_NODE).sum(axis=1)[rows]
        + np.arange(len(targets))
        - first_indices[rows]
    )

    max_degree = links.shape[1]
    extended_links = np.full(
        (len(nodes), max(slots.max(initial=0), max_degree) + 1), NO_NODE, np.int32
    )
    extended_links[:, :max_degree] = links[nodes]
    extended_links[rows, slots] = sources
    links[nodes] = extended_links[:, :max_degree]
    needs_pruning = extended_links[:, max_degree] != NO_NODE
    links[nodes[needs_pruning]] = _select_diverse_neighbours(
        vectors, nodes[needs_pruning], extended_links[needs_pruning], max_degree
    )


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select up to ``k`` candidates, nearest first, skipping any closer to a selected neighbour than to the node."""
    selected = np.full((len(nodes), k), NO_NODE, np.int32)
    batch_size = max(
        _FLOATS_PER_BATCH
        // (candidates.shape[1] * max(candidates.shape[1], vectors.shape[1])),
        1,
    )
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        node_sims = _compute_similarities(
            vectors, candidates[batch], vectors[nodes[batch]]
        )
        order = np.argsort(-node_sims, axis=1)[:, : 2 * DEGREE]
        ranked, node_sims = (
            np.take_along_axis(values, order, axis=1)
            for values in (candidates[batch], node_sims)
        )
        ranked_vectors = vectors[ranked]
        occludes = (
            ranked_vectors @ ranked_vectors.transpose(0, 2, 1) > node_sims[:, None, :]
        )
        keep_mask = ranked != NO_NODE
        for rank in range(ranked.shape[1] - 1):
            keep_mask[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & keep_mask[:, rank, None]
            )
        keep_indices = np.argsort(~keep_mask, axis=1, kind="stable")[:, :k]
        selected[batch] = np.take_along_axis(
            np.where(keep_mask, ranked, NO_NODE), keep_indices, axis=1
        )
    return selected


def _compute_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    dot_products = np.empty((*nodes.shape, 1), np.float32)
    batch_size = max(_FLOATS_IN_CACHE // (nodes.shape[1] * vectors.shape[1]), 1)
    for start in range(0, len(nodes), batch_size):
        batch = slice(start, start + batch_size)
        np.matmul(
            vectors.take(nodes[batch], axis=0),
            queries[batch, :, None],
            out=dot_products[batch],
        )
    return np.where(nodes == NO_NODE, -np.inf, dot_products[:, :, 0])


def _top_k_indices(similarities: np.ndarray, k: int) -> np.ndarray:
    k = min(k, similarities.shape[1])
    return np.argpartition(-similarities, k - 1, axis=1)[:, :k]
