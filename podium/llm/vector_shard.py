"""Range search within one shard: find the vectors whose cosine similarity to each query meets a threshold."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from podium.llm import hnsw

_PAIRS_PER_BATCH = 1 << 20
# Graph search uses float32. Candidates that meet the threshold within this tolerance are verified in float64.
_ROUNDING_TOLERANCE = 1e-4
# A query's neighbourhood is dense if over a quarter of the initial beam is within this multiple of the threshold angle.
_NEIGHBOURHOOD_ANGLE_FACTOR = 1.5


@dataclass(frozen=True)
class SearchConfig:
    """Range search settings.

    The beam width is doubled until ``audit_queries`` sampled queries, and as many synthetic ones, reach ``min_recall``.
    """

    threshold: float = 0.93
    beam: int = 48
    min_recall: float = 0.98
    audit_queries: int = 256

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.beam > 0 and self.audit_queries > 0):
            raise ValueError(
                "the threshold must be above 0 and at most 1; beam and audit must be positive"
            )


class VectorShard:
    """A shard of L2-normalized float64 ``vectors`` and their HNSW ``graph``."""

    def __init__(self, vectors: np.ndarray, graph: hnsw.Graph, config: SearchConfig):
        self.vectors = vectors
        self.graph = graph
        self.search = config

    def links(
        self, queries: np.ndarray, own: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching (query index, vector index) pairs.

        Set ``own`` when the queries are the shard's own vectors, so that each pair is emitted once.
        Queries in dense neighbourhoods can have any number of matches, so they fall back to brute-force search.
        All queries fall back if no beam width reaches the recall target.
        """
        if beam_width := self.audited_beam(queries):
            query_idx, vector_idx, is_dense = self._beam_links(queries, beam_width)
        else:
            query_idx, vector_idx, is_dense = *np.empty((2, 0), np.intp), np.ones(
                len(queries), bool
            )
        if own:
            pairs = np.sort([query_idx, vector_idx], axis=0)[
                :, (query_idx != vector_idx) & ~is_dense[vector_idx]
            ]
            query_idx, vector_idx = np.unique(pairs, axis=1)
        yield query_idx, vector_idx

        for query_idx, vector_idx in self._exact_links(
            queries, np.flatnonzero(is_dense)
        ):
            keep_mask = (
                ~is_dense[vector_idx] | (query_idx < vector_idx) if own else slice(None)
            )
            yield query_idx[keep_mask], vector_idx[keep_mask]

    def audited_beam(self, queries: np.ndarray) -> int | None:
        """Return the first beam width that reaches ``min_recall`` against brute force, or None if none does."""
        rng = np.random.default_rng(0)
        validation_sets = [
            rng.permutation(queries)[: self.search.audit_queries],
            self._probes(rng),
        ]
        beam_width = self.search.beam
        while any(
            self.recall(sample, beam_width) < self.search.min_recall
            for sample in validation_sets
        ):
            if beam_width >= len(self.vectors):
                return None
            beam_width *= 2
        return beam_width

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the mean recall over queries with at least one true match."""
        expected = np.zeros(len(queries))
        for query_idx, _ in self._exact_links(queries, np.arange(len(queries))):
            expected += np.bincount(query_idx, minlength=len(queries))
        query_idx, _, is_dense = self._beam_links(queries, beam_width)
        retrieved = np.where(
            is_dense, expected, np.bincount(query_idx, minlength=len(queries))
        )
        return (
            (retrieved[expected > 0] / expected[expected > 0]).mean()
            if expected.any()
            else 1.0
        )

    def _probes(self, rng: np.random.Generator) -> np.ndarray:
        """Generate synthetic queries by rotating sampled vectors to just within the threshold angle.

        Real queries rarely have matches, and matches near the threshold are the hardest to find.
        """
        samples = self.vectors[
            rng.integers(len(self.vectors), size=self.search.audit_queries)
        ]
        orthogonal = rng.normal(size=samples.shape)
        orthogonal -= samples * np.vecdot(orthogonal, samples)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
        )
        angle = 0.99 * np.arccos(self.search.threshold)
        return np.cos(angle) * samples + np.sin(angle) * orthogonal

    def _beam_links(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return verified (query, vector) index pairs and a mask of the queries excluded for dense neighbourhoods."""
        neighbourhood_threshold = np.cos(
            _NEIGHBOURHOOD_ANGLE_FACTOR * np.arccos(self.search.threshold)
        )
        results = []
        batch_size = max(
            _PAIRS_PER_BATCH
            // max(beam_width, self.search.beam * queries.shape[1] // 4),
            1,
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            nodes, similarities = hnsw.search(self.graph, batch, beam_width)
            is_dense = (
                similarities >= neighbourhood_threshold - _ROUNDING_TOLERANCE
            ).sum(axis=1) > self.search.beam // 4
            query_idx, beam_idx = np.nonzero(
                (similarities >= self.search.threshold - _ROUNDING_TOLERANCE)
                & ~is_dense[:, None]
            )
            vector_idx = nodes[query_idx, beam_idx]
            is_match = (
                np.vecdot(batch[query_idx], self.vectors[vector_idx])
                >= self.search.threshold
            )
            results.append(
                (query_idx[is_match] + start, vector_idx[is_match], is_dense)
            )
        query_idx, vector_idx, is_dense = map(np.concatenate, zip(*results))
        return query_idx, vector_idx, is_dense

    def _exact_links(
        self, queries: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = max(_PAIRS_PER_BATCH // len(self.vectors), 1)
        for start in range(0, len(query_idx), batch_size):
            batch = query_idx[start : start + batch_size]
            rows, vector_idx = np.nonzero(
                queries[batch] @ self.vectors.T >= self.search.threshold
            )
            yield batch[rows], vector_idx
