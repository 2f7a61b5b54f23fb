"""Block-wise scan of a single index shard with early abandoning (based on Gao and Long 2023).

After a random rotation, the fraction of a squared distance contributed by the first d of D dimensions follows a
Beta(d / 2, (D - d) / 2) distribution. After each block of dimensions, the partial distance can therefore be used to
test whether a candidate could beat the query's k-th best result. Most candidates are pruned well before the last block.

Distances are computed between unit vectors. A candidate x exceeds score s for query q if and only if the squared
distance between their unit vectors is less than 2 - 2 s / (|q| |x|).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import expand_ranges
from millrace.session import register_module_by_value

register_module_by_value(__name__)

# Upper bound on the float32 rounding error in a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-4
_MAX_BATCH_VALUES = 1 << 21


def block_names(num_blocks: int) -> list[str]:
    """Return the names of the index columns that store the rotated unit vectors."""
    return [f"block_{i}" for i in range(num_blocks)]


def partial_distance_limits(
    ends: Sequence[int], dimensions: int, significance: float
) -> list[float]:
    """For each dimension prefix, return the squared-distance fraction it exceeds with probability `significance`."""
    grid, limits = np.linspace(0, 1, 20_001)[1:-1], []
    for end in ends:
        log_density = (end / 2 - 1) * np.log(grid) + (
            (dimensions - end) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.exp(log_density - log_density.max()).cumsum()
        should_test = end < dimensions and significance > 0
        limits.append(
            float(grid[np.searchsorted(cdf, (1 - significance) * cdf[-1])])
            if should_test
            else 1.0
        )
    return limits


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to the index dimensionality."""
    rows, cols = expand_ranges(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), dimensions))
    in_bounds = cols < dimensions
    matrix[rows[in_bounds], cols[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    return matrix


def normalise_and_rotate(
    matrix: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norm and rotated unit vector of each row."""
    norms = np.maximum(np.hypot.reduce(matrix, axis=1, initial=0), np.finfo(float).tiny)
    return norms, (matrix / norms[:, None] @ rotation).astype(np.float32)


def scan_shard(
    shard: pa.Table, visits: pa.Table, rotation: np.ndarray, limits: list[float], k: int
) -> pa.Table:
    """For each query in `visits`, return the top `k` rows from its probed `lists` that score at least its `floor`."""
    if not len(shard) or not len(visits):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ids, list_ids, norms = (shard[name].to_numpy() for name in ("id", "list", "length"))
    blocks = [
        pc.list_flatten(shard[name]).to_numpy().reshape(len(ids), -1)
        for name in block_names(len(limits))
    ]
    vectors = as_matrix(shard["vector"], len(rotation))
    queries = as_matrix(visits["vector"], len(rotation))
    query_norms, unit_queries = normalise_and_rotate(queries, rotation)
    query_blocks = [
        part.copy()
        for part in np.hsplit(
            unit_queries, np.cumsum([b.shape[1] for b in blocks])[:-1]
        )
    ]
    query_ids = visits["id"].to_numpy()
    top_k = _TopK(visits["floor"].fill_null(-np.inf).to_numpy(), k)
    probes = visits["lists"].combine_chunks()
    probe_query_idx = pc.list_parent_indices(probes).to_numpy()
    probe_list_ids = probes.flatten().to_numpy()

    for list_id in np.unique(list_ids):
        candidates, list_queries = (
            np.flatnonzero(list_ids == list_id),
            probe_query_idx[probe_list_ids == list_id],
        )
        batch_size = max(1, _MAX_BATCH_VALUES // (len(candidates) * len(rotation)))
        for batch in (
            list_queries[start : start + batch_size]
            for start in range(0, len(list_queries), batch_size)
        ):
            radii = (
                2
                + _ROUNDING_TOLERANCE
                - 2
                * (top_k.floors[batch] / query_norms[batch])[:, None]
                / norms[candidates]
            )
            tile = [block[batch] for block in query_blocks], [
                block[candidates] for block in blocks
            ]
            left, right = prune_pairs(*tile, radii, limits)
            not_self_match = query_ids[batch[left]] != ids[candidates[right]]
            query_idx = batch[left[not_self_match]]
            row_idx = candidates[right[not_self_match]]
            # Sum left to right so identical vectors get identical scores regardless of their position.
            top_k.offer(
                query_idx,
                ids[row_idx],
                (queries[query_idx] * vectors[row_idx]).cumsum(axis=1)[:, -1],
            )

    query_idx, rank = np.nonzero(top_k.scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "id": top_k.ids[query_idx, rank],
            "score": top_k.scores[query_idx, rank],
        }
    )


def prune_pairs(
    queries: list[np.ndarray],
    candidates: list[np.ndarray],
    radii: np.ndarray,
    limits: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of the query-candidate pairs that pass every distance test. Pruned pairs skip later blocks."""
    sq_dist = (
        (queries[0] ** 2).sum(axis=1)[:, None]
        + (candidates[0] ** 2).sum(axis=1)
        - 2 * queries[0] @ candidates[0].T
    )
    left, right = np.nonzero(sq_dist <= radii * limits[0])
    sq_dist = sq_dist[left, right]
    radii = radii[left, right]
    for query_block, candidate_block, limit in zip(
        queries[1:], candidates[1:], limits[1:]
    ):
        difference = query_block.take(left, axis=0) - candidate_block.take(
            right, axis=0
        )
        sq_dist += np.einsum("ij,ij->i", difference, difference)
        passing_idx = np.flatnonzero(sq_dist <= radii * limit)
        left = left[passing_idx]
        right = right[passing_idx]
        sq_dist = sq_dist[passing_idx]
        radii = radii[passing_idx]
    return left, right


class _TopK:
    """Track each query's top k results by score, breaking ties by id, and the minimum score for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.floors = min_scores.copy()
        self.scores = np.full((len(min_scores), k), -np.inf)
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self.floors[query_idx]
        k = self.ids.shape[1]
        changed = np.unique(query_idx[meets_threshold])
        query_idx = np.concatenate([np.repeat(changed, k), query_idx[meets_threshold]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[meets_threshold]])
        scores = np.concatenate([self.scores[changed].ravel(), scores[meets_threshold]])
        order = np.lexsort([ids, -scores, query_idx])
        top_idx = order[
            np.searchsorted(query_idx[order], changed)[:, None] + np.arange(k)
        ]
        self.ids[changed], self.scores[changed] = ids[top_idx], scores[top_idx]
        self.floors[changed] = np.maximum(
            self.floors[changed], self.scores[changed, -1]
        )
