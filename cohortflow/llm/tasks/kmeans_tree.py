"""Hierarchical k-means tree for approximate nearest-neighbour search."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortflow.llm.tasks.batches import (
    Batches,
    flatten_lists,
    to_matrix,
    split_batches,
)

_LLOYD_ITERATIONS = 10
_QUERY_BATCH_SIZE = 128

# A node's priority is its centroid's score plus this many standard deviations of member scores.
_OPTIMISM = 2.0


@dataclass(frozen=True)
class Tree:
    """K-means tree with each node's centroid, per-dimension spread and children. The root is 0."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "Tree":
        """Recursively split ``sample`` with k-means.

        A node becomes a leaf when it has at most ``leaf_size`` points or they are all identical.
        """
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        spreads = [0.0]
        children = [range(0)]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            means = _kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            nearest = _assign_clusters(points, means)
            cluster_ids = np.unique(nearest)
            if len(cluster_ids) < 2:
                continue
            children[node] = range(len(centres), len(centres) + len(cluster_ids))
            for child, cluster in zip(children[node], cluster_ids):
                members = points[nearest == cluster]
                centres.append(means[cluster])
                spreads.append(np.sqrt(np.mean((members - means[cluster]) ** 2)))
                children.append(range(0))
                stack.append((child, members))
        return cls(np.array(centres), np.array(spreads), children)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self.children[node]:
                nearest = _assign_clusters(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, always expanding the highest-priority unexplored node next."""
        spread_weight = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (children := self.children[node]):
                yield node
                continue
            span = slice(children.start, children.stop)
            priorities = self.centres[span] @ query + spread_weight * self.spreads[span]
            for entry in zip((-priorities).tolist(), children):
                heapq.heappush(queue, entry)


def _assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    projections = (points * rng.random(points.shape[1])).sum(axis=1)
    _, distinct_indices = np.unique(projections, return_index=True)
    centres = points[rng.permutation(distinct_indices)[:n_clusters]]
    for _ in range(_LLOYD_ITERATIONS if len(centres) > 1 else 0):
        nearest = _assign_clusters(points, centres)
        membership = nearest == np.unique(nearest)[:, None]
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
    return centres


@dataclass(frozen=True)
class QueryRouter:
    """Route queries using each non-empty leaf's row count (``rows``) and assigned ``tiles``."""

    tree: Tree
    rows: dict[int, int]
    tiles: dict[int, range]

    def visits(self, batches: Batches, min_leaves: int, min_rows: int) -> Batches:
        """Emit one row per query and tile, listing the leaves to probe in that tile.

        Leaves are selected best-first until both ``min_leaves`` and ``min_rows`` are reached.
        """
        for batch in split_batches(batches, _QUERY_BATCH_SIZE):
            routes = [
                self._route(query, min_leaves, min_rows)
                for query in to_matrix(batch["vector"])
            ]
            tiles = pa.array([tile for route in routes for tile in route], pa.int64())
            probe_leaves = [leaves for route in routes for leaves in route.values()]
            routed = batch.take(
                np.arange(len(batch)).repeat([len(route) for route in routes])
            )
            routed = routed.append_column("tile", tiles)
            yield routed.append_column(
                "leaves", pa.array(probe_leaves, pa.list_(pa.int32()))
            )

    def _route(
        self, query: np.ndarray, min_leaves: int, min_rows: int
    ) -> dict[int, list[int]]:
        route, n_rows = defaultdict(list), 0
        for n_leaves, leaf in enumerate(self.tree.best_bin_first(query)):
            if n_leaves >= min_leaves and n_rows >= min_rows:
                break
            n_rows += self.rows.get(leaf, 0)
            for tile in self.tiles.get(leaf, ()):
                route[tile].append(leaf)
        return route


class LeafTile:
    """Index of one tile's vectors. Returns each query's top ``k`` within the leaves it probes."""

    def __init__(self, index_rows: pa.Table, k: int):
        index_rows = index_rows.sort_by("leaf")
        self._k = k
        self._ids = index_rows["vec_id"].to_numpy()
        self._leaf_of = index_rows["leaf"].to_numpy()
        self._vectors = to_matrix(index_rows["vector"])
        self._leaves, starts = np.unique(self._leaf_of, return_index=True)
        self._bounds = np.append(starts, len(index_rows))
        self._rounding = 1e-12 * np.linalg.norm(self._vectors, axis=1).max()

    def __call__(self, query_rows: pa.RecordBatch) -> Batches:
        for batch in split_batches([query_rows], _QUERY_BATCH_SIZE):
            ids = batch["vec_id"].to_numpy()
            queries = to_matrix(batch["vector"])
            scores = self._scores(queries, *flatten_lists(batch["leaves"]))
            scores[ids[:, None] == self._ids] = -np.inf
            top_rows, top_scores = zip(*map(self._best, queries, scores))
            result_rows = np.concatenate(top_rows)
            yield pa.record_batch(
                {
                    "query_id": ids.repeat([len(rows) for rows in top_rows]),
                    "vec_id": self._ids[result_rows],
                    "leaf": self._leaf_of[result_rows],
                    "score": np.concatenate(top_scores),
                }
            )

    def _scores(
        self, queries: np.ndarray, leaves: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        query_masks = np.zeros((len(self._leaves), len(queries)), bool)
        query_indices = np.arange(len(queries)).repeat(np.diff(offsets))
        query_masks[self._leaves.searchsorted(leaves), query_indices] = True
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        for mask, start, end in zip(query_masks, self._bounds, self._bounds[1:]):
            scores[mask, start:end] = queries[mask] @ self._vectors[start:end].T
        return scores

    def _best(
        self, query: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row indices and scores, breaking ties by id.

        Rounding in a matrix product can give identical vectors different scores, so the
        candidates are rescored with a fixed summation order.
        """
        kth_score = (
            np.partition(scores, -self._k)[-self._k]
            if len(scores) > self._k
            else -np.inf
        )
        tolerance = self._rounding * np.linalg.norm(query)
        candidates = np.flatnonzero(
            (scores >= kth_score - tolerance) & (scores > -np.inf)
        )
        rescored = (self._vectors[candidates] * query).cumsum(axis=1)[:, -1]
        top_k = np.lexsort([self._ids[candidates], -rescored])[: self._k]
        return candidates[top_k], rescored[top_k]
