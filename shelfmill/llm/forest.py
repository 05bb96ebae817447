"""A forest of random-projection spill trees (Dasgupta and Sinha, 2015)."""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from shelfmill.llm.batches import run_starts

NO_CLIQUE = -1

# All nodes share one pool of projection directions, so model size is independent of tree depth.
_POOL_SIZE = 512
# Minimum samples for a node to split at its own median rather than the direction's global median.
_MIN_SPLIT_SAMPLES = 16
_FITTED_NODES = 1024
_SPILL = 0.1
_PROBES = 4096
_MAX_TREES = 1024
_CLIQUE_SAMPLES = 4


@dataclass(frozen=True)
class Forest:
    """Fitted trees and the centroids of the near-duplicate clusters found in the sample."""

    directions: np.ndarray
    medians: np.ndarray  # Indexed by direction
    cuts: tuple[
        np.ndarray, ...
    ]  # Split thresholds by tree and node; root is 1, children 2n, 2n + 1
    margin: float
    depth: int
    centres: np.ndarray
    clique_cosine: float

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, leaf) assignments across all trees, sorted by row."""
        projected = unit_vectors @ self.directions.T
        assignments = [self.descend(projected, tree) for tree in range(len(self.cuts))]
        rows, leaves = map(np.concatenate, zip(*assignments))
        order = np.argsort(rows, kind="stable")
        return rows[order], leaves[order]

    def cliques(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Assign each row to a centroid within half the threshold angle, or to ``NO_CLIQUE``.

        By the triangle inequality, every pair of vectors in a clique meets the threshold.
        """
        cosines = np.column_stack(
            [
                np.full(len(unit_vectors), self.clique_cosine),
                unit_vectors @ self.centres.T,
            ]
        )
        return cosines.argmax(axis=1) + NO_CLIQUE

    def descend(
        self, projected: np.ndarray, tree: int, fit: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one tree's (row, leaf) pairs. Rows within a split's margin go to both children."""
        rows = np.arange(len(projected))
        nodes = np.ones(len(projected), np.int64)
        splits = self.cuts[tree]
        for _ in range(self.depth):
            node_hash = (nodes * _MAX_TREES + tree).astype(np.uint64) * np.uint64(
                0x9E3779B97F4A7C15
            )
            direction = (
                (node_hash ^ node_hash >> 32) * np.uint64(0xD6E8FEB86659FD93) >> 32
            ) % _POOL_SIZE
            values = projected[rows, direction]
            if fit:
                _fit_split_thresholds(splits, nodes, values)
            split = np.where(
                nodes < len(splits), splits.take(nodes, mode="clip"), np.nan
            )
            values -= np.where(np.isnan(split), self.medians[direction], split)
            left = values <= self.margin
            right = values > -self.margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return rows, nodes * _MAX_TREES + tree


def fit_forest(
    sample: np.ndarray, depth: int, threshold: float, recall: float, seed: int
) -> Forest:
    """Fit a forest on a sample of unit vectors, adding trees until it reaches ``recall``.

    The target must be met on two sets of pairs: synthetic pairs exactly at the threshold, and
    similar pairs found in the sample by brute force, which measure recall in dense regions.
    """
    rng = np.random.default_rng(seed)
    clique_cosine = np.sqrt((1 + threshold) / 2) + 1e-9
    deduplicated, centroids = _deduplicate_sample(sample, clique_cosine)
    directions = rng.standard_normal((_POOL_SIZE, sample.shape[1]))
    projected = deduplicated @ directions.T
    medians, mean_std = np.zeros(_POOL_SIZE), 1.0
    if len(projected) >= _MIN_SPLIT_SAMPLES:
        medians = np.median(projected, axis=0)
        mean_std = projected.std(axis=0).mean()
    forest = Forest(
        directions, medians, (), _SPILL * mean_std, depth, centroids, clique_cosine
    )

    pair_sets = _generate_threshold_pairs(sample, threshold, rng), _links(
        deduplicated, threshold, rng
    )
    missed = [pairs @ directions.T for pairs in pair_sets]
    max_misses = [(1 - recall) * len(pairs) for pairs in pair_sets]
    for tree in range(_MAX_TREES):
        forest = replace(forest, cuts=(*forest.cuts, np.full(_FITTED_NODES, np.nan)))
        forest.descend(projected, tree, fit=True)
        missed = [_find_separated_pairs(forest, tree, pairs) for pairs in missed]
        if all(len(pairs) <= limit for pairs, limit in zip(missed, max_misses)):
            return forest
    raise ValueError(
        "No forest reaches that recall; raise the threshold or the leaf size"
    )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _fit_split_thresholds(
    splits: np.ndarray, nodes: np.ndarray, values: np.ndarray
) -> None:
    order = np.argsort(nodes)
    for start, stop in pairwise([*run_starts(nodes[order]), len(order)]):
        node = nodes[order[start]]
        if stop - start >= _MIN_SPLIT_SAMPLES and node < len(splits):
            splits[node] = np.median(values[order[start:stop]])


def _deduplicate_sample(
    sample: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return one vector per near-duplicate cluster, and the centroids of the larger clusters.

    Without deduplication, a large cluster would dominate every median and spill at each level.
    """
    sample_f32 = sample.astype(np.float32)
    is_close = (sample_f32 @ sample_f32.T >= threshold) | np.eye(
        len(sample), dtype=bool
    )
    is_unassigned = np.ones(len(sample), bool)
    representatives, centroids = [], []
    for row in np.argsort(-is_close.sum(axis=1), kind="stable"):
        if is_unassigned[row]:
            cluster = is_close[row] & is_unassigned
            is_unassigned &= ~cluster
            representatives.append(row)
            if cluster.sum() >= _CLIQUE_SAMPLES:
                centroids.append(sample[cluster].mean(axis=0))
    return sample[representatives], unit_rows(
        np.reshape(centroids, (-1, sample.shape[1]))
    )


def _generate_threshold_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    anchors = sample[rng.integers(len(sample), size=_PROBES)]
    orthogonal = rng.standard_normal(anchors.shape)
    orthogonal = unit_rows(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return np.stack(
        [anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal], axis=1
    )


def _links(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> np.ndarray:
    sample_f32 = sample.astype(np.float32)
    pair_indices = np.flatnonzero(np.triu(sample_f32 @ sample_f32.T >= threshold, 1))
    sampled_indices = rng.choice(
        pair_indices, min(len(pair_indices), _PROBES), replace=False
    )
    return sample[np.column_stack(np.divmod(sampled_indices, len(sample)))]


def _find_separated_pairs(forest: Forest, tree: int, pairs: np.ndarray) -> np.ndarray:
    """Return the pairs of projected vectors that share no leaf in the given tree."""
    assignments = [forest.descend(pairs[:, side], tree) for side in (0, 1)]
    collisions = np.intersect1d(
        *[leaves * _PROBES + rows for rows, leaves in assignments]
    )
    return np.delete(pairs, collisions % _PROBES, axis=0)
