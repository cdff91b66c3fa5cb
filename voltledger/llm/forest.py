"""A forest of random-projection spill trees that routes similar unit vectors to the same leaf.

Each tree level projects onto a random direction, and each node splits at its own threshold near
the median. A vector close to the split is routed to both children (Liu et al., "An Investigation of
Practical Approximate Nearest Neighbor Algorithms", 2004).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from voltledger.tasks import register_pickle_by_value

# Overlap half-width, as a fraction of a pair's typical projected distance at the cosine threshold.
SPILL = 0.25
# Nodes with fewer sampled vectors fall back to the level-wide split.
MIN_NODE_SAMPLE_SIZE = 32
# Approximate fraction of a node's vectors routed to each child, including the overlap.
_CHILD_SHARE = 0.545
_RECALL_PROBES = 2000
_NODE_BITS = 40

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class TreeLevel:
    """A projection direction, ``splits`` for the sorted fitted ``nodes``, and a fallback split."""

    direction: np.ndarray
    nodes: np.ndarray
    splits: np.ndarray
    common_split: float

    @classmethod
    def fit(
        cls, direction: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, spill: float
    ):
        projected = vectors @ direction
        unique_nodes, counts = np.unique(nodes, return_counts=True)
        fitted_nodes = unique_nodes[counts >= MIN_NODE_SAMPLE_SIZE]
        splits = [
            _find_best_split(projected[nodes == node], spill) for node in fitted_nodes
        ]
        return cls(
            direction,
            fitted_nodes,
            np.array(splits),
            _find_best_split(projected, spill),
        )

    def descend(
        self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray, spill: float
    ):
        """Route (row, node) pairs to their child nodes."""
        splits = np.full(len(nodes), self.common_split)
        is_fitted = np.isin(nodes, self.nodes)
        splits[is_fitted] = self.splits[np.searchsorted(self.nodes, nodes[is_fitted])]
        margins = (vectors @ self.direction)[rows] - splits
        left, right = margins < spill, margins >= -spill
        children = np.concatenate([2 * nodes[left], 2 * nodes[right] + 1])
        return np.concatenate([rows[left], rows[right]]), children


@dataclass(frozen=True)
class Forest:
    trees: list[list[TreeLevel]]
    spill: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        leaf_size: int,
        seed: int,
    ) -> Forest:
        """Fit a forest for ``n_vectors`` vectors from a ``sample`` of them, which may be empty.

        Sampled vectors are paired with synthetic neighbors at exactly ``min_cosine``, the worst
        case. Trees are added until the fraction of these pairs sharing a leaf reaches ``recall``.
        """
        dimension = sample.shape[1]
        if n_vectors <= leaf_size or dimension == 1:
            return cls([[]], 0)
        rng = np.random.default_rng([seed, dimension])
        sample = (
            sample
            if len(sample)
            else l2_normalize(rng.normal(size=(_RECALL_PROBES, dimension)))
        )
        forest = cls([], SPILL * math.sqrt((2 - 2 * min_cosine) / dimension))
        probes = sample[rng.integers(len(sample), size=_RECALL_PROBES)]
        orthogonal = rng.normal(size=probes.shape)
        orthogonal = l2_normalize(
            orthogonal - probes * (orthogonal * probes).sum(axis=1, keepdims=True)
        )
        neighbors = min_cosine * probes + math.sqrt(1 - min_cosine**2) * orthogonal
        depth = math.ceil(math.log(leaf_size / n_vectors, _CHILD_SHARE))
        while len(probes) > (1 - recall) * _RECALL_PROBES:
            tree = forest._grow(
                sample, l2_normalize(rng.normal(size=(depth, dimension)))
            )
            forest.trees.append(tree)
            collisions = set(zip(*forest._route(tree, probes))) & set(
                zip(*forest._route(tree, neighbors))
            )
            missed = np.setdiff1d(
                np.arange(len(probes)), [row for row, _ in collisions]
            )
            probes = probes[missed]
            neighbors = neighbors[missed]
        return forest

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened leaf ids, ascending per vector, and each vector's leaf count."""
        routed = [self._route(tree, vectors) for tree in self.trees]
        rows = np.concatenate([rows for rows, _ in routed])
        leaves = np.concatenate(
            [tree_id << _NODE_BITS | nodes for tree_id, (_, nodes) in enumerate(routed)]
        )
        return leaves[np.lexsort((leaves, rows))], np.bincount(
            rows, minlength=len(vectors)
        )

    def _grow(self, sample: np.ndarray, directions: np.ndarray) -> list[TreeLevel]:
        tree, (rows, nodes) = [], self._route([], sample)
        for direction in directions:
            tree.append(TreeLevel.fit(direction, sample[rows], nodes, self.spill))
            rows, nodes = tree[-1].descend(sample, rows, nodes, self.spill)
        return tree

    def _route(
        self, tree: list[TreeLevel], vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for level in tree:
            rows, nodes = level.descend(vectors, rows, nodes, self.spill)
        return rows, nodes


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm without overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _find_best_split(projected: np.ndarray, spill: float) -> float:
    """Find the split near the median that minimizes pair comparisons, avoiding dense clusters."""
    candidates = np.median(projected) + 2 * spill * np.array([0, -1, 1, -2, 2])
    margins = projected[:, None] - candidates
    pair_counts = (margins < spill).sum(axis=0) ** 2 + (margins >= -spill).sum(
        axis=0
    ) ** 2
    return candidates[pair_counts.argmin()]
