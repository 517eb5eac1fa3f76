"""A forest of random-projection spill trees.

Based on Liu et al., "An Investigation of Practical Approximate Nearest Neighbor Algorithms" (2004):
each internal node splits its vectors by projecting them onto its own random direction, and vectors
near the splitting hyperplane go to both children. A node's direction is derived from its path, so
trees are never stored and each task assigns its vectors to leaves independently.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from reelmill.llm.arrays import mix64

_MIN_DEPTH = 2


@dataclass(frozen=True)
class Forest:
    """A forest of `trees` spill trees of equal `depth`, numbered from `first`.

    Vectors projected within `spill` standard deviations of a split go to both children.
    """

    trees: int
    depth: int
    spill: float = 0.1
    seed: int = 0
    first: int = 0

    @classmethod
    def sized(
        cls,
        n_vectors: int,
        threshold: float,
        miss_rate: float,
        leaf_size: int,
        spill: float = 0.1,
    ) -> "Forest":
        """Create a forest with about `leaf_size` vectors per leaf and enough trees for `miss_rate`.

        The miss rate is the probability that a pair with cosine similarity exactly `threshold`
        shares no leaf. All hyperplanes pass through the origin, so it holds for any distribution
        of vectors.
        """
        child_fraction = NormalDist().cdf(spill)
        depth = max(
            _MIN_DEPTH,
            math.ceil(math.log(leaf_size / max(n_vectors, 1), child_fraction)),
        )
        tree_miss_rate = 1 - (1 - _separation_probability(threshold, spill)) ** depth
        return cls(
            math.ceil(math.log(miss_rate, max(tree_miss_rate, miss_rate))), depth, spill
        )

    def groves(self, copies: float) -> list["Forest"]:
        """Split into sub-forests that each assign a vector to about `copies` leaves.

        Every sub-forest has at least one tree, even if that exceeds `copies`.
        """
        leaves_per_tree = (2 * NormalDist().cdf(self.spill)) ** self.depth
        group_size = max(1, int(copies / leaves_per_tree))
        return [
            replace(
                self,
                first=self.first + start,
                trees=min(group_size, self.trees - start),
            )
            for start in range(0, self.trees, group_size)
        ]

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf assignments in all trees as parallel arrays of row indices and leaf ids."""
        assignments = [
            self._descend(unit_vectors, self.first + tree_index)
            for tree_index in range(self.trees)
        ]
        rows, nodes = (np.concatenate(parts) for parts in zip(*assignments))
        return rows, nodes.view(np.int64)

    def _descend(
        self, unit_vectors: np.ndarray, tree_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(unit_vectors))
        nodes = mix64(mix64(np.full(len(unit_vectors), self.seed)) + tree_id)
        for _ in range(self.depth):
            unique_nodes, inverse = np.unique(nodes, return_inverse=True)
            projections = np.vecdot(
                unit_vectors[rows],
                _random_directions(unique_nodes, unit_vectors.shape[1])[inverse],
            )
            left = projections <= self.spill
            right = projections > -self.spill
            rows = np.concatenate([rows[left], rows[right]])
            nodes = mix64(np.concatenate([nodes[left], ~nodes[right]]))
        return rows, nodes


def _random_directions(nodes: np.ndarray, size: int) -> np.ndarray:
    """Generate a standard normal vector per node by applying the Box-Muller transform to hashes."""
    bits = mix64(nodes[:, None] + np.arange(1, size + 1, dtype=np.uint64))
    radius = ((bits >> 32) + 0.5) / 2**32
    angle = (bits & 0xFFFFFFFF) / 2**32
    return np.sqrt(-2 * np.log(radius)) * np.cos(2 * np.pi * angle)


def _separation_probability(cosine: float, spill: float) -> float:
    """Return the probability that a split separates two vectors, both outside the spill margin.

    Their projections are correlated normal variables; this evaluates Craig's integral for the
    quadrant probability.
    """
    angle = math.acos(cosine)
    if not angle:
        return 0.0
    midpoints = (np.arange(256) + 0.5) / 256 * angle / 2
    return (
        angle / math.pi * float(np.exp(-0.5 * (spill / np.sin(midpoints)) ** 2).mean())
    )
