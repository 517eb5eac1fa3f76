"""Partition a vector space into cells using spherical k-means over all points.

Each iteration is a single scan in which tasks sum their vectors per cluster. Nothing is cached, and
the data collected or sent to tasks scales with the number of centres, which is bounded.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.batches import (
    Columns,
    accumulate_matrix,
    reduce_rows_by_key,
    list_array_to_matrix,
    map_batches,
    map_partitions,
    matrix_to_list_array,
)
from reelmill.operators.vectors import unit_vectors, filter_usable_points

# Maximum centres per level. They are sent to every task and take up to 64 MB at 512 dimensions.
LEVEL_CENTRES = 32768

_SEEDING_ROUNDS = 3
_SEARCH_PASSES = 3
_MAX_SCORES_PER_BLOCK = 1 << 23

# Maps (vectors, centres) to a boolean mask of the centres selected for each vector.
CentreSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Clusters:
    """The result of a k-means fit.

    Attributes:
        centres: Cluster centres. Each vector is assigned to the closest one.
        means: The normalised mean of each cluster's members.
        sizes: Member count per cluster; 0 only for the single cluster of an empty collection.
        settled: Whether the fit converged within the iteration limit.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    settled: bool = True


@dataclass(frozen=True)
class Cells:
    """A two-level index that addresses a billion cells with only two bounded sets of centres.

    A vector is assigned to the closest centre in `regions`. Its residual, orthogonal to that
    centre, is then assigned to the closest centre in `parts`, which all regions share.
    """

    regions: np.ndarray
    parts: np.ndarray

    def homes(self, units: np.ndarray) -> np.ndarray:
        """Return the id of the cell that each vector is assigned to."""
        regions = closest_centres(units, self.regions)
        parts = closest_centres(
            _compute_residuals(units, self.regions[regions]), self.parts
        )
        return regions * len(self.parts) + parts

    def visits(self, units: np.ndarray, selector: CentreSelector) -> pa.Array:
        """Return the cell ids to probe for each vector, applying `selector` at both levels."""
        rows, regions = _select_centre_pairs(units, self.regions, selector)
        vector_indices, cell_ids = [], []
        for chunk in np.array_split(
            np.arange(len(rows)), 1 + len(rows) // max(len(units), 1)
        ):
            residuals = _compute_residuals(
                units[rows[chunk]], self.regions[regions[chunk]]
            )
            pair_indices, parts = _select_centre_pairs(residuals, self.parts, selector)
            vector_indices.append(rows[chunk][pair_indices])
            cell_ids.append(regions[chunk][pair_indices] * len(self.parts) + parts)
        offsets = np.searchsorted(
            np.concatenate(vector_indices), np.arange(len(units) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(cell_ids).astype(np.int32)
        )


def centre_cosines(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute cosine similarities between vectors and centres, accurate to about 0.0005.

    Both inputs are quantised to integers whose dot products are exact in single precision, so
    identical vectors are always assigned to the same cell.
    """
    left = np.rint(units * 2**11).astype(np.float32)
    right = np.rint(centres * 2**12).astype(np.float32)
    return left @ right.T / np.float32(2**23)


def closest_centres(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the closest centre for each vector."""
    labels = [
        centre_cosines(block, centres).argmax(axis=1)
        for block in _split_row_blocks(units, centres)
    ]
    return np.concatenate(labels).astype(np.int32)


def top_k_mask(scores: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the top `count` scores in each row, including ties."""
    count = min(count, scores.shape[1])
    return scores >= np.partition(scores, -count, axis=1)[:, [-count]]


def _split_row_blocks(units: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Split vectors into blocks to bound the memory used by each similarity matrix."""
    return np.array_split(units, 1 + len(units) * len(centres) // _MAX_SCORES_PER_BLOCK)


def _select_centre_pairs(
    units: np.ndarray, centres: np.ndarray, selector: CentreSelector
) -> np.ndarray:
    """Return the row indices and centre indices of the pairs chosen by `selector`."""
    pairs, offset = [], 0
    for block in _split_row_blocks(units, centres):
        pairs.append(np.argwhere(selector(block, centres)) + [offset, 0])
        offset += len(block)
    return np.concatenate(pairs).T


def _compute_residuals(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return units - np.vecdot(units, centres)[:, None] * centres


def _sample_seeds(vectors: DataFrame, size: int, count: int) -> np.ndarray:
    """Sample distinct initial centres in rounds, favouring points far from earlier seeds.

    Follows the initialisation in Bahmani et al., "Scalable K-Means++" (2012).
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("vector"), 12) + 0.5) / 2.0**52
    candidates = vectors.select("vector", (-F.log(uniform)).alias("ticket"))
    seeds = np.empty((0, size))
    for round_indices in np.array_split(range(count), min(count, _SEEDING_ROUNDS)):
        seeds = np.vstack(
            [seeds, _sample_by_distance(candidates, seeds, len(round_indices))]
        )
    return seeds


def _sample_by_distance(
    candidates: DataFrame, seeds: np.ndarray, count: int
) -> np.ndarray:
    """Sample up to `count` points, weighted by cosine distance to the closest seed.

    Keeps the points with the lowest `ticket` / distance, where `ticket` is an exponential variate.
    """
    size = seeds.shape[1]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys, reservoir = np.empty(0), np.empty((0, size))
        for batch in batches:
            payload, units = filter_usable_points(batch, size)
            distances = np.ones(len(units))
            if len(seeds):
                distances -= np.vecdot(units, seeds[closest_centres(units, seeds)])
            is_new = distances > 1e-9
            candidate_keys = np.append(
                keys, payload["ticket"].to_numpy()[is_new] / distances[is_new]
            )
            keys, indices = (
                values[:count]
                for values in np.unique(candidate_keys, return_index=True)
            )
            reservoir = np.vstack([reservoir, units[is_new]])[indices]
        yield {"key": keys, "unit": matrix_to_list_array(reservoir)}

    sampled = map_partitions(
        candidates, sample_partition, "key double, unit array<double>"
    ).dropDuplicates(["key"])
    return list_array_to_matrix(
        sampled.orderBy("key").limit(count).toArrow()["unit"], size
    )


def fit_kmeans(
    points: DataFrame, size: int, count: int, max_passes: int, tolerance: float = 0.0
) -> Clusters:
    """Fit spherical k-means on all usable points.

    The fit converges once reassigning every point to its closest mean would improve the average
    cosine similarity by at most `tolerance`. Empty clusters are dropped, so the result may have
    fewer than `count` clusters.
    """
    vectors = points.select("vector")
    centres = _sample_seeds(vectors, size, count)
    objective = -np.inf
    result = np.zeros((1, size), np.float32), np.zeros((1, size)), np.zeros(1, int)
    if not len(centres):
        return Clusters(*result)
    for _ in range(max_passes):
        totals = _cluster_totals(vectors, centres.astype(np.float32))
        sums, sizes = totals[:, :size], totals[:, size]
        if np.vdot(sums, centres) - objective <= tolerance * sizes.sum():
            return Clusters(*result)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        means = np.divide(sums, norms, out=centres.copy(), where=norms > 0)
        non_empty = sizes > 0
        result = (
            centres[non_empty].astype(np.float32),
            means[non_empty],
            sizes[non_empty].astype(int),
        )
        centres, objective = means[non_empty], norms.sum()
    return Clusters(*result, settled=False)


def _cluster_totals(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return one row per cluster: the sum of its unit vectors, followed by their count."""
    count, size = centres.shape

    def add_batch(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        units = unit_vectors(batch["vector"], size).units
        labels = closest_centres(units, centres)
        clusters, sums = reduce_rows_by_key(pa.array(labels), units, np.add)
        totals[clusters.to_numpy(), :size] += sums
        totals[:, size] += np.bincount(labels, minlength=count)

    return accumulate_matrix(vectors, add_batch, (count, size + 1))


def fit_cells(points: DataFrame, size: int, total: int) -> Cells:
    """Fit a cell index for similarity search over `total` points.

    Using about sqrt(total) cells balances the cost of selecting cells against scanning them.
    """
    target_cells = max(1, math.isqrt(total))
    num_parts = math.ceil(target_cells / LEVEL_CENTRES)
    regions = fit_kmeans(
        points, size, target_cells // num_parts, _SEARCH_PASSES
    ).centres
    if num_parts == 1:
        return Cells(regions, np.zeros((1, size), np.float32))

    def compute_batch_residuals(batch: pa.RecordBatch) -> Columns:
        units = unit_vectors(batch["vector"], size).units
        return {
            "vector": matrix_to_list_array(
                _compute_residuals(units, regions[closest_centres(units, regions)])
            )
        }

    residuals = map_batches(
        points.select("vector"), compute_batch_residuals, "vector array<double>"
    )
    return Cells(
        regions, fit_kmeans(residuals, size, num_parts, _SEARCH_PASSES).centres
    )
