"""Principal component analysis of unit vectors, in one pass over the points."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    map_batches,
    get_schema_string,
    sum_matrices,
    matrix_to_list_array,
)
from reelmill.operators.vectors import (
    dot_products,
    payload_columns,
    unit_vectors,
    filter_usable_points,
)


@dataclass(frozen=True)
class PcaModel:
    """The mean of the unit vectors and their orthonormal principal axes, by descending variance."""

    mean: np.ndarray
    directions: np.ndarray


def fit_pca(points: DataFrame, size: int, num_components: int) -> PcaModel:
    """Find the principal components that explain the most variance.

    The cluster aggregates a single size-by-size Gram matrix, regardless of the number of points.
    """

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        units = unit_vectors(batch["vector"], size).units
        # Append a column of ones so the product also contains the vector sum and count.
        augmented = np.column_stack([units, np.ones(len(units))])
        return augmented.T @ augmented

    moments = sum_matrices(
        points.select("vector"), compute_gram_matrix, (size + 1, size + 1)
    )
    moments /= max(moments[size, size], 1)
    mean = moments[size, :size]
    eigenvectors = np.linalg.eigh(
        moments[:size, :size] - np.outer(mean, mean)
    ).eigenvectors
    return PcaModel(mean, np.ascontiguousarray(eigenvectors.T[::-1][:num_components]))


def project_points(points: DataFrame, model: PcaModel) -> DataFrame:
    """Replace usable vectors with their `centred_norm` and their PCA projection, `reduced`."""
    mean, directions = model.mean, model.directions

    def project_batch(batch: pa.RecordBatch) -> Columns:
        payload, units = filter_usable_points(batch, len(mean))
        centred = units - mean
        return batch_to_columns(payload) | {
            "centred_norm": np.sqrt(np.vecdot(centred, centred)),
            "reduced": matrix_to_list_array(
                dot_products(centred, directions).astype(np.float32)
            ),
        }

    schema = get_schema_string(points, *payload_columns(points))
    return map_batches(
        points, project_batch, schema + ", centred_norm double, reduced array<float>"
    )
