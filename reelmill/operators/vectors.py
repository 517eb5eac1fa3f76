"""Vector validation, normalisation and averaging.

A vector is usable if it has its collection's dimension, contains only finite values and is nonzero.
Cosine similarity is undefined otherwise, so all vector operators skip unusable vectors.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.vectors import divide, norm
from reelmill.operators.batches import (
    Columns,
    merge_partial_aggregates,
    reduce_rows_by_key,
    list_array_to_matrix,
    map_batches,
    pack_matrix,
    get_schema_string,
    matrix_to_list_array,
)
from reelmill.operators.rows import evaluate_once

# Fixed-point step. Its multiples sum without rounding error, so means do not depend on row order.
_SUM_GRID = 2.0**-36


class UsablePoints(NamedTuple):
    """The payload columns and unit vectors of the rows in a batch that have a usable vector."""

    payload: pa.RecordBatch
    units: np.ndarray


class UnitVectors(NamedTuple):
    """A `usable` mask, the normalised usable vectors, and all `norms` (NaN for a wrong size)."""

    usable: np.ndarray
    units: np.ndarray
    norms: np.ndarray


def payload_columns(points: DataFrame) -> list[str]:
    """Return all column names except `vector`."""
    return [name for name in points.columns if name != "vector"]


def unit_vectors(vectors: pa.Array, size: int) -> UnitVectors:
    """Validate a column of vectors and L2-normalise the usable ones in double precision."""
    has_expected_size = pc.equal(pc.list_value_length(vectors), size).fill_null(False)
    has_expected_size = has_expected_size.to_numpy(zero_copy_only=False)
    matrix = list_array_to_matrix(
        vectors if has_expected_size.all() else vectors.filter(has_expected_size), size
    )
    norms = np.full(len(vectors), np.nan)
    norms[has_expected_size] = np.sqrt(
        np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)
    )
    usable_mask = np.isfinite(norms) & (norms > 0)
    matrix_row_mask = usable_mask[has_expected_size]
    units = (matrix if matrix_row_mask.all() else matrix[matrix_row_mask]).astype(
        np.float64
    )
    units /= norms[usable_mask, None]
    return UnitVectors(usable_mask, units, norms)


def filter_usable_points(batch: pa.RecordBatch, size: int) -> UsablePoints:
    """Drop rows without a usable `vector`, and split the rest into payload and unit vectors."""
    usable_mask, units, _ = unit_vectors(batch["vector"], size)
    return UsablePoints(batch.drop_columns("vector").filter(usable_mask), units)


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the dot product of every row of `left` with every row of `right`.

    In a matrix product, floating-point rounding depends on a row's position in the matrix.
    Computing each product separately ensures that identical vectors get identical results.
    """
    return np.vecdot(left[:, None, :], right[None, :, :])


def normalise(points: DataFrame, size: int) -> DataFrame:
    """L2-normalise each vector and add its `vector_size`, `norm` and `problem`.

    Unusable vectors become null, with `problem` 'missing', 'wrong_size', 'not_finite' or 'zero'.
    """
    with_size_df = points.withColumn("vector_size", F.array_size("vector"))
    vector_norm = F.col("norm")
    return evaluate_once(with_size_df, "norm", norm("vector", size)).withColumns(
        {
            "problem": _vector_problem(size),
            "vector": F.when(vector_norm > 0, divide("vector", vector_norm)),
        }
    )


def _vector_problem(size: int) -> Column:
    return (
        F.when(F.col("vector_size").isNull(), "missing")
        .when(F.col("vector_size") != size, "wrong_size")
        .when(F.col("norm").isNull(), "not_finite")
        .when(F.col("norm") == 0, "zero")
    )


def mean_vectors(points: DataFrame, key: str, size: int) -> DataFrame:
    """Average the unit vectors per non-null key.

    Returns the number of `points`, the norm of their mean as `coherence`, and the normalised mean
    as `vector`, which is null for a zero mean. Each batch is pre-aggregated before the shuffle.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> Columns:
        payload, units = filter_usable_points(batch, size)
        vectors_with_count = np.ones((len(units), size + 1))
        np.rint(units / _SUM_GRID, out=vectors_with_count[:, :size])
        keys, sums = reduce_rows_by_key(payload["key"], vectors_with_count, np.add)
        return {"key": keys, "partial": pack_matrix(sums)}

    def compute_means(keys: pa.Array, sums: np.ndarray) -> Columns:
        counts = sums[:, size]
        vector_sums = sums[:, :size] * _SUM_GRID
        norms = np.sqrt(np.vecdot(vector_sums, vector_sums))
        directions = vector_sums / np.where(norms > 0, norms, 1)[:, None]
        masked_indices = pa.array(np.arange(len(keys)), mask=norms == 0)
        return {
            key: keys,
            "points": counts.astype(np.int64),
            "coherence": norms / counts,
            "vector": matrix_to_list_array(directions.astype(np.float32)).take(
                masked_indices
            ),
        }

    keyed_df = points.select(F.col(key).alias("key"), "vector").filter(
        F.col("key").isNotNull()
    )
    partial_sums_df = map_batches(
        keyed_df,
        compute_partial_sums,
        get_schema_string(keyed_df, "key") + ", partial binary",
    )
    schema = (
        get_schema_string(points, key)
        + ", points bigint, coherence double, vector array<float>"
    )
    return merge_partial_aggregates(
        partial_sums_df, size + 1, np.add, compute_means, schema
    )
