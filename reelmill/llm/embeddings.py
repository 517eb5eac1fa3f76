"""Prepare a DataFrame of `vec_id` and `embedding` for cosine similarity comparisons."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.batches import list_array_to_matrix


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common embedding dimension, choosing the larger one in a tie."""
    size_counts = (
        vectors.groupBy(F.array_size("embedding").alias("size"))
        .count()
        .filter("size > 0")
    )
    return size_counts.agg(F.max_by("size", F.struct("count", "size"))).first()[0] or 1


def add_vector_keys(vectors: DataFrame, size: int) -> DataFrame:
    """Return `vec_id`, `vector` and a 128-bit hash `key` shared by identical vectors.

    The key is null unless the vector has dimension `size` and is finite and nonzero.
    """
    vector = F.col("embedding")
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = (
        (F.array_size(vector) == size) & (squared_norm > 0) & (squared_norm < math.inf)
    )
    key = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    return vectors.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.when(is_valid, key).alias("key"),
    )


def deduplicate_vectors(keyed_vectors: DataFrame) -> DataFrame:
    """Return one row per distinct valid `vector`.

    Each row also has the `key`, occurrence count (`copies`), lowest id (`first_id`) and a generated
    `node` id. Node ids are nondeterministic until the result is materialized.
    """
    deduplicated = (
        keyed_vectors.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            F.first("vector").alias("vector"),
        )
    )
    return deduplicated.withColumn("node", F.monotonically_increasing_id())


def as_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with one row per vector."""
    return list_array_to_matrix(vectors, size).astype(np.float64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.sqrt(np.vecdot(matrix, matrix))[:, None]


def rowwise_cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of corresponding rows. Results do not depend on row position."""
    return np.vecdot(left, right) / np.sqrt(
        np.vecdot(left, left) * np.vecdot(right, right)
    )
