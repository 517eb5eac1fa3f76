"""Compress a vector collection with int8 quantization or PCA dimensionality reduction."""

import numpy as np
from pyspark.sql import DataFrame

from reelmill.models.storage import load_matrix, save_matrix
from reelmill.operators.quantization import (
    component_bounds,
    quantize,
    select_candidates,
)
from reelmill.operators.reduction import PcaModel, fit_pca, project_points
from reelmill.operators.rows import broadcast_if_small, semi_join
from reelmill.operators.search import nearest_points
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import CollectionSpec


def store_quantized(
    corpus: Corpus, collection: CollectionSpec, points: DataFrame
) -> DataFrame:
    """Write the int8-quantized collection with its bounds and return the written rows."""
    if collection.quantization != "int8":
        raise ValueError(f"{collection.name} is not set up for int8 quantization")
    low, high = component_bounds(points, collection.size, collection.quantile)
    quantized = quantize(
        points.select("id", "video_id", "vector"), collection.size, low, high
    )
    return corpus.publish(f"{collection.name}_int8", ["id"], quantized).rows


def search_quantized(
    corpus: Corpus,
    collection: CollectionSpec,
    points: DataFrame,
    requests: DataFrame,
    count: int,
) -> DataFrame:
    """Select candidates from the stored int8 vectors and rerank them by exact cosine similarity."""
    candidates = select_candidates(
        corpus.read(f"{collection.name}_int8"), requests, collection.size, count
    )
    candidate_points = semi_join(points, broadcast_if_small(candidates))
    return nearest_points(candidate_points, requests, collection.size, count)


def train_reduction(
    corpus: Corpus, collection: CollectionSpec, points: DataFrame, dimensions: int = 64
) -> None:
    """Fit PCA and save the mean (row 0) and the principal components (remaining rows)."""
    pca = fit_pca(points, collection.size, dimensions)
    save_matrix(
        corpus, f"{collection.name}_reduction", np.vstack([pca.mean, pca.directions])
    )


def apply_reduction(
    corpus: Corpus, collection: CollectionSpec, df: DataFrame
) -> DataFrame:
    """Project the `vector` column of points or requests using the saved PCA model."""
    matrix, _ = load_matrix(corpus, f"{collection.name}_reduction", collection.size)
    return project_points(df, PcaModel(matrix[0], matrix[1:]))
