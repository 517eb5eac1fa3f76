"""Cluster key frames into visual themes with k-means."""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.models.storage import load_matrix, save_matrix
from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    list_array_to_matrix,
    map_batches,
    get_schema_string,
    matrix_to_list_array,
)
from reelmill.operators.cells import closest_centres, fit_kmeans
from reelmill.operators.vectors import payload_columns, filter_usable_points
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import FRAMES

THEME_CENTRES = "theme_centres"

# If mean cosine similarity can improve by only this much, at most 4% of frames can improve by 0.02.
_CONVERGENCE_TOLERANCE = 0.0008


def train_themes(
    corpus: Corpus, frames: DataFrame, count: int = 16, max_passes: int = 50
) -> bool:
    """Cluster all key frames and save each theme's centroid (`centre`) and assignment `vector`.

    Returns whether k-means converged within `max_passes`. This is also saved as `settled`, and a
    warning is logged if it did not converge.
    """
    themes = fit_kmeans(frames, FRAMES.size, count, max_passes, _CONVERGENCE_TOLERANCE)
    if not themes.settled:
        logging.getLogger(__name__).warning(
            "the themes still moved after %d passes", max_passes
        )
    save_matrix(
        corpus,
        THEME_CENTRES,
        themes.centres,
        centre=matrix_to_list_array(themes.means),
        frames=themes.sizes,
        settled=np.full(len(themes.sizes), themes.settled),
    )
    return themes.settled


def assign_themes(corpus: Corpus, frames: DataFrame) -> DataFrame:
    """Replace each usable vector with its `theme` and its `similarity` to the theme's centroid."""
    assignment_vectors, table = load_matrix(corpus, THEME_CENTRES, FRAMES.size)
    centroids = list_array_to_matrix(table["centre"], FRAMES.size)

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        payload, units = filter_usable_points(batch, FRAMES.size)
        themes = closest_centres(units, assignment_vectors)
        similarity = np.vecdot(units, centroids[themes])
        return batch_to_columns(payload) | {"theme": themes, "similarity": similarity}

    schema = (
        get_schema_string(frames, *payload_columns(frames))
        + ", theme int, similarity double"
    )
    return map_batches(frames, assign_batch, schema)
