"""Compute text and image embeddings in batches.

An encoder is any picklable callable that maps a batch of inputs to a matrix with one row per
input. It is unpickled once per task, so an encoder that wraps a model should load it lazily.
A collection records its encoder's `name`; a plain function uses its fully qualified name.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.errors import UnusableVideo
from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    map_batches,
    get_schema_string,
    matrix_to_list_array,
)

TextEncoder = Callable[[Sequence[str]], np.ndarray]
# Takes images from one video as an array of RGB bytes with shape (count, height, width, 3).
ImageEncoder = Callable[[np.ndarray], np.ndarray]

TEXT_BATCH_SIZE = 1024
IMAGE_BATCH_SIZE = 32


@dataclass(frozen=True)
class NamedEncoder:
    """An encoder with a user-defined `name`."""

    name: str
    encode: TextEncoder | ImageEncoder

    def __call__(self, inputs: Sequence[str] | np.ndarray) -> np.ndarray:
        return self.encode(inputs)


def get_encoder_name(encoder: TextEncoder | ImageEncoder) -> str:
    """Return the name that a collection records for `encoder`."""
    definition = encoder if hasattr(encoder, "__qualname__") else type(encoder)
    return (
        getattr(encoder, "name", None)
        or f"{definition.__module__}.{definition.__qualname__}"
    )


def embed_texts(df: DataFrame, encoder: TextEncoder, size: int) -> DataFrame:
    """Add the normalised embedding of `text` as `vector`. An invalid embedding fails the job."""

    def embed_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        chunks = (
            texts[start : start + TEXT_BATCH_SIZE]
            for start in range(0, len(texts), TEXT_BATCH_SIZE)
        )
        units = np.concatenate(
            [
                _normalise_embeddings(encoder(chunk), len(chunk), size)
                for chunk in chunks
            ]
        )
        if np.isnan(units).any():
            raise ValueError("the text encoder returned a zero or non-finite vector")
        return batch_to_columns(batch) | {"vector": matrix_to_list_array(units)}

    return map_batches(
        df, embed_batch, get_schema_string(df, *df.columns) + ", vector array<float>"
    )


def embed_images(
    images: Iterable[np.ndarray], encoder: ImageEncoder, size: int
) -> np.ndarray:
    """Return normalised embeddings of one video's BGR images, loading one batch at a time.

    Raises:
        UnusableVideo: If there are no images, or the encoder fails on one.
        ValueError: If the embeddings have the wrong shape, which indicates the wrong encoder.
    """
    vectors = []
    for batch in _batch_images(iter(images)):
        try:
            encoded = encoder(np.stack(batch)[..., ::-1].copy())
        except Exception as error:
            logging.getLogger(__name__).exception("the image encoder failed on a video")
            raise UnusableVideo("encoder_failed") from error
        vectors.append(_normalise_embeddings(encoded, len(batch), size))
        if np.isnan(vectors[-1]).any():
            raise UnusableVideo("encoder_failed")
    if not vectors:
        raise UnusableVideo("no_frames")
    return np.concatenate(vectors)


def _batch_images(images: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    while batch := list(islice(images, IMAGE_BATCH_SIZE)):
        yield batch


def _normalise_embeddings(vectors: np.ndarray, count: int, size: int) -> np.ndarray:
    """L2-normalise encoder output. Rows with a zero or non-finite norm become all NaN."""
    matrix = np.asarray(vectors, np.float64)
    if matrix.shape != (count, size):
        raise ValueError(
            f"expected {count} vectors of size {size}, got the shape {matrix.shape}"
        )
    norms = np.sqrt(np.vecdot(matrix, matrix))
    norms[~np.isfinite(norms) | (norms == 0)] = np.nan
    return (matrix / norms[:, None]).astype(np.float32)
