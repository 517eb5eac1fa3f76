"""Test encoders, quantization bounds and theme training, using NumPy as a reference."""

import numpy as np
import pytest

from reelmill.encoders.builtin import HashingTextEncoder, ThumbnailImageEncoder
from reelmill.models.themes import train_themes
from reelmill.operators.quantization import component_bounds
from reelmill.sources.schemas import COLLECTIONS, FRAMES
from reelmill.sources.snapshot import Snapshot
from tests import exact
from tests.building import make_df, values


def load_valid_frames(folder: str) -> tuple[list[str], np.ndarray]:
    points = exact.points(folder, FRAMES)
    return sorted(points), np.array([points[point_id] for point_id in sorted(points)])


@pytest.fixture(scope="module")
def frames(large) -> tuple[list[str], np.ndarray]:
    return load_valid_frames(large)


def columns(df, *names: str) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*values(df, *names))]


def test_text_embeddings_depend_only_on_input_text():
    texts = [
        "red fox",
        "fox red",
        "Red fox",
        "a red fox runs",
        "blue whale",
        "",
        " ",
        "赤い狐",
    ]
    embeddings = HashingTextEncoder()(texts)
    assert np.array_equal(
        embeddings, np.vstack([HashingTextEncoder()([text]) for text in texts])
    )
    normalized = np.array([exact.normalize(vector) for vector in embeddings])
    assert len(np.unique(normalized, axis=0)) == len(texts)
    assert (
        normalized[0] @ normalized[1]
        > normalized[0] @ normalized[3]
        > 0.5
        > abs(normalized[0] @ normalized[4])
    )


def test_image_embeddings_depend_only_on_input_image():
    patches = np.random.default_rng(0).integers(0, 250, (2, 8, 8, 3), np.uint8)
    noise = patches.repeat(4, axis=1).repeat(3, axis=2)
    images = np.stack([noise[0], noise[0] + 3, noise[1], noise[0] * 0])
    embeddings = ThumbnailImageEncoder()(images)
    assert np.array_equal(
        embeddings,
        np.vstack([ThumbnailImageEncoder()(image[None]) for image in images]),
    )
    normalized = np.array([exact.normalize(vector) for vector in embeddings])
    assert (
        np.isfinite(normalized).all()
        and 1
        > normalized[0] @ normalized[1]
        > 0.95
        > 0.5
        > normalized[0] @ normalized[2]
    )


def test_every_pixel_affects_image_embedding():
    images = np.repeat(255 * np.eye(20 * 30, dtype=np.uint8), 3).reshape(-1, 20, 30, 3)
    encode = ThumbnailImageEncoder()
    assert (encode(images) != encode(0 * images[:1])).any(axis=1).all()


def test_component_bounds_weight_small_batches_correctly(spark, fragmented):
    vectors = np.random.default_rng(1).normal(size=(200, 64)).astype(np.float32) ** 3
    points_df = make_df(
        spark, "vector array<float>", [(vector.tolist(),) for vector in vectors]
    ).repartition(9)
    low, high = component_bounds(points_df, 64, 0.9)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [(normalized < low).mean(), (normalized < high).mean()] == pytest.approx(
        [0.05, 0.95], abs=3e-4
    )


def test_train_themes_reports_non_convergence(spark, corpus, small, caplog):
    assert not train_themes(corpus, Snapshot(spark, small).frames, max_passes=1)
    assert set(values(corpus.read("theme_centres"), "settled")) == {False}
    assert "still moved" in caplog.text
