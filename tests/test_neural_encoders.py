"""Tests for the ONNX encoders, using tiny synthetic models checked against NumPy."""

import pickle

import numpy as np
import pytest

from reelmill.encoders.neural import OnnxImageEncoder, OnnxTextEncoder
from reelmill.jobs import frames, transcribe
from reelmill.operators.search import nearest_points
from reelmill.plans.search import enrich_passage_hits, embed_requests
from reelmill.queries.defaults import SETTINGS
from reelmill.sources.schemas import (
    MEDIA_FILES,
    SEARCH_REQUESTS,
    SPEECH_RESULTS,
    VIDEOS,
)
from tests import tiny_models
from tests.building import make_media_file, result, table, values


def test_text_encoder_mean_pools_tokens_independently_of_batch(tmp_path):
    vectors = tiny_models.write_text_model(tmp_path)
    actual = OnnxTextEncoder(str(tmp_path))(["red fox", "", "blue whale swims"] * 20)
    expected = [
        vectors[ids].mean(axis=0) for ids in ([1, 3, 4, 2], [1, 2], [1, 5, 6, 0, 2])
    ]
    assert np.allclose(actual, expected * 20, atol=1e-6)


def test_text_encoder_does_not_truncate_long_text(tmp_path):
    vectors = tiny_models.write_text_model(tmp_path)
    (actual,) = OnnxTextEncoder(str(tmp_path), window=4)(["red red fox fox whale"])
    assert np.allclose(
        actual, vectors[[1, 3, 3, 2, 1, 4, 4, 2, 1, 6, 2]].mean(axis=0), atol=1e-6
    )


def test_pickled_encoder_excludes_loaded_model(tmp_path):
    tiny_models.write_text_model(tmp_path)
    encoder = OnnxTextEncoder(str(tmp_path), window=8)
    expected = encoder(["red"])
    pickled = pickle.dumps(encoder)
    assert len(pickled) < 500 and np.array_equal(
        pickle.loads(pickled)(["red"]), expected
    )


@pytest.fixture
def seen_by_model(tmp_path):
    """Return a function mapping an image to its 8x8 model input, channels first, in [0, 1]."""
    tiny_models.write_image_model(tmp_path, np.eye(3 * 8 * 8))
    encoder = OnnxImageEncoder(
        str(tmp_path), side=8, mean=(0, 0, 0), deviation=(1, 1, 1)
    )
    return lambda image: encoder(image[None].astype(np.uint8)).reshape(3, 8, 8)


def test_image_at_target_height_is_cropped_without_resizing(seen_by_model):
    image = np.random.default_rng(0).integers(0, 256, (8, 14, 3))
    assert np.allclose(seen_by_model(image), image[:, 3:11].transpose(2, 0, 1) / 255)


def test_downscaling_averages_detail_and_upscaling_preserves_colour(seen_by_model):
    stripes = np.zeros((64, 64, 3))
    stripes[::4] = 200
    assert np.allclose(seen_by_model(stripes)[:, 2:-2], 50 / 255, atol=1e-3)
    assert np.allclose(seen_by_model(np.array([[[255, 51, 0]]])).T, [1.0, 0.2, 0.0])


def test_jobs_write_searchable_points_with_onnx_encoders(spark, corpus, tmp_path):
    tiny_models.write_text_model(tmp_path / "text")
    tiny_models.write_image_model(tmp_path / "image", np.eye(3 * 4 * 4, 512))
    text_encoder = OnnxTextEncoder(str(tmp_path / "text"))
    image_encoder = OnnxImageEncoder(str(tmp_path / "image"), side=4)
    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "v1", "title": "first"}]))
    transcribe.transcribe(
        corpus, table(spark, SPEECH_RESULTS, [result(1)]), SETTINGS, text_encoder
    )
    files_df = table(spark, MEDIA_FILES, [make_media_file()])
    assert frames.extract_frames(corpus, files_df, SETTINGS, image_encoder).count == 3

    requests_df = table(
        spark, SEARCH_REQUESTS, [{"request_id": 1, "query_text": "w1 w1 w1"}]
    )
    lookup_dfs = (corpus.chunks.read(), corpus.transcripts.read(), corpus.videos.read())
    hits_df = nearest_points(
        corpus.chunks.read(), embed_requests(requests_df, text_encoder), 384, count=1
    )
    enriched_df = enrich_passage_hits(hits_df, *lookup_dfs)
    assert values(enriched_df, "title", "start_time", "text") == [
        ("first", 2.0, " ".join(["w1"] * 100))
    ]
