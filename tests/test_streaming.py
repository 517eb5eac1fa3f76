"""Streaming tests with manually staged input.

Every micro-batch crashes once after its last write and is replayed, so it runs twice.
"""

import itertools
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelmill.queries.defaults import SETTINGS
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import (
    CHANNEL_RESPONSES,
    CHANNELS,
    FRAMES,
    MEDIA_FILES,
    SEARCH_REQUESTS,
    SPEECH_RESULTS,
    VIDEO_INFOS,
    VIDEOS,
)
from reelmill.streaming import monitors, points, upserts
from reelmill.streaming.landing import LandingZone, run_available_now
from tests.building import (
    NOW,
    ago,
    make_arrow_table,
    make_unit_vector,
    make_fetch,
    make_media_file,
    make_response,
    result,
    table,
    values,
)


@pytest.fixture
def feed(spark, corpus, tmp_path):
    landing = LandingZone(spark, str(tmp_path / "landing"))
    file_ids = itertools.count()

    def run_batches(build_stream, crash_after: str, *batches: dict) -> None:
        crashes = []

        def inject_crash(table_name: str) -> None:
            if table_name == crash_after:
                crashes.append(table_name)
                raise RuntimeError("stopped for the test")

        streams = [landing.stream(spec) for spec in batches[0]]
        for batch in batches:
            for spec, rows in batch.items():
                path = tmp_path / "landing" / spec.name / f"{next(file_ids)}.parquet"
                pq.write_table(make_arrow_table(spec, rows), path)
            with suppress(StreamingQueryException):
                run_available_now(
                    build_stream(Corpus(spark, corpus.path, inject_crash), *streams)
                )
            run_available_now(build_stream(corpus, *streams))
        assert len(crashes) == len(batches)

    return run_batches


def test_late_payloads_never_overwrite_newer_ones(spark, corpus, feed):
    existing_rows = [
        {"video_id": "v1", "storage_uri": "kept", "frames_processed_at": NOW},
        {"video_id": "v2", "title": "newer", "ingested_at": NOW},
    ]
    corpus.videos.upsert(table(spark, VIDEOS, existing_rows))
    feed(
        upserts.stream_video_upserts,
        "video_metadata",
        {
            VIDEO_INFOS: [
                make_fetch(5, title="wins"),
                make_fetch(6, "v2"),
                make_fetch(7, title=None),
            ]
        },
        {
            VIDEO_INFOS: [
                make_fetch(4),
                make_fetch(8, at=ago(days=3)),
                make_fetch(9, "v3", title="new"),
            ]
        },
    )
    columns = ["video_id", "title", "storage_uri", "frames_processed_at", "fetch_id"]
    assert values(corpus.videos.read(), *columns) == [
        ("v1", "wins", "kept", NOW, 5),
        ("v2", "newer", None, None, None),
        ("v3", "new", "", None, 9),
    ]
    assert values(corpus.read("quarantine"), "record_id") == ["7"]


def test_channel_upserts_preserve_last_processed_timestamp(spark, corpus, feed):
    corpus.channels.upsert(
        table(spark, CHANNELS, [{"id": "c1", "videos_last_processed": NOW}])
    )
    feed(
        upserts.stream_channel_upserts,
        "channels",
        {CHANNEL_RESPONSES: [make_response(2, "@now")]},
        {CHANNEL_RESPONSES: [make_response(3, "@before", at=ago(days=5))]},
    )
    assert values(corpus.channels.read(), "handle", "videos_last_processed") == [
        ("@now", NOW)
    ]


@pytest.mark.parametrize("crash_after", ["transcript_chunks", "transcripts"])
def test_only_first_valid_speech_result_is_stored(spark, corpus, feed, crash_after):
    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "v1"}, {"video_id": "v2"}]))
    feed(
        points.stream_speech_results,
        crash_after,
        {
            SPEECH_RESULTS: [
                result(1, text=None),
                result(2),
                result(3),
                result(4, "unknown"),
            ]
        },
        {SPEECH_RESULTS: [result(2), result(5), result(6, "v2")]},
    )
    assert values(corpus.transcripts.read(), "video_id", "result_id") == [
        ("v1", 2),
        ("v2", 6),
    ]
    assert values(corpus.chunks.read(), "result_id") == [2, 2, 6, 6]
    assert values(corpus.read("quarantine"), "record_id") == ["1", "3", "4", "5"]


@pytest.mark.parametrize("crash_after", ["video_frames", "video_metadata"])
def test_media_file_ingestion_is_idempotent_and_preserves_outcomes(
    spark, corpus, feed, crash_after
):
    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "v1"}, {"video_id": "v2"}]))
    feed(
        lambda target, files_df: points.stream_media_files(
            target, files_df, lambda: SETTINGS
        ),
        crash_after,
        {
            MEDIA_FILES: [
                make_media_file("v1"),
                make_media_file("v2", pixels=None),
                make_media_file("v3"),
            ]
        },
        {MEDIA_FILES: [make_media_file("v1"), make_media_file("v2", frames=1)]},
    )
    assert values(
        corpus.read("file_outcomes"), "video_id", "outcome", "points_written"
    ) == [
        ("v1", "stored", 3),
        ("v2", "stored", 1),
        ("v3", "unknown_video", 0),
    ]
    assert values(corpus.frames.read(), "video_id") == ["v1", "v1", "v1", "v2"]
    assert values(corpus.videos.read(), "frames_processed_at") == [NOW, NOW]


def test_duplicate_files_in_one_batch_keep_latest_version(spark, corpus, feed):
    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "v1"}]))
    truncated_file = make_media_file(frames=1, modified_at=ago(days=4))
    feed(
        lambda target, files_df: points.stream_media_files(
            target, files_df, lambda: SETTINGS
        ),
        "video_frames",
        {MEDIA_FILES: [make_media_file(), truncated_file, make_media_file()]},
    )
    assert values(corpus.frames.read(), "timestamp_sec") == [0.0, 3.0, 6.0]
    assert values(corpus.read("file_outcomes"), "points_written") == [3]


def test_daily_views_count_late_rows_by_event_date_and_ignore_duplicates(corpus, feed):
    first_batch = [
        make_fetch(1, view_count=10),
        make_fetch(2, at=ago(days=9), view_count=1),
    ]
    second_batch = [
        first_batch[0],
        make_fetch(3, view_count=7),
        make_fetch(4, "v2", at=ago(days=9), view_count=2),
    ]
    feed(
        monitors.follow_daily_views,
        "daily_views",
        {VIDEO_INFOS: first_batch},
        {VIDEO_INFOS: second_batch},
    )
    assert values(
        corpus.read("daily_views"), "fetch_day", "snapshots", "videos", "peak_views"
    ) == [
        (ago(days=9).date(), 2, 2, 3),
        (ago(days=1).date(), 2, 1, 10),
    ]


def test_alerts_accumulate_across_batches(spark, corpus, feed):
    def make_frame(timestamp_sec: float, degrees: float) -> dict:
        return {
            "id": str(timestamp_sec),
            "video_id": "v1",
            "timestamp_sec": timestamp_sec,
            "vector": make_unit_vector(degrees),
        }

    requests_df = table(
        spark, SEARCH_REQUESTS, [{"request_id": 1, "image_vector": make_unit_vector(0)}]
    )
    feed(
        lambda target, frames_df: monitors.stream_alerts(
            target, frames_df, requests_df
        ),
        "search_alerts",
        {FRAMES: [make_frame(9.0, 0), make_frame(6.0, 0)]},
        {FRAMES: [make_frame(3.0, 50), make_frame(0.0, 55)]},
    )
    columns = ["matching_frames", "best_score", "first_timestamp_sec"]
    assert values(corpus.read("search_alerts"), *columns) == [(3, 1.0, 3.0)]


def test_files_and_results_match_regardless_of_arrival_order(corpus, feed):
    file_modified_at = ago(days=3)
    feed(
        lambda target, *streams: monitors.stream_transcription_matches(
            target, *streams, SETTINGS.media
        ),
        "transcription_lag",
        {
            MEDIA_FILES: [make_media_file("v1"), make_media_file("v3")],
            SPEECH_RESULTS: [result(1, "v2")],
        },
        {
            MEDIA_FILES: [
                make_media_file("v2"),
                make_media_file("v4", modified_at=ago(hours=47)),
            ],
            SPEECH_RESULTS: [
                result(2),
                result(3, at=file_modified_at),
                result(4, "v3", at=ago(hours=23)),
            ],
        },
    )
    status_df = monitors.get_transcription_status(corpus, NOW)
    assert values(status_df, "video_id", "status", "result_id", "lag_seconds") == [
        ("v1", "matched", 3, 0.0),
        ("v2", "matched", 1, 48 * 3600.0),
        ("v3", "unmatched", None, None),
        ("v4", "waiting", None, None),
    ]
