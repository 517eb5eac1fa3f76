"""Streaming queries that replay a snapshot in batches, restarting the stream after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.plans.queues import with_point_count
from reelmill.queries.defaults import SETTINGS
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import (
    CHANNEL_RESPONSES,
    CHANNELS,
    CHUNKS,
    FRAMES,
    MEDIA_FILES,
    SPEECH_RESULTS,
    TRANSCRIPTS,
    VIDEO_INFOS,
    VIDEOS,
)
from reelmill.sources.snapshot import Snapshot
from reelmill.streaming import monitors, points, upserts
from reelmill.streaming.landing import replay


def stream_video_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all streamed payloads, keeping the latest fetch, and return the video table.

    A payload is applied unless the stored row is newer, so late and duplicate payloads are safe.
    The storage URI and frame processing timestamp are preserved. `fetch_id` identifies a row's
    source payload, and is null for rows that the stream did not modify.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS)
    replay(
        snapshot,
        {VIDEO_INFOS: F.col("fetch_id")},
        partial(upserts.stream_video_upserts, corpus),
    )
    return corpus.videos.read()


def stream_channel_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all streamed responses, keeping the latest, and return the channel table.

    A response is applied unless the stored row is newer. The processing marker is preserved.
    `response_id` identifies a row's source response, and is null for rows that the stream did not
    modify.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, CHANNELS)
    arrival_order = {CHANNEL_RESPONSES: F.col("response_id")}
    replay(snapshot, arrival_order, partial(upserts.stream_channel_upserts, corpus))
    return corpus.channels.read()


def stream_chunk_points(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Stream speech results and return the points written from each video's first valid result.

    Results arrive in id order. A result is accepted if it is valid and its video is known and has
    no transcript yet; the others are quarantined.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS, CHUNKS)
    start_stream = partial(
        points.stream_speech_results, corpus, settings=lambda: settings
    )
    replay(snapshot, {SPEECH_RESULTS: F.col("result_id")}, start_stream)
    written_points = corpus.chunks.read().filter(F.col("result_id").isNotNull())
    return written_points.select(
        "id",
        "video_id",
        "start_time",
        "end_time",
        "segment_ids",
        "result_id",
        "words",
        "vector",
    )


def stream_frame_points(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Stream the stored files through frame extraction and return the outcome of each.

    `outcome` is 'unknown_video', 'already_done', 'skipped' (no key frame) or 'stored'. A bad file
    never stops the stream. `points_total` includes the video's existing points.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, FRAMES)
    start_stream = partial(points.stream_media_files, corpus, settings=lambda: settings)
    replay(snapshot, {MEDIA_FILES: F.unix_micros("modified_at")}, start_stream)
    outcomes = corpus.table(points.FILE_OUTCOMES).read()
    processed_timestamps = corpus.videos.read().select(
        "video_id", "frames_processed_at"
    )
    outcomes_with_counts = with_point_count(
        outcomes, corpus.frames.read(), "points_total"
    )
    return outcomes_with_counts.join(processed_timestamps, "video_id", "left")


def stream_daily_views(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all payloads and return video and view aggregates per day and creator.

    Each valid fetch is counted once, on the UTC date it was fetched, regardless of late or
    duplicate delivery. `peak_views` is the sum of each video's maximum view count for that day.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot)
    replay(
        snapshot,
        {VIDEO_INFOS: F.col("fetch_id")},
        partial(monitors.follow_daily_views, corpus),
    )
    return corpus.table(monitors.DAILY_VIEWS).read()


def stream_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Match streamed key frames against the saved searches and return the alerts.

    A frame matches if its cosine similarity is at least 0.6 and it passes the request's channel
    filter, if any. There is one alert per request and video, updated as more frames arrive.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot)
    start_stream = partial(monitors.stream_alerts, corpus, requests=snapshot.requests)
    replay(snapshot, {FRAMES: F.xxhash64("id")}, start_stream)
    return corpus.table(monitors.ALERTS).read().select(*monitors.ALERTS.columns)


def stream_transcription_lag(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the transcription lag for each file and flag overdue files.

    A file is 'matched' by its video's first result within 48 hours of being saved, regardless of
    arrival order. Otherwise it is 'waiting' if that window is still open at the run time, and
    'unmatched' if it has closed.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot)
    arrival_order = {
        MEDIA_FILES: F.unix_micros("modified_at"),
        SPEECH_RESULTS: F.col("result_id"),
    }
    replay(
        snapshot,
        arrival_order,
        partial(monitors.stream_transcription_matches, corpus, folder=settings.media),
    )
    return monitors.get_transcription_status(corpus, settings.run_time)
