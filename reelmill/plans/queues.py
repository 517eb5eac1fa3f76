"""Work queues, derived from stored state so that an interrupted run loses no work."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.rows import flag_matches
from reelmill.settings import Settings
from reelmill.sources.schemas import VIDEOS

_QUEUE_COLUMNS = [name for name in VIDEOS.columns if name != "frames_processed_at"]


def due_channels(channels: DataFrame, settings: Settings) -> DataFrame:
    """Return channels never processed, or last processed strictly before the refresh cutoff."""
    last_processed = F.col("videos_last_processed")
    refresh_cutoff = settings.run_time - timedelta(days=settings.refresh_days)
    return channels.filter(
        last_processed.isNull() | (last_processed < F.lit(refresh_cutoff))
    ).select(
        F.col("id").alias("channel_id"),
        F.col("handle").alias("channel_handle"),
        "uploads_playlist_id",
    )


def awaiting_transcript(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return videos that have no transcript row."""
    return videos.join(transcripts, "video_id", "left_anti").select(_QUEUE_COLUMNS)


def videos_without_frames(videos: DataFrame) -> DataFrame:
    """Return videos whose key frames have not been stored."""
    return videos.filter(F.col("frames_processed_at").isNull())


def awaiting_frames(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return videos whose key frames have not been stored, with a `transcript_exists` flag."""
    pending_videos = videos_without_frames(videos).select(_QUEUE_COLUMNS)
    return flag_matches(pending_videos, transcripts, "video_id", "transcript_exists")


def awaiting_chunks(transcripts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return transcripts whose video has no chunk points."""
    return transcripts.join(
        chunks.select("video_id").distinct(), "video_id", "left_anti"
    )


def fully_processed(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return videos with stored frames and a transcript; `done_at` is the later timestamp."""
    videos_with_frames = videos.filter(F.col("frames_processed_at").isNotNull())
    completed = videos_with_frames.join(
        transcripts.select("video_id", "transcribed_at"), "video_id"
    )
    done_at = F.greatest("frames_processed_at", "transcribed_at")
    return completed.select(*videos.columns, done_at.alias("done_at"))


def processed_urls(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return the distinct `url` values of fully processed videos."""
    return (
        fully_processed(videos, transcripts)
        .select(F.col("webpage_url").alias("url"))
        .distinct()
    )


def summarise_backlog(
    videos: DataFrame, transcripts: DataFrame, files: DataFrame
) -> DataFrame:
    """Aggregate video counts by stage, pending duration and stored bytes for each channel."""
    video_status = flag_matches(videos, transcripts, "video_id", "transcribed").join(
        files.select("video_id", "uri", "size_bytes"), "video_id", "left"
    )
    has_frames = F.col("frames_processed_at").isNotNull()
    is_complete = F.col("transcribed") & has_frames
    return video_status.groupBy(
        F.coalesce("channel_id", F.lit("")).alias("channel_id")
    ).agg(
        F.count("*").alias("videos"),
        F.count_if(~F.col("transcribed")).alias("need_transcript"),
        F.count_if(~has_frames).alias("need_frames"),
        F.count_if(is_complete).alias("fully_processed"),
        F.count_if(~is_complete & F.col("uri").isNull()).alias("blocked"),
        F.zeroifnull(F.sum(F.when(~is_complete, F.col("duration_seconds")))).alias(
            "waiting_seconds"
        ),
        F.zeroifnull(F.sum("size_bytes")).alias("stored_bytes"),
    )


def with_point_count(
    videos: DataFrame, points: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the number of points for each video."""
    counts = points.groupBy("video_id").agg(F.count("*").alias(output_col))
    return videos.join(counts, "video_id", "left").fillna(0, [output_col])


def summarise_progress(
    videos: DataFrame, transcripts: DataFrame, chunks: DataFrame, frames: DataFrame
) -> DataFrame:
    """Return each video's processing status and its chunk and frame point counts."""
    progress = videos.select(
        "video_id", "channel_id", "view_count", "frames_processed_at"
    )
    progress = flag_matches(progress, transcripts, "video_id", "has_transcript")
    progress = with_point_count(
        with_point_count(progress, chunks, "chunk_points"), frames, "frame_points"
    )
    is_complete = F.col("has_transcript") & F.col("frames_processed_at").isNotNull()
    return progress.withColumn("fully_processed", is_complete)
