"""Entry points for keyframe extraction and analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs import frames
from reelmill.operators.rows import broadcast_if_small, flag_matches
from reelmill.plans import keyframes, queues, scenes
from reelmill.queries.defaults import SETTINGS
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import FRAMES, TRANSCRIPTS, VIDEOS
from reelmill.sources.snapshot import Snapshot


def _load_queue_and_samples(
    snapshot: Snapshot, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return queues.videos_without_frames(snapshot.videos), keyframes.sample_key_frames(
        snapshot.media_files, settings
    )


def frames_queue(spark: SparkSession, folder: str) -> DataFrame:
    """List the stored videos awaiting frame extraction and whether each has a transcript.

    The next run picks up every video with a null `frames_processed_at`, whether or not it has a
    media file or points from an interrupted run. `transcript_exists` indicates whether its file can
    be deleted afterwards.
    """
    snapshot = Snapshot(spark, folder)
    return queues.awaiting_frames(snapshot.videos, snapshot.transcripts)


def keyframe_plan(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """List the keyframes to extract from each queued video, with timestamps and point ids.

    Frames are sampled from index 0 with a stride of floor(frame rate * interval), bounded by both
    the file header and the available pixel data. Ids are derived from the video and timestamp, so
    re-extracting a video overwrites its points.
    """
    return keyframes.plan_frames(
        *_load_queue_and_samples(Snapshot(spark, folder), settings)
    )


def keyframe_pixels(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the planned keyframes as RGB images, batched for an image encoder.

    Returns one row per row of `keyframe_plan`. Files store pixels as BGR, so the channel order is
    reversed. `batch_no` and `batch_slot` locate a frame within its video's batches of 32.
    """
    return keyframes.build_encoder_batches(
        *_load_queue_and_samples(Snapshot(spark, folder), settings)
    )


def frame_failures(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """List the queued videos that frame extraction must skip, with the reason for each.

    The reason is 'no_file', 'unreadable' (no header or no pixels), 'bad_rate' (less than one frame
    per interval) or 'no_frames'. Each queued video appears either here or in `keyframe_plan`.
    """
    return keyframes.find_skipped_videos(
        *_load_queue_and_samples(Snapshot(spark, folder), settings)
    )


def extract_frames_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Run frame extraction and return the new points with processing times and deletion flags.

    Embeds and upserts the keyframes of all unprocessed videos, then sets `frames_processed_at`.
    A video that yields no frames is quarantined and stays queued. `delete_file` is true if deletion
    is enabled and the video also has a transcript.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS, FRAMES)
    points = frames.extract_frames(corpus, snapshot.media_files, settings).rows
    processed = corpus.videos.read().filter(
        F.col("frames_processed_at") == settings.run_time
    )
    timestamps = processed.select("video_id", "frames_processed_at")
    video_status = flag_matches(
        timestamps, corpus.read(frames.DELETIONS), "video_id", "delete_file"
    )
    return points.join(broadcast_if_small(video_status), "video_id", "left").select(
        "id",
        "video_id",
        "channel_id",
        "timestamp_sec",
        "vector",
        *video_status.columns[1:]
    )


def scene_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each video into scenes based on the similarity of consecutive keyframes.

    A new scene starts when cosine similarity to the previous frame is below 0.8, so many short
    scenes indicate fast editing. Each row has the scene's first and last keyframe timestamps and
    its keyframe count. Points without a valid vector are skipped.
    """
    return scenes.split_scenes(Snapshot(spark, folder).frames)


def frame_speech_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Join each stored keyframe to the transcript chunk that covers its timestamp.

    A chunk from the same video matches if the frame falls within [start, end). `covering_chunks`
    counts all matches, and the one with the latest start is returned. Unmatched frames have null
    chunk columns.
    """
    snapshot = Snapshot(spark, folder)
    return scenes.align_speech(snapshot.frames, snapshot.chunks)


def frame_category_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three image categories for each stored keyframe.

    Saved requests with a `category` act as labelled examples, and a frame's score is its cosine
    similarity to the category's nearest example. No threshold is applied, so check `score` before
    relying on a label.
    """
    snapshot = Snapshot(spark, folder)
    return scenes.classify_frames(snapshot.frames, snapshot.requests)
