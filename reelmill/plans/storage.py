"""Inventory the file store and plan migration and cleanup. This module never modifies files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.locations import VIDEO_CONTENT_TYPE, VIDEO_EXT, MediaFolder
from reelmill.functions.scalars import is_finite
from reelmill.operators.rows import flag_matches
from reelmill.plans.queues import fully_processed
from reelmill.settings import Settings


def select_video_files(media: DataFrame, folder: MediaFolder) -> DataFrame:
    """Select files whose URI matches the video path layout of `folder`, and add `video_id`."""
    uri = F.col("uri")
    return media.filter(folder.holds(uri)).withColumn("video_id", folder.video_id(uri))


def select_top_level_video_files(media: DataFrame, folder: MediaFolder) -> DataFrame:
    """Like `select_video_files`, but exclude files in subfolders."""
    return select_video_files(media, folder).filter(~F.col("video_id").contains("/"))


def frame_bytes() -> Column:
    """Return the byte size of one decoded frame; null unless width and height are positive."""
    width, height = F.col("width"), F.col("height")
    return F.when(
        (width > 0) & (height > 0), F.try_multiply(width.cast("bigint") * 3, height)
    )


def complete_frame_count() -> Column:
    """Return the number of complete frames in a file's `pixels`."""
    return F.zeroifnull(F.call_function("div", F.octet_length("pixels"), frame_bytes()))


def build_manifest(media: DataFrame, folder: MediaFolder) -> DataFrame:
    """Return one row per file with its location, video id and readable frame count.

    Video ids may contain dots, so a video filename is split at its last dot. A sidecar file, such
    as 'a.info.json', belongs to the id before its first dot.
    """
    uri, fps = F.col("uri"), F.col("fps")
    filename = F.substring_index(uri, "/", -1)
    parent = F.left(uri, F.length(uri) - F.length(filename) - 1)
    parts = F.when(
        filename.endswith(f".{VIDEO_EXT}"), F.split(filename, r"\.(?=[^.]*\z)")
    ).when(filename.contains("."), F.split(filename, r"\.", 2))
    has_duration = (F.col("frame_count") > 0) & (fps > 0) & is_finite(fps)
    return media.select(
        "uri",
        F.when(uri.startswith("s3://"), "s3").otherwise("local").alias("backend"),
        parent.alias("folder"),
        parts[0].alias("video_id"),
        parts[1].alias("ext"),
        ((parent == folder.path) & parts[1].eqNullSafe(VIDEO_EXT)).alias(
            "is_stored_video"
        ),
        "size_bytes",
        "modified_at",
        F.when(has_duration, F.col("frame_count") / fps).alias("claimed_seconds"),
        complete_frame_count().alias("frames_present"),
    )


def reconcile(
    videos: DataFrame, transcripts: DataFrame, media: DataFrame, folder: MediaFolder
) -> DataFrame:
    """Reconcile the video table with the stored files, returning a `status` per video in either."""
    files = select_top_level_video_files(media, folder).select(
        "video_id", F.col("uri").alias("file_uri"), "size_bytes"
    )
    video_records = flag_matches(videos, transcripts, "video_id", "transcribed").select(
        "video_id",
        F.col("storage_uri").alias("recorded_uri"),
        (F.col("transcribed") & F.col("frames_processed_at").isNotNull()).alias("done"),
    )
    status = (
        F.when(F.col("done").isNull(), "orphan_file")
        .when(F.col("recorded_uri") == F.col("file_uri"), "ok")
        .when(F.col("file_uri").isNotNull(), "wrong_uri")
        .when(F.col("done"), "released")
        .otherwise("missing_file")
    )
    return video_records.join(files, "video_id", "full").select(
        "video_id", status.alias("status"), "recorded_uri", "file_uri", "size_bytes"
    )


def plan_migration(
    media: DataFrame, source: MediaFolder, target: MediaFolder
) -> DataFrame:
    """Report whether each video in `source` is missing, present or a different size in `target`."""
    target_files = select_video_files(media, target).select(
        "video_id", F.col("size_bytes").alias("copy_bytes")
    )
    action = (
        F.when(F.col("copy_bytes").isNull(), "upload")
        .when(F.col("copy_bytes") == F.col("size_bytes"), "present")
        .otherwise("size_differs")
    )
    joined = select_top_level_video_files(media, source).join(
        target_files, "video_id", "left"
    )
    return joined.select(
        "video_id",
        F.col("uri").alias("source_uri"),
        target.uri(F.col("video_id")).alias("target_uri"),
        F.lit(VIDEO_CONTENT_TYPE).alias("content_type"),
        "size_bytes",
        action.alias("action"),
    )


def find_deletable_files(
    videos: DataFrame, transcripts: DataFrame, media: DataFrame, settings: Settings
) -> DataFrame:
    """Return the files of fully processed videos; empty unless deletion is enabled."""
    files = select_video_files(media, settings.media)
    processed_files = fully_processed(videos, transcripts).join(files, "video_id")
    return processed_files.filter(F.lit(settings.delete_after_processing)).select(
        "video_id", "channel_id", "uri", "size_bytes", "done_at"
    )


def find_orphan_files(
    videos: DataFrame, media: DataFrame, settings: Settings
) -> DataFrame:
    """Return local files that are not stored videos, each with a cleanup `status`.

    A completed download of a known video that has no stored file is marked 'move_to_store'.
    Other files are 'redundant' if their video has a stored file, otherwise 'unclaimed'.
    """
    stored_files = select_video_files(media, settings.media)
    files = build_manifest(media, settings.media)
    files = files.filter((F.col("backend") == "local") & ~F.col("is_stored_video"))
    files = flag_matches(files, stored_files, "video_id", "stored")
    files = flag_matches(files, videos, "video_id", "known")
    is_downloaded = F.col("uri") == settings.downloads.uri(F.col("video_id"))
    status = F.when(F.col("stored"), "redundant").when(
        is_downloaded & F.col("known"), "move_to_store"
    )
    return files.select(
        "uri", "video_id", "size_bytes", status.otherwise("unclaimed").alias("status")
    )
