"""Delete orphaned and corrupt rows so that the regular jobs can regenerate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.vectors import is_valid_vector
from reelmill.jobs.frames import write_deletion_list
from reelmill.jobs.ingest import DOWNLOADS, build_download_requests
from reelmill.operators.rows import checkpoint_and_count, flag_matches, join_skewed
from reelmill.plans.storage import select_video_files
from reelmill.session import checkpoint, run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus, to_quarantine_rows
from reelmill.sources.schemas import CHUNKS, FRAMES, TRANSCRIPTS, CollectionSpec


def repair(corpus: Corpus, media: DataFrame, settings: Settings) -> DataFrame:
    """Repair the stores and return a summary of the changes for each affected video.

    Deletes transcripts and frame points of unknown videos, as well as corrupt frame points. All of
    a video's chunk points are deleted if any is corrupt or its transcript is missing. Its
    `frames_processed_at` timestamp is cleared if a frame point is deleted or it has none. A storage
    URI that points to no file is reset to the video's own file, if that exists.

    Rows are quarantined before deletion, and timestamps are cleared before the corresponding points
    are deleted, so an interrupted repair is safe to retry.
    """
    with corpus.run("repair", settings.run_time) as counts:
        chunks, frames = run_in_parallel(
            corpus.spark,
            lambda: _checked(corpus, CHUNKS),
            lambda: _checked(corpus, FRAMES),
        )
        repair_plan = checkpoint(_plan_repairs(corpus, chunks, frames, media, settings))
        video_exists = F.col("known")
        is_corrupt = F.col("damaged")
        deletion_rules = {
            FRAMES: (
                frames,
                F.when(~video_exists, "unknown_video").when(is_corrupt, "damaged"),
            ),
            CHUNKS: (
                chunks,
                F.when(~F.col("keeps_transcript"), "no_transcript")
                .when(is_corrupt, "damaged")
                .when(F.col("chunks_removed") > 0, "damaged_sibling"),
            ),
        }
        keys_to_delete = {
            spec: _with_reason(
                join_skewed(points, repair_plan, ["video_id"]), "id", reason
            )
            for spec, (points, reason) in deletion_rules.items()
        }
        orphan_reason = F.when(F.col("transcript_removed"), "unknown_video")
        keys_to_delete[TRANSCRIPTS] = _with_reason(
            repair_plan, "video_id", orphan_reason
        )

        quarantine_rows = [
            to_quarantine_rows(
                corpus.table(spec).read().join(keys, list(spec.key)),
                spec,
                F.col("reason"),
                body=F.to_json(F.struct(*spec.columns)),
            )
            for spec, keys in keys_to_delete.items()
        ]
        counts["removed"] = corpus.quarantine(*quarantine_rows)
        video_updates = repair_plan.filter("stamp_cleared or uri_restored")
        counts["videos_updated"] = corpus.videos.update(
            video_updates.select("video_id", "frames_processed_at", "storage_uri")
        ).count
        for spec, keys in keys_to_delete.items():
            corpus.table(spec).delete(keys)
        download_requests = build_download_requests(
            repair_plan.filter("needs_download"), settings
        )
        # Rebuild the deletion list because requeued videos still need their files.
        downloads_written, _ = run_in_parallel(
            corpus.spark,
            lambda: corpus.table(DOWNLOADS).insert(download_requests),
            lambda: write_deletion_list(corpus, media, settings),
        )
        counts["downloads"] = downloads_written.count
    has_deleted_points = F.col("chunks_removed") + F.col("frames_removed") > 0
    has_changes = (
        F.expr("transcript_removed or stamp_cleared or uri_restored")
        | has_deleted_points
    )
    return repair_plan.filter(has_changes).select(
        *("video_id", "transcript_removed", "chunks_removed", "frames_removed"),
        *("stamp_cleared", "uri_restored", "needs_download"),
    )


def _checked(corpus: Corpus, spec: CollectionSpec) -> DataFrame:
    """Return each point's `id` and `video_id`, with a `damaged` flag for invalid vectors."""
    is_corrupt = (~is_valid_vector("vector", spec.size)).alias("damaged")
    return checkpoint(corpus.table(spec).read().select("id", "video_id", is_corrupt))


def _with_reason(df: DataFrame, key: str, reason: Column) -> DataFrame:
    return checkpoint_and_count(df.select(key, reason.alias("reason")).dropna()).narrow(
        "*"
    )


def _plan_repairs(
    corpus: Corpus,
    chunks: DataFrame,
    frames: DataFrame,
    media: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the planned changes and resulting timestamp and URI for each video in any store."""
    videos = corpus.videos.read().select(
        "video_id",
        "frames_processed_at",
        "storage_uri",
        F.col("webpage_url").alias("url"),
    )
    uris = media.select(F.col("uri").alias("storage_uri"))
    videos = flag_matches(videos, uris, "storage_uri", "uri_works")
    videos = flag_matches(
        videos, select_video_files(media, settings.media), "video_id", "has_file"
    )
    transcripts = corpus.transcripts.read().select(
        "video_id", F.lit(True).alias("transcribed")
    )
    video_status = videos.withColumn("known", F.lit(True)).join(
        transcripts, "video_id", "full"
    )
    for name, points in (("chunks", chunks), ("frames", frames)):
        count_exprs = F.count("*").alias(name), F.count_if("damaged").alias(
            f"damaged_{name}"
        )
        video_status = video_status.join(
            points.groupBy("video_id").agg(*count_exprs), "video_id", "full"
        )

    video_exists = F.col("known")
    has_file = F.col("has_file")
    processed_at = F.col("frames_processed_at")
    keeps_transcript = video_exists & F.col("transcribed")
    keeps_chunks = keeps_transcript & (F.col("damaged_chunks") == 0)
    keeps_timestamp = (
        processed_at.isNotNull()
        & (F.col("frames") > 0)
        & (F.col("damaged_frames") == 0)
    )
    should_restore_uri = has_file & ~F.col("uri_works")
    expected_uri = settings.media.uri(F.col("video_id"))
    repair_columns = {
        "keeps_transcript": keeps_transcript,
        "transcript_removed": F.col("transcribed") & ~video_exists,
        "chunks_removed": F.when(keeps_chunks, 0).otherwise(F.col("chunks")),
        "frames_removed": F.when(video_exists, F.col("damaged_frames")).otherwise(
            F.col("frames")
        ),
        "stamp_cleared": processed_at.isNotNull() & ~keeps_timestamp,
        "uri_restored": should_restore_uri,
        "needs_download": video_exists
        & ~has_file
        & ~(keeps_timestamp & keeps_transcript),
        "frames_processed_at": F.when(keeps_timestamp, processed_at),
        "storage_uri": F.when(should_restore_uri, expected_uri).otherwise(
            F.col("storage_uri")
        ),
    }
    return video_status.fillna(0).fillna(False).withColumns(repair_columns)
