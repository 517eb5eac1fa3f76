"""Frame extraction job: sample and embed keyframes, store the points and mark videos processed."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.encoders.builtin import ThumbnailImageEncoder
from reelmill.jobs.parts import Part, split_into_batches
from reelmill.operators.embedding import ImageEncoder, get_encoder_name
from reelmill.operators.rows import CountedRows, checkpoint_and_count, semi_join, union
from reelmill.plans import keyframes, queues, storage
from reelmill.session import checkpoint, run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus, select_record_ids, to_quarantine_rows
from reelmill.sources.media import Decoder
from reelmill.sources.schemas import FRAMES, VIDEOS
from reelmill.sources.table import Table, Written

JOB = "extract_frames"
DEFAULT_ENCODER = ThumbnailImageEncoder()
DELETIONS = "deletions"

# Takes queued videos and returns, for each video's file, all its points or one row with a `fault`.
Encode = Callable[[DataFrame], DataFrame]


class FrameWriteResult(NamedTuple):
    """The write result for a batch of points, plus the number of videos that produced none.

    Attributes:
        videos: One row per video with points, with its `points` count and `last_timestamp_sec`.
    """

    points: Written
    skipped: int
    videos: DataFrame


def extract_frames(
    corpus: Corpus,
    media: DataFrame,
    settings: Settings,
    encoder: ImageEncoder = DEFAULT_ENCODER,
    decoder: Decoder | None = None,
) -> Written:
    """Process all videos without stored frames and return the write result for their points.

    Each batch commits its points before marking its videos processed, and the deletion list is
    written last. An interruption therefore never leaves a processed video without its points or
    lists a file that is still needed. Images stay within the task that extracts them. Points from
    interrupted runs are looked up once for all batches.

    Args:
        media: The media file listing. Its `pixels` column is used unless `decoder` is given.
        decoder: Reads frames from the listed files. Only files of queued videos are opened.

    Raises:
        EncoderMismatchError: If a different encoder built the collection. Nothing is written.
    """
    collection = corpus.collection(FRAMES, get_encoder_name(encoder))
    with corpus.run(JOB, settings.run_time) as counts:
        queue, points = _get_pending_videos(corpus), Written(collection)
        counts.update(queued=queue.count, processed=0, skipped=0)
        seen_layers, digests = set(collection.layers()), collection.read_digests(
            queue.narrow("video_id")
        )
        for batch in split_into_batches(queue, settings.commit_parts):
            # A concurrent job may have updated or deleted points since the digests were read.
            if (layers := set(collection.layers()) - set(points.layers)) != seen_layers:
                seen_layers, digests = layers, collection.read_digests(
                    _get_pending_videos(corpus).narrow("video_id")
                )
            files = _filter_files_by_uri_range(media, batch, settings)
            encode_kwargs = {"media": files, "settings": settings, "encoder": encoder}
            if decoder is None:
                encode = partial(keyframes.encode_landed, **encode_kwargs)
            else:
                encode = partial(
                    keyframes.encode_files, **encode_kwargs, decoder=decoder
                )
            result = store_points(corpus, collection, batch.rows, encode, digests)
            points += result.points
            counts["processed"] += mark_videos_processed(
                corpus, result.videos, settings
            ).count
            counts.update(
                skipped=counts["skipped"] + result.skipped, points=points.count
            )
            corpus.report_progress(batch.number, batch.total, counts)
        counts["deletable_files"] = write_deletion_list(corpus, media, settings).count
    return points


def reset_frames(
    corpus: Corpus, settings: Settings, encoder: ImageEncoder = DEFAULT_ENCODER
) -> None:
    """Requeue all videos and truncate the frame collection so the encoder can be changed."""
    with corpus.run(JOB, settings.run_time) as counts:
        corpus.publish(
            DELETIONS, ["video_id"], corpus.videos.read().select("video_id").limit(0)
        )
        processed = (
            corpus.videos.read().dropna(subset="frames_processed_at").select("video_id")
        )
        requeued = processed.withColumn("frames_processed_at", F.lit(None))
        counts["requeued"] = corpus.videos.update(requeued).count
        corpus.table(FRAMES, get_encoder_name(encoder)).replace(
            corpus.frames.read().limit(0)
        )


def _get_pending_videos(corpus: Corpus) -> CountedRows:
    return checkpoint_and_count(
        queues.videos_without_frames(corpus.videos.read()).select(
            "video_id", "channel_id"
        )
    )


def _filter_files_by_uri_range(
    media: DataFrame, batch: Part, settings: Settings
) -> DataFrame:
    """Filter the listing to a batch's URI range, enabling data skipping if it is sorted."""
    if batch.total == 1:
        return media
    uri = settings.media.uri(F.col("video_id"))
    min_uri, max_uri = batch.rows.agg(F.min(uri), F.max(uri)).first()
    return media.filter(F.col("uri").between(F.lit(min_uri), F.lit(max_uri)))


def store_points(
    corpus: Corpus,
    collection: Table,
    queue: DataFrame,
    encode: Encode,
    digests: DataFrame | None,
) -> FrameWriteResult:
    """Encode the queued videos, upsert their points, and quarantine videos that produce none.

    Videos with a bad file or a frame that fails to encode stay queued and never fail the run, even
    in strict mode. Quarantine entries are resolved for videos that now have points.

    Vectors are written directly from the encoder to the collection's files. A video with points
    from an interrupted run is first encoded only for comparison; if any point differs or is
    missing, the video is re-encoded and written with the rest.

    Args:
        digests: The result of `Table.read_digests` for these videos or a superset of them.
    """
    pending = queue
    reused = Written(collection)
    summaries = []
    if (
        unchanged := _find_unchanged_points(collection, queue, encode, digests)
    ) and unchanged.count:
        rows = semi_join(collection.read(), unchanged.narrow("id"))
        reused = Written(collection, replaced=unchanged.count, unchanged=(rows,))
        summaries.append(checkpoint(_aggregate_by_video(unchanged.rows)))
        pending = queue.join(summaries[0], "video_id", "left_anti")
    staged = collection.stage(encode(pending), aside=F.col("fault").isNotNull())
    stats = union([*summaries, checkpoint(_aggregate_by_video(staged.rows))])
    succeeded = stats.filter(F.col("fault").isNull()).drop("fault")
    reason = F.when(F.col("points").isNull(), "no_file").otherwise(F.col("fault"))
    skipped = to_quarantine_rows(
        queue.join(stats, "video_id", "left"), VIDEOS, reason, body=F.lit(None)
    )
    written, quarantined = run_in_parallel(
        corpus.spark,
        lambda: collection.put(staged),
        lambda: corpus.quarantine(
            skipped, job=JOB, mended=select_record_ids(succeeded, VIDEOS)
        ),
    )
    return FrameWriteResult(written + reused, quarantined, succeeded)


def _find_unchanged_points(
    collection: Table, queue: DataFrame, encode: Encode, digests: DataFrame | None
) -> CountedRows | None:
    """Return the points, without vectors, of videos whose encoded points all match stored ones.

    Returns None if no queued video has a stored point.
    """
    if digests is None:
        return None
    retried = checkpoint_and_count(
        semi_join(queue, digests.select("video_id").distinct())
    )
    if not retried.count:
        return None
    cols = ["id", "video_id", "fault", "timestamp_sec"]
    stored = semi_join(digests, retried.narrow("video_id"))
    encoded = encode(retried.rows).select(*cols, collection.digest())
    joined = encoded.join(
        stored.withColumn("found", F.lit(True)), stored.columns, "left"
    )
    all_match = F.bool_and(F.isnotnull("found")).over(Window.partitionBy("video_id"))
    return checkpoint_and_count(
        joined.withColumn("whole", all_match).filter("whole").select(cols)
    )


def _aggregate_by_video(encoded: DataFrame) -> DataFrame:
    return encoded.groupBy("video_id", "fault").agg(
        F.count("timestamp_sec").alias("points"),
        F.max("timestamp_sec").alias("last_timestamp_sec"),
    )


def mark_videos_processed(
    corpus: Corpus, points: DataFrame, settings: Settings
) -> Written:
    """Set `frames_processed_at` for the videos whose points have been committed."""
    ids = points.select("video_id").distinct()
    return corpus.videos.update(
        ids.withColumn("frames_processed_at", F.lit(settings.run_time))
    )


def write_deletion_list(
    corpus: Corpus, media: DataFrame, settings: Settings
) -> Written:
    """Write the list of files that are no longer needed. Deleting them is left to the operator."""
    deletable = storage.find_deletable_files(
        corpus.videos.read(), corpus.transcripts.read(), media, settings
    )
    return corpus.publish(DELETIONS, ["video_id"], deletable)
