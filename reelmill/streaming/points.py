"""Streaming jobs that embed incoming speech results and media files and store the vector points."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmill.jobs import frames, transcribe
from reelmill.jobs.parts import split_into_batches
from reelmill.operators.embedding import ImageEncoder, TextEncoder, get_encoder_name
from reelmill.operators.rows import CountedRows, checkpoint_and_count, semi_join, union
from reelmill.plans import keyframes, queues
from reelmill.plans.speech import classify_results
from reelmill.plans.storage import select_top_level_video_files
from reelmill.session import checkpoint, run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus, to_quarantine_rows
from reelmill.sources.schemas import CHUNKS, FRAMES, SPEECH_RESULTS, TableSpec
from reelmill.sources.speech_payloads import parse_results
from reelmill.streaming.landing import build_batch_writer

FILE_OUTCOMES = TableSpec(
    "file_outcomes",
    ("video_id",),
    {
        "video_id": "string",
        "outcome": "string",
        "points_written": "bigint",
        "last_timestamp_sec": "double",
    },
)


def stream_speech_results(
    corpus: Corpus,
    results: DataFrame,
    settings: Callable[[], Settings] = Settings,
    encoder: TextEncoder = transcribe.DEFAULT_ENCODER,
) -> DataStreamWriter:
    """Store the first valid result for each known video with its points; quarantine the rest.

    `settings` is called once per micro-batch, so each batch gets its own run timestamp.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        corpus.collection(CHUNKS, get_encoder_name(encoder)).arrange()
        parsed = checkpoint_and_count(parse_results(batch_df.distinct()))
        videos, transcripts = (
            semi_join(table.arrange().read(near=parsed.rows), parsed.keys("video_id"))
            for table in (corpus.videos, corpus.transcripts)
        )
        classified = classify_results(parsed.rows, videos, transcripts)
        # A result already stored as the transcript is a redelivery, so don't quarantine it.
        classified = checkpoint(
            classified.join(transcripts, ["video_id", "result_id"], "left_anti")
        )
        rejection_reason = F.nullif("outcome", F.lit("inserted"))
        accepted = classified.filter(rejection_reason.isNull())
        rejected = to_quarantine_rows(classified, SPEECH_RESULTS, rejection_reason)
        run_in_parallel(
            corpus.spark,
            lambda: transcribe.store_transcripts(corpus, accepted, settings(), encoder),
            lambda: corpus.quarantine(rejected, job="follow_speech"),
        )

    return build_batch_writer(corpus, "speech", results, process_batch)


def stream_media_files(
    corpus: Corpus,
    media: DataFrame,
    settings: Callable[[], Settings] = Settings,
    encoder: ImageEncoder = frames.DEFAULT_ENCODER,
) -> DataStreamWriter:
    """Store keyframes from incoming files, log each file's outcome and mark its video processed.

    Videos are marked last, so a replayed batch either reprocesses a video or finds its outcome
    already logged.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_settings = settings()
        collection = corpus.collection(FRAMES, get_encoder_name(encoder)).arrange()
        # Deduplicate files within the batch, keeping the latest modification time.
        video_groups = select_top_level_video_files(
            batch_df, batch_settings.media
        ).groupBy("video_id")
        latest_modified_at = F.max("modified_at").alias("modified_at")
        copy_count = F.count("*").alias("copies")
        files = checkpoint_and_count(video_groups.agg(latest_modified_at, copy_count))
        encode = partial(
            keyframes.encode_landed,
            media=batch_df,
            settings=batch_settings,
            encoder=encoder,
        )
        if (duplicates := checkpoint_and_count(files.rows.filter("copies > 1"))).count:
            encode = partial(_encode_deduplicated, encode, duplicates)
        for file_batch in split_into_batches(files):
            stored_videos = corpus.videos.arrange().read(near=file_batch.rows)
            stored_videos = stored_videos.select(
                "video_id", "channel_id", "frames_processed_at"
            )
            videos = checkpoint(
                stored_videos.join(F.broadcast(file_batch.rows), "video_id")
            )
            queue = queues.videos_without_frames(videos).drop(
                "frames_processed_at", "copies"
            )
            existing_digests = collection.read_digests(
                F.broadcast(queue.select("video_id"))
            )
            processed = frames.store_points(
                corpus, collection, queue, encode, existing_digests
            ).videos
            outcomes = _build_file_outcomes(file_batch.rows, videos, processed)
            update_condition = "outcome != 'already_done'"
            corpus.table(FILE_OUTCOMES).arrange().upsert(
                outcomes, replace_if=F.expr(update_condition)
            )
            frames.mark_videos_processed(corpus, processed, batch_settings)

    return build_batch_writer(corpus, "media", media, process_batch)


def _encode_deduplicated(
    encode: frames.Encode, repeated: CountedRows, queue: DataFrame
) -> DataFrame:
    """Run `encode`, keeping one file per video. Checkpoint only the points of `repeated` videos."""
    duplicate_ids = repeated.narrow("video_id")
    duplicate_points = checkpoint(encode(semi_join(queue, duplicate_ids)))
    first_files = duplicate_points.groupBy("video_id").agg(
        F.min("file_no").alias("file_no")
    )
    unique_points = encode(queue.join(duplicate_ids, "video_id", "left_anti"))
    return union([unique_points, semi_join(duplicate_points, F.broadcast(first_files))])


def _build_file_outcomes(
    files: DataFrame, videos: DataFrame, write_stats: DataFrame
) -> DataFrame:
    video_status = videos.select(
        "video_id", F.col("frames_processed_at").isNotNull().alias("done")
    )
    outcome = (
        F.when(F.col("done").isNull(), "unknown_video")
        .when(F.col("done"), "already_done")
        .when(F.col("points").isNull(), "skipped")
        .otherwise("stored")
    )
    joined = files.join(video_status, "video_id", "left").join(
        write_stats, "video_id", "left"
    )
    return joined.select(
        "video_id",
        outcome.alias("outcome"),
        F.zeroifnull("points").alias("points_written"),
        "last_timestamp_sec",
    )
