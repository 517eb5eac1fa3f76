"""Recovery scenarios that interrupt a job or change its encoder at a critical point."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.encoders.builtin import HashingTextEncoder, ThumbnailImageEncoder
from reelmill.errors import EncoderMismatchError
from reelmill.jobs import frames, ingest, transcribe
from reelmill.jobs.searching import search_passages
from reelmill.operators.embedding import NamedEncoder
from reelmill.operators.rows import flag_matches, union
from reelmill.plans import queues
from reelmill.plans.queues import with_point_count
from reelmill.queries.defaults import REBUILD_WORD_BUDGET, SETTINGS
from reelmill.queries.ingestion import round_trip_handle_file
from reelmill.session import run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import PART, Corpus
from reelmill.sources.schemas import (
    CHANNELS,
    CHUNKS,
    FRAMES,
    TRANSCRIPTS,
    VIDEOS,
    CollectionSpec,
)
from reelmill.sources.snapshot import Snapshot

Job = Callable[[Corpus], object]


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a job."""


def run_until_commit(corpus: Corpus, target: str, job: Job, times: int = 1) -> None:
    """Run `job` and interrupt it after `times` commits of `target` (a table name or `PART`)."""
    commits = []

    def inject_failure(commit_name: str) -> None:
        commits.append(commit_name)
        if commit_name == target and commits.count(target) == times:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        job(Corpus(corpus.spark, corpus.path, after_commit=inject_failure))


def stop_and_restart(corpus: Corpus, target: str, job: Job) -> None:
    """Interrupt `job` after it commits `target`, then rerun it using only the persisted state."""
    run_until_commit(corpus, target, job)
    job(Corpus(corpus.spark, corpus.path))


def ingest_restart(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Interrupt ingestion after the video commit, restart it and summarise each channel.

    The interrupted run marks no channels as processed, so the second run repeats their upserts and
    reaches the same state as an uninterrupted run. Returns one row per channel, with its last
    processed time, video count, number of videos refreshed by this run and total views.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, CHANNELS, VIDEOS, TRANSCRIPTS)
    handles = round_trip_handle_file(snapshot)
    stop_and_restart(
        corpus, VIDEOS.name, lambda c: ingest.ingest(c, handles, snapshot, settings)
    )
    totals = (
        corpus.videos.read()
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("videos"),
            F.count_if(F.col("ingested_at") == F.lit(settings.run_time)).alias(
                "videos_refreshed"
            ),
            F.sum("view_count").alias("total_views"),
        )
    )
    channels = corpus.channels.read().select(
        F.col("id").alias("channel_id"),
        "handle",
        "ingested_at",
        "videos_last_processed",
    )
    return channels.join(totals, "channel_id", "left").fillna(0, totals.columns[1:])


def transcribe_restart(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Backfill missing chunk points for stored transcripts and return the points written.

    Storing a transcript removes its video from the queue, so a regular run would never create these
    points. Recovery uses only persisted state, selecting transcripts whose video has no points.
    Transcripts with unparseable segments are quarantined.
    """
    corpus = Corpus.branch(Snapshot(spark, folder), TRANSCRIPTS, CHUNKS)
    return transcribe.finish_chunks(corpus, settings).rows.select(
        "id", "video_id", "start_time", "end_time", "segment_ids", "text", "vector"
    )


def frames_restart(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Interrupt frame extraction after it commits its points, restart it and count the points.

    The interrupted run marks no videos as processed, so the second run reprocesses them. Point ids
    are deterministic, so the new points overwrite the first run's. Returns one row per video, with
    `frames_processed_at` and its point counts before and after.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS, FRAMES)
    media = snapshot.media_files
    stop_and_restart(
        corpus, FRAMES.name, lambda c: frames.extract_frames(c, media, settings)
    )
    timestamps = corpus.videos.read().select("video_id", "frames_processed_at")
    initial_counts = with_point_count(timestamps, snapshot.frames, "points_before")
    return with_point_count(initial_counts, corpus.frames.read(), "points_after")


def commit_in_parts_job(
    spark: SparkSession,
    folder: str,
    settings: Settings = replace(SETTINGS, commit_parts=4),
) -> DataFrame:
    """Interrupt transcription and frame extraction halfway, restart them and report progress.

    Both jobs commit their queue in `commit_parts` batches, so the second run encodes only the
    remaining videos. Returns one row per job and queued video: whether it is `done`, which run
    completed it, and its point counts at the start, at the interruption and at the end.
    """
    snapshot = Snapshot(spark, folder)

    def run_scenario(
        job_name: str, spec: CollectionSpec, job: Job, get_queue: Callable
    ) -> DataFrame:
        corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS, spec)
        progress = with_point_count(
            get_queue(corpus).select("video_id"), snapshot.read(spec), "points_before"
        )
        run_until_commit(corpus, PART, job, times=settings.commit_parts // 2)
        progress = flag_matches(progress, get_queue(corpus), "video_id", "left_at_stop")
        progress = with_point_count(
            progress, corpus.table(spec).read(), "points_at_stop"
        )
        job(Corpus(spark, corpus.path))
        progress = flag_matches(progress, get_queue(corpus), "video_id", "left_after")
        progress = with_point_count(progress, corpus.table(spec).read(), "points_after")
        done_in_run = F.when(~F.col("left_at_stop"), 1).when(~F.col("left_after"), 2)
        return progress.select(
            F.lit(job_name).alias("job"),
            "video_id",
            done_in_run.isNotNull().alias("done"),
            done_in_run.alias("done_in_run"),
            *("points_before", "points_at_stop", "points_after"),
        )

    transcribe_scenario = partial(
        run_scenario,
        "transcribe",
        CHUNKS,
        lambda c: transcribe.transcribe(c, snapshot.speech_results, settings),
        lambda c: queues.awaiting_transcript(c.videos.read(), c.transcripts.read()),
    )
    frames_scenario = partial(
        run_scenario,
        "frames",
        FRAMES,
        lambda c: frames.extract_frames(c, snapshot.media_files, settings),
        lambda c: queues.videos_without_frames(c.videos.read()),
    )
    return union(run_in_parallel(spark, transcribe_scenario, frames_scenario))


def encoder_change_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Migrate a corpus from encoder 'a' to 'b' in nine steps and report which are rejected.

    A collection records the encoder that created or rebuilt it, and rejects writes and text
    searches that use a different one. An imported collection accepts any encoder. Returns one row
    per step, with the collection's `encoder` and the `points` and `transcripts` counts afterwards.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS, CHUNKS)
    rebuild_settings = replace(settings, word_budget=REBUILD_WORD_BUDGET)
    extract = partial(frames.extract_frames, corpus, snapshot.media_files, settings)
    backfill = partial(transcribe.finish_chunks, corpus, settings)
    rebuild = partial(transcribe.rebuild_chunks, corpus, rebuild_settings)
    transcribe_new = partial(
        transcribe.transcribe, corpus, snapshot.speech_results, settings
    )
    search = partial(search_passages, corpus, snapshot.requests)
    steps = [(extract, "a"), (extract, "b"), (backfill, "a"), (rebuild, "a")]
    steps += [
        (step, "b")
        for step in (transcribe_new, search, rebuild, transcribe_new, search)
    ]

    results = []
    for step_no, (step, encoder_name) in enumerate(steps, start=1):
        spec = FRAMES if step is extract else CHUNKS
        encoder_cls = ThumbnailImageEncoder if step is extract else HashingTextEncoder
        accepted = False
        with suppress(EncoderMismatchError):
            step(NamedEncoder(encoder_name, encoder_cls(seed=ord(encoder_name))))
            accepted = True
        collection = corpus.table(spec)
        ids = union(
            [
                collection.read().select("id"),
                corpus.transcripts.read().select("video_id"),
            ]
        )
        results.append(
            ids.agg(
                F.lit(step_no).alias("step"),
                F.lit(spec.name).alias("collection"),
                F.lit(accepted).alias("accepted"),
                F.lit(collection.encoder()).cast("string").alias("encoder"),
                F.count("id").alias("points"),
                F.count("video_id").alias("transcripts"),
            )
        )
    return union(results)
