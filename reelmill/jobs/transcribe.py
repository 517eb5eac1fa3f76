"""Store transcripts and keep the chunk collection in sync with them."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.encoders.builtin import HashingTextEncoder
from reelmill.jobs.parts import split_into_batches
from reelmill.jobs.screening import fail_if_strict, speech_result_error, validate_rows
from reelmill.operators.embedding import TextEncoder, embed_texts, get_encoder_name
from reelmill.operators.rows import (
    checkpoint_and_count,
    first_per_key,
    semi_join,
    deduplicate_by_key,
)
from reelmill.plans import queues
from reelmill.plans.chunking import split_into_chunks, build_distinct_chunks
from reelmill.plans.speech import classify_results, to_transcript_rows
from reelmill.plans.storage import select_video_files
from reelmill.session import checkpoint, run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus, select_record_ids, to_quarantine_rows
from reelmill.sources.media import SpeechModel, recognise_speech
from reelmill.sources.schemas import CHUNKS, SPEECH_RESULTS, TRANSCRIPTS
from reelmill.sources.speech_payloads import is_readable, parse_results, with_speech
from reelmill.sources.table import Table, Written

DEFAULT_ENCODER = HashingTextEncoder()


class TranscriptWriteResult(NamedTuple):
    """Chunk point and transcript write results for one batch of speech results."""

    points: Written
    transcripts: Written


def transcribe(
    corpus: Corpus,
    results: DataFrame,
    settings: Settings,
    encoder: TextEncoder = DEFAULT_ENCODER,
) -> Written:
    """Store each untranscribed video's first valid result and return the chunk write result.

    Only results for queued videos are parsed. Videos without a valid result stay queued. The
    rest are embedded and committed in batches.

    Raises:
        EncoderMismatchError: If the collection uses a different encoder. Raised before any write.
    """
    points_written = Written(corpus.collection(CHUNKS, get_encoder_name(encoder)))
    with corpus.run("transcribe", settings.run_time) as counts:
        pending_videos = queues.awaiting_transcript(
            corpus.videos.read(), corpus.transcripts.read()
        )
        queue = checkpoint_and_count(pending_videos.select("video_id"))
        parsed = parse_results(semi_join(results, queue.narrow("video_id")))
        parsed, rejected = validate_rows(
            parsed, SPEECH_RESULTS, speech_result_error(), settings.strict
        )
        accepted, quarantined_count = run_in_parallel(
            corpus.spark,
            lambda: checkpoint_and_count(
                first_per_key(parsed.filter("valid"), ["video_id"], ["result_id"])
            ),
            lambda: corpus.quarantine(rejected),
        )
        skipped_count = queue.count - accepted.count
        counts.update(
            queued=queue.count,
            processed=0,
            skipped=skipped_count,
            quarantined=quarantined_count,
        )
        for batch in split_into_batches(accepted, settings.commit_parts):
            batch_result = store_transcripts(corpus, batch.rows, settings, encoder)
            points_written += batch_result.points
            counts["processed"] += batch_result.transcripts.count
            counts["points"] = points_written.count
            corpus.report_progress(batch.number, batch.total, counts)
    return points_written


def recognise_queue(
    corpus: Corpus, media: DataFrame, model: SpeechModel, settings: Settings
) -> DataFrame:
    """Run speech recognition only on the files of videos without a transcript.

    The results are checkpointed to avoid rerunning the model and can be passed to `transcribe`.
    """
    pending_videos = queues.awaiting_transcript(
        corpus.videos.read(), corpus.transcripts.read()
    )
    files = semi_join(
        select_video_files(media, settings.media), pending_videos.select("video_id")
    )
    return checkpoint(recognise_speech(files, model, settings.run_time))


def transcribe_files(
    corpus: Corpus,
    media: DataFrame,
    model: SpeechModel,
    settings: Settings,
    encoder: TextEncoder,
) -> None:
    """Transcribe and store queued videos in batches to limit the work lost to an interruption.

    Each batch is a separate `transcribe` run with its own counts.
    """
    corpus.collection(CHUNKS, get_encoder_name(encoder))
    pending_videos = queues.awaiting_transcript(
        corpus.videos.read(), corpus.transcripts.read()
    )
    files = select_video_files(media, settings.media).select("video_id", "uri")
    queue = checkpoint_and_count(semi_join(files, pending_videos.select("video_id")))
    for batch in split_into_batches(queue, settings.commit_parts):
        results = recognise_queue(corpus, batch.rows, model, settings)
        transcribe(corpus, results, replace(settings, commit_parts=1), encoder)


def store_transcripts(
    corpus: Corpus, accepted: DataFrame, settings: Settings, encoder: TextEncoder
) -> TranscriptWriteResult:
    """Write the chunk points for accepted results, then the transcripts.

    Writing a transcript dequeues its video, so it happens last. If the job stops between the two
    writes, the video is reprocessed and its points are overwritten with identical ones.
    """
    points_written = _upsert_chunks(
        corpus.table(CHUNKS, get_encoder_name(encoder)), settings, encoder, accepted
    )
    transcripts_written = corpus.transcripts.insert(
        to_transcript_rows(accepted, F.lit(settings.run_time))
    )
    return TranscriptWriteResult(points_written, transcripts_written)


def _build_chunk_points(
    settings: Settings, encoder: TextEncoder, spoken: DataFrame
) -> DataFrame:
    return embed_texts(
        build_distinct_chunks(spoken, settings.word_budget), encoder, CHUNKS.size
    )


def _upsert_chunks(
    collection: Table, settings: Settings, encoder: TextEncoder, spoken: DataFrame
) -> Written:
    """Upsert chunks into the collection. Only their ids are joined against existing rows."""
    return collection.put(
        collection.stage(_build_chunk_points(settings, encoder, spoken))
    )


def append_transcripts(
    corpus: Corpus, results: DataFrame, settings: Settings
) -> DataFrame:
    """Insert transcripts only, and return each result's `outcome` with its inserted row, if any."""
    with corpus.run("append_transcripts", settings.run_time) as counts:
        parsed = checkpoint(
            parse_results(deduplicate_by_key(results, "result_id")).drop("speech")
        )
        classified = checkpoint(
            classify_results(parsed, corpus.videos.read(), corpus.transcripts.read())
        )
        rejection_reason = F.nullif("outcome", F.lit("inserted"))
        rejected = fail_if_strict(
            to_quarantine_rows(classified, SPEECH_RESULTS, rejection_reason),
            settings.strict,
        )
        rows = to_transcript_rows(
            classified.filter(rejection_reason.isNull()), F.lit(settings.run_time)
        )
        written, counts["skipped"] = run_in_parallel(
            corpus.spark,
            lambda: corpus.transcripts.insert(rows),
            lambda: corpus.quarantine(rejected),
        )
        counts["processed"] = written.count
    outcomes = classified.select("result_id", "video_id", "outcome")
    return outcomes.join(written.rows.drop("video_id"), "result_id", "left")


def upsert_result_chunks(
    corpus: Corpus,
    results: DataFrame,
    settings: Settings,
    encoder: TextEncoder = DEFAULT_ENCODER,
) -> Written:
    """Embed the chunks of all valid results and upsert them into the collection by id."""
    collection = corpus.collection(CHUNKS, get_encoder_name(encoder))
    return _upsert_chunks(
        collection, settings, encoder, parse_results(results).filter("valid")
    )


def finish_chunks(
    corpus: Corpus, settings: Settings, encoder: TextEncoder = DEFAULT_ENCODER
) -> Written:
    """Backfill chunk points for stored transcripts that have none."""
    upsert_chunks = partial(
        _upsert_chunks,
        corpus.collection(CHUNKS, get_encoder_name(encoder)),
        settings,
        encoder,
    )
    with corpus.run("finish_chunks", settings.run_time) as counts:
        pending_transcripts = queues.awaiting_chunks(
            corpus.transcripts.read(), corpus.chunks.read()
        )
        written, skipped_count = _rechunk(
            corpus, pending_transcripts, upsert_chunks, settings
        )
        counts.update(points=written.count, skipped=skipped_count)
    return written


def rebuild_chunks(
    corpus: Corpus, settings: Settings, encoder: TextEncoder = DEFAULT_ENCODER
) -> Written:
    """Replace the entire collection in one write after the word budget or encoder changes."""

    def overwrite_chunks(spoken: DataFrame) -> Written:
        return corpus.table(CHUNKS, get_encoder_name(encoder)).replace(
            _build_chunk_points(settings, encoder, spoken)
        )

    with corpus.run("rebuild_chunks", settings.run_time) as counts:
        written, skipped_count = _rechunk(
            corpus, corpus.transcripts.read(), overwrite_chunks, settings
        )
        counts.update(points=written.count, skipped=skipped_count)
    return written


def _rechunk(
    corpus: Corpus,
    transcripts: DataFrame,
    write_chunks: Callable[[DataFrame], Written],
    settings: Settings,
) -> tuple[Written, int]:
    """Pass readable stored transcripts to `write_chunks`; quarantine and count the rest."""
    parsed = with_speech(transcripts).select(
        "video_id",
        "result_id",
        "speech",
        is_readable().alias("valid"),
        F.col("segments").alias("body"),
    )
    error = F.when(~F.col("valid"), "unreadable segments")
    rows, rejected = validate_rows(parsed, TRANSCRIPTS, error, settings.strict)
    valid_transcripts = rows.filter("valid")
    return run_in_parallel(
        corpus.spark,
        lambda: write_chunks(valid_transcripts),
        lambda: corpus.quarantine(
            rejected, mended=select_record_ids(valid_transcripts, TRANSCRIPTS)
        ),
    )
