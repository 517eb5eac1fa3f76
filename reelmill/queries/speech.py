"""Queries for transcript ingestion, chunking and speech analysis."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs import transcribe
from reelmill.operators.rows import flag_matches, union, deduplicate_by_key
from reelmill.plans import chunking, queues, speech
from reelmill.queries.defaults import REBUILD_WORD_BUDGET, SETTINGS
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import CHUNKS, TRANSCRIPTS, VIDEOS
from reelmill.sources.snapshot import Snapshot
from reelmill.sources.speech_payloads import parse_results

_POINT_COLUMNS = ["id", "video_id", "start_time", "end_time", "segment_ids"]


def transcript_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored videos that still need a transcript.

    This is the input to the next transcription run. Any transcript row, even an empty one, removes
    a video from the queue, so silent videos are not retried indefinitely.
    """
    snapshot = Snapshot(spark, folder)
    return queues.awaiting_transcript(snapshot.videos, snapshot.transcripts)


def chunk_transcripts(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Split all valid speech results into chunks of whole segments within the word budget.

    A chunk is the unit of embedding and retrieval. Segments are never split, so timestamps stay
    exact; a segment that exceeds the budget becomes its own chunk. `id` is a deterministic UUID
    derived from the video and start time. Chunks are not deduplicated by id.
    """
    parsed = parse_results(
        deduplicate_by_key(Snapshot(spark, folder).speech_results, "result_id")
    )
    return chunking.split_into_chunks(parsed.filter("valid"), settings.word_budget)


def transcribe_videos_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Store a transcript and its points for each video that lacks one; return the new points.

    Each queued video uses its first valid speech result, and stays queued if it has none. Each
    point includes the language and model of its transcript. Chunks with the same video and start
    time share an id and are deduplicated, keeping the last.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS, CHUNKS)
    points = transcribe.transcribe(corpus, snapshot.speech_results, settings).rows
    enriched_points = points.join(corpus.transcripts.read(), ["video_id", "result_id"])
    return enriched_points.select(*_POINT_COLUMNS, "lang", "model_name", "vector")


def insert_transcripts(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Append speech results to the transcript table and report the outcome of each.

    Returns one row per result, whose `outcome` is 'invalid', 'unknown_video', 'already_stored',
    'duplicate' (the batch has an earlier valid result) or 'inserted'. Inserted rows include the
    transcript as written. Existing transcripts are never updated.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS)
    return transcribe.append_transcripts(
        corpus, snapshot.speech_results, settings
    ).select(
        "result_id",
        "video_id",
        "outcome",
        "full_text",
        "lang",
        F.json_array_length("segments").alias("segment_count"),
        "model_name",
        "transcribed_at",
    )


def chunk_points_upsert(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Upsert the chunks of all speech results and return the collection with a `change` column.

    Unlike the transcription job, this uses every valid result and keeps the last one per chunk id.
    `change` is 'inserted', 'replaced' or 'kept'.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, CHUNKS)
    upserted = transcribe.upsert_result_chunks(
        corpus, snapshot.speech_results, settings
    )
    return corpus.chunks.read_labelled(upserted, "replaced").select(
        *_POINT_COLUMNS, "vector", "change"
    )


def chunk_collection_rebuild(
    spark: SparkSession, folder: str, word_budget: int = REBUILD_WORD_BUDGET
) -> DataFrame:
    """Rebuild the chunk collection with a new word budget and return the change type per id.

    All stored transcripts are re-chunked and re-embedded, and the collection is replaced in one
    commit, so no stale points remain. `change` is 'added', 'replaced' or 'removed'; removed points
    have their previous timestamps and a null vector.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, TRANSCRIPTS, CHUNKS)
    rebuilt = transcribe.rebuild_chunks(
        corpus, replace(SETTINGS, word_budget=word_budget)
    ).rows
    change_type = F.when(F.col("was_stored"), "replaced").otherwise("added")
    current = flag_matches(rebuilt, snapshot.chunks, "id", "was_stored").withColumn(
        "change", change_type
    )
    removed = snapshot.chunks.join(rebuilt, "id", "left_anti").withColumn(
        "change", F.lit("removed")
    )
    return union(
        [
            current.select(*_POINT_COLUMNS, "words", "vector", "change"),
            removed.select(*_POINT_COLUMNS, "change"),
        ]
    )


def chunk_text_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the text of each stored chunk point from its video's transcript.

    Imported points store only segment ids, but displaying a search hit requires its text. `text`
    is null if any of those segments is missing from the transcript, and `missing_segments` counts
    them.
    """
    snapshot = Snapshot(spark, folder)
    points = snapshot.chunks.select("id", "video_id", "start_time", "segment_ids")
    return speech.with_chunk_text(points, snapshot.transcripts).drop("segment_ids")


def speech_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the speech rate and transcript quality metrics for each video.

    Returns one row per transcript. `words_per_minute` excludes gaps between segments. The quality
    metrics cover segments that end before they start, start before the previous segment ends, or
    repeat its text. All metrics are null if the segments cannot be parsed.
    """
    return speech.compute_speech_rate(Snapshot(spark, folder).transcripts)


def phrase_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Find videos that mention each request's phrase, with the count and time of first mention.

    A segment matches if it contains the phrase's words consecutively and in order, ignoring case
    and punctuation. Only whole words match, and a match never spans segments.
    """
    snapshot = Snapshot(spark, folder)
    return speech.mentions(snapshot.transcripts, snapshot.requests)
