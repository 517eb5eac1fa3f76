"""Ingest speech recognition results and analyse stored transcripts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.scalars import safe_divide
from reelmill.functions.text import (
    join_stripped,
    tokenize_for_search,
    strip,
    word_count,
)
from reelmill.operators.rows import evaluate_once, flag_matches, join_skewed
from reelmill.sources.speech_payloads import has_keys, is_readable, with_speech


def classify_results(
    parsed: DataFrame, videos: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Check each distinct parsed result against the transcript table's key constraints.

    The added `outcome` is 'invalid', 'unknown_video', 'already_stored', 'duplicate' (the video has
    an earlier valid result in the batch) or 'inserted'.
    """
    first_results = (
        parsed.filter("valid")
        .groupBy("video_id")
        .agg(F.min("result_id").alias("first_id"))
    )
    first_results = flag_matches(first_results, videos, "video_id", "known")
    first_results = flag_matches(first_results, transcripts, "video_id", "stored")
    outcome = (
        F.when(~F.col("valid"), "invalid")
        .when(~F.col("known"), "unknown_video")
        .when(F.col("stored"), "already_stored")
        .when(F.col("result_id") > F.col("first_id"), "duplicate")
        .otherwise("inserted")
    )
    return join_skewed(parsed, first_results, ["video_id"]).select(
        *parsed.columns, outcome.alias("outcome")
    )


def to_transcript_rows(parsed: DataFrame, transcribed_at: Column) -> DataFrame:
    """Convert parsed results to transcript table rows."""
    columns = ["video_id", "full_text", "lang", "segments", "model_name", "result_id"]
    return parsed.select(*columns, transcribed_at.alias("transcribed_at"))


def compute_speech_rate(transcripts: DataFrame) -> DataFrame:
    """Compute words per minute and segment anomaly counts per transcript.

    The metrics are null if the segments are unreadable.
    """
    readable_segments = F.when(is_readable(("start", "end", "text")), F.col("speech"))
    parsed = evaluate_once(with_speech(transcripts), "speech", readable_segments)

    def sum_segments(value_fn: Callable[[Column], Column], zero: Column) -> Column:
        return F.aggregate("speech", zero, lambda acc, segment: acc + value_fn(segment))

    def count_segments(predicate: Callable[[Column, Column], Column]) -> Column:
        return F.array_size(
            F.filter("speech", lambda curr, i: predicate(curr, F.get("speech", i - 1)))
        )

    def is_repeated(curr: Column, prev: Column) -> Column:
        return (strip(curr["text"]) == strip(prev["text"])) & (
            strip(curr["text"]) != ""
        )

    total_words = sum_segments(
        lambda segment: word_count(segment["text"]), F.lit(0).cast("bigint")
    )
    total_seconds = sum_segments(
        lambda s: F.greatest(s["end"] - s["start"], F.lit(0.0)), F.lit(0.0)
    )
    return parsed.withColumns(
        {"words": total_words, "speech_seconds": total_seconds}
    ).select(
        "video_id",
        "lang",
        F.array_size("speech").alias("segment_count"),
        "words",
        "speech_seconds",
        safe_divide(60 * F.col("words"), F.col("speech_seconds")).alias(
            "words_per_minute"
        ),
        count_segments(lambda curr, _: curr["end"] < curr["start"]).alias(
            "backward_segments"
        ),
        count_segments(lambda curr, prev: curr["start"] < prev["end"]).alias(
            "overlapping_segments"
        ),
        count_segments(is_repeated).alias("repeated_segments"),
    )


def with_chunk_text(chunks: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Add `lang` and the `text` reconstructed from each chunk's `segment_ids`.

    The text is null if any segment is missing from the transcript; `missing_segments` counts them.
    Chunks are joined to individual segments, so the cost stays linear in video length. `id` must
    be unique.
    """
    valid_segments = F.filter(
        "speech", lambda segment: has_keys(segment, ("id", "text"))
    )
    segments = (
        with_speech(transcripts)
        .select("video_id", F.posexplode(valid_segments).alias("place", "segment"))
        .groupBy("video_id", F.col("segment.id").alias("segment_id"))
        .agg(F.min_by("segment.text", "place").alias("said"))
    )
    exploded_ids = F.posexplode("segment_ids").alias("slot", "segment_id")
    chunk_segments = chunks.select("id", "video_id", exploded_ids)
    sorted_texts = F.sort_array(F.collect_list(F.struct("slot", "said")))["said"].alias(
        "found"
    )
    chunk_texts = (
        chunk_segments.join(segments, ["video_id", "segment_id"])
        .groupBy("id")
        .agg(sorted_texts)
    )
    matched_texts = F.coalesce("found", F.array())
    missing_count = F.size("segment_ids") - F.size(matched_texts)
    languages = transcripts.select("video_id", "lang")
    return (
        chunks.join(chunk_texts, "id", "left")
        .join(languages, "video_id", "left")
        .select(
            *chunks.columns,
            "lang",
            F.when(missing_count == 0, join_stripped(matched_texts)).alias("text"),
            missing_count.alias("missing_segments"),
        )
    )


def mentions(transcripts: DataFrame, requests: DataFrame) -> DataFrame:
    """Count segments containing each request's phrase per video, with the earliest start time.

    The join key is a whole phrase-length n-gram, so common words do not become hot keys.
    """
    tokenized_requests = evaluate_once(
        requests, "words", tokenize_for_search(F.col("query_text"))
    )
    phrases = tokenized_requests.select(
        "request_id", F.array_join("words", " ").alias("phrase")
    )
    phrase_lengths = tokenized_requests.agg(
        F.array_remove(F.collect_set(F.array_size("words")), 0)
    ).first()[0]

    def build_ngrams(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - length + 1)
        ngrams = F.transform(
            starts, lambda start: F.array_join(F.slice("words", start, length), " ")
        )
        return F.when(length <= F.size("words"), F.array_distinct(ngrams)).otherwise(
            F.array()
        )

    valid_segments = F.filter(
        "speech", lambda segment: has_keys(segment, ("start", "text"))
    )
    segments = with_speech(transcripts).select("video_id", F.inline(valid_segments))
    tokenized_segments = evaluate_once(
        segments, "words", tokenize_for_search(F.col("text"))
    )
    all_ngrams = F.flatten(
        F.transform(F.lit(phrase_lengths).cast("array<int>"), build_ngrams)
    )
    return (
        tokenized_segments.select(
            "video_id", "start", F.explode(all_ngrams).alias("phrase")
        )
        .join(phrases, "phrase")
        .groupBy("request_id", "video_id")
        .agg(F.count("*").alias("mentions"), F.min("start").alias("first_start"))
    )
