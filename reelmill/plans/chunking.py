"""Split transcripts into chunks at segment boundaries to preserve exact timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.ids import point_id
from reelmill.functions.text import join_stripped, word_count
from reelmill.operators.rows import evaluate_once, last_per_key


def split_into_chunks(transcripts: DataFrame, max_words: int) -> DataFrame:
    """Split (result_id, video_id, speech) rows into chunks without a shuffle.

    A segment starts a new chunk if it would push the current one over `max_words`. A segment that
    exceeds the limit by itself therefore becomes its own chunk.
    """
    word_counts = F.transform("speech", lambda segment: word_count(segment["text"]))
    with_counts = evaluate_once(
        transcripts.select("result_id", "video_id", "speech"), "words", word_counts
    )
    with_starts = evaluate_once(
        with_counts, "firsts", _chunk_start_indices(F.col("words"), max_words)
    )

    def build_chunk(first_index: Column, chunk_no: Column) -> Column:
        speech, counts = F.col("speech"), F.col("words")
        last_index = F.coalesce(F.get("firsts", chunk_no + 1), F.size(speech)) - 1
        indices = F.sequence(first_index, last_index)
        return F.struct(
            chunk_no.alias("chunk_no"),
            speech[first_index]["start"].alias("start_time"),
            speech[last_index]["end"].alias("end_time"),
            F.transform(indices, lambda i: speech[i]["id"]).alias("segment_ids"),
            join_stripped(F.transform(indices, lambda i: speech[i]["text"])).alias(
                "text"
            ),
            F.aggregate(indices, F.lit(0), lambda acc, i: acc + counts[i]).alias(
                "words"
            ),
        )

    chunks = with_starts.select(
        "result_id", "video_id", F.inline(F.transform("firsts", build_chunk))
    )
    return chunks.select(
        "result_id",
        "chunk_no",
        point_id(F.col("video_id"), F.col("start_time")).alias("id"),
        "video_id",
        "start_time",
        "end_time",
        "segment_ids",
        "text",
        "words",
    )


def _chunk_start_indices(word_counts: Column, max_words: int) -> Column:
    """Return the index of each chunk's first segment, given per-segment word counts."""

    def make_state(index: Column, chunk_words: Column, starts: Column) -> Column:
        return F.struct(
            index.alias("place"), chunk_words.alias("filled"), starts.alias("firsts")
        )

    def add_segment(acc: Column, count: Column) -> Column:
        index = acc["place"]
        chunk_words = acc["filled"] + count
        starts = acc["firsts"]
        new_chunk_state = make_state(index + 1, count, F.array_append(starts, index))
        return F.when(
            (index == 0) | (chunk_words > max_words), new_chunk_state
        ).otherwise(make_state(index + 1, chunk_words, starts))

    initial_state = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(
        word_counts, initial_state, add_segment, lambda acc: acc["firsts"]
    )


def build_distinct_chunks(transcripts: DataFrame, max_words: int) -> DataFrame:
    """Build chunk points without vectors and deduplicate by id, keeping the last chunk."""
    chunks = last_per_key(
        split_into_chunks(transcripts, max_words), ["id"], ["result_id", "chunk_no"]
    )
    return chunks.drop("chunk_no")
