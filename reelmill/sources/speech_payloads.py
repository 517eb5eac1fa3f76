"""Parse speech model output and the segments of stored transcripts."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.json_values import (
    as_array,
    as_double,
    as_string,
    as_long,
    object_schema,
    parse_json,
)
from reelmill.functions.text import word_count
from reelmill.operators.rows import evaluate_once

SEGMENT_KEYS = ("id", "start", "end", "text")


def _parse_segments(value: Column) -> Column:
    def parse_segment(segment: Column) -> Column:
        return F.struct(
            as_long(segment["id"]).try_cast("int").alias("id"),
            as_double(segment["start"]).alias("start"),
            as_double(segment["end"]).alias("end"),
            as_string(segment["text"]).alias("text"),
        )

    return F.transform(as_array(value, object_schema(SEGMENT_KEYS)), parse_segment)


def has_keys(segment: Column, keys: Sequence[str]) -> Column:
    """Check that a parsed segment has non-null values for all `keys`."""
    return reduce(and_, (segment[key].isNotNull() for key in keys))


def is_readable(keys: Sequence[str] = SEGMENT_KEYS) -> Column:
    """Check that `speech` is an array whose segments all have `keys`. The result is never null."""
    return F.forall("speech", lambda segment: has_keys(segment, keys)).eqNullSafe(True)


def with_speech(transcripts_df: DataFrame) -> DataFrame:
    """Add `speech` by parsing the `segments` JSON into an array of (id, start, end, text).

    `speech` is null if `segments` is not a JSON array. Fields of the wrong type become null.
    """
    return evaluate_once(
        transcripts_df, "speech", _parse_segments(parse_json(F.col("segments")))
    )


def parse_results(results_df: DataFrame) -> DataFrame:
    """Parse `body` into `full_text`, `lang`, `segments` and typed `speech`, with a `valid` flag."""
    body = parse_json(F.col("body"), ["text", "language", "segments"])
    parsed_df = evaluate_once(results_df, "_body", body)
    parsed_df = evaluate_once(
        parsed_df, "speech", _parse_segments(F.col("_body.segments"))
    )
    full_text = as_string(F.col("_body.text"))
    lang = as_string(F.col("_body.language"))
    return parsed_df.select(
        *results_df.columns,
        (full_text.isNotNull() & lang.isNotNull() & is_readable()).alias("valid"),
        full_text.alias("full_text"),
        lang.alias("lang"),
        F.from_json("body", "segments string")["segments"].alias("segments"),
        "speech",
    )


def explode_segments(parsed_df: DataFrame) -> DataFrame:
    """Explode each valid result into one row per segment, with its position in the transcript."""
    exploded_df = parsed_df.filter("valid").select(
        "*", F.posexplode("speech").alias("position", "segment")
    )
    segment = F.col("segment")
    return exploded_df.select(
        "result_id",
        "position",
        "video_id",
        "lang",
        segment["id"].alias("segment_id"),
        segment["start"].alias("start_time"),
        segment["end"].alias("end_time"),
        segment["text"].alias("text"),
        word_count(segment["text"]).alias("words"),
    )
