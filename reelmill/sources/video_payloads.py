"""Parse metadata extractor payloads for individual videos and whole channels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.json_values import (
    as_array,
    as_compact_date,
    as_count,
    as_string,
    as_string_array,
    json_type,
    parse_json,
)
from reelmill.functions.scalars import utc_date
from reelmill.operators.rows import (
    evaluate_once,
    last_per_key,
    join_skewed,
    prevent_broadcast,
)
from reelmill.operators.validation import Field, parse_records
from reelmill.session import checkpoint

# JSON keys to extract from a video payload.
_PAYLOAD_KEYS = [
    "id",
    "title",
    "channel",
    "uploader",
    "channel_id",
    "uploader_id",
    "duration",
    "view_count",
    "like_count",
    "comment_count",
    "upload_date",
    "description",
    "tags",
    "webpage_url",
]

VIDEO_FIELDS = (
    "video_id",
    "title",
    "channel",
    "channel_id",
    "duration_seconds",
    "view_count",
    "like_count",
    "comment_count",
    "upload_date",
    "description",
    "tags",
    "webpage_url",
)


def _build_fields(payload: Column) -> list[Field]:
    def get_with_fallback(key: str, fallback_key: str) -> Column:
        value = payload[key]
        is_blank = value.isNull() | F.is_variant_null(value) | (as_string(value) == "")
        return F.when(is_blank, payload[fallback_key]).otherwise(value)

    empty = F.lit("")
    zero = F.lit(0)
    null = F.lit(None)
    return [
        Field("video_id", payload["id"], as_string),
        Field("title", payload["title"], as_string, empty),
        Field("channel", get_with_fallback("channel", "uploader"), as_string, empty),
        Field(
            "channel_id",
            get_with_fallback("channel_id", "uploader_id"),
            as_string,
            empty,
        ),
        Field("duration_seconds", payload["duration"], as_count, zero, nullable=True),
        Field("view_count", payload["view_count"], as_count, zero, nullable=True),
        Field("like_count", payload["like_count"], as_count, null, nullable=True),
        Field("comment_count", payload["comment_count"], as_count, null, nullable=True),
        Field("upload_date", payload["upload_date"], as_compact_date),
        Field("description", payload["description"], as_string, empty),
        Field("tags", payload["tags"], as_string_array, F.array(), nullable=True),
        Field("webpage_url", payload["webpage_url"], as_string, empty),
    ]


def _parse_payloads(df: DataFrame) -> DataFrame:
    payload = F.col("_payload")
    parsed = evaluate_once(df, "_payload", parse_json(F.col("body"), _PAYLOAD_KEYS))
    body_error = F.when(F.col("body").isNull(), "null").when(
        payload.isNull(), "malformed"
    )
    return parse_records(parsed, _build_fields(payload), body_error).drop("_payload")


def filter_video_fetches(fetches: DataFrame) -> DataFrame:
    """Return only single-video fetches."""
    return fetches.filter(F.col("kind") == "video")


def parse_videos(fetches: DataFrame) -> DataFrame:
    """Parse video fetches, adding `valid`, `problems` and the video fields. Duplicates are kept."""
    return _parse_payloads(filter_video_fetches(fetches))


def get_valid_videos(fetches: DataFrame) -> DataFrame:
    """Return the valid rows from `parse_videos`."""
    return parse_videos(fetches).filter("valid")


def get_latest_videos(fetches: DataFrame, urls: DataFrame) -> DataFrame:
    """Parse only the latest fetch, by arrival order, for each URL in `urls`.

    The result is shuffled rather than broadcast in downstream joins.
    """
    videos = filter_video_fetches(fetches)
    requested = prevent_broadcast(urls.select("url").distinct())
    latest = videos.groupBy("url").agg(F.max("fetch_id").alias("fetch_id"))
    fetch_ids = latest.join(requested, "url", "left_semi").select("fetch_id")
    return prevent_broadcast(
        _parse_payloads(videos.join(fetch_ids, "fetch_id", "left_semi").distinct())
    )


def parse_dump_entries(fetches: DataFrame, limit: int) -> DataFrame:
    """Parse the newest `limit` entries of each channel's latest dump, keyed by (url, position).

    Null entries are dropped but still occupy a position.
    """
    dumps = fetches.filter(F.col("kind") == "playlist").select(
        "url", "fetch_id", "body"
    )
    entries = as_array(parse_json(F.col("body"), ["entries"])["entries"])
    exploded = last_per_key(dumps, ["url"], ["fetch_id"]).select(
        "url",
        "fetch_id",
        F.posexplode(F.slice(entries, 1, limit)).alias("position", "entry"),
    )
    non_null = exploded.filter(F.col("entry").isNotNull() & ~F.is_variant_null("entry"))
    return _parse_payloads(
        non_null.withColumn("body", F.to_json("entry")).drop("entry")
    )


def profile_payload_keys(fetches: DataFrame) -> DataFrame:
    """Count video payloads by day, top-level key and JSON type."""
    fields = F.try_variant_get(parse_json(F.col("body")), "$", "map<string, variant>")
    schema = F.map_entries(
        F.transform_values(fields, lambda _, value: json_type(value))
    )
    payloads = evaluate_once(filter_video_fetches(fetches), "shape", schema).filter(
        F.col("shape").isNotNull()
    )
    # There are few distinct payload schemas, so aggregate by schema before exploding the keys.
    schema_counts = checkpoint(
        payloads.dropDuplicates(["fetch_id"])
        .groupBy(utc_date("fetched_at").alias("fetch_day"), "shape")
        .count()
    )
    per_day = schema_counts.groupBy("fetch_day").agg(F.sum("count").alias("bodies"))
    per_key = (
        schema_counts.select(
            "fetch_day", "count", F.inline("shape").alias("json_key", "json_type")
        )
        .groupBy("fetch_day", "json_key", "json_type")
        .agg(F.sum("count").alias("payloads"))
    )
    share = F.col("payloads") / F.col("bodies")
    return join_skewed(per_key, per_day, ["fetch_day"]).select(
        *per_key.columns, share.alias("share")
    )
