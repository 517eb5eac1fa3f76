"""Parsing of raw API responses to channel lookups by handle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.json_values import (
    as_boolean,
    as_count,
    as_timestamp,
    as_string,
    get_path,
    parse_json,
)
from reelmill.operators.rows import evaluate_once, last_per_key
from reelmill.operators.validation import Field, parse_records

# Maps each channel column to its JSON path in the response's first item and its parser.
_FIELD_MAPPING = {
    "id": (".id", as_string),
    "title": (".snippet.title", as_string),
    "description": (".snippet.description", as_string),
    "custom_url": (".snippet.customUrl", as_string),
    "published_at": (".snippet.publishedAt", as_timestamp),
    "thumbnail_url": (".snippet.thumbnails.default.url", as_string),
    "view_count": (".statistics.viewCount", as_count),
    "subscriber_count": (".statistics.subscriberCount", as_count),
    "hidden_subscriber_count": (".statistics.hiddenSubscriberCount", as_boolean),
    "video_count": (".statistics.videoCount", as_count),
    "uploads_playlist_id": (".contentDetails.relatedPlaylists.uploads", as_string),
}
CHANNEL_FIELDS = tuple(_FIELD_MAPPING)


def _with_first_item(responses: DataFrame) -> DataFrame:
    items = parse_json(F.col("body"), ["items"])["items"]
    return evaluate_once(responses, "_item", get_path(items, "[0]"))


def _raw(name: str) -> Column:
    return get_path(F.col("_item"), _FIELD_MAPPING[name][0])


def parse_channels(responses: DataFrame) -> DataFrame:
    """Add `valid`, `problems` and the parsed channel fields, all of which are required."""
    fields = [
        Field(name, _raw(name), parser) for name, (_, parser) in _FIELD_MAPPING.items()
    ]
    body_error = F.when(F.col("body").isNull(), "null").when(
        F.col("_item").isNull(), "malformed"
    )
    return parse_records(_with_first_item(responses), fields, body_error).drop("_item")


def get_latest_uploads_playlists(responses: DataFrame) -> DataFrame:
    """Return the latest known uploads playlist per handle and per channel id.

    Only the playlist id must be valid, so responses with other validation errors are included.
    """
    playlists = _with_first_item(responses).select(
        "response_id",
        "handle",
        as_string(_raw("id")).alias("channel_id"),
        as_string(_raw("uploads_playlist_id")).alias("uploads_playlist_id"),
    )
    lookup_entries = playlists.filter(F.col("uploads_playlist_id").isNotNull()).unpivot(
        ["uploads_playlist_id", "response_id"],
        ["handle", "channel_id"],
        "lookup_by",
        "lookup_value",
    )
    lookup_entries = lookup_entries.filter(F.col("lookup_value").isNotNull())
    return last_per_key(lookup_entries, ["lookup_by", "lookup_value"], ["response_id"])
