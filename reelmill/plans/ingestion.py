"""Resolve followed handles to channels and select videos to ingest from channels due a refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.locations import VIDEO_EXT
from reelmill.operators.rows import (
    first_per_key,
    flag_matches,
    join_skewed,
    prevent_broadcast,
    semi_join,
    union,
)
from reelmill.plans.storage import select_video_files
from reelmill.session import checkpoint
from reelmill.settings import Settings
from reelmill.sources.channel_payloads import CHANNEL_FIELDS, parse_channels
from reelmill.sources.playlist_payloads import LISTING_KEY, get_first_items, parse_pages
from reelmill.sources.video_payloads import (
    VIDEO_FIELDS,
    parse_dump_entries,
    get_latest_videos,
)

# Actions for which a candidate's metadata is stored.
STORED_ACTIONS = ("metadata_only", "reuse", "fetch")
ACTIONS = (*STORED_ACTIONS, "too_long", "failed")


def resolve_handles(handles: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each line of the handle file to its latest parsed response and add a `status`.

    The status is 'blank', 'no_response', 'invalid' or 'ok'. Only each handle's latest response is
    parsed, and `body` is retained only for invalid responses. The result is checkpointed.
    """
    lines = handles.select(
        "line_no", F.coalesce("channel_handle", F.lit("")).alias("handle")
    )
    latest_ids = responses.groupBy("handle").agg(
        F.max("response_id").alias("response_id")
    )
    requested_ids = semi_join(
        latest_ids, lines.select("handle").filter("handle != ''").distinct()
    )
    latest_responses = semi_join(
        responses, requested_ids.select("response_id")
    ).dropDuplicates(["response_id"])
    parsed = parse_channels(latest_responses).withColumn(
        "body", F.when(~F.col("valid"), F.col("body"))
    )
    status = (
        F.when(F.col("handle") == "", "blank")
        .when(F.col("response_id").isNull(), "no_response")
        .when(F.col("valid"), "ok")
        .otherwise("invalid")
    )
    joined = join_skewed(lines, prevent_broadcast(parsed), ["handle"])
    return checkpoint(joined.withColumn("status", status))


def flag_duplicate_lines(resolved: DataFrame) -> DataFrame:
    """Set the status to 'duplicate' on lines that resolve to the same channel as an earlier line."""
    first_lines = (
        resolved.filter("valid").groupBy("id").agg(F.min("line_no").alias("first_line"))
    )
    status = F.when(F.col("line_no") > F.col("first_line"), "duplicate").otherwise(
        F.col("status")
    )
    return (
        join_skewed(resolved, first_lines, ["id"])
        .withColumn("status", status)
        .drop("first_line")
    )


def to_channel_rows(parsed: DataFrame, ingested_at: Column) -> DataFrame:
    """Convert parsed responses to channel table rows, leaving `videos_last_processed` untouched."""
    return parsed.select(
        *CHANNEL_FIELDS, "handle", "response_id", ingested_at.alias("ingested_at")
    )


def preview_channel_upsert(channels: DataFrame, resolved: DataFrame) -> DataFrame:
    """Simulate upserting the resolved lines and return the columns `queues.due_channels` needs."""
    upsert_cols = ["id", "handle", "uploads_playlist_id"]
    deduplicated = first_per_key(
        resolved.filter("valid").select(*upsert_cols, "line_no"), ["id"], ["line_no"]
    )
    upserts = deduplicated.join(
        channels.select("id", "videos_last_processed"), "id", "left"
    )
    merged = union(
        [upserts, channels.join(prevent_broadcast(deduplicated), "id", "left_anti")]
    )
    return merged.select(*upsert_cols, "videos_last_processed")


def to_video_rows(
    parsed: DataFrame, ingested_at: Column, storage_uri: Column
) -> DataFrame:
    """Convert parsed payloads to video table rows, leaving `frames_processed_at` untouched."""
    return parsed.select(
        *VIDEO_FIELDS,
        "fetch_id",
        F.lit(VIDEO_EXT).alias("ext"),
        storage_uri.alias("storage_uri"),
        ingested_at.alias("ingested_at"),
    )


def get_latest_listings(pages: DataFrame, due: DataFrame | None = None) -> DataFrame:
    """Return the pages of each playlist's latest listing, optionally only for `due` channels."""
    latest = pages.groupBy("playlist_id").agg(F.max("listed_at").alias("listed_at"))
    if due is not None:
        due_playlists = due.select(
            F.col("uploads_playlist_id").alias("playlist_id")
        ).distinct()
        latest = latest.join(
            prevent_broadcast(due_playlists), "playlist_id", "left_semi"
        )
    return join_skewed(pages, latest, LISTING_KEY, "left_semi")


def parse_latest_pages(pages: DataFrame, due: DataFrame | None = None) -> DataFrame:
    """Parse the pages returned by `get_latest_listings`. Older listings are never parsed."""
    return parse_pages(get_latest_listings(pages, due))


def list_candidates(
    due: DataFrame, parsed_pages: DataFrame, settings: Settings
) -> DataFrame:
    """Return the recent uploads of the due channels as (listed_by, position, url)."""
    items = get_first_items(
        parsed_pages, settings.videos_per_channel, settings.watch_url
    )
    listed = due.join(
        prevent_broadcast(items), F.col("uploads_playlist_id") == F.col("playlist_id")
    )
    return listed.select(F.col("channel_id").alias("listed_by"), "position", "url")


def is_too_long(settings: Settings) -> Column:
    """Return whether a parsed video exceeds the maximum duration, if one is configured."""
    return F.lit(settings.max_duration > 0) & (
        F.col("duration_seconds") > settings.max_duration
    )


def route_candidates(
    candidates: DataFrame,
    infos: DataFrame,
    processed_urls: DataFrame,
    media: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Join each candidate to its latest parsed payload and assign an `action`.

    The action is 'failed' with no valid payload, 'metadata_only' if fully processed (regardless of
    duration), 'too_long' if over the duration limit, 'reuse' if the file exists, otherwise 'fetch'.
    """
    candidates = checkpoint(candidates)
    enriched = join_skewed(candidates, get_latest_videos(infos, candidates), ["url"])
    enriched = flag_matches(enriched, processed_urls, "url", "processed")
    enriched = flag_matches(
        enriched, select_video_files(media, settings.media), "video_id", "has_file"
    )
    action = (
        F.when(~F.col("valid").eqNullSafe(True), "failed")
        .when(F.col("processed"), "metadata_only")
        .when(is_too_long(settings), "too_long")
        .when(F.col("has_file"), "reuse")
        .otherwise("fetch")
    )
    return enriched.withColumn("action", action).drop("processed", "has_file")


def classify_backfill_entries(
    infos: DataFrame, media: DataFrame, settings: Settings
) -> DataFrame:
    """Classify each channel dump's latest entries as 'invalid', 'no_file' (no download) or 'saved'."""
    entries = parse_dump_entries(infos, settings.backfill_videos)
    flagged = flag_matches(
        entries, select_video_files(media, settings.downloads), "video_id", "has_file"
    )
    status = F.when(~F.col("valid"), "invalid").when(F.col("has_file"), "saved")
    storage_uri = F.when(F.col("has_file"), settings.media.uri(F.col("video_id")))
    return flagged.withColumns(
        {"status": status.otherwise("no_file"), "storage_uri": storage_uri}
    )


def find_duplicate_records(records: DataFrame) -> DataFrame:
    """For videos with several valid payloads, return the one a first-wins load keeps and the latest."""
    projected = records.select(
        "video_id", "fetch_id", "fetched_at", "view_count", "title"
    )
    deduplicated = projected.distinct()
    per_title = deduplicated.groupBy("video_id", "title").agg(
        F.count("*").alias("records"),
        F.min(F.struct("fetch_id", "view_count")).alias("kept"),
        F.max(F.struct("fetched_at", "fetch_id", "view_count")).alias("newest"),
    )
    first_record = F.min("kept")
    latest_record = F.max("newest")
    per_video = per_title.groupBy("video_id").agg(
        F.sum("records").alias("records"),
        first_record["fetch_id"].alias("kept_fetch_id"),
        first_record["view_count"].alias("kept_view_count"),
        latest_record["fetch_id"].alias("newest_fetch_id"),
        latest_record["view_count"].alias("newest_view_count"),
        F.count("*").alias("distinct_titles"),
    )
    return per_video.filter(F.col("records") > 1)
