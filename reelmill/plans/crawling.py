"""Measure ingestion coverage and freshness against creators' uploads.

A run ingests only a channel's latest few videos, and only once per refresh period. Uploads beyond
that limit are never stored unless the channel is backfilled.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.scalars import utc_date
from reelmill.operators.rows import flag_matches, join_skewed, union
from reelmill.plans import ingestion
from reelmill.plans.queues import due_channels
from reelmill.session import checkpoint
from reelmill.settings import Settings
from reelmill.sources.playlist_payloads import (
    get_non_empty_pages,
    get_first_items,
    check_listing_completeness,
    parse_pages,
)
from reelmill.sources.video_payloads import get_latest_videos


def fetch_queue(
    resolved: DataFrame,
    channels: DataFrame,
    pages: DataFrame,
    infos: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the handles, playlists and URLs that lack a fresh, valid response for the next run.

    Args:
        resolved: The handle file lines, as returned by `ingestion.resolve_handles`.
    """
    period_start = settings.run_time - timedelta(days=settings.refresh_days)

    def find_fetch_targets(
        kind: str, targets: DataFrame, responses: DataFrame, invalid_reason: str
    ) -> DataFrame:
        """Find targets to fetch, given one row per reference and (target, time, valid) responses."""
        target_counts = (
            targets.toDF("target")
            .filter(F.col("target") != "")
            .groupBy("target")
            .count()
        )
        joined = target_counts.join(
            responses.toDF("target", "answered_at", "sound"), "target", "left"
        )
        reason = (
            F.when(F.col("answered_at").isNull(), "missing")
            .when(~F.col("sound"), invalid_reason)
            .when(F.col("answered_at") < F.lit(period_start), "outdated")
        )
        return joined.filter(reason.isNotNull()).select(
            F.lit(kind).alias("kind"),
            "target",
            reason.alias("reason"),
            "answered_at",
            F.col("count").alias("needed_by"),
        )

    due = checkpoint(
        due_channels(ingestion.preview_channel_upsert(channels, resolved), settings)
    )
    parsed = checkpoint(ingestion.parse_latest_pages(pages, due).drop("body"))
    urls = checkpoint(ingestion.list_candidates(due, parsed, settings).select("url"))
    handle_responses = resolved.select("handle", "fetched_at", "valid").distinct()
    listings = check_listing_completeness(parsed, settings.videos_per_channel)
    video_payloads = get_latest_videos(infos, urls).select("url", "fetched_at", "valid")
    return union(
        [
            find_fetch_targets(
                "handle", resolved.select("handle"), handle_responses, "invalid"
            ),
            find_fetch_targets(
                "playlist", due.select("uploads_playlist_id"), listings, "incomplete"
            ),
            find_fetch_targets("video", urls, video_payloads, "invalid"),
        ]
    )


def find_missed_uploads(
    pages: DataFrame,
    infos: DataFrame,
    channels: DataFrame,
    videos: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return each (playlist_id, video_id) that was ever listed but is not stored, with a `reason`.

    The reason is 'too_long' or 'invalid_payload' based on the video's latest payload. Otherwise it
    is 'pending' if the video is among the latest in a playlist of `channels`, where a run will pick
    it up. The rest are 'needs_backfill', or 'unfollowed' if the playlist has no match in `channels`.
    """
    parsed = checkpoint(parse_pages(pages).drop("body"))
    listed = (
        get_non_empty_pages(parsed)
        .withColumn("video_id", F.explode("items.video_id"))
        .groupBy("playlist_id", "video_id")
        .agg(F.min("listed_at").alias("first_listed_at"))
    )
    url = F.concat(F.lit(settings.watch_url), "video_id")
    missed = checkpoint(
        listed.join(videos, "video_id", "left_anti").withColumn("url", url)
    )

    listings = ingestion.get_latest_listings(parsed, channels)
    latest_items = get_first_items(
        listings, settings.videos_per_channel, settings.watch_url
    )
    payloads = get_latest_videos(infos, missed).select(
        "url", "valid", "duration_seconds"
    )
    flagged = flag_matches(
        missed, latest_items.select("url").distinct(), "url", "among_newest"
    )
    playlists = channels.select(
        F.col("uploads_playlist_id").alias("playlist_id")
    ).distinct()
    flagged = flag_matches(flagged, playlists, "playlist_id", "followed")
    reason = (
        F.when(ingestion.is_too_long(settings), "too_long")
        .when(~F.col("valid"), "invalid_payload")
        .when(F.col("among_newest"), "pending")
        .when(F.col("followed"), "needs_backfill")
        .otherwise("unfollowed")
    )
    return join_skewed(flagged, payloads, ["url"]).select(
        *listed.columns, reason.alias("reason")
    )


def compute_upload_cadence(videos: DataFrame, settings: Settings) -> DataFrame:
    """Compute upload frequency, and whether ingestion can keep up, per channel with dated uploads.

    `busiest_period` is the maximum number of uploads within one refresh period.
    `outruns_ingestion` is true if that exceeds the per-channel limit of a single run.
    """
    dated_videos = videos.filter(
        (F.col("channel_id") != "") & F.col("upload_date").isNotNull()
    )
    daily_counts = dated_videos.groupBy("channel_id", "upload_date").count()
    # A channel has at most one row per day, so a plain window is safe from skew.
    channel_window = Window.partitionBy("channel_id").orderBy(
        F.unix_date("upload_date")
    )
    refresh_window = channel_window.rangeBetween(1 - max(settings.refresh_days, 1), 0)
    daily_stats = daily_counts.withColumns(
        {
            "in_period": F.sum("count").over(refresh_window),
            "pause": F.datediff(
                "upload_date", F.lag("upload_date").over(channel_window)
            ),
        }
    )
    run_date = utc_date(F.lit(settings.run_time))
    return daily_stats.groupBy("channel_id").agg(
        F.sum("count").alias("uploads"),
        F.count("*").alias("upload_days"),
        F.avg("pause").alias("mean_pause_days"),
        F.max("pause").alias("longest_pause_days"),
        F.datediff(run_date, F.max("upload_date")).alias("days_since_upload"),
        F.max("in_period").alias("busiest_period"),
        (F.max("in_period") > settings.videos_per_channel).alias("outruns_ingestion"),
    )
