"""Current and historical performance metrics for videos, creators and tags."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmill.models import view_counts
from reelmill.models import tag_suggestions as tag_model
from reelmill.plans import creators, engagement, tags, trends
from reelmill.queries.defaults import TRAINING_CUTOFF
from reelmill.sources.channel_payloads import parse_channels
from reelmill.sources.corpus import Corpus
from reelmill.sources.snapshot import Snapshot
from reelmill.sources.video_payloads import get_valid_videos, filter_video_fetches


def engagement_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each video's engagement rate, views per subscriber and in-channel percentile.

    Returns one row per stored video, for use in ranking and modelling. `engagement_rate` is likes
    plus comments per view, or null if both are hidden. `views_per_subscriber` requires a visible,
    positive subscriber count. `channel_percentile` is the fraction of the channel's other videos
    with fewer views.
    """
    snapshot = Snapshot(spark, folder)
    return engagement.compute_features(snapshot.videos, snapshot.channels)


def virality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score each video's virality. See `plans.engagement.score_virality` for the formula.

    Returns one row per stored video, with the four inputs and a `score` from 0 to 1. The score
    increases with views and reactions, and decreases with subscriber count and video age. It is
    null if the view count, subscriber count or age is unknown.
    """
    snapshot = Snapshot(spark, folder)
    return engagement.score_virality(snapshot.videos, snapshot.channels)


def breakout_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Find videos with at least five times their channel's baseline views.

    The baseline is the median of the previous ten uploads (at least three are required), and `lift`
    is the ratio of views to that baseline. Later uploads never affect the result. Videos without a
    channel, an upload date or a known view count are excluded.
    """
    return engagement.find_breakouts(Snapshot(spark, folder).videos)


def format_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate performance by upload month, duration and spoken language, with all subtotals.

    Use this to compare video formats. Each row counts videos, distinct creators, views and
    reactions for one combination of dimensions. Subtotals are labelled 'all', and a missing date,
    duration or language is labelled 'unknown'.
    """
    snapshot = Snapshot(spark, folder)
    return engagement.aggregate_by_format(snapshot.videos, snapshot.transcripts)


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate view count quantiles per month and overall.

    `p50`, `p90` and `p99` are observed view counts with a rank error of at most 0.01%. Videos with
    unknown views are excluded. The month is 'unknown' for undated videos and 'all' for the overall
    row.
    """
    return engagement.view_quantiles(Snapshot(spark, folder).videos)


def creator_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a profile of each creator's uploads, subscribers, engagement, language and top tags.

    Returns one row per stored channel, including channels without videos. Total views, exact median
    views and the engagement rate only include videos with known views. `main_lang` is the most
    frequent transcript language, and `top_tags` holds the three most frequent tags.
    """
    snapshot = Snapshot(spark, folder)
    return creators.build_profiles(
        snapshot.channels, snapshot.videos, snapshot.transcripts
    )


def creator_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank creators by PageRank over the mention graph.

    A channel has an edge to another if any of its descriptions mentions that channel's @handle
    (case-insensitive). Returns one row per channel, with its in-degree and out-degree. `influence`
    sums to 1 across all channels.
    """
    snapshot = Snapshot(spark, folder)
    return creators.influence(snapshot.channels, snapshot.videos)


def tag_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate usage and video performance by tag.

    Returns one row per lowercased, trimmed tag, with its video and distinct creator counts. Views,
    the exact median, the engagement rate and `top_video_id` only include videos with known views,
    and are null if there are none.
    """
    return tags.aggregate_performance(Snapshot(spark, folder).videos)


def approx_common_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent tags in each quarter's uploads.

    Returns one row per quarter and tag with at least 1% of that quarter's `tag_uses`. Approximate
    counts would suffice, but exact counts are no more expensive, so `videos` is exact.
    """
    return tags.frequent_tags_per_quarter(Snapshot(spark, folder).videos)


def view_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute views gained per hour between consecutive fetches of each video.

    Returns one row per video and fetch time, compared with the previous fetch by event time,
    regardless of arrival order. Gains are negative if the count drops, and null for a video's first
    fetch. Fetches that report 0 views are excluded, because 0 means unknown.
    """
    return trends.compute_view_velocity(
        get_valid_videos(Snapshot(spark, folder).video_infos)
    )


def trending_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 fastest-growing videos for each day.

    A video's last fetch of a UTC day is compared with its latest fetch from any earlier day. Videos
    that gained views are ranked by `views_per_hour`, with ties broken by video id.
    """
    return trends.rank_daily_trending(
        get_valid_videos(Snapshot(spark, folder).video_infos)
    )


def video_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of video titles, with each version's first and last views.

    Upserts keep only the latest title, so the history is rebuilt from the log. Returns one row per
    period with an unchanged title, numbered by `version_no`. Reverting to an earlier title starts a
    new version. `valid_to` is null for the current version.
    """
    return trends.build_title_history(
        get_valid_videos(Snapshot(spark, folder).video_infos)
    )


def channel_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly subscriber and view growth for each channel.

    Returns one row per channel and UTC week with a valid response, holding the week's latest counts
    and the change from the channel's previous row. Hidden subscriber counts are null, as are any
    gains derived from them.
    """
    responses = Snapshot(spark, folder).channel_responses
    return trends.compute_weekly_growth(parse_channels(responses).filter("valid"))


def reach_at_fetch_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute views per subscriber for each video fetch, using point-in-time subscriber counts.

    Dividing by current subscribers would understate the early reach of a channel that has since
    grown, so each valid fetch is as-of joined to the channel's latest valid response at or before
    the fetch time. The subscriber count is null if there is no match or the count is hidden.
    """
    snapshot = Snapshot(spark, folder)
    channels = parse_channels(snapshot.channel_responses).filter("valid")
    return trends.compute_reach(get_valid_videos(snapshot.video_infos), channels)


def approx_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative counts of distinct videos crawled.

    Returns one row per UTC day, with an exact `deliveries` count and an approximate distinct URL
    count for each window ending on that day. Estimates are accurate to about 1%.
    """
    return trends.estimate_crawl_coverage(
        filter_video_fetches(Snapshot(spark, folder).video_infos)
    )


def view_count_model(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a view count model on older uploads and backtest it on newer ones.

    Returns one row per video with known views uploaded on or after `cutoff`. `actual` and
    `predicted` are log(1 + views), and `surprise` is the residual. Writes the weights to the
    `view_count_model` table, and the errors of the model and a mean baseline to `model_scores`.
    """
    snapshot = Snapshot(spark, folder)
    return view_counts.backtest(
        Corpus.branch(snapshot), snapshot.videos, snapshot.channels, cutoff
    )


def tag_suggestions(
    spark: SparkSession, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a tag model on older uploads and suggest three tags for each newer video.

    Videos uploaded on or after `cutoff` get ranked tags based only on their text and channel.
    `is_own_tag` indicates whether the creator also used the tag. Writes the hit rates of the model
    and a most-frequent-tags baseline to `model_scores`.
    """
    snapshot = Snapshot(spark, folder)
    return tag_model.backtest(
        Corpus.branch(snapshot), snapshot.videos, snapshot.transcripts, cutoff
    )
