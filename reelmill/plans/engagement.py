"""Engagement metrics for stored videos, per video and aggregated by format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.scalars import month_label, safe_divide, utc_date
from reelmill.functions.text import null_if_empty
from reelmill.operators.ordered import (
    median_from_ranks,
    rank_distinct_values,
    with_preceding,
)
from reelmill.operators.rows import evaluate_once, join_skewed

# Inclusive upper bound in seconds, and label, for every duration bucket except the last.
_DURATION_BUCKETS = ((15, "1-15"), (60, "16-60"), (120, "61-120"))


def reactions() -> Column:
    """Return likes plus comments, treating hidden (null) counts as 0."""
    return F.zeroifnull("like_count") + F.zeroifnull("comment_count")


def has_known_views() -> Column:
    """Return whether the view count is known; the source reports unknown counts as 0."""
    return F.col("view_count") > 0


def visible_subscriber_count() -> Column:
    """Return the channel's subscriber count, or null if it is hidden."""
    return F.when(
        ~F.col("hidden_subscriber_count").eqNullSafe(True), F.col("subscriber_count")
    )


def age_days() -> Column:
    """Return days from upload to ingestion of the counts (at least 1); null if either is unknown."""
    days = F.datediff(utc_date("ingested_at"), "upload_date")
    return F.when(days < 1, 1).otherwise(days)


def with_subscribers(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel's `subscribers`; null unless the count is known, visible and positive."""
    subscriber_counts = channels.select(
        F.col("id").alias("channel_id"), visible_subscriber_count().alias("subscribers")
    )
    return videos.join(
        subscriber_counts.filter(F.col("subscribers") > 0), "channel_id", "left"
    )


def compute_features(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute each video's engagement rate, views per subscriber and within-channel percentile."""
    join_keys = ["channel_id", "view_count"]
    eligible = videos.filter(
        (F.col("channel_id") != "") & F.col("view_count").isNotNull()
    )
    percentile = F.col("total_before") / F.greatest(F.col("total") - 1, F.lit(1))
    percentile_ranks = rank_distinct_values(
        eligible, ["channel_id"], "view_count"
    ).select(*join_keys, percentile.alias("channel_percentile"))
    visible_reactions = F.when(
        F.coalesce("like_count", "comment_count").isNotNull(), reactions()
    )
    return join_skewed(
        with_subscribers(videos, channels), percentile_ranks, join_keys
    ).select(
        "video_id",
        *join_keys,
        safe_divide(visible_reactions, F.col("view_count")).alias("engagement_rate"),
        (F.col("view_count") / F.col("subscribers")).alias("views_per_subscriber"),
        "channel_percentile",
    )


def score_virality(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute a virality score between 0 and 1 for each video.

        spread = (1 + views)^0.5 * (1 + reactions)^0.15 / (subscribers^0.5 * age_days^0.2)
        score  = spread / (1 + spread)

    The main factor is reach beyond the creator's own audience; reactions raise the score, and the
    video's age lowers it. The score is null if any input is unknown.
    """
    inputs = with_subscribers(videos, channels).select(
        "video_id",
        F.col("view_count").alias("views"),
        reactions().alias("reactions"),
        "subscribers",
        age_days().alias("age_days"),
    )

    def smooth_count(name: str) -> Column:
        return F.when(F.col(name) < 0, 1.0).otherwise(F.col(name) + 1.0)

    spread = (smooth_count("views") ** 0.5 * smooth_count("reactions") ** 0.15) / (
        F.col("subscribers") ** 0.5 * F.col("age_days") ** 0.2
    )
    return inputs.withColumn("score", 1 / (1 + 1 / spread))


def find_breakouts(
    videos: DataFrame,
    min_lift: float = 5.0,
    baseline_size: int = 10,
    min_baseline_size: int = 3,
) -> DataFrame:
    """Find videos with at least `min_lift` times the median views of the prior `baseline_size` uploads."""
    uploads = videos.filter(
        (F.col("channel_id") != "")
        & F.col("upload_date").isNotNull()
        & has_known_views()
    ).select("video_id", "channel_id", "upload_date", "view_count")
    history = with_preceding(
        uploads,
        ["channel_id"],
        ["upload_date", "video_id"],
        F.col("view_count"),
        baseline_size,
        "before",
    )
    count = F.size("before")
    prior_views = F.col("before")
    eligible = evaluate_once(
        history.filter(count >= min_baseline_size), "before", F.sort_array(prior_views)
    )
    lower = prior_views[F.shiftright(count - 1, 1)]
    upper = prior_views[F.shiftright(count, 1)]
    median = (lower.cast("double") + upper) / 2
    return eligible.filter(F.col("view_count") >= min_lift * median).select(
        *uploads.columns,
        count.alias("baseline_videos"),
        median.alias("baseline_views"),
        (F.col("view_count") / median).alias("lift"),
    )


def view_aggregates() -> list[Column]:
    """Return the `total_views` and `engagement_rate` aggregates over videos with known views."""
    total = F.sum(F.when(has_known_views(), F.col("view_count")))
    rate = F.sum(F.when(has_known_views(), reactions())) / total
    return [total.alias("total_views"), rate.alias("engagement_rate")]


def median_views(videos: DataFrame, key: str) -> DataFrame:
    """Compute the exact median of the known view counts per key."""
    ranks = rank_distinct_values(videos.filter(has_known_views()), [key], "view_count")
    return ranks.groupBy(key).agg(median_from_ranks("view_count").alias("median_views"))


def aggregate_by_format(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Aggregate metrics by upload month, duration bucket and language; 'all' marks a subtotal."""
    duration = F.col("duration_seconds")
    bucket = F.when(F.zeroifnull(duration) <= 0, "unknown")
    for upper_bound, label in _DURATION_BUCKETS:
        bucket = bucket.when(duration <= upper_bound, label)
    dimensions = {
        "upload_month": month_label("upload_date"),
        "length_band": bucket.otherwise("121+"),
        "lang": F.coalesce(F.nullif("lang", F.lit("all")), F.lit("unknown")),
    }
    # Pre-aggregate per creator to shrink the input, since the cube expands each row into eight.
    per_creator = (
        videos.join(transcripts.select("video_id", "lang"), "video_id", "left")
        .withColumns(dimensions)
        .groupBy(*dimensions, null_if_empty("channel_id").alias("creator"))
        .agg(
            F.count("*").alias("videos"),
            F.sum(F.zeroifnull("view_count")).alias("views"),
            F.sum(reactions()).alias("reactions"),
        )
    )
    totals = per_creator.cube(*dimensions).agg(
        F.sum("videos").alias("videos"),
        F.count_distinct("creator").alias("creators"),
        F.sum("views").alias("total_views"),
        F.sum("reactions").alias("reactions"),
    )
    rate = safe_divide(F.col("reactions"), F.col("total_views"))
    return totals.fillna("all", list(dimensions)).withColumn("engagement_rate", rate)


def view_quantiles(
    videos: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of known view counts per upload month and overall ('all')."""
    with_month = videos.filter(has_known_views()).withColumn(
        "upload_month", month_label("upload_date")
    )
    estimates = F.percentile_approx(
        "view_count", [percent / 100 for percent in percentiles], 10_000
    )
    return (
        with_month.rollup("upload_month")
        .agg(F.count("*").alias("videos"), estimates.alias("estimates"))
        .fillna("all", ["upload_month"])
        .withColumns(
            {
                f"p{percent}": F.col("estimates")[i]
                for i, percent in enumerate(percentiles)
            }
        )
        .drop("estimates")
    )
