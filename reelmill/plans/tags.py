"""Tag usage and per-tag video performance metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.text import clean_tags, null_if_empty
from reelmill.operators.rows import join_skewed
from reelmill.plans.engagement import has_known_views, median_views, view_aggregates
from reelmill.session import checkpoint


def explode_tags(videos: DataFrame) -> DataFrame:
    """Return one row per video and distinct cleaned `tag`."""
    return videos.withColumn("tag", F.explode(clean_tags("tags")))


def aggregate_performance(videos: DataFrame) -> DataFrame:
    """Aggregate video and creator counts, views, engagement and the most viewed video per tag."""
    video_tags = explode_tags(videos)
    most_viewed = F.min(
        F.when(has_known_views(), F.struct(-F.col("view_count"), "video_id"))
    )
    totals = video_tags.groupBy("tag").agg(
        F.count("*").alias("videos"),
        F.count_distinct(null_if_empty("channel_id")).alias("creators"),
        *view_aggregates(),
        most_viewed["video_id"].alias("top_video_id"),
    )
    return totals.join(median_views(video_tags, "tag"), "tag", "left").select(
        "tag",
        "videos",
        "creators",
        "total_views",
        "median_views",
        "engagement_rate",
        "top_video_id",
    )


def frequent_tags_per_quarter(videos: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the tags that account for at least `min_share` of a quarter's tag occurrences.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    video_tags = explode_tags(videos.filter(F.col("upload_date").isNotNull()))
    quarter = F.trunc("upload_date", "quarter").alias("quarter_start")
    tag_counts = checkpoint(
        video_tags.groupBy(quarter, "tag").agg(F.count("*").alias("videos"))
    )
    quarter_totals = tag_counts.groupBy("quarter_start").agg(
        F.sum("videos").alias("tag_uses")
    )
    return join_skewed(tag_counts, quarter_totals, ["quarter_start"]).filter(
        F.col("videos") / F.col("tag_uses") >= min_share
    )
