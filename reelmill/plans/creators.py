"""Build creator profiles and rank creators by influence in the mention graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.text import extract_mentions
from reelmill.operators.graph import page_rank
from reelmill.operators.rows import top_n_per_key
from reelmill.plans.engagement import median_views, view_aggregates
from reelmill.plans.tags import explode_tags
from reelmill.session import checkpoint


def _most_common_values(
    df: DataFrame, value_col: str, count: int, output_col: str
) -> DataFrame:
    """Collect each channel's `count` most frequent values, breaking ties in code point order."""
    counts = df.dropna(subset=value_col).groupBy("channel_id", value_col).count()
    top_values = top_n_per_key(
        counts, ["channel_id"], [F.desc("count"), value_col], count
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("rank", value_col)))[value_col]
    return top_values.groupBy("channel_id").agg(sorted_values.alias(output_col))


def build_profiles(
    channels: DataFrame, videos: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Summarise each channel's uploads, views, engagement, main language and top tags."""
    totals = videos.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        *view_aggregates(),
        F.max("upload_date").alias("last_upload")
    )
    profile = channels.select(
        F.col("id").alias("channel_id"), "title", "subscriber_count"
    )
    for channel_stats in (
        totals,
        median_views(videos, "channel_id"),
        _most_common_values(videos.join(transcripts, "video_id"), "lang", 1, "langs"),
        _most_common_values(explode_tags(videos), "tag", 3, "top_tags"),
    ):
        profile = profile.join(channel_stats, "channel_id", "left")
    return profile.select(
        "channel_id",
        "title",
        "subscriber_count",
        F.zeroifnull("videos").alias("videos"),
        "total_views",
        "median_views",
        "engagement_rate",
        "last_upload",
        F.get("langs", 0).alias("main_lang"),
        F.coalesce("top_tags", F.array()).alias("top_tags"),
    )


def extract_mention_edges(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Return distinct (source, target) channel pairs where a source's video mentions the target."""
    mentions = videos.select(
        F.col("channel_id").alias("source"),
        F.explode(extract_mentions("description")).alias("name"),
    ).distinct()
    channel_names = channels.select(
        F.col("id").alias("target"), F.lower("custom_url").alias("name")
    )
    return (
        mentions.join(
            channels.select(F.col("id").alias("source")), "source", "left_semi"
        )
        .join(channel_names, "name")
        .filter(F.col("source") != F.col("target"))
        .select("source", "target")
    )


def influence(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Compute each channel's in-degree, out-degree and PageRank in the mention graph."""
    edges = checkpoint(extract_mention_edges(channels, videos))
    endpoints = edges.unpivot([], ["source", "target"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        F.count_if(F.col("end") == "target").alias("mentioned_by"),
        F.count_if(F.col("end") == "source").alias("mentions"),
    )
    ranks = page_rank(channels.select(F.col("id").alias("node")), edges)
    return ranks.join(degrees, "node", "left").select(
        F.col("node").alias("channel_id"),
        F.zeroifnull("mentioned_by").alias("mentioned_by"),
        F.zeroifnull("mentions").alias("mentions"),
        "influence",
    )
