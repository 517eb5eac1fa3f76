"""Time series rebuilt from the fetch logs, since upserted tables only keep the latest state.

In this module, a snapshot is a valid parsed payload: the state of a video or channel at one fetch.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.functions.scalars import (
    SECONDS_PER_HOUR,
    safe_divide,
    seconds_between,
    utc_date,
)
from reelmill.operators.ordered import (
    as_of_join,
    partition_into_slices,
    with_lag_and_lead,
    with_running_total,
)
from reelmill.operators.rows import last_per_key, top_n_per_key
from reelmill.plans.engagement import has_known_views, visible_subscriber_count

_VIDEO, _TIME = ["video_id"], ["fetched_at"]

# HyperLogLog sketches with 2^16 registers have a relative error of about 0.4%.
_SKETCH_BITS = 16


def _deduplicate_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate snapshots by video and fetch time, keeping the last to arrive."""
    projected = snapshots.select(*_VIDEO, *_TIME, "fetch_id", *columns)
    return last_per_key(projected, _VIDEO + _TIME, ["fetch_id"]).drop("fetch_id")


def _view_snapshot_struct() -> Column:
    return F.struct("fetched_at", "view_count")


def _view_growth_columns(previous: Column) -> dict[str, Column]:
    views_gained = F.col("view_count") - previous["view_count"]
    elapsed_hours = (
        seconds_between(previous["fetched_at"], "fetched_at") / SECONDS_PER_HOUR
    )
    return {
        "views_gained": views_gained,
        "views_per_hour": views_gained / elapsed_hours,
    }


def compute_view_velocity(snapshots: DataFrame) -> DataFrame:
    """Compute total and hourly view gains between consecutive snapshots of each video."""
    timeline = _deduplicate_snapshots(snapshots.filter(has_known_views()), "view_count")
    previous = F.col("previous")
    return (
        with_lag_and_lead(timeline, _VIDEO, _TIME, _view_snapshot_struct())
        .withColumns(
            {"previous_at": previous["fetched_at"]} | _view_growth_columns(previous)
        )
        .drop("previous", "next")
    )


def rank_daily_trending(snapshots: DataFrame, count: int = 20) -> DataFrame:
    """Rank each day's top `count` videos by hourly view gain between end-of-day snapshots."""
    dated = snapshots.filter(has_known_views()).select(
        utc_date("fetched_at").alias("chart_day"),
        "video_id",
        "title",
        "channel_id",
        "fetched_at",
        "fetch_id",
        "view_count",
    )
    daily_latest = last_per_key(
        dated, ["video_id", "chart_day"], ["fetched_at", "fetch_id"]
    )
    # Each video has at most one row per day, so window partitions stay small.
    previous = F.lag(_view_snapshot_struct()).over(
        Window.partitionBy("video_id").orderBy("chart_day")
    )
    gains = daily_latest.withColumn("previous", previous).withColumns(
        _view_growth_columns(F.col("previous"))
    )
    positive_gains = gains.filter(F.col("views_gained") > 0)
    return top_n_per_key(
        positive_gains, ["chart_day"], [F.desc("views_per_hour"), "video_id"], count
    ).select(
        "chart_day",
        "rank",
        "video_id",
        "title",
        "channel_id",
        "views_gained",
        "views_per_hour",
    )


def build_title_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of video titles, with each version's first and last views."""
    timeline = _deduplicate_snapshots(
        snapshots.filter(F.col("title") != ""), "title", "view_count"
    )
    sliced = partition_into_slices(timeline, _VIDEO, _TIME)
    with_adjacent = with_lag_and_lead(
        sliced, _VIDEO, _TIME, F.struct("title", "fetched_at")
    )
    title = F.col("title")
    with_boundaries = with_adjacent.withColumns(
        {
            "new_title": F.when(~title.eqNullSafe(F.col("previous.title")), title),
            "ends_at": F.when(title != F.col("next.title"), F.col("next.fetched_at")),
        }
    )
    is_new_version = F.col("new_title").isNotNull().cast("int")
    version_no = (F.col("total_before") + is_new_version).cast("int")
    versioned = with_running_total(with_boundaries, _VIDEO, _TIME, is_new_version)
    return versioned.groupBy("video_id", version_no.alias("version_no")).agg(
        F.max("new_title").alias("title"),
        F.min("fetched_at").alias("valid_from"),
        F.max("ends_at").alias("valid_to"),
        F.count("*").alias("snapshots"),
        F.min_by("view_count", "fetched_at").alias("first_views"),
        F.max_by("view_count", "fetched_at").alias("last_views"),
    )


def compute_weekly_growth(channel_snapshots: DataFrame) -> DataFrame:
    """Compute each channel's latest counts per UTC week and the change from its previous row."""
    weekly = channel_snapshots.select(
        F.col("id").alias("channel_id"),
        F.trunc(utc_date("fetched_at"), "week").alias("week_start"),
        "view_count",
        visible_subscriber_count().alias("subscriber_count"),
        "fetched_at",
        "response_id",
    )
    weekly_latest = last_per_key(
        weekly, ["channel_id", "week_start"], ["fetched_at", "response_id"]
    )
    # Each channel has at most one row per week, so window partitions stay small.
    channel_window = Window.partitionBy("channel_id").orderBy("week_start")
    previous_subscribers = F.lag("subscriber_count").over(channel_window)
    subscribers_gained = F.col("subscriber_count") - previous_subscribers
    return weekly_latest.drop("fetched_at", "response_id").withColumns(
        {
            "views_gained": F.col("view_count")
            - F.lag("view_count").over(channel_window),
            "subscribers_gained": subscribers_gained,
            "subscriber_growth": safe_divide(subscribers_gained, previous_subscribers),
        }
    )


def compute_reach(snapshots: DataFrame, channel_snapshots: DataFrame) -> DataFrame:
    """Compute each snapshot's views per subscriber, using the subscriber count as of fetch time."""
    views = snapshots.select(
        "fetch_id", "video_id", "channel_id", "fetched_at", "view_count"
    )
    subscribers = channel_snapshots.select(
        F.col("id").alias("channel_id"),
        "fetched_at",
        "response_id",
        visible_subscriber_count().alias("subscriber_count"),
    )
    joined = as_of_join(
        views.distinct(),
        subscribers.distinct(),
        "channel_id",
        "fetched_at",
        "fetch_id",
        "response_id",
    )
    views_per_subscriber = safe_divide(F.col("view_count"), F.col("subscriber_count"))
    return joined.withColumn("views_per_subscriber", views_per_subscriber)


def estimate_crawl_coverage(fetches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct URL counts.

    The log is scanned once to build a HyperLogLog sketch per day; only the sketches are merged.
    """
    daily_sketches = fetches.groupBy(utc_date("fetched_at").alias("fetch_day")).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg(F.xxhash64("url"), _SKETCH_BITS).alias("sketch"),
    )

    def estimate_distinct_urls(start_offset: int) -> Column:
        window = Window.orderBy(F.unix_date("fetch_day")).rangeBetween(start_offset, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "fetch_day",
        "deliveries",
        F.hll_sketch_estimate("sketch").alias("urls_day"),
        estimate_distinct_urls(-6).alias("urls_week"),
        estimate_distinct_urls(Window.unboundedPreceding).alias("urls_total"),
    )
