"""Data quality checks for store keys, referential integrity, vectors and source payloads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.scalars import utc_date
from reelmill.functions.vectors import is_valid_vector
from reelmill.operators.ordered import with_lag_and_lead
from reelmill.operators.rows import (
    flag_matches,
    join_skewed,
    find_duplicate_keys,
    require_no_violations,
    union,
)
from reelmill.operators.vectors import normalise
from reelmill.session import checkpoint
from reelmill.sources.channel_payloads import parse_channels
from reelmill.sources.playlist_payloads import page_quarantine_reason, parse_pages
from reelmill.sources.schemas import (
    CHANNEL_RESPONSES,
    CHANNELS,
    CHUNKS,
    FRAMES,
    PLAYLIST_PAGES,
    SPEECH_RESULTS,
    TRANSCRIPTS,
    VIDEO_INFOS,
    VIDEOS,
    CollectionSpec,
    TableSpec,
)
from reelmill.sources.speech_payloads import parse_results
from reelmill.sources.video_payloads import parse_videos

NORM_TOLERANCE = 0.01


def require_valid_keys(stores: Mapping[TableSpec, DataFrame]) -> None:
    """Raise if any store has a null or duplicate key."""
    keys = union(
        [
            df.select(F.lit(spec.name).alias("store"), F.col(spec.key[0]).alias("key"))
            for spec, df in stores.items()
        ]
    )
    key_counts = keys.groupBy("store", "key").count()
    violations = key_counts.filter(F.col("key").isNull() | (F.col("count") > 1))
    require_no_violations(violations, "a store's key is null or repeated")


def find_integrity_violations(stores: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return integrity violations across the five stores, with affected row counts per video."""
    channels = stores[CHANNELS].select(F.col("id").alias("channel_id"))
    duplicate_urls = find_duplicate_keys(
        stores[VIDEOS].filter(F.col("webpage_url") != ""), ["webpage_url"]
    )
    videos = flag_matches(stores[VIDEOS], channels, "channel_id", "has_channel")
    videos = flag_matches(videos, duplicate_urls, "webpage_url", "shares_url")

    video_channels = stores[VIDEOS].select(
        "video_id", F.col("channel_id").alias("owner")
    )
    frame_counts = join_skewed(
        stores[FRAMES].groupBy("video_id", "channel_id").count(),
        video_channels,
        ["video_id"],
    )
    mismatch_count = F.when(
        ~F.col("channel_id").eqNullSafe(F.col("owner")), F.col("count")
    )
    frame_stats = frame_counts.groupBy("video_id").agg(
        F.sum("count").alias("frames"), F.sum(mismatch_count).alias("mislabelled")
    )
    chunk_counts = stores[CHUNKS].groupBy("video_id").agg(F.count("*").alias("chunks"))
    transcripts = stores[TRANSCRIPTS].select("video_id", F.lit(1).alias("transcripts"))
    joined = videos
    for other in (transcripts, chunk_counts, frame_stats):
        joined = joined.join(other, "video_id", "full")

    has_video = F.col("has_channel").isNotNull()
    frames_processed = F.col("frames_processed_at").isNotNull()
    violation_counts = {
        "video_without_channel": F.when(~F.col("has_channel"), 1),
        "transcript_without_video": F.when(~has_video, F.col("transcripts")),
        "chunks_without_transcript": F.when(
            F.col("transcripts").isNull(), F.col("chunks")
        ),
        "frames_without_video": F.when(~has_video, F.col("frames")),
        "frames_without_stamp": F.when(has_video & ~frames_processed, F.col("frames")),
        "stamp_without_frames": F.when(frames_processed & F.col("frames").isNull(), 1),
        "frame_channel_differs": F.when(has_video, F.col("mislabelled")),
        "shared_url": F.when(F.col("shares_url"), 1),
    }
    return (
        joined.withColumns(violation_counts)
        .unpivot("video_id", list(violation_counts), "violation", "offending_rows")
        .filter(F.col("offending_rows").isNotNull())
        .select("violation", "video_id", "offending_rows")
    )


def find_invalid_vectors(points: DataFrame, collection: CollectionSpec) -> DataFrame:
    """Return points whose vector is invalid or not unit length, with the reason in `problem`."""
    normalised = normalise(points, collection.size)
    norm_problem = F.when(F.abs(F.col("norm") - 1) > NORM_TOLERANCE, "not_unit")
    return normalised.select(
        F.lit(collection.name).alias("collection"),
        "id",
        "video_id",
        F.coalesce("problem", norm_problem).alias("problem"),
        "vector_size",
        "norm",
    ).filter(F.col("problem").isNotNull())


def count_invalid_payloads(
    responses: DataFrame, pages: DataFrame, infos: DataFrame, results: DataFrame
) -> DataFrame:
    """Count distinct records, and those the jobs would quarantine, per source log and day."""

    def select_validity(
        parsed: DataFrame, spec: TableSpec, time_col: str, is_invalid: Column
    ) -> DataFrame:
        return parsed.select(
            F.lit(spec.name).alias("source"),
            utc_date(time_col).alias("landing_day"),
            F.col(spec.key[0]).alias("id"),
            is_invalid.alias("faulty"),
        )

    invalid = ~F.col("valid")
    records = union(
        [
            select_validity(
                parse_channels(responses), CHANNEL_RESPONSES, "fetched_at", invalid
            ),
            select_validity(
                parse_pages(pages),
                PLAYLIST_PAGES,
                "listed_at",
                page_quarantine_reason().isNotNull(),
            ),
            select_validity(parse_videos(infos), VIDEO_INFOS, "fetched_at", invalid),
            select_validity(
                parse_results(results), SPEECH_RESULTS, "finished_at", invalid
            ),
        ]
    )
    per_day = records.distinct().groupBy("source", "landing_day")
    counts = per_day.agg(
        F.count("*").alias("records"), F.count_if("faulty").alias("faulty")
    )
    return counts.withColumn("faulty_share", F.col("faulty") / F.col("records"))


def find_frame_gaps(frames: DataFrame, videos: DataFrame, interval: float) -> DataFrame:
    """Return the longest key frame gap for each video with `frames_processed_at` or valid frames.

    A video is `sparse` if it has no valid frames, or if the gap exceeds `interval` by more than
    one second (the precision of durations). This means it was sampled with an older setting, its
    file was truncated, or points were lost.
    """
    timestamp = F.col("timestamp_sec")
    valid_frames = frames.filter(is_valid_vector("vector", FRAMES.size))
    frame_times = checkpoint(valid_frames.select("video_id", "timestamp_sec", "id"))
    lagged = with_lag_and_lead(
        frame_times, ["video_id"], ["timestamp_sec", "id"], timestamp
    )
    per_video = lagged.groupBy("video_id").agg(
        F.count("*").alias("frames"),
        F.max(timestamp).alias("last_sec"),
        F.max(timestamp - F.zeroifnull("previous")).alias("gap"),
    )
    longest_gap = F.greatest(
        "gap", F.col("duration_seconds") - F.zeroifnull("last_sec")
    )
    joined = videos.join(per_video, "video_id", "left")
    return joined.dropna("all", subset=["frames_processed_at", "frames"]).select(
        "video_id",
        "duration_seconds",
        F.zeroifnull("frames").alias("frames"),
        "last_sec",
        longest_gap.alias("longest_gap_sec"),
        (F.col("frames").isNull() | (longest_gap > interval + 1)).alias("sparse"),
    )


def count_column_changes(
    before: DataFrame, after: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count changes per column between two table snapshots, for keys present in both.

    Among the `changed` values, `erased` counts those that became empty (null or ''), and `filled`
    counts those that became non-empty.
    """
    value_cols = [name for name in spec.columns if name not in spec.key]

    def compare_column(name: str) -> Column:
        had_value, has_value = (
            f"coalesce(string({side}.`{name}`), '') != ''" for side in ("old", "new")
        )
        changed = f"old.`{name}` is distinct from new.`{name}`"
        return F.expr(
            f"struct('{name}' as name, {changed} as changed, {had_value} as had, {has_value} as has)"
        )

    joined = before.alias("old").join(after.alias("new"), list(spec.key))
    comparisons = joined.select(F.inline(F.array(*map(compare_column, value_cols))))
    had_value, has_value = F.col("had"), F.col("has")
    return comparisons.groupBy(F.col("name").alias("column_name")).agg(
        F.count("*").alias("compared"),
        F.count_if("changed").alias("changed"),
        F.count_if(has_value & ~had_value).alias("filled"),
        F.count_if(had_value & ~has_value).alias("erased"),
    )
