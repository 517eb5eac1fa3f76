"""Streaming monitors for daily views per channel, search alerts and transcription lag."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmill.functions.locations import MediaFolder
from reelmill.functions.scalars import seconds_between, utc_date
from reelmill.operators.rows import checkpoint_and_count, join_skewed, semi_join, union
from reelmill.operators.search import SharedRequests, range_search
from reelmill.plans.search import request_vectors
from reelmill.plans.storage import select_top_level_video_files
from reelmill.session import run_in_parallel
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import FRAMES, TableSpec
from reelmill.sources.table import stored
from reelmill.sources.video_payloads import get_valid_videos
from reelmill.streaming.landing import build_batch_writer

ALERT_COSINE = 0.6
TRANSCRIPTION_DEADLINE = timedelta(hours=48)

SEEN_FETCHES = TableSpec(
    "seen_fetches",
    ("fetch_id",),
    {
        "fetch_id": "bigint",
        "fetch_day": "date",
        "channel_id": "string",
        "video_id": "string",
        "view_count": "bigint",
        "fetched_at": "timestamp",
    },
    found_by=("fetch_day",),
)
DAILY_VIEWS = TableSpec(
    "daily_views",
    ("fetch_day", "channel_id"),
    {
        "fetch_day": "date",
        "channel_id": "string",
        "snapshots": "bigint",
        "videos": "bigint",
        "peak_views": "bigint",
        "last_fetched_at": "timestamp",
    },
)
ALERTS = TableSpec(
    "search_alerts",
    ("request_id", "video_id"),
    {
        "request_id": "bigint",
        "video_id": "string",
        "matching_frames": "bigint",
        "best_score": "double",
        "first_timestamp_sec": "double",
    },
    extras={"batch_id": "bigint"},
    found_by=("video_id",),
)
SEEN_RESULTS = TableSpec(
    "seen_results",
    ("result_id",),
    {"result_id": "bigint", "video_id": "string", "finished_at": "timestamp"},
    found_by=("video_id",),
)
FILE_MATCHES = TableSpec(
    "transcription_lag",
    ("video_id",),
    {
        "video_id": "string",
        "saved_at": "timestamp",
        "result_id": "bigint",
        "lag_seconds": "double",
    },
)


def follow_daily_views(corpus: Corpus, infos: DataFrame) -> DataStreamWriter:
    """Maintain view totals per day and channel, recomputing only the rows each batch affects."""

    def merge_batch(batch: DataFrame, _: int) -> None:
        fetches = checkpoint_and_count(batch.distinct())
        seen = corpus.table(SEEN_FETCHES).arrange()
        seen.insert(fetches.rows)
        # Filter by day so the scan can skip files for other days.
        days = fetches.rows.agg(F.collect_set("fetch_day")).first()[0]
        candidates = seen.read(near=fetches.rows).filter(F.col("fetch_day").isin(days))
        affected = semi_join(candidates, fetches.keys(*DAILY_VIEWS.key))
        corpus.table(DAILY_VIEWS).arrange().upsert(_aggregate_daily_views(affected))

    videos = get_valid_videos(infos).withColumn("fetch_day", utc_date("fetched_at"))
    return build_batch_writer(
        corpus, DAILY_VIEWS.name, videos.select(*SEEN_FETCHES.columns), merge_batch
    )


def _aggregate_daily_views(fetches: DataFrame) -> DataFrame:
    """Aggregate deduplicated fetches by day and channel, using each video's daily peak views."""
    per_video = fetches.groupBy(*DAILY_VIEWS.key, "video_id").agg(
        F.count("*").alias("snapshots"),
        F.max("view_count").alias("views"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return per_video.groupBy(*DAILY_VIEWS.key).agg(
        F.sum("snapshots").alias("snapshots"),
        F.count("*").alias("videos"),
        F.sum("views").alias("peak_views"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def stream_alerts(
    corpus: Corpus, frames: DataFrame, requests: DataFrame, least: float = ALERT_COSINE
) -> DataStreamWriter:
    """Maintain one alert per saved search request and video with a matching keyframe.

    Each alert stores the ID of the last batch that updated it, so retries are not double-counted.
    """
    shared_requests = SharedRequests.write(
        request_vectors(requests, FRAMES, "channel_id")
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        frame_vectors = batch.select(
            "video_id", "channel_id", "timestamp_sec", "vector"
        )
        matches = range_search(frame_vectors, shared_requests, FRAMES.size, least)
        alerts = matches.groupBy(*ALERTS.key).agg(
            F.count("*").alias("frames"),
            F.max("score").alias("score"),
            F.min("timestamp_sec").alias("timestamp_sec"),
            F.lit(batch_id).alias("batch_id"),
        )
        corpus.table(ALERTS).arrange().upsert(
            alerts,
            replace_if=stored("batch_id") < batch_id,
            combine={
                "matching_frames": F.col("frames")
                + F.zeroifnull(stored("matching_frames")),
                "best_score": F.greatest("score", stored("best_score")),
                "first_timestamp_sec": F.least(
                    "timestamp_sec", stored("first_timestamp_sec")
                ),
            },
        )

    return build_batch_writer(corpus, ALERTS.name, frames, merge_batch)


def stream_transcription_matches(
    corpus: Corpus, media: DataFrame, results: DataFrame, folder: MediaFolder
) -> DataStreamWriter:
    """Match each stored file to its first on-time transcription result. Either may arrive first.

    Each batch recomputes the matches for its videos from the new events and the persisted state.
    """

    def merge_batch(batch: DataFrame, _: int) -> None:
        events = checkpoint_and_count(batch.distinct())
        seen, matches = (
            corpus.table(spec).arrange() for spec in (SEEN_RESULTS, FILE_MATCHES)
        )
        existing_results, existing_saves = (
            semi_join(table.read(near=events.rows), events.keys("video_id"))
            for table in (seen, matches)
        )
        new_results = events.rows.dropna(subset="result_id").select(
            *SEEN_RESULTS.columns
        )
        save_events = union([events.rows, existing_saves]).dropna(subset="saved_at")
        all_results = union([new_results, existing_results])
        run_in_parallel(
            corpus.spark,
            lambda: matches.upsert(
                _match_first_result_within_deadline(save_events, all_results)
            ),
            lambda: seen.insert(new_results),
        )

    saved_files = select_top_level_video_files(media, folder).select(
        "video_id", F.col("modified_at").alias("saved_at")
    )
    events = union([saved_files, results.select(*SEEN_RESULTS.columns)])
    return build_batch_writer(corpus, FILE_MATCHES.name, events, merge_batch)


def _match_first_result_within_deadline(
    save_events: DataFrame, results: DataFrame
) -> DataFrame:
    """Left join each video's latest save to the earliest subsequent result within the deadline."""
    files = save_events.groupBy("video_id").agg(F.max("saved_at").alias("saved_at"))
    lag = seconds_between("saved_at", "finished_at")
    earliest = (
        join_skewed(results, files, ["video_id"], "inner")
        .filter(lag.between(0, TRANSCRIPTION_DEADLINE.total_seconds()))
        .groupBy("video_id")
        .agg(F.min(F.struct(lag.alias("lag_seconds"), "result_id")).alias("match"))
    )
    return files.join(earliest, "video_id", "left").select(*files.columns, "match.*")


def get_transcription_status(corpus: Corpus, now: datetime) -> DataFrame:
    """Return each file's status as of `now`: 'matched', 'waiting' or 'unmatched' (overdue)."""
    status = (
        F.when(F.col("result_id").isNotNull(), "matched")
        .when(F.col("saved_at") > F.lit(now - TRANSCRIPTION_DEADLINE), "waiting")
        .otherwise("unmatched")
    )
    matches = corpus.table(FILE_MATCHES).read()
    return matches.select(
        "video_id", "saved_at", status.alias("status"), "result_id", "lag_seconds"
    )
