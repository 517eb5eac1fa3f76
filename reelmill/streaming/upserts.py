"""Streaming upserts that keep the video and channel tables up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmill.jobs.screening import payload_error, validate_rows
from reelmill.jobs.videos import upsert_videos
from reelmill.operators.rows import last_per_key
from reelmill.plans.ingestion import to_channel_rows, to_video_rows
from reelmill.session import run_in_parallel
from reelmill.sources.channel_payloads import parse_channels
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import CHANNEL_RESPONSES, VIDEO_INFOS
from reelmill.sources.table import stored
from reelmill.sources.video_payloads import parse_videos
from reelmill.streaming.landing import build_batch_writer


def _is_newer(order_cols: list[str]) -> Column:
    """Check whether the incoming row sorts after the stored row. Stored nulls sort first."""
    return F.struct(*order_cols) > F.struct(
        *(stored(name).alias(name) for name in order_cols)
    )


def stream_video_upserts(corpus: Corpus, infos: DataFrame) -> DataStreamWriter:
    """Upsert incoming video payloads; late or duplicate payloads never overwrite newer data."""
    order_cols = ["ingested_at", "fetch_id"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed, rejected = validate_rows(batch_df, VIDEO_INFOS, payload_error())
        videos = to_video_rows(
            parsed.filter("valid"), F.col("fetched_at"), F.lit(None).cast("string")
        )
        latest = last_per_key(videos, ["video_id"], order_cols)
        corpus.videos.arrange()
        run_in_parallel(
            corpus.spark,
            lambda: upsert_videos(
                corpus, latest, keep_uri=True, replace_if=_is_newer(order_cols)
            ),
            lambda: corpus.quarantine(rejected, job="follow_videos"),
        )

    return build_batch_writer(corpus, "videos", parse_videos(infos), process_batch)


def stream_channel_upserts(corpus: Corpus, responses: DataFrame) -> DataStreamWriter:
    """Upsert incoming channel responses without overwriting newer data or processing timestamps."""
    order_cols = ["ingested_at", "response_id"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed, rejected = validate_rows(batch_df, CHANNEL_RESPONSES, payload_error())
        channels = to_channel_rows(parsed.filter("valid"), F.col("fetched_at"))
        latest = last_per_key(channels, ["id"], order_cols)
        run_in_parallel(
            corpus.spark,
            lambda: corpus.channels.arrange().upsert(
                latest, replace_if=_is_newer(order_cols)
            ),
            lambda: corpus.quarantine(rejected, job="follow_channels"),
        )

    return build_batch_writer(
        corpus, "channels", parse_channels(responses), process_batch
    )
