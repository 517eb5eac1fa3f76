"""Purge unfollowed channels and all of their associated records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.locations import VIDEO_EXT
from reelmill.jobs.ingest import DOWNLOADS
from reelmill.operators.rows import checkpoint_and_count, semi_join, union
from reelmill.plans import ingestion, storage
from reelmill.session import run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import (
    CHANNELS,
    CHUNKS,
    FRAMES,
    MEDIA_FILES,
    TRANSCRIPTS,
    VIDEOS,
    TableSpec,
)
from reelmill.sources.snapshot import Snapshot

PURGED_ROWS = TableSpec(
    "purged_rows",
    ("store", "row_key"),
    {
        "store": "string",
        "row_key": "string",
        "video_id": "string",
        "purged_channel_id": "string",
        "purged_at": "timestamp",
    },
)
PURGED_FILES = "purged_files"


def purge(
    corpus: Corpus, handles: DataFrame, landed: Snapshot, settings: Settings
) -> None:
    """Delete channels that match no handle, along with their videos, transcripts and points.

    A handle list that matches no stored channel is treated as a mistake and deletes nothing. Rows
    to delete are first logged in `purged_rows`. The stores are then rewritten child-first, from
    points up to channels, so no row is ever orphaned and an interrupted run is safe to retry.
    Finally, the videos' files are listed in `purged_files`. No file is deleted.
    """
    with corpus.run("purge", settings.run_time) as counts:
        handle_rows = ingestion.resolve_handles(handles, landed.channel_responses)
        rows_to_purge = _find_rows_to_purge(
            corpus,
            _find_unfollowed_channels(corpus.channels.read(), handle_rows),
            landed,
            settings,
        )
        purge_log = corpus.table(PURGED_ROWS)
        written = purge_log.upsert(
            rows_to_purge.withColumn("purged_at", F.lit(settings.run_time))
        )

        def delete_rows(spec: TableSpec, logged_as: TableSpec | None = None) -> None:
            keys = written.rows.filter(F.col("store") == (logged_as or spec).name)
            corpus.table(spec).delete(keys.select(F.col("row_key").alias(spec.key[0])))

        run_in_parallel(
            corpus.spark, lambda: delete_rows(CHUNKS), lambda: delete_rows(FRAMES)
        )
        if corpus.table(DOWNLOADS).exists():
            delete_rows(DOWNLOADS, logged_as=VIDEOS)
        for spec in (TRANSCRIPTS, VIDEOS, CHANNELS):
            delete_rows(spec)

        files = (
            purge_log.read().filter(F.col("store") == MEDIA_FILES.name).drop("store")
        )
        files = files.withColumnRenamed("row_key", "uri").join(
            landed.media_files, "uri", "semi"
        )
        # A creator may have been followed again since an earlier purge.
        orphaned_files = files.join(corpus.videos.read(), "video_id", "left_anti")
        counts.update(
            removed=written.count,
            files=corpus.publish(PURGED_FILES, ["uri"], orphaned_files).count,
        )


def _find_unfollowed_channels(channels: DataFrame, handle_rows: DataFrame) -> DataFrame:
    """Return channels matching no handle by id or case-insensitive name; empty if none match."""
    normalized_handles = (
        handle_rows.select(F.lower("handle").alias("name"))
        .filter("name != ''")
        .distinct()
    )
    names = F.explode(F.array(F.lower("handle"), F.lower("custom_url"))).alias("name")
    name_matches = semi_join(channels.select("id", names), normalized_handles)
    matched_ids = union(
        [name_matches.select("id"), handle_rows.filter("valid").select("id")]
    ).distinct()
    followed = checkpoint_and_count(semi_join(channels.select("id"), matched_ids))
    unfollowed = channels.join(followed.narrow("id"), "id", "left_anti")
    return unfollowed.filter(F.lit(followed.count > 0)).select(
        F.col("id").alias("purged_channel_id")
    )


def _find_rows_to_purge(
    corpus: Corpus, unfollowed: DataFrame, landed: Snapshot, settings: Settings
) -> DataFrame:
    """Return the rows and files to purge, each tagged with its channel id."""
    channels = checkpoint_and_count(unfollowed)
    stored_videos = corpus.videos.read()
    join_condition = F.col("channel_id") == F.col("purged_channel_id")
    channel_videos = stored_videos.join(channels.narrow("*"), join_condition)
    videos = checkpoint_and_count(
        channel_videos.select("video_id", "purged_channel_id")
    )
    files = storage.build_manifest(landed.media_files, settings.media).filter(
        F.col("ext") == VIDEO_EXT
    )

    def to_purge_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
        key = F.col(spec.key[0]).alias("row_key")
        return df.select(
            F.lit(spec.name).alias("store"), key, "video_id", "purged_channel_id"
        )

    child_tables = {
        spec: corpus.table(spec).read() for spec in (TRANSCRIPTS, CHUNKS, FRAMES)
    }
    channel_frames = child_tables[FRAMES].join(channels.narrow("*"), join_condition)
    channel_rows = channels.rows.selectExpr(
        "*", "purged_channel_id as id", "null as video_id"
    )
    return union(
        [
            to_purge_rows(CHANNELS, channel_rows),
            to_purge_rows(VIDEOS, videos.rows),
            to_purge_rows(
                FRAMES, channel_frames.join(stored_videos, "video_id", "left_anti")
            ),
            *(
                to_purge_rows(spec, df.join(videos.narrow("*"), "video_id"))
                for spec, df in (child_tables | {MEDIA_FILES: files}).items()
            ),
        ]
    )
