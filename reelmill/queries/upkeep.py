"""Setup, audit and cleanup queries for the stores and media files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.locations import MediaFolder
from reelmill.jobs import frames, purge, repair, setup
from reelmill.operators.rows import union
from reelmill.plans import audits, queues, storage
from reelmill.queries.defaults import SETTINGS
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import (
    CHUNKS,
    COLLECTIONS,
    MEDIA_FILES,
    STORES,
    TRANSCRIPTS,
    VIDEOS,
)
from reelmill.sources.snapshot import Snapshot


def store_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Finish setting up a corpus that has only the chunk collection, and describe all its stores.

    Missing stores are created and loaded; existing ones are unchanged. Points with the wrong vector
    dimension and transcripts of unknown videos are quarantined. Returns one row per store, with its
    key, vector settings, and stored and rejected row counts.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot)
    setup.set_up(corpus, snapshot, [CHUNKS])
    created_names = [spec.name for spec in setup.set_up(corpus, snapshot)]
    stores = setup.describe_stores(corpus).drop("encoder")
    is_new = F.col("store").isin(created_names)
    return stores.select("store", is_new.alias("created"), *stores.columns[1:])


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity across the five stores. Fails on null or duplicate keys.

    Parquet does not enforce foreign keys, so they are checked here. Returns one row per video and
    `violation`, such as 'transcript_without_video', 'stamp_without_frames' or 'shared_url', with
    the number of offending rows. The result is empty if the stores are consistent.
    """
    snapshot = Snapshot(spark, folder)
    stores = {spec: snapshot.read(spec) for spec in STORES}
    audits.require_valid_keys(stores)
    return audits.find_integrity_violations(stores)


def corpus_repair_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Remove orphaned and corrupt rows, restore missing URIs, and return the affected videos.

    Removed rows are quarantined. A video that loses frame points or has none is requeued, and one
    that loses its chunk points is picked up by `finish_chunks`. `needs_download` flags videos with
    pending work but no file; they are added to the download list.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS, *COLLECTIONS)
    return repair.repair(corpus, snapshot.media_files, settings)


def channel_purge_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Purge channels that are no longer followed and report whether each row and file was removed.

    A channel is followed if an entry in the handle list resolves to it or matches its handle.
    Deleting a channel cascades to its videos, transcripts and points; its files are listed for
    deletion. `purged_channel_id` identifies the channel whose purge caused a row to be `removed`.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, *STORES)
    purge.purge(corpus, snapshot.handle_list, snapshot, settings)

    def union_row_keys(tables: dict) -> DataFrame:
        return union(
            [
                df.select(
                    F.lit(spec.name).alias("store"), F.col(spec.key[0]).alias("row_key")
                )
                for spec, df in tables.items()
            ]
        )

    retained_files = snapshot.media_files.join(
        corpus.read(purge.PURGED_FILES), "uri", "left_anti"
    )
    retained_keys = union_row_keys(
        {spec: corpus.table(spec).read() for spec in STORES}
        | {MEDIA_FILES: retained_files}
    )
    original_keys = union_row_keys(
        {spec: snapshot.read(spec) for spec in (*STORES, MEDIA_FILES)}
    )
    join_columns = retained_keys.columns
    return (
        original_keys.join(
            retained_keys.withColumn("stays", F.lit(True)), join_columns, "left"
        )
        .join(corpus.table(purge.PURGED_ROWS).read(), join_columns, "left")
        .select(
            *join_columns, F.col("stays").isNull().alias("removed"), "purged_channel_id"
        )
    )


def vector_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored points with invalid or unnormalized vectors.

    `problem` is 'missing', 'wrong_size', 'not_finite' or 'zero', all of which are excluded from
    searches, or 'not_unit' if the norm differs from 1 by more than 0.01.
    """
    snapshot = Snapshot(spark, folder)
    return union(
        [audits.find_invalid_vectors(snapshot.read(spec), spec) for spec in COLLECTIONS]
    )


def channel_backlog(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Report each channel's completed and pending videos per stage, and remaining work and bytes.

    `blocked` counts unfinished videos that cannot be processed because they have no file. Videos
    without a channel are grouped under ''.
    """
    snapshot = Snapshot(spark, folder)
    files = storage.select_video_files(snapshot.media_files, settings.media)
    return queues.summarise_backlog(snapshot.videos, snapshot.transcripts, files)


def storage_manifest(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Write and return a manifest of the file store.

    Returns one row per file, with the backend, folder, video and extension parsed from its URI.
    `claimed_seconds` comes from the header and `frames_present` from the pixel data, so truncated
    files can be detected.
    """
    snapshot = Snapshot(spark, folder)
    manifest = storage.build_manifest(snapshot.media_files, settings.media)
    return Corpus.branch(snapshot).publish("storage_manifest", ["uri"], manifest).rows


def storage_reconcile(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Reconcile the video table with the file store to find missing files, orphans and wrong URIs.

    Returns one row per video in either source. If a file exists, `status` is 'ok', 'wrong_uri' or
    'orphan_file'. If not, it is 'released' for fully processed videos and otherwise 'missing_file'.
    """
    snapshot = Snapshot(spark, folder)
    return storage.reconcile(
        snapshot.videos, snapshot.transcripts, snapshot.media_files, settings.media
    )


def storage_migration_plan(
    spark: SparkSession,
    folder: str,
    bucket: str | None = "media.example",
    prefix: str = "videos//",
) -> DataFrame:
    """Write and return a plan for migrating the stored videos to an object store.

    `action` is 'upload', 'present' if the target has a copy of equal size, or 'size_differs'.
    No files are transferred. Raises `ValueError` if the bucket is missing.
    """
    target = MediaFolder.in_bucket(bucket, prefix)
    snapshot = Snapshot(spark, folder)
    plan = storage.plan_migration(snapshot.media_files, SETTINGS.media, target)
    return Corpus.branch(snapshot).publish("migration_plan", ["video_id"], plan).rows


def deletable_media(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Write and return the list of files whose frames and transcript are both stored.

    The list is recomputed on every run, so it does not matter which stage finished first. It is
    empty unless `delete_after_processing` is enabled. No files are deleted.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS)
    return frames.write_deletion_list(corpus, snapshot.media_files, settings).rows


def stray_files(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Classify leftover downloads and sidecar files for cleanup or a move to the store.

    Returns one row per local file that is not a stored video. A file is 'redundant' if its video
    already has a stored file, 'move_to_store' if it is a completed download of a known video, and
    otherwise 'unclaimed'.
    """
    snapshot = Snapshot(spark, folder)
    return storage.find_orphan_files(snapshot.videos, snapshot.media_files, settings)


def payload_health(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the invalid record rate per log and day, to detect failing sources.

    A record is invalid if the jobs would quarantine it. Duplicate deliveries are counted once.
    """
    snapshot = Snapshot(spark, folder)
    return audits.count_invalid_payloads(
        snapshot.channel_responses,
        snapshot.playlist_pages,
        snapshot.video_infos,
        snapshot.speech_results,
    )


def frame_coverage(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Measure key frame coverage per video to find candidates for re-extraction.

    Returns one row per stored video that is marked as processed or has valid points. A video is
    `sparse` if it has no valid points, or if any gap, including at the start or end, exceeds the
    frame interval by more than one second.
    """
    snapshot = Snapshot(spark, folder)
    return audits.find_frame_gaps(
        snapshot.frames, snapshot.videos, settings.frame_interval
    )
