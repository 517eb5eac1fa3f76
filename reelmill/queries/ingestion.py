"""Entry points for channel and video ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs import ingest, refresh, videos
from reelmill.operators.rows import flag_matches
from reelmill.plans import audits, crawling, ingestion, queues
from reelmill.queries.defaults import SETTINGS
from reelmill.session import new_scratch_path
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.handles import read_handles, write_handles
from reelmill.sources.schemas import CHANNELS, STORES, TRANSCRIPTS, VIDEOS
from reelmill.sources.snapshot import Snapshot
from reelmill.sources.video_payloads import VIDEO_FIELDS, filter_video_fetches


def round_trip_handle_file(snapshot: Snapshot) -> DataFrame:
    """Write the snapshot's handle list in its original CSV format and read it back."""
    path = new_scratch_path(snapshot.spark, "handles")
    write_handles(snapshot.handle_list, path)
    return read_handles(snapshot.spark, path)


def handle_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each line of the handle file to a channel, or report why it is unresolved.

    Use this to clean up the file. Each line is matched to the latest response for its exact text,
    including whitespace and case. `status` is 'blank', 'no_response', 'invalid', 'duplicate' (an
    earlier line resolves to the same channel) or 'ok'.
    """
    snapshot = Snapshot(spark, folder)
    lines = ingestion.resolve_handles(
        round_trip_handle_file(snapshot), snapshot.channel_responses
    )
    return ingestion.flag_duplicate_lines(lines).select(
        "line_no",
        F.col("handle").alias("channel_handle"),
        "status",
        "response_id",
        F.col("id").alias("channel_id"),
    )


def stale_channels(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the channels whose uploads are due for ingestion.

    A channel is due if it was never processed, or was last processed more than one refresh period
    before the run time. A channel processed exactly one period ago is not yet due.
    """
    return queues.due_channels(Snapshot(spark, folder).channels, settings)


def previously_processed(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each fetched video URL already has both its frames and transcript stored.

    Ingestion only refreshes the metadata of these videos and never downloads them again.
    """
    snapshot = Snapshot(spark, folder)
    urls = filter_video_fetches(snapshot.video_infos).select("url").distinct()
    processed_urls = queues.processed_urls(snapshot.videos, snapshot.transcripts)
    return flag_matches(urls, processed_urls, "url", "previously_processed")


def ingest_routing(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Preview the ingestion action for each recent video of a channel that is due for refresh.

    Returns one row per due channel and playlist position, based on the URL's latest payload.
    `action` is 'failed' without a valid payload, 'metadata_only' for a fully processed video,
    'too_long' above the duration limit, 'reuse' if the file is stored, and 'fetch' otherwise.
    """
    snapshot = Snapshot(spark, folder)
    due_channels = queues.due_channels(snapshot.channels, settings)
    pages = ingestion.parse_latest_pages(snapshot.playlist_pages, due_channels)
    routed = ingestion.route_candidates(
        ingestion.list_candidates(due_channels, pages, settings),
        snapshot.video_infos,
        queues.processed_urls(snapshot.videos, snapshot.transcripts),
        snapshot.media_files,
        settings,
    )
    output_columns = [
        "position",
        "url",
        "fetch_id",
        "video_id",
        "duration_seconds",
        "action",
    ]
    return routed.select(F.col("listed_by").alias("channel_id"), *output_columns)


def missed_uploads(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Find videos listed in a playlist but missing from the video table, with the reason.

    `reason` is 'too_long', 'invalid_payload', 'pending' (a future run will pick it up),
    'needs_backfill' (no longer recent enough for a regular run) or 'unfollowed' (the playlist
    matches no channel, even after loading the handle file).
    """
    snapshot = Snapshot(spark, folder)
    lines = ingestion.resolve_handles(snapshot.handle_list, snapshot.channel_responses)
    channels = ingestion.preview_channel_upsert(snapshot.channels, lines)
    return crawling.find_missed_uploads(
        snapshot.playlist_pages,
        snapshot.video_infos,
        channels,
        snapshot.videos,
        settings,
    )


def fetch_queue(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Write and return the handles, playlists and video URLs that the crawler must still fetch.

    A target required by the next ingestion is queued if its latest response is 'missing',
    'invalid', 'incomplete' (a listing truncated before its fifth video) or 'outdated' (older than
    the refresh period). `needed_by` counts the handle file lines, due channels or playlist items
    that reference it.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, CHANNELS)
    return ingest.write_fetch_queue(
        corpus, snapshot.handle_list, snapshot, settings
    ).rows


def upload_cadence(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Compute each creator's upload frequency and whether it exceeds the ingestion rate.

    Use this to tune the refresh period and the number of videos per run, and to find inactive
    channels. Gaps are measured between distinct upload dates.
    """
    return crawling.compute_upload_cadence(Snapshot(spark, folder).videos, settings)


def save_channels_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Upsert channels from the handle file and return the table with each row's `change`.

    Each line uses its handle's latest response. Lines are deduplicated by channel, keeping the
    first. The upsert overwrites every column except `videos_last_processed`. Unresolved lines are
    quarantined. `change` is 'inserted', 'updated' or 'kept'.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, CHANNELS)
    written = ingest.save_channels(
        corpus, round_trip_handle_file(snapshot), snapshot.channel_responses, settings
    )
    return corpus.channels.read_labelled(written)


def ingest_videos_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Run end-to-end ingestion and return the video table with each row's `change`.

    Channels are refreshed as in `save_channels_job`, and uploads from due channels are routed as in
    `ingest_routing`. Accepted videos are upserted, missing files are listed in `downloads`, and
    finally the channels are marked as processed. `change` is 'inserted', 'updated' or 'kept'.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, CHANNELS, VIDEOS, TRANSCRIPTS)
    return corpus.videos.read_labelled(
        ingest.ingest(corpus, round_trip_handle_file(snapshot), snapshot, settings)
    )


def save_video_metadata_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Upsert videos from all raw payloads and return the table with each row's `change`.

    A video's first valid payload overwrites its stored row, even with nulls; only
    `frames_processed_at` is preserved. `storage_uri` is '' unless the file is in storage. Invalid
    payloads are quarantined and duplicate videos are reported.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS)
    written = videos.save_metadata(
        corpus, snapshot.video_infos, snapshot.media_files, settings
    )
    return corpus.videos.read_labelled(written)


def metadata_load_impact(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Report how loading the raw payloads would affect each column of the video table.

    Upserts also write nulls and empty strings, so a bad batch can silently erase a column. This dry
    run of `save_video_metadata_job` counts the stored values that would be changed, filled and
    erased in each column.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS)
    videos.save_metadata(corpus, snapshot.video_infos, snapshot.media_files, settings)
    return audits.count_column_changes(snapshot.videos, corpus.videos.read(), VIDEOS)


def metadata_only_refresh(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Refresh the metadata of fully processed videos from their latest payloads.

    Returns only the upserted rows, each with its previous view count and storage URI. URLs whose
    latest payload is invalid are skipped, and no duration limit applies. The stored URI is cleared
    unless `keep_storage_uri` is enabled.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot, VIDEOS, TRANSCRIPTS)
    written = videos.refresh_statistics(corpus, snapshot.video_infos, settings)
    previous_values = snapshot.videos.select(
        "video_id",
        F.col("view_count").alias("previous_view_count"),
        F.col("storage_uri").alias("previous_storage_uri"),
    )
    return written.rows.select(*VIDEOS.columns).join(
        previous_values, "video_id", "left"
    )


def channel_backfill_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Backfill the newest entries of each channel dump and return each entry with its status.

    Reads the first 20 entries of each channel's latest dump, including null entries. The status is
    'invalid', 'no_file' (no matching download) or 'saved'. Saved entries are written to
    `backfilled_videos`, and the required file moves to `file_moves`.
    """
    snapshot = Snapshot(spark, folder)
    entries = videos.backfill(
        Corpus.branch(snapshot), snapshot.video_infos, snapshot.media_files, settings
    )
    return entries.select("url", "position", "status", *VIDEO_FIELDS, "storage_uri")


def _build_refreshed_corpus(snapshot: Snapshot, settings: Settings) -> Corpus:
    corpus = Corpus.branch(snapshot, *STORES)
    refresh.refresh(
        corpus, snapshot, settings, handles=round_trip_handle_file(snapshot)
    )
    return corpus


def corpus_refresh_job(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Run ingestion, transcription and frame extraction, and return each video's status.

    Each job reads the previous job's output, so a new video can be fully processed in one refresh.
    Returns one row per video in the final table: whether it is new, when its frames were processed,
    whether it has a transcript, and its point counts in both collections.
    """
    snapshot = Snapshot(spark, folder)
    corpus = _build_refreshed_corpus(snapshot, settings)
    progress = queues.summarise_progress(
        corpus.videos.read(),
        corpus.transcripts.read(),
        corpus.chunks.read(),
        corpus.frames.read(),
    )
    return flag_matches(progress, snapshot.videos, "video_id", "was_stored").select(
        "video_id", (~F.col("was_stored")).alias("is_new"), *progress.columns[1:]
    )


def run_metrics(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Run a full refresh and return each job's queued, processed, skipped and quarantined counts.

    Returns one row per job, run and metric, as recorded by every run in the corpus's `run_counts`.
    """
    return _build_refreshed_corpus(Snapshot(spark, folder), settings).run_counts()
