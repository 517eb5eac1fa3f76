"""Ingestion job: refresh the followed channels, then ingest their recent uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.jobs.screening import (
    ValidationResult,
    fail_if_strict,
    payload_error,
    validate_rows,
)
from reelmill.jobs.videos import upsert_videos
from reelmill.operators.rows import (
    checkpoint_and_count,
    first_per_key,
    semi_join,
    union,
)
from reelmill.plans import crawling, ingestion, queues, storage
from reelmill.session import checkpoint, run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus, select_record_ids, to_quarantine_rows
from reelmill.sources.playlist_payloads import page_quarantine_reason
from reelmill.sources.schemas import (
    CHANNELS,
    HANDLE_LIST,
    PLAYLIST_PAGES,
    VIDEO_INFOS,
    VIDEOS,
    TableSpec,
)
from reelmill.sources.snapshot import Snapshot
from reelmill.sources.table import Written

FETCH_QUEUE = "fetch_queue"
DOWNLOADS = TableSpec(
    "downloads",
    ("video_id",),
    {
        "video_id": "string",
        "url": "string",
        "target_uri": "string",
        "requested_at": "timestamp",
    },
)

# Sort order for deduplicating a video's listings; the first row is kept.
_LISTING_ORDER = ["listed_by", "position"]


def ingest(
    corpus: Corpus, handles: DataFrame, landed: Snapshot, settings: Settings
) -> Written:
    """Run the full ingestion job and return the write result for the video table.

    All input is validated before the first write, so a strict-mode failure changes nothing.
    Channels are marked as processed last. An interrupted run leaves them due, and the next run
    repeats their upserts, which are idempotent.

    Args:
        handles: The (line_no, channel_handle) rows from the file of creators to follow.
        landed: The raw response, page and payload logs, and the file store listing.
    """
    with corpus.run("ingest", settings.run_time) as counts:
        validated_handles = _validate_handles(
            handles, landed.channel_responses, settings
        )
        refreshed_channels = ingestion.preview_channel_upsert(
            corpus.channels.read(), validated_handles.rows
        )
        due_channels = checkpoint(queues.due_channels(refreshed_channels, settings))
        pages, uploads = _validate_uploads(corpus, due_channels, landed, settings)

        accepted_uploads = uploads.rows.filter(
            F.col("action").isin(*ingestion.STORED_ACTIONS)
        )
        batches = {
            CHANNELS: validated_handles.rows.filter("valid"),
            VIDEOS: accepted_uploads,
        }
        rejected = (validated_handles.rejected, pages.rejected, uploads.rejected)
        resolved_ids = _get_resolved_handles(validated_handles)
        (
            (channels_written, videos_written),
            downloads_written,
            quarantined_count,
            duplicate_count,
            route_counts,
        ) = run_in_parallel(
            corpus.spark,
            lambda: (
                _upsert_channels(corpus, validated_handles.rows, settings),
                _upsert_uploads(corpus, accepted_uploads, settings),
            ),
            lambda: _write_download_list(
                corpus, accepted_uploads, landed.media_files, settings
            ),
            lambda: corpus.quarantine(*rejected, mended=resolved_ids),
            lambda: corpus.report_duplicates(batches),
            lambda: _count_routes(uploads.rows),
        )
        channels_marked = _mark_processed(corpus, due_channels, settings)
        counts.update(
            route_counts,
            channels_inserted=channels_written.inserted,
            channels_updated=channels_written.replaced,
            channels_marked=channels_marked.count,
            videos_inserted=videos_written.inserted,
            videos_updated=videos_written.replaced,
            downloads=downloads_written.count,
            quarantined=quarantined_count,
            duplicate_keys=duplicate_count,
        )
    return videos_written


def save_channels(
    corpus: Corpus, handles: DataFrame, responses: DataFrame, settings: Settings
) -> Written:
    """Refresh only the channel table from the latest response for each followed handle."""
    with corpus.run("save_channels", settings.run_time) as counts:
        validated_handles = _validate_handles(handles, responses, settings)
        written, counts["quarantined"], counts["duplicate_keys"] = run_in_parallel(
            corpus.spark,
            lambda: _upsert_channels(corpus, validated_handles.rows, settings),
            lambda: corpus.quarantine(
                validated_handles.rejected,
                mended=_get_resolved_handles(validated_handles),
            ),
            lambda: corpus.report_duplicates(
                {CHANNELS: validated_handles.rows.filter("valid")}
            ),
        )
        counts.update(
            channels_inserted=written.inserted, channels_updated=written.replaced
        )
    return written


def write_fetch_queue(
    corpus: Corpus, handles: DataFrame, landed: Snapshot, settings: Settings
) -> Written:
    """Overwrite the fetch queue with the crawler's pending requests. No store is modified."""
    pending_fetches = crawling.fetch_queue(
        ingestion.resolve_handles(handles, landed.channel_responses),
        corpus.channels.read(),
        landed.playlist_pages,
        landed.video_infos,
        settings,
    )
    return corpus.publish(FETCH_QUEUE, ["kind", "target"], pending_fetches)


def build_download_requests(videos: DataFrame, settings: Settings) -> DataFrame:
    """Convert rows with `video_id` and `url` into download list entries."""
    return videos.select(
        "video_id",
        "url",
        settings.media.uri(F.col("video_id")).alias("target_uri"),
        F.lit(settings.run_time).alias("requested_at"),
    )


def _get_resolved_handles(validated_handles: ValidationResult) -> DataFrame:
    return select_record_ids(validated_handles.rows.filter("valid"), HANDLE_LIST)


def _validate_handles(
    handles: DataFrame, responses: DataFrame, settings: Settings
) -> ValidationResult:
    """Resolve each handle to its channel, rejecting handles without a valid channel."""
    handle_rows = ingestion.resolve_handles(handles, responses)
    error = F.when(
        ~F.col("valid").eqNullSafe(True), F.concat_ws(": ", "status", payload_error())
    )
    unresolved = to_quarantine_rows(
        handle_rows, HANDLE_LIST, error, body=F.coalesce("body", "handle")
    )
    return ValidationResult(handle_rows, fail_if_strict(unresolved, settings.strict))


def _validate_uploads(
    corpus: Corpus, due_channels: DataFrame, landed: Snapshot, settings: Settings
) -> tuple[ValidationResult, ValidationResult]:
    """Validate due channels' latest playlist pages and uploads, adding each upload's `action`."""
    parsed_pages = ingestion.parse_latest_pages(landed.playlist_pages, due_channels)
    pages = validate_rows(
        parsed_pages, PLAYLIST_PAGES, page_quarantine_reason(), settings.strict
    )
    routed_uploads = ingestion.route_candidates(
        ingestion.list_candidates(due_channels, pages.rows, settings),
        landed.video_infos,
        queues.processed_urls(corpus.videos.read(), corpus.transcripts.read()),
        landed.media_files,
        settings,
    )
    return pages, validate_rows(
        routed_uploads, VIDEO_INFOS, payload_error(), settings.strict
    )


def _upsert_channels(
    corpus: Corpus, handle_rows: DataFrame, settings: Settings
) -> Written:
    deduplicated = first_per_key(handle_rows.filter("valid"), ["id"], ["line_no"])
    return corpus.channels.upsert(
        ingestion.to_channel_rows(deduplicated, F.lit(settings.run_time))
    )


def _upsert_uploads(
    corpus: Corpus, accepted_uploads: DataFrame, settings: Settings
) -> Written:
    deduplicated = first_per_key(accepted_uploads, ["video_id"], _LISTING_ORDER)
    uri = F.when(
        F.col("action") != "metadata_only", settings.media.uri(F.col("video_id"))
    )
    rows = ingestion.to_video_rows(deduplicated, F.lit(settings.run_time), uri)
    return upsert_videos(corpus, rows, settings.keep_storage_uri)


def _write_download_list(
    corpus: Corpus, accepted_uploads: DataFrame, media: DataFrame, settings: Settings
) -> Written:
    """Overwrite the download list with this run's requests and earlier ones still pending."""
    requests = build_download_requests(
        accepted_uploads.filter(F.col("action") == "fetch"), settings
    )
    downloads = corpus.table(DOWNLOADS)
    if downloads.exists():
        previous_requests = checkpoint_and_count(downloads.read())
        stores = corpus.videos.read(), corpus.transcripts.read()
        downloaded, videos, transcripts = (
            semi_join(df, previous_requests.narrow("video_id"))
            for df in (storage.select_video_files(media, settings.media), *stores)
        )
        completed_ids = union(
            [downloaded, queues.fully_processed(videos, transcripts)]
        ).select("video_id")
        requests = union(
            [
                previous_requests.rows.join(completed_ids, "video_id", "left_anti"),
                requests,
            ]
        )
    return downloads.replace(
        first_per_key(requests, ["video_id"], ["requested_at", "url"])
    )


def _mark_processed(
    corpus: Corpus, due_channels: DataFrame, settings: Settings
) -> Written:
    processed_at = F.lit(settings.run_time).alias("videos_last_processed")
    return corpus.channels.update(
        due_channels.select(F.col("channel_id").alias("id"), processed_at)
    )


def _count_routes(routed_uploads: DataFrame) -> dict[str, int]:
    """Count the queued, stored and skipped uploads, and the uploads for each action."""
    action = F.col("action")
    is_stored = action.isin(*ingestion.STORED_ACTIONS)
    totals = routed_uploads.agg(
        F.count("*").alias("queued"),
        F.count_if(is_stored).alias("processed"),
        F.count_if(~is_stored).alias("skipped"),
        *(
            F.count_if(action == name).alias(f"routed_{name}")
            for name in ingestion.ACTIONS
        ),
    )
    return totals.first().asDict()
