"""Load video metadata outside the main ingestion job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.jobs.screening import payload_error, validate_rows
from reelmill.operators.rows import first_per_key, flag_matches
from reelmill.plans import ingestion, queues
from reelmill.plans.storage import select_video_files
from reelmill.session import run_in_parallel
from reelmill.settings import Settings
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import VIDEO_INFOS, VIDEOS, TableSpec
from reelmill.sources.table import Written, stored
from reelmill.sources.video_payloads import (
    VIDEO_FIELDS,
    get_latest_videos,
    parse_videos,
)

ACCEPTED_VIDEOS = "accepted_videos"
BACKFILLED_VIDEOS = "backfilled_videos"
FILE_MOVES = "file_moves"

# Source name and key that identify a channel dump entry in the quarantine table.
_DUMP_ENTRIES = TableSpec("channel_dump_entries", ("fetch_id", "position"), {})


def upsert_videos(
    corpus: Corpus,
    df: DataFrame,
    keep_uri: bool = False,
    replace_if: Column | None = None,
) -> Written:
    """Upsert videos. A null `storage_uri` becomes '', or keeps its stored value if `keep_uri`."""
    is_new = stored("video_id").isNull()
    fallback_uri = (
        F.when(is_new, "").otherwise(stored("storage_uri")) if keep_uri else F.lit("")
    )
    uri = F.coalesce("storage_uri", fallback_uri)
    return corpus.videos.upsert(df, replace_if, combine={"storage_uri": uri})


def validate(corpus: Corpus, payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Publish valid payloads as a table, quarantine the rest and return their validation errors."""
    parsed, rejected = validate_rows(
        parse_videos(payloads), VIDEO_INFOS, payload_error(), strict
    )
    accepted = parsed.filter("valid").select(
        "fetch_id", "url", "fetched_at", *VIDEO_FIELDS
    )
    run_in_parallel(
        corpus.spark,
        lambda: corpus.publish(ACCEPTED_VIDEOS, ["fetch_id"], accepted.distinct()),
        lambda: corpus.quarantine(rejected, job="validate"),
    )
    return parsed.select("fetch_id", F.inline("problems"), "url").distinct()


def save_metadata(
    corpus: Corpus, payloads: DataFrame, media: DataFrame, settings: Settings
) -> Written:
    """Upsert a batch of payloads, keeping the earliest valid payload for each video."""
    with corpus.run("save_video_metadata", settings.run_time) as counts:
        parsed, rejected = validate_rows(
            parse_videos(payloads), VIDEO_INFOS, payload_error(), settings.strict
        )
        valid_records = parsed.filter("valid").select("fetch_id", *VIDEO_FIELDS)
        fetches = valid_records.select("video_id", "fetch_id").distinct()

        deduplicated = first_per_key(valid_records, ["video_id"], ["fetch_id"])
        deduplicated = flag_matches(
            deduplicated,
            select_video_files(media, settings.media),
            "video_id",
            "has_file",
        )
        uri = F.when(F.col("has_file"), settings.media.uri(F.col("video_id")))
        rows = ingestion.to_video_rows(deduplicated, F.lit(settings.run_time), uri)
        written, counts["quarantined"], counts["duplicate_keys"] = run_in_parallel(
            corpus.spark,
            lambda: upsert_videos(corpus, rows),
            lambda: corpus.quarantine(rejected),
            lambda: corpus.report_duplicates({VIDEOS: fetches}),
        )
        counts.update(videos_inserted=written.inserted, videos_updated=written.replaced)
    return written


def refresh_statistics(
    corpus: Corpus, payloads: DataFrame, settings: Settings
) -> Written:
    """Upsert the latest payload of each fully processed video without touching any media."""
    with corpus.run("refresh_statistics", settings.run_time) as counts:
        urls = queues.processed_urls(corpus.videos.read(), corpus.transcripts.read())
        valid_records = (
            get_latest_videos(payloads, urls)
            .filter("valid")
            .select("fetch_id", *VIDEO_FIELDS)
        )
        deduplicated = first_per_key(valid_records, ["video_id"], ["fetch_id"])
        rows = ingestion.to_video_rows(
            deduplicated, F.lit(settings.run_time), F.lit(None)
        )
        written = upsert_videos(corpus, rows, settings.keep_storage_uri)
        counts.update(videos_inserted=written.inserted, videos_updated=written.replaced)
    return written


def backfill(
    corpus: Corpus, payloads: DataFrame, media: DataFrame, settings: Settings
) -> DataFrame:
    """Backfill videos from full channel dumps and return every entry with its `status`.

    Writes the metadata of downloaded entries and the file moves needed to put those downloads in
    the file store. Videos missing from the video table are inserted, which queues them for
    processing. Existing rows are never overwritten because a dump may be stale. All other entries
    are quarantined.
    """
    with corpus.run("backfill", settings.run_time) as counts:
        error = F.coalesce(payload_error(), F.nullif("status", F.lit("saved")))
        parsed = ingestion.classify_backfill_entries(payloads, media, settings)
        entries, rejected = validate_rows(parsed, _DUMP_ENTRIES, error, settings.strict)
        downloaded = entries.filter(F.col("status") == "saved")
        deduplicated = first_per_key(downloaded, ["video_id"], ["url", "position"])
        rows = ingestion.to_video_rows(
            deduplicated, F.lit(settings.run_time), F.col("storage_uri")
        )
        file_moves = downloaded.select(
            "video_id",
            settings.downloads.uri(F.col("video_id")).alias("source_uri"),
            F.col("storage_uri").alias("target_uri"),
        )
        published, inserted, _, skipped_count = run_in_parallel(
            corpus.spark,
            lambda: corpus.publish(BACKFILLED_VIDEOS, ["video_id"], rows),
            lambda: corpus.videos.insert(rows),
            lambda: corpus.publish(FILE_MOVES, ["video_id"], file_moves.distinct()),
            lambda: corpus.quarantine(rejected),
        )
        counts.update(
            processed=published.count,
            videos_inserted=inserted.count,
            skipped=skipped_count,
        )
    return entries
