"""Entry points for parsing raw payloads into typed records."""

from pyspark.sql import Column, DataFrame, SparkSession

from reelmill.jobs import videos
from reelmill.jobs.screening import payload_error, speech_result_error, validate_rows
from reelmill.plans import ingestion
from reelmill.queries.defaults import SETTINGS
from reelmill.session import new_scratch_path
from reelmill.settings import Settings
from reelmill.sources import (
    channel_payloads,
    playlist_payloads,
    speech_payloads,
    video_payloads,
)
from reelmill.sources.archive import ARCHIVED_LOGS, Archive
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import (
    CHANNEL_RESPONSES,
    PLAYLIST_PAGES,
    SPEECH_RESULTS,
    TableSpec,
)
from reelmill.sources.snapshot import Snapshot


def _quarantine_invalid_rows(
    snapshot: Snapshot, parsed: DataFrame, source: TableSpec, fault: Column
) -> DataFrame:
    """Copy rows with a validation error (`fault`) to quarantine and return all parsed rows."""
    rows, rejected = validate_rows(parsed, source, fault)
    Corpus.branch(snapshot).quarantine(rejected, job="parse")
    return rows


def channel_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse channel responses into typed records, flagging and quarantining invalid ones.

    Returns one row per response, parsed from its first item. All 11 channel fields are required,
    and counts may be digit strings. An invalid response keeps its id, handle and fetch time; its
    other fields are null.
    """
    snapshot = Snapshot(spark, folder)
    parsed = channel_payloads.parse_channels(snapshot.channel_responses)
    rows = _quarantine_invalid_rows(
        snapshot, parsed, CHANNEL_RESPONSES, payload_error()
    )
    key, *attributes = channel_payloads.CHANNEL_FIELDS
    return rows.select(
        "response_id", "fetched_at", "valid", key, "handle", *attributes
    ).distinct()


def uploads_playlist_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Build a lookup table of uploads playlists by handle and by channel id.

    Returns one row per `lookup_by` ('handle' or 'channel_id') and value. Uses the latest response
    that contains a playlist, so a later failure does not mask an earlier successful response.
    """
    return channel_payloads.get_latest_uploads_playlists(
        Snapshot(spark, folder).channel_responses
    )


def playlist_items(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the ordered titles and watch URLs of all listings, quarantining invalid pages.

    A listing is one paginated crawl of a playlist. Retried pages use their latest attempt. Items
    without an id or title are dropped, and `position` indexes the rest from 0 across pages.
    """
    snapshot = Snapshot(spark, folder)
    parsed = playlist_payloads.parse_pages(snapshot.playlist_pages)
    pages = _quarantine_invalid_rows(
        snapshot, parsed, PLAYLIST_PAGES, playlist_payloads.page_quarantine_reason()
    )
    return playlist_payloads.get_listing_items(pages, settings.watch_url)


def playlist_page_limit(
    spark: SparkSession, folder: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the most recent videos from each playlist's latest listing, in whole pages.

    Pages are read until `videos_per_channel` (five by default) is reached, and the last page is not
    truncated. For example, pages of three, five and five videos yield eight videos.
    """
    pages = ingestion.parse_latest_pages(Snapshot(spark, folder).playlist_pages)
    items = playlist_payloads.get_first_items(
        pages, settings.videos_per_channel, settings.watch_url
    )
    return items.drop("listed_at")


def video_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse video payloads into typed records, applying defaults and flagging invalid ones.

    Returns one row per fetch. Missing strings default to '', a missing duration or view count
    defaults to 0, and hidden likes and comments stay null. A blank channel falls back to the
    uploader. Invalid payloads have nulls in all parsed fields; see `validate_videos` for details.
    """
    parsed = video_payloads.parse_videos(Snapshot(spark, folder).video_infos)
    fetch_columns = ["fetch_id", "url", "fetched_at", "valid"]
    return parsed.select(*fetch_columns, *video_payloads.VIDEO_FIELDS).distinct()


def validate_videos(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write valid video payloads to a table, quarantine the rest and return field-level errors.

    Returns one row per invalid fetch and field, where `problem` is 'missing', 'null' or
    'malformed'. A payload that is not a JSON object gets a single error on the 'body' field. With
    `strict`, any invalid payload raises `DataError` before anything is written.
    """
    snapshot = Snapshot(spark, folder)
    return videos.validate(Corpus.branch(snapshot), snapshot.video_infos, strict)


def duplicate_video_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report videos with multiple payloads and what keep-first deduplication would discard.

    Each row compares the first valid payload to arrive, which a batch load keeps, with the most
    recently fetched one. Duplicate deliveries of a payload are counted once.
    """
    records = video_payloads.get_valid_videos(Snapshot(spark, folder).video_infos)
    return ingestion.find_duplicate_records(records)


def speech_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Explode valid speech results into timestamped segments, quarantining invalid results.

    A valid result has text, a language and segments that each have an id, start time, end time and
    text. `position` is the spoken order, regardless of ids and timestamps. Words are split on any
    Unicode whitespace.
    """
    snapshot = Snapshot(spark, folder)
    parsed = speech_payloads.parse_results(snapshot.speech_results).drop(
        "full_text", "segments"
    )
    results = _quarantine_invalid_rows(
        snapshot, parsed, SPEECH_RESULTS, speech_result_error()
    )
    return speech_payloads.explode_segments(results.dropDuplicates(["result_id"]))


def raw_response_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive raw responses as JSON, partitioned by source and day, and return a summary.

    Raw responses are retained so they can be reprocessed when parsing rules change. Each distinct
    row, even if malformed, is written once under the UTC date of its timestamp. The returned
    counts, byte sizes and id ranges are computed from the written files.
    """
    snapshot = Snapshot(spark, folder)
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    archive.add([(spec, snapshot.read(spec)) for spec in ARCHIVED_LOGS])
    return archive.summary()


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and types in each day's video payloads to detect schema drift.

    Returns one row per UTC day, top-level key and JSON type. `share` is the fraction of that day's
    JSON object payloads with that key and type. Null values produce a row; missing keys do not.
    """
    return video_payloads.profile_payload_keys(Snapshot(spark, folder).video_infos)
