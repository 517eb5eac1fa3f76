"""User-configurable job settings."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

from reelmill.functions.locations import WATCH_URL, MediaFolder

# Lowercase strings that parse as true.
TRUTHY_VALUES = ("true", "1", "yes", "y")


def parse_bool_flag(text: str | None) -> bool:
    """Parse a string as a boolean flag. Missing or unrecognized values are false."""
    return (text or "").lower() in TRUTHY_VALUES


@dataclass(frozen=True)
class Settings:
    """Settings shared by the jobs.

    Attributes:
        run_time: Value written to all processing timestamps. Pin it to make a run reproducible.
        refresh_days: Days until a channel's uploads are due for a refresh.
        videos_per_channel: Playlist pages are read until this many videos are found.
        backfill_videos: Number of most recent entries to backfill from a channel dump.
        max_duration: Maximum duration in seconds of a video to download; 0 means no limit.
        word_budget: Maximum number of words in a multi-segment chunk.
        frame_interval: Seconds between consecutive key frames.
        commit_parts: Minimum number of batches used to process the transcript and frame queues.
            Each batch is committed before the next is encoded.
        delete_after_processing: List the files of fully processed videos for deletion.
        keep_storage_uri: Preserve the stored URI on a metadata-only refresh instead of clearing it.
        strict: Fail on invalid input instead of quarantining it.
        watch_url: URL prefix that precedes the video id in a watch URL.
        media: Location of stored videos.
        downloads: Location of new downloads.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    refresh_days: int = 7
    videos_per_channel: int = 5
    backfill_videos: int = 20
    max_duration: int = 120
    word_budget: int = 200
    frame_interval: float = 3.0
    commit_parts: int = 1
    delete_after_processing: bool = False
    keep_storage_uri: bool = False
    strict: bool = False
    watch_url: str = WATCH_URL
    media: MediaFolder = MediaFolder("data/videos")
    downloads: MediaFolder = MediaFolder("data/tmp")

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")
        count_fields = (
            "videos_per_channel",
            "backfill_videos",
            "word_budget",
            "commit_parts",
        )
        for name in (*count_fields, "frame_interval"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name in ("refresh_days", "max_duration"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
