"""Video watch URLs and media file URIs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WATCH_URL = "https://video.example.com/watch?v="

# Every video is stored in this format, regardless of its source format.
VIDEO_EXT = "mp4"
VIDEO_CONTENT_TYPE = "video/mp4"


@dataclass(frozen=True)
class MediaFolder:
    """A folder or object-store prefix containing one '<video_id>.mp4' file per video."""

    path: str

    @classmethod
    def in_bucket(cls, bucket: str | None, prefix: str = "videos/") -> "MediaFolder":
        """Create a media folder from an S3 bucket and prefix, ignoring trailing slashes."""
        if not bucket:
            raise ValueError("an object store needs a bucket")
        return cls(f"s3://{bucket}/{prefix.rstrip('/')}")

    def uri(self, video_id: Column) -> Column:
        """Build the URI of a video's file in this folder."""
        return F.concat(F.lit(f"{self.path}/"), video_id, F.lit(f".{VIDEO_EXT}"))

    def holds(self, uri: Column) -> Column:
        """Check whether `uri` is a video in this folder. Supports Parquet predicate pushdown."""
        return uri.startswith(f"{self.path}/") & uri.endswith(f".{VIDEO_EXT}")

    def video_id(self, uri: Column) -> Column:
        """Extract the video id from a URI in this folder."""
        prefix_len = len(self.path) + 1
        suffix_len = len(VIDEO_EXT) + 1
        return uri.substr(
            F.lit(prefix_len + 1), F.length(uri) - (prefix_len + suffix_len)
        )
