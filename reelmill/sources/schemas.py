"""Schema definitions for the raw input tables and corpus stores."""

from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, key and schema.

    Attributes:
        columns: Ordered mapping of column names to Spark types.
        extras: Columns populated by the jobs that may be missing from external data.
        clustered_by: Clustering columns. Rows with equal values are co-located for data skipping.
        found_by: Columns used instead of the key to hash-bucket a large table. Their values must
            be identical in all rows with the same key.
    """

    name: str
    key: tuple[str, ...]
    columns: dict[str, str]
    extras: dict[str, str] = field(default_factory=dict)
    clustered_by: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        return self.columns | self.extras


@dataclass(frozen=True, eq=False, kw_only=True)
class CollectionSpec(TableSpec):
    """A vector collection spec. Each point has an `id`, a fixed-size `vector` and a payload.

    Attributes:
        request_column: The search request column that holds this collection's query vector.
        quantile: The fraction of all vector components that fall within the quantization bounds.
    """

    size: int
    request_column: str
    distance: str = "cosine"
    quantization: str | None = None
    quantile: float | None = None


def to_ddl(columns: dict[str, str]) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in columns.items())


HANDLE_LIST = TableSpec(
    "handle_list", ("line_no",), {"line_no": "bigint", "channel_handle": "string"}
)

# The four input logs. Rows may be redelivered, so rows with the same key are exact duplicates.
CHANNEL_RESPONSES = TableSpec(
    "channel_responses",
    ("response_id",),
    {
        "response_id": "bigint",
        "handle": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
PLAYLIST_PAGES = TableSpec(
    "playlist_pages",
    ("page_id",),
    {
        "page_id": "bigint",
        "playlist_id": "string",
        "listed_at": "timestamp",
        "page_no": "int",
        "body": "string",
    },
)
VIDEO_INFOS = TableSpec(
    "video_infos",
    ("fetch_id",),
    {
        "fetch_id": "bigint",
        "kind": "string",
        "url": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)
SPEECH_RESULTS = TableSpec(
    "speech_results",
    ("result_id",),
    {
        "result_id": "bigint",
        "video_id": "string",
        "model_name": "string",
        "finished_at": "timestamp",
        "body": "string",
    },
)

MEDIA_FILES = TableSpec(
    "media_files",
    ("uri",),
    {
        "uri": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
        "fps": "double",
        "frame_count": "bigint",
        "width": "int",
        "height": "int",
        "pixels": "binary",
    },
)
SEARCH_REQUESTS = TableSpec(
    "search_requests",
    ("request_id",),
    {
        "request_id": "bigint",
        "query_text": "string",
        "text_vector": "array<float>",
        "image_vector": "array<float>",
        "channel_id": "string",
        "min_views": "bigint",
        "category": "string",
    },
)

CHANNELS = TableSpec(
    "channels",
    ("id",),
    {
        "id": "string",
        "handle": "string",
        "title": "string",
        "description": "string",
        "custom_url": "string",
        "published_at": "timestamp",
        "thumbnail_url": "string",
        "view_count": "bigint",
        "subscriber_count": "bigint",
        "hidden_subscriber_count": "boolean",
        "video_count": "bigint",
        "uploads_playlist_id": "string",
        "ingested_at": "timestamp",
        "videos_last_processed": "timestamp",
    },
    extras={"response_id": "bigint"},
)
VIDEOS = TableSpec(
    "video_metadata",
    ("video_id",),
    {
        "video_id": "string",
        "title": "string",
        "channel": "string",
        "channel_id": "string",
        "duration_seconds": "bigint",
        "view_count": "bigint",
        "like_count": "bigint",
        "comment_count": "bigint",
        "upload_date": "date",
        "description": "string",
        "tags": "array<string>",
        "webpage_url": "string",
        "ext": "string",
        "storage_uri": "string",
        "ingested_at": "timestamp",
        "frames_processed_at": "timestamp",
    },
    extras={"fetch_id": "bigint"},
)
TRANSCRIPTS = TableSpec(
    "transcripts",
    ("video_id",),
    {
        "video_id": "string",
        "full_text": "string",
        "lang": "string",
        "segments": "string",
        "model_name": "string",
        "transcribed_at": "timestamp",
    },
    extras={"result_id": "bigint"},
)
CHUNKS = CollectionSpec(
    "transcript_chunks",
    ("id",),
    {
        "id": "string",
        "vector": "array<float>",
        "video_id": "string",
        "start_time": "double",
        "end_time": "double",
        "segment_ids": "array<int>",
    },
    extras={"text": "string", "words": "int", "result_id": "bigint"},
    size=384,
    request_column="text_vector",
)
FRAMES = CollectionSpec(
    "video_frames",
    ("id",),
    {
        "id": "string",
        "vector": "array<float>",
        "video_id": "string",
        "channel_id": "string",
        "timestamp_sec": "double",
    },
    size=512,
    request_column="image_vector",
    quantization="int8",
    quantile=0.99,
)

COLLECTIONS = (CHUNKS, FRAMES)
STORES = (CHANNELS, VIDEOS, TRANSCRIPTS, *COLLECTIONS)

COLLECTION_REGISTRY = TableSpec(
    "collection_registry",
    ("collection",),
    {
        "collection": "string",
        "vector_size": "int",
        "distance": "string",
        "quantization": "string",
        "quantile": "double",
        "encoder": "string",
    },
)
QUARANTINE = TableSpec(
    "quarantine",
    ("job", "source", "record_id"),
    {
        "job": "string",
        "source": "string",
        "record_id": "string",
        "reason": "string",
        "body": "string",
        "resolved": "boolean",
    },
)
DUPLICATE_KEYS = TableSpec(
    "duplicate_keys",
    ("store", "key"),
    {"store": "string", "key": "string", "records": "bigint"},
)
RUN_COUNTS = TableSpec(
    "run_counts",
    ("job", "run_no", "measure"),
    {
        "job": "string",
        "run_no": "int",
        "run_time": "timestamp",
        "measure": "string",
        "value": "bigint",
    },
)
