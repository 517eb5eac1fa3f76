"""Builders for small test inputs. All names, texts and payloads are synthetic."""

import json
import uuid
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.locations import WATCH_URL
from reelmill.operators.batches import arrow_schema
from reelmill.queries.defaults import SETTINGS
from reelmill.sources import schemas
from reelmill.sources.schemas import TableSpec, to_ddl

NOW = SETTINGS.run_time
ABSENT = object()
TABLES = (
    schemas.HANDLE_LIST,
    schemas.CHANNEL_RESPONSES,
    schemas.PLAYLIST_PAGES,
    schemas.VIDEO_INFOS,
    schemas.SPEECH_RESULTS,
    schemas.MEDIA_FILES,
    schemas.SEARCH_REQUESTS,
    *schemas.STORES,
)


def ago(**duration):
    return NOW - timedelta(**duration)


def make_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of `spec`, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, schema=arrow_schema(to_ddl(spec.columns)))


def table(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema=pa_schema))


def write_snapshot(folder: Path, **rows: list[dict]) -> str:
    """Write all snapshot tables as Parquet. Tables omitted from `rows` are written empty."""
    folder.mkdir(exist_ok=True)
    for spec in TABLES:
        pq.write_table(
            make_arrow_table(spec, rows.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    collected = sorted(
        zip(*rows.select(*columns).toArrow().to_pydict().values()), key=_nulls_first_key
    )
    return [row[0] for row in collected] if len(columns) == 1 else collected


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _to_json(fields: dict) -> str:
    return json.dumps(
        {key: value for key, value in fields.items() if value is not ABSENT}
    )


def make_video_body(video_id="v1", **changes) -> str:
    defaults = {
        "id": video_id,
        "title": f"title of {video_id}",
        "channel": "Channel",
        "channel_id": "c1",
        "duration": 30,
        "view_count": 100,
        "upload_date": "20231201",
        "webpage_url": f"{WATCH_URL}{video_id}",
    }
    return _to_json(defaults | changes)


def make_fetch(fetch_id: int, video_id="v1", at=None, body=ABSENT, **changes) -> dict:
    return {
        "fetch_id": fetch_id,
        "kind": "video",
        "url": f"{WATCH_URL}{video_id}",
        "fetched_at": at or ago(days=1),
        "body": make_video_body(video_id, **changes) if body is ABSENT else body,
    }


def make_channel_body(
    channel_id="c1", published="2020-01-02T03:04:05Z", **statistics
) -> str:
    default_stats = {
        "viewCount": "9",
        "subscriberCount": "5",
        "hiddenSubscriberCount": False,
    }
    item = {
        "id": channel_id,
        "snippet": {
            "title": "Channel",
            "description": "",
            "customUrl": f"@{channel_id}",
            "publishedAt": published,
            "thumbnails": {"default": {"url": "https://img.example.com/1.jpg"}},
        },
        "statistics": default_stats | {"videoCount": 2} | statistics,
        "contentDetails": {"relatedPlaylists": {"uploads": f"uploads-{channel_id}"}},
    }
    return json.dumps({"items": [item]})


def make_response(
    response_id: int, handle="@c1", at=None, body=ABSENT, **changes
) -> dict:
    return {
        "response_id": response_id,
        "handle": handle,
        "fetched_at": at or ago(days=1),
        "body": make_channel_body(**changes) if body is ABSENT else body,
    }


def make_page(
    page_id: int, video_ids: list, page_no=0, playlist="uploads-c1", at=None
) -> dict:
    items = [
        {"snippet": {"title": "t"}, "contentDetails": {"videoId": video_id}}
        for video_id in video_ids
    ]
    return {
        "page_id": page_id,
        "playlist_id": playlist,
        "listed_at": at or ago(days=1),
        "page_no": page_no,
        "body": json.dumps({"items": items}),
    }


def segments(*word_counts: int) -> list[dict]:
    return [
        {"id": n, "start": 2.0 * n, "end": 2.0 * n + 2, "text": f" w{n}" * word_count}
        for n, word_count in enumerate(word_counts)
    ]


def result(result_id: int, video_id="v1", at=None, body=ABSENT, **changes) -> dict:
    defaults = {
        "text": f"speech {result_id}",
        "language": "en",
        "segments": segments(150, 100),
    }
    return {
        "result_id": result_id,
        "video_id": video_id,
        "model_name": "speech-test",
        "finished_at": at or ago(days=1),
        "body": _to_json(defaults | changes) if body is ABSENT else body,
    }


def make_media_file(video_id="v1", frames=7, **changes) -> dict:
    pixels = np.random.default_rng(list(video_id.encode())).bytes(frames * 12)
    media_fields = {
        "fps": 1.0,
        "frame_count": frames,
        "width": 2,
        "height": 2,
        "pixels": pixels,
    }
    file_metadata = {
        "uri": f"data/videos/{video_id}.mp4",
        "size_bytes": 1000,
        "modified_at": ago(days=3),
    }
    return file_metadata | media_fields | changes


def make_point_id(video_id: str, seconds: float) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{video_id}:{seconds}"))


def make_unit_vector(degrees: float, size: int = 512, plane: int = 0) -> list[float]:
    """Return a unit vector at the given angle in one of several mutually orthogonal planes."""
    vector = np.zeros(size)
    vector[2 * plane : 2 * plane + 2] = np.cos(np.radians(degrees)), np.sin(
        np.radians(degrees)
    )
    return vector.tolist()


def make_invalid_vectors(size: int) -> list:
    ones = [1.0] * (size - 1)
    return [
        None,
        [],
        ones,
        [0.0] * size,
        [np.nan, *ones],
        [None, *ones],
        [np.inf, *ones],
    ]
