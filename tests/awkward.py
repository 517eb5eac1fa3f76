"""A small snapshot of edge-case rows. All data, including the malformed payloads, is synthetic."""

import json
from datetime import date

import numpy as np

from tests.building import (
    ABSENT,
    WATCH_URL,
    ago,
    make_fetch,
    make_media_file,
    make_page,
    make_point_id,
    make_response,
    result,
    segments,
    make_invalid_vectors,
    make_video_body,
)

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"text"',
    "{}",
    '{"id": "cut',
    "<html>503</html>",
]

EDGE_CASE_SEGMENTS = [
    [],
    segments(199, 1, 1),
    segments(250, 0),
    segments(0, 0, 201),
    [segment | {"start": 0.0} for segment in segments(150, 150, 150)],
    [{"id": 1.0, "start": 5, "end": 2, "text": "\u00a0Red\u3000fox\u200bruns\t"}] * 2,
    [
        {"id": 0, "start": 0.5, "end": 1.0, "text": "RED, fox! red fox"},
        {"id": 1, "text": "red fox"},
    ],
    [{"id": 2**31, "start": 0.0, "end": 1.0, "text": "bored foxes"}],
    [{"id": 0, "start": "0.0", "end": 1.0, "text": "red fox"}],
    [
        {"id": 0, "start": 0.0, "end": 1.0, "text": 7},
        None,
        3,
        {"id": 0, "text": " second "},
    ],
    {"id": 0},
]


def tables() -> dict[str, list[dict]]:
    handles = [
        "@c1",
        "@C1",
        " @c1 ",
        None,
        "",
        '@a, "b"',
        "@two\nlines",
        "@c2",
        "@gone",
        "@c1",
        "@n",
    ]
    return {
        "handle_list": [
            {"line_no": 2 * n, "channel_handle": h} for n, h in enumerate(handles)
        ],
        "channel_responses": _make_responses(),
        "playlist_pages": _make_pages(),
        "video_infos": _make_fetches(),
        "speech_results": _make_results(),
        "media_files": _files(),
        "channels": _make_channels(),
        "video_metadata": _make_videos(),
        "transcripts": _make_transcripts(),
    } | _make_vector_tables()


def _make_responses() -> list[dict]:
    rows = [
        make_response(1, at=ago(days=20), subscriberCount="0"),
        make_response(2, at=ago(days=9), hiddenSubscriberCount=True),
        make_response(3, at=ago(days=1), subscriberCount=12.0),
        make_response(4, "@C1", at=ago(days=1), viewCount=str(2**63 - 1)),
        make_response(
            5, '@a, "b"', channel_id="c3", published="2020-01-02T03:04:05.5+02:00"
        ),
        make_response(6, "@two\nlines", channel_id="c4"),
        make_response(7, "@c2", channel_id="c2"),
        make_response(8, "@c2", channel_id="c2", viewCount="3.5K"),
        make_response(9, "", channel_id="c5"),
        make_response(10, "@x", published="2020-02-30T00:00:00Z"),
        make_response(11, "@x", published="2020-02-03T00:00:00"),
        make_response(12, "@x", hiddenSubscriberCount="false"),
        make_response(13, "@x", viewCount=str(2**63)),
        make_response(14, "@y", channel_id=14),
    ]
    bodies = [
        *MALFORMED_BODIES,
        '{"items": []}',
        '{"items": [null]}',
        '{"items": {"id": "c1"}}',
    ]
    return (
        rows
        + rows[:3]
        + [make_response(20 + n, "@n", body=body) for n, body in enumerate(bodies)]
    )


def _make_pages() -> list[dict]:
    rows = [
        make_page(1, ["old"], at=ago(days=5)),
        make_page(2, ["lost", "on", "retry"]),
        make_page(3, ["v1", None, "v2", 5, "v1"]),
        make_page(4, [], page_no=1),
        make_page(5, ["long", "new", "unfetched", "bad", "v3", "alias"], page_no=3),
        make_page(6, ["beyond"], page_no=4),
        make_page(7, ["v1"], playlist="uploads-c2", at=ago(days=5)),
        make_page(8, [], playlist="uploads-c2"),
        make_page(9, ["new", "v4"], playlist="uploads-c3"),
    ]
    malformed = [
        make_page(20 + n, [], n, "broken") | {"body": b}
        for n, b in enumerate(MALFORMED_BODIES)
    ]
    return rows + rows[2:4] + malformed


def _make_fetches() -> list[dict]:
    rows = [
        make_fetch(1, at=ago(days=2), view_count=300, title="B"),
        make_fetch(2, at=ago(days=21), view_count=100, title="A"),
        make_fetch(3, at=ago(days=1), view_count=250, title="A"),
        make_fetch(4, at=ago(days=1), view_count=2**40, title="A", duration=500),
        make_fetch(
            5,
            "v2",
            title=ABSENT,
            view_count=None,
            duration=None,
            like_count="7",
            tags=None,
        ),
        make_fetch(6, "long", duration=121),
        make_fetch(
            7,
            "new",
            duration=120.0,
            channel="",
            uploader="Up",
            channel_id=None,
            tags=["a", "a"],
        ),
        make_fetch(8, "v3", channel=ABSENT, tags=[]),
        make_fetch(9, "alias", id="v3", title="the same video under another URL"),
        make_fetch(10, "bad"),
        make_fetch(11, "v4", at=ago(days=30), view_count=-5),
    ]
    invalid_fields = [
        {"id": ABSENT, "upload_date": ABSENT},
        {"id": 5, "title": None, "description": ["text"]},
        {"channel": None, "uploader": None, "channel_id": 7},
        {
            "duration": 12.5,
            "view_count": "1.2K",
            "like_count": True,
            "comment_count": "",
        },
        {"view_count": 2**63, "like_count": "-3", "comment_count": " 4"},
        {"upload_date": "20230230", "tags": "a,b"},
        {"upload_date": 20230101, "tags": ["a", None]},
        {"upload_date": "", "tags": ["a", 1], "webpage_url": None},
    ]
    rows += [
        make_fetch(20 + n, "bad", **fields) for n, fields in enumerate(invalid_fields)
    ]
    rows += [
        make_fetch(40 + n, "broken", body=body)
        for n, body in enumerate(MALFORMED_BODIES)
    ]
    entries = [make_video_body("v1"), "null", "3", make_video_body("fresh"), "{}"] * 5
    playlist_body = '{"entries": [' + ",".join(entries) + "]}"
    playlist_dumps = [("a", "{}"), ("a", playlist_body), ("b", '{"entries": 1}')]
    for n, (url, body) in enumerate(playlist_dumps):
        rows.append(make_fetch(60 + n, body=body) | {"kind": "playlist", "url": url})
    return rows + rows[::3]


def _make_results() -> list[dict]:
    rows = [
        result(n, f"s{n}", segments=case) for n, case in enumerate(EDGE_CASE_SEGMENTS)
    ]
    rows += [result(20 + n, "v2", body=body) for n, body in enumerate(MALFORMED_BODIES)]
    rows += [result(30, "v2", language=None), result(31, "v2"), result(32, "v2")]
    rows += [result(33, "v1", at=ago(days=3)), result(34, "new"), result(35, "unknown")]
    return rows + rows[::4]


def _files() -> list[dict]:
    edge_cases = [
        {"fps": 0.2},
        {"fps": 0.0},
        {"fps": -30.0},
        {"fps": np.nan},
        {"fps": np.inf},
        {"fps": None},
        {"fps": 0.3997, "frame_count": 100},
        {"fps": 1e15},
        {"frame_count": -1},
        {"frame_count": 4},
        {"width": 0},
        {"width": -2, "height": -2},
        {"width": 2**31 - 1, "height": 2**31 - 1},
        {"pixels": None},
        {"pixels": bytes(11)},
        {"pixels": bytes(12 * 100 + 5), "frame_count": 200},
    ]
    extra_uris = [
        "data/videos/v4.MP4",
        "data/videos/old copies/v4.mp4",
        "data/videos/a.b.mp4",
        "data/tmp/fresh.mp4",
        "data/tmp/v4.mp4",
        "data/tmp/v1.info.json",
        "s3://media.example/videos/v1.mp4",
        "nameless",
    ]
    return [
        make_media_file("v1"),
        make_media_file("v2"),
        make_media_file("orphan", modified_at=ago(hours=47)),
        make_media_file(uri="s3://media.example/videos/v2.mp4", size_bytes=1),
        *(make_media_file(f"f{n}", **fields) for n, fields in enumerate(edge_cases)),
        *(make_media_file(uri=uri) for uri in extra_uris),
    ]


def _make_channels() -> list[dict]:
    processed_times = [ago(days=7, microseconds=1), None, ago(days=7)]
    rows = [
        {
            "id": channel_id,
            "custom_url": f"@{channel_id.upper()}",
            "subscriber_count": 50 * n,
            "uploads_playlist_id": f"uploads-{channel_id}",
            "ingested_at": ago(days=n),
            "videos_last_processed": processed_at,
        }
        for n, (channel_id, processed_at) in enumerate(
            zip(["c1", "c2", "c9"], processed_times), start=1
        )
    ]
    return [
        *rows,
        {"id": "bare"},
        {"id": "shy", "subscriber_count": 9, "hidden_subscriber_count": True},
    ]


def _make_videos() -> list[dict]:
    video_ids = ["v1", "v2", "v3", "v4", "old copies/v4"]
    video_ids += [
        f"{prefix}{n}"
        for prefix, count in (("f", 16), ("s", 11), ("t", 11))
        for n in range(count)
    ]
    tags = [None, [], ["Cat", " cat ", None, ""], ["dog", "CAT", "é"], ["É", "dog"]]
    return [
        {
            "video_id": video_id,
            "channel_id": ["c1", "c1", "c1", "c2", None, "", "shy"][n % 7],
            "duration_seconds": [None, 0, 15, 16, 60, 61, 120, 121][n % 8],
            "view_count": [10, 10, None, 0, 7, 900, 3, 40, 2**33][n % 9],
            "like_count": [None, 3][n % 2],
            "comment_count": [None, 1, 2][n % 3],
            "upload_date": None if n % 11 == 10 else date(2023, 1 + n % 12, 1),
            "description": [None, "with @c2, @C1 and @c9-x", "@c1@c9"][n % 3],
            "tags": tags[n % 5],
            "webpage_url": (
                f"{WATCH_URL}{video_id}" if n < 30 else ["", None, "shared"][n % 3]
            ),
            "storage_uri": [f"data/videos/{video_id}.mp4", "", None][n % 3],
            "ingested_at": [ago(days=1), None, ago(hours=1), ago(days=400)][n % 4],
            "frames_processed_at": (
                ago(days=2) if video_id in ("v1", "v3", "t1") else None
            ),
        }
        for n, video_id in enumerate(video_ids)
    ]


def _make_transcripts() -> list[dict]:
    rows = [
        {
            "video_id": f"t{n}",
            "segments": json.dumps(case),
            "lang": ["en", "de", "all", None][n % 4],
        }
        for n, case in enumerate(EDGE_CASE_SEGMENTS)
    ]
    return [*rows, {"video_id": "v1"}, {"video_id": "ghost", "segments": '[{"id": 0'}]


def _make_vector_tables() -> dict[str, list[dict]]:
    rng = np.random.default_rng(5)
    centroids = {dim: rng.normal(size=(3, dim)) for dim in (384, 512)}

    def sample_vector(cluster: int, dim: int) -> list[float]:
        return (centroids[dim][cluster % 3] + 0.4 * rng.normal(size=dim)).tolist()

    duplicate_vector = sample_vector(0, 512)
    frame_vectors = (
        [duplicate_vector] * 12
        + [sample_vector(n // 8, 512) for n in range(24)]
        + make_invalid_vectors(512)
    )
    frames = [
        {
            "id": make_point_id(
                video_id := ["v1", "v2", "ghost", "f9"][n % 4], 3.0 * (n // 4)
            ),
            "vector": vector,
            "video_id": video_id,
            "channel_id": ["c1", "c1", None][n % 3],
            "timestamp_sec": 3.0 * (n // 8),
        }
        for n, vector in enumerate(frame_vectors)
    ]
    spans = [(0.0, 6.0), (3.0, 9.0), (3.0, 4.0), (6.0, 6.0), (9.0, 0.0)]
    chunks = [
        {
            "id": make_point_id(
                video_id := ["v2", "t9", "t5", "v1"][n % 4], float(n // 4)
            ),
            "vector": vector,
            "video_id": video_id,
            "start_time": spans[n % 5][0],
            "end_time": spans[n % 5][1],
            "segment_ids": [[0], [1, 1], [], [None, 0], [0, 0]][n % 5],
        }
        for n, vector in enumerate(
            [sample_vector(n, 384) for n in range(15)] + make_invalid_vectors(384)
        )
    ]
    requests = [
        {
            "request_id": n,
            "query_text": [" Red  FOX ", None, "...", "w0 w0", "fox"][n % 5],
            "text_vector": (
                sample_vector(n, 384) if n < 6 else make_invalid_vectors(384)[n - 6]
            ),
            "image_vector": (
                sample_vector(n, 512) if n >= 4 else make_invalid_vectors(512)[n]
            ),
            "channel_id": [None, "c1", None, "nobody"][n % 4],
            "min_views": [None, 0, 11][n % 3],
            "category": [None, "cats", "Cats", "dogs", "birds"][n % 5],
        }
        for n in range(13)
    ]
    return {
        "video_frames": frames,
        "transcript_chunks": chunks,
        "search_requests": requests,
    }
