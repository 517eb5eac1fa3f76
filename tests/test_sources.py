import struct
from pathlib import Path

import numpy as np
import pytest

from reelmill.functions.locations import MediaFolder
from reelmill.jobs import frames, transcribe
from reelmill.plans import keyframes
from reelmill.settings import Settings
from reelmill.sources import handles, media
from reelmill.sources.archive import Archive
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import (
    HANDLE_LIST,
    MEDIA_FILES,
    TRANSCRIPTS,
    VIDEO_INFOS,
    VIDEOS,
)
from reelmill.sources.snapshot import Snapshot
from tests.building import (
    NOW,
    ago,
    make_fetch,
    make_media_file,
    segments,
    table,
    values,
)
from tests.comparing import assert_same_rows


def test_handles_round_trip_through_csv(spark, tmp_path):
    texts = [
        " @padded ",
        '@a, "b"',
        "@back\\slash\\",
        "@two\nlines",
        "@cr\r\nlf",
        "#@x",
        '""',
        "ñü",
    ]
    rows = [{"line_no": 3 * n, "channel_handle": text} for n, text in enumerate(texts)]
    handles.write_handles(
        table(spark, HANDLE_LIST, rows).repartition(3), str(tmp_path / "csv")
    )
    actual_df = handles.read_handles(spark, str(tmp_path / "csv"))
    assert values(actual_df, "line_no", "channel_handle") == [
        tuple(row.values()) for row in rows
    ]


def test_unnumbered_handles_are_numbered_in_file_order(spark, tmp_path):
    path = tmp_path / "channels.csv"
    path.write_text('note,channel_handle\r\nfirst,@b\r\n"a, b",@a\r\nagain,@b\r\n')
    actual_df = handles.read_unnumbered_handles(spark, str(path))
    assert values(actual_df, "line_no", "channel_handle") == [
        (1, "@b"),
        (2, "@a"),
        (3, "@b"),
    ]


def test_archive_round_trips_and_appends_only_new_records(spark, tmp_path):
    def list_json_files() -> set[Path]:
        return set(tmp_path.rglob("*.json"))

    # Synthetic malformed payloads.
    bodies = [None, "", '{"cut', 'line\nbreak\r\t"quoted" \\ \x00 \u2028 🔥']
    rows = [
        make_fetch(n, at=ago(days=n, microseconds=7), body=body)
        for n, body in enumerate(bodies)
    ]
    archive = Archive(spark, str(tmp_path))
    archive.add([(VIDEO_INFOS, table(spark, VIDEO_INFOS, rows * 2))])
    initial_files = list_json_files()
    archive.add([(VIDEO_INFOS, table(spark, VIDEO_INFOS, rows))])
    assert list_json_files() == initial_files

    late_row = make_fetch(9, at=ago(days=1, hours=3))
    archive.add([(VIDEO_INFOS, table(spark, VIDEO_INFOS, [rows[1], late_row]))])
    assert initial_files < list_json_files()
    assert {path.parent.name for path in list_json_files() - initial_files} == {
        "landing_day=2024-01-06"
    }
    expected = table(spark, VIDEO_INFOS, [*rows, late_row]).toArrow()
    assert_same_rows(archive.read(VIDEO_INFOS).drop("landing_day").toArrow(), expected)


def test_writes_to_branch_do_not_modify_live_corpus(spark, corpus):
    def make_video_df(title: str):
        return table(spark, VIDEOS, [{"video_id": "v1", "title": title}])

    corpus.videos.upsert(make_video_df("first"))
    corpus.videos.upsert(make_video_df("second"))
    live_snapshot = Snapshot(spark, corpus.path)
    branch = Corpus.branch(live_snapshot, VIDEOS)
    assert values(branch.videos.read(), "title") == ["second"]
    branch.videos.upsert(make_video_df("third"))
    assert values(branch.videos.read(), "title") == ["third"]
    assert values(live_snapshot.videos, "title") == ["second"]


@pytest.fixture
def store(spark, corpus, tmp_path) -> MediaFolder:
    # Synthetic media files: raw pixels, or invalid bytes that make the stub models below fail.
    folder = tmp_path / "my videos"
    folder.mkdir()
    (folder / "_good.mp4").write_bytes(bytes(range(48)))
    (folder / "bad.mp4").write_bytes(b"?")
    corpus.videos.upsert(
        table(spark, VIDEOS, [{"video_id": "_good"}, {"video_id": "bad"}])
    )
    return MediaFolder(str(folder))


def test_files_on_disk_are_listed_decoded_and_embedded(spark, corpus, store):
    def decode(content: bytes) -> media.DecodedVideo:
        return media.DecodedVideo(
            1.0, 4, np.frombuffer(content, np.uint8).reshape(4, 2, 2, 3)
        )

    files_df = media.list_files(spark, store.path)
    assert values(files_df, "uri", "size_bytes") == [
        (f"{store.path}/_good.mp4", 48),
        (f"{store.path}/bad.mp4", 1),
    ]
    points = frames.extract_frames(
        corpus, files_df, Settings(media=store), decoder=decode
    )
    assert values(points.rows, "video_id", "timestamp_sec") == [
        ("_good", 0.0),
        ("_good", 3.0),
    ]
    assert values(corpus.read("quarantine"), "record_id", "reason") == [
        ("bad", "unreadable")
    ]


def test_keyframes_from_decoded_files_match_keyframes_from_landed_pixels(
    spark, tmp_path
):
    def decode(content: bytes) -> media.DecodedVideo:
        images = np.frombuffer(content[16:], np.uint8).reshape(-1, 2, 2, 3)
        return media.DecodedVideo(*struct.unpack("dq", content[:16]), iter(images))

    headers = [
        (1.0, 10),
        (1.0, 4),
        (1.0, 99),
        (0.7, 10),
        (0.2, 10),
        (np.nan, 10),
        (1.0, -1),
    ]
    rows = [
        make_media_file(
            frames=10, uri=f"{tmp_path}/{n}.mp4", fps=fps, frame_count=declared_count
        )
        for n, (fps, declared_count) in enumerate(headers)
    ]
    for row, header in zip(rows, headers):
        Path(row["uri"]).write_bytes(struct.pack("dq", *header) + row["pixels"])
    files_df = table(spark, MEDIA_FILES, rows)
    settings = Settings(media=MediaFolder(str(tmp_path)))
    queue_df = table(spark, VIDEOS, [{"video_id": str(n)} for n in range(len(rows))])
    args = (
        queue_df.select("video_id", "channel_id"),
        files_df,
        settings,
        frames.DEFAULT_ENCODER,
    )
    columns = ["video_id", "fault", "id", "timestamp_sec", "vector"]
    decoded = values(keyframes.encode_files(*args, decode), *columns)
    assert (
        decoded == values(keyframes.encode_landed(*args), *columns)
        and len(decoded) == 18
    )


def test_long_video_is_decoded_and_encoded_one_batch_at_a_time(
    spark, corpus, store, tmp_path
):
    def log_event(event: str) -> None:
        with (tmp_path / "events").open("a") as log:
            log.write(event)

    def decode(content: bytes) -> media.DecodedVideo:
        def iter_frames():
            for frame_index in range(70):
                if content == b"?" and frame_index == 69:
                    raise OSError("the stream breaks off")
                log_event("d" * (content != b"?"))
                yield np.full((2, 2, 3), len(content), np.uint8)

        return media.DecodedVideo(1 / 3, 70, iter_frames())

    def encode(images: np.ndarray) -> np.ndarray:
        log_event("E" * int(images.max() > 1))
        return np.ones((len(images), 512))

    files_df = media.list_files(spark, store.path)
    points = frames.extract_frames(
        corpus, files_df, Settings(media=store), encode, decode
    )
    assert (tmp_path / "events").read_text() == ("d" * 32 + "E") * 2 + "d" * 6 + "E"
    assert values(points.rows, "video_id") == ["_good"] * 70


def test_models_read_only_queued_files_once_each(spark, corpus, store, tmp_path):
    def log_read(content: bytes) -> None:
        with (tmp_path / "opened").open("a") as log:
            log.write(f"{len(content)} ")

    corpus.videos.upsert(
        table(spark, VIDEOS, [{"video_id": "bad", "frames_processed_at": NOW}])
    )
    corpus.transcripts.upsert(table(spark, TRANSCRIPTS, [{"video_id": "bad"}]))
    files_df = media.list_files(spark, store.path)
    settings = Settings(media=store, delete_after_processing=True)
    results_df = transcribe.recognise_queue(
        corpus, files_df, media.SpeechModel("deaf", log_read), settings
    )
    transcribe.transcribe(corpus, results_df, settings)
    frames.extract_frames(corpus, files_df, settings, decoder=log_read)
    assert (tmp_path / "opened").read_text() == "48 48 "


def test_transcription_job_stores_speech_model_output(spark, corpus, store):
    speech_segments = segments(3)

    def recognise(content: bytes) -> dict:
        return {
            "text": f"byte {content[5]}",
            "language": "en",
            "segments": speech_segments,
        }

    files_df = media.list_files(spark, store.path)
    settings = Settings(media=store)
    model = media.SpeechModel("tiny", recognise)
    results_df = transcribe.recognise_queue(corpus, files_df, model, settings)
    transcribe.transcribe(corpus, results_df, settings)
    actual = values(corpus.transcripts.read(), "video_id", "full_text", "model_name")
    assert actual == [("_good", "byte 5", "tiny")]
    assert "IndexError" in values(corpus.read("quarantine"), "body")[0]
