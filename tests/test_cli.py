import shutil

import pytest

from reelmill.cli import main
from reelmill.errors import DataError
from reelmill.queries.catalog import discover_queries
from reelmill.sources.corpus import Corpus
from reelmill.sources.media import list_files
from reelmill.sources.schemas import VIDEOS
from tests import tiny_models
from tests.building import (
    NOW,
    make_fetch,
    make_media_file,
    make_page,
    make_response,
    result,
    table,
    values,
    write_snapshot,
)


def test_list_command_prints_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(": ")[0] for line in lines] == sorted(discover_queries())


def test_cli_builds_streams_and_queries_corpus_end_to_end(spark, tmp_path, capsys):
    inputs = write_snapshot(
        tmp_path / "inputs",
        channel_responses=[make_response(1)],
        playlist_pages=[make_page(1, ["v1", "v2"])],
        video_infos=[make_fetch(1, "v1"), make_fetch(2, "v2", duration=61)],
        speech_results=[result(1)],
        media_files=[make_media_file()],
    )
    (tmp_path / "channels.csv").write_text("channel_handle\n@c1\n")
    corpus_path = str(tmp_path / "corpus")
    path_args = [
        "--corpus",
        corpus_path,
        "--inputs",
        inputs,
        "--handles",
        str(tmp_path / "channels.csv"),
    ]
    options = ["--max-duration", "60", "--delete-after-processing", "yes"]
    main(["run", "all", *path_args, *options, "--run-time", NOW.isoformat()])
    corpus = Corpus(spark, corpus_path)
    assert values(corpus.videos.read(), "video_id", "frames_processed_at") == [
        ("v1", NOW)
    ]
    main(["show", "deletions", "--corpus", corpus_path])
    assert "data/videos/v1.mp4" in capsys.readouterr().out
    main(["run", "index", *path_args])
    for search_args in ([], ["--indexed"]):
        main(["search", "w1", "--hits", "1", "--corpus", corpus_path, *search_args])
        output = capsys.readouterr().out
        assert "title of v1" in output and "w1 w1" in output and "w0" not in output
    for job in ("fetch_queue", "repair", "purge"):
        main(["run", job, *path_args, "--run-time", NOW.isoformat()])
    assert corpus.read("fetch_queue").isEmpty()
    assert values(corpus.videos.read(), "video_id", "frames_processed_at") == [
        ("v1", NOW)
    ]

    (tmp_path / "landing" / "video_infos").mkdir(parents=True)
    shutil.copy(f"{inputs}/video_infos.parquet", tmp_path / "landing" / "video_infos")
    main(
        [
            "follow",
            "videos",
            "--corpus",
            corpus_path,
            "--landing",
            str(tmp_path / "landing"),
        ]
    )
    main(
        [
            "query",
            "transcript_queue",
            "--snapshot",
            corpus_path,
            "--output",
            str(tmp_path / "queue"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "queue")), "video_id") == ["v2"]


def test_media_files_are_listed_and_processed_with_specified_models(
    spark, corpus, tmp_path
):
    # Synthetic media file: four frames of one pixel each.
    (media_dir := tmp_path / "videos").mkdir()
    (media_dir / "v1.mp4").write_bytes(bytes(range(12)))
    tiny_models.write_text_model(tmp_path / "text")
    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "v1"}]))

    main(
        ["inventory", str(media_dir), "--output", str(tmp_path / "media_files.parquet")]
    )
    path_args = [
        "--corpus",
        corpus.path,
        "--inputs",
        str(tmp_path),
        "--media",
        str(media_dir),
    ]
    model_args = [
        "--speech-model",
        "tests.tiny_models:SPEECH",
        "--text-encoder",
        f"{tmp_path}/text",
    ]
    main(["run", "transcribe", *path_args, *model_args])
    main(
        [
            "run",
            "extract_frames",
            *path_args,
            "--decoder",
            "tests.tiny_models:decode_pixels",
        ]
    )
    assert values(corpus.transcripts.read(), "full_text", "model_name") == [
        ("red fox", "parrot")
    ]
    assert values(corpus.chunks.read(), "text") == ["red fox"]
    assert values(corpus.frames.read(), "timestamp_sec") == [0.0, 3.0]


def test_lists_object_store_from_inventory_table(spark, tmp_path):
    # Synthetic inventory with fake bucket names.
    objects = [
        ("media", "videos/_a b.mp4", 1, True, False),
        ("media", "videos/_a b.mp4", 2, False, False),
        ("media", "videos/gone.mp4", None, True, True),
        ("media", "videos/", 0, True, False),
        ("media", "videos/deeper/c.mp4", 3, True, False),
        ("media", "videos2/d.mp4", 4, True, False),
        ("flat", "e.mp4", 5, None, None),
        ("flat", "videos/f.mp4", 6, None, None),
    ]
    schema = "bucket string, key string, size bigint, is_latest boolean, is_delete_marker boolean"
    df = spark.createDataFrame(objects, schema).selectExpr(
        "*", "now() as last_modified_date"
    )
    df.write.parquet(f"{tmp_path}/objects")
    options = ["--table", f"{tmp_path}/objects", "--output", f"{tmp_path}/files"]
    main(["inventory", "s3://media/videos/", "s3://flat", *options])
    assert values(spark.read.parquet(f"{tmp_path}/files"), "uri", "size_bytes") == [
        ("s3://flat/e.mp4", 5),
        ("s3://media/videos/_a b.mp4", 1),
    ]
    with pytest.raises(DataError, match="unlisted"):
        list_files(spark, "s3://unlisted/videos", inventory=f"{tmp_path}/objects")


def test_lists_all_files_across_batches_without_inventory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelmill.sources.media._NAMES_AT_ONCE", 2)
    files = [tmp_path / f"{n}.mp4" for n in range(5)]
    for file in files:
        file.touch()
    assert values(list_files(spark, tmp_path.as_uri()), "uri") == [
        file.as_uri() for file in files
    ]
