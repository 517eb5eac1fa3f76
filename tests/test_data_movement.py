"""Tests that large columns are written once and avoid shuffles, broadcasts and checkpoints."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmill.jobs import frames, ingest, transcribe
from reelmill.queries.defaults import SETTINGS
from reelmill.queries.recovery import run_until_commit
from reelmill.sources.corpus import PART, Corpus
from reelmill.sources.schemas import FRAMES, MEDIA_FILES, SPEECH_RESULTS, STORES, VIDEOS
from reelmill.sources.snapshot import Snapshot
from reelmill.sources.table import Layer, Table
from reelmill.streaming.landing import LandingZone, run_available_now
from reelmill.streaming.points import stream_media_files
from tests.building import (
    NOW,
    make_unit_vector,
    make_media_file,
    make_point_id,
    result,
    table,
    values,
)
from tests.comparing import sorted_rows


@pytest.fixture
def moved(spark, monkeypatch) -> dict[str, set[str]]:
    """Record shuffled, broadcast and checkpointed columns from checkpoint and write query plans."""
    recorded = {"Exchange": set(), "BroadcastExchange": set(), "checkpoint": set()}
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )

    def record_columns(df, checkpoint_columns=()):
        plan = df._jdf.queryExecution().explainString(explain_mode)
        for operator, columns in re.findall(
            r"\) (Exchange|BroadcastExchange)\nInput (.*)", plan
        ):
            recorded[operator].update(re.findall(r"(\w+)#\d+", columns))
        recorded["checkpoint"].update(checkpoint_columns)
        return df

    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpoint(record_columns(df, df.columns))
    )
    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(record_columns(df)))
    )
    return recorded


def count_vectors_on_disk(corpus: Corpus) -> int:
    files = map(pq.ParquetFile, Path(corpus.path, FRAMES.name).rglob("*.parquet"))
    tables = (file.read() for file in files if "vector" in file.schema_arrow.names)
    return sum(len(arrow_table["vector"].drop_null()) for arrow_table in tables)


@pytest.fixture
def resume(spark, corpus):
    """Return a callable that resumes an interrupted frame extraction job.

    Videos a to d each have three stored points but no frames_processed_at timestamp yet.
    """
    corpus.videos.upsert(
        table(spark, VIDEOS, [{"video_id": video_id} for video_id in "abcde"])
    )
    files = [*map(make_media_file, "abcd"), make_media_file("e", pixels=None)]

    def run_job(job_corpus: Corpus, **overrides: dict):
        current_files = [
            overrides.get(video_id, file) for video_id, file in zip("abcde", files)
        ]
        return frames.extract_frames(
            job_corpus, table(spark, MEDIA_FILES, current_files), SETTINGS
        )

    run_until_commit(corpus, FRAMES.name, run_job)
    return partial(run_job, corpus)


def test_resumed_frame_job_writes_vectors_once_without_moving_them(
    corpus, moved, resume, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("reelmill.operators.rows.BROADCAST_ROWS", 0)
    monkeypatch.setattr("reelmill.sources.table.SMALL_TABLE_BYTES", 0)
    write_result = resume()
    assert count_vectors_on_disk(corpus) == 12
    assert "id" in moved["Exchange"]
    assert not {"vector", "pictures", "pixels"} & set().union(*moved.values())
    assert (write_result.inserted, write_result.replaced) == (0, 12)
    assert sorted_rows(write_result.rows.toArrow()) == sorted_rows(
        corpus.frames.read().toArrow()
    )
    assert values(corpus.videos.read(), "frames_processed_at") == [None] + [NOW] * 4


def test_resumed_frame_job_replaces_changed_points_and_keeps_other_ids(
    spark, corpus, resume
):
    corpus.frames.upsert(
        table(
            spark,
            FRAMES,
            [{"id": "other", "video_id": "d", "vector": make_unit_vector(0)}],
        )
    )
    original_df = corpus.frames.read()
    changes = {"a": {"vector": F.reverse("vector")}, "b": {"channel_id": F.lit("")}}
    for video_id, change in changes.items():
        corpus.frames.upsert(
            original_df.filter(F.col("id") == make_point_id(video_id, 3.0)).withColumns(
                change
            )
        )
    write_result = resume(c=make_media_file("c", frames=10))
    assert (write_result.inserted, write_result.replaced) == (1, 12)
    assert values(write_result.rows, "video_id") == list("aaabbbccccddd")
    existing_df = corpus.frames.read().filter(F.col("id") != make_point_id("c", 9.0))
    assert sorted_rows(existing_df.toArrow()) == sorted_rows(original_df.toArrow())


def test_unreadable_file_leaves_video_unprocessed_despite_stored_points(corpus, resume):
    assert resume(a=make_media_file("a", pixels=None)).count == 9
    assert values(
        corpus.videos.read().filter("frames_processed_at is null"), "video_id"
    ) == [*"ae"]
    assert values(corpus.read("quarantine"), "record_id", "reason") == [
        ("a", "unreadable"),
        ("e", "unreadable"),
    ]


def test_frame_job_reads_digests_once_for_all_commit_parts(
    spark, corpus, resume, moved, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("reelmill.operators.rows.BROADCAST_ROWS", 0)
    digest_reads = []
    read_digests = Table.read_digests

    def spy_read_digests(collection, owners):
        digest_reads.append(read_digests(collection, owners))
        return digest_reads[-1]

    monkeypatch.setattr(Table, "read_digests", spy_read_digests)
    files = table(spark, MEDIA_FILES, [*map(make_media_file, "abcde")])
    write_result = frames.extract_frames(
        corpus, files, replace(SETTINGS, commit_parts=3)
    )
    assert [digests.inputFiles() for digests in digest_reads] == [[]]
    assert (
        write_result.inserted,
        write_result.replaced,
        count_vectors_on_disk(corpus),
    ) == (3, 12, 15)
    assert "vector" not in set().union(*moved.values())


def test_points_deleted_concurrently_between_commit_parts_are_rewritten(
    spark, corpus, resume
):
    pending_deletes = [corpus.frames.read().filter("video_id = 'd'")]

    def delete_after_first_part(commit_name: str) -> None:
        if commit_name == PART and pending_deletes:
            corpus.frames.delete(pending_deletes.pop())

    job_corpus = Corpus(spark, corpus.path, after_commit=delete_after_first_part)
    files = table(spark, MEDIA_FILES, [*map(make_media_file, "abcd")])
    write_result = frames.extract_frames(
        job_corpus, files, replace(SETTINGS, commit_parts=2)
    )
    assert (write_result.inserted, write_result.replaced) == (3, 9)
    assert values(corpus.frames.read(), "video_id") == list("aaabbbcccddd")


def test_read_digests_returns_live_rows_with_null_or_duplicate_owners(
    spark, tmp_path, corpus, moved, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("reelmill.sources.table.BROADCAST_KEY_BYTES", 0)
    id_pairs = [("p", "a"), ("p", "a"), ("q", "a"), ("r", None), ("s", "b")]
    initial_df = table(
        spark, FRAMES, [{"id": point, "video_id": video} for point, video in id_pairs]
    )
    initial_df.write.parquet(path := str(tmp_path / "given"))
    corpus.frames.create([Layer.at(spark, path)])
    reassigned_df = table(
        spark, FRAMES, [{"id": "q", "video_id": "b", "vector": make_unit_vector(0)}]
    )
    corpus.frames.put(corpus.frames.stage(reassigned_df))
    owners_df = spark.createDataFrame([("a",), ("a",), (None,)], "video_id string")
    assert values(corpus.frames.read_digests(owners_df), "id") == ["p", "p"]
    assert corpus.frames.read_digests(owners_df.filter("video_id is null")) is None
    assert "vector" not in set().union(*moved.values())


def test_media_stream_buckets_collection_ids_but_not_vectors(
    spark, tmp_path, corpus, moved, monkeypatch
):
    monkeypatch.setattr("reelmill.sources.table.BUCKET_BYTES", 100)
    monkeypatch.setattr("reelmill.sources.table._MAX_BUCKETS", 4)
    corpus.videos.upsert(
        table(spark, VIDEOS, [{"video_id": video_id} for video_id in "ab"])
    )
    stale_point = {
        "id": make_point_id("a", 0.0),
        "video_id": "other",
        "vector": make_unit_vector(0),
    }
    corpus.frames.upsert(table(spark, FRAMES, [stale_point]))
    landing = LandingZone(spark, str(tmp_path / "landing"))
    for video_id in "ab":
        batch_df = table(spark, MEDIA_FILES, [make_media_file(video_id)])
        batch_df.write.parquet(f"{landing.folder.path}/{MEDIA_FILES.name}/{video_id}")
        run_available_now(
            stream_media_files(corpus, landing.stream(MEDIA_FILES), lambda: SETTINGS)
        )
    assert values(corpus.frames.read(), "video_id") == list("aaabbb")
    assert count_vectors_on_disk(corpus) == 7
    assert not {"vector", "pictures", "pixels"} & set().union(*moved.values())
    assert [layer.keys.buckets for layer in corpus.frames.layers()] == [4, 4, 0]


def test_splitting_queue_into_commit_parts_does_not_broadcast_transcripts(
    spark, corpus, moved
):
    corpus.videos.upsert(
        table(spark, VIDEOS, [{"video_id": video_id} for video_id in "abcd"])
    )
    results = table(
        spark,
        SPEECH_RESULTS,
        [result(n, video_id) for n, video_id in enumerate("abcd")],
    )
    transcribe.transcribe(corpus, results, replace(SETTINGS, commit_parts=2))
    assert values(corpus.transcripts.read(), "video_id") == list("abcd")
    assert "video_id" in moved["BroadcastExchange"]
    assert not {"full_text", "segments", "speech"} & moved["BroadcastExchange"]


def test_ingestion_does_not_broadcast_parsed_payloads(spark, awkward_rows, moved):
    data = Snapshot(spark, awkward_rows)
    corpus = Corpus.branch(data, *STORES)
    assert ingest.ingest(corpus, data.handle_list, data, SETTINGS).count
    assert "video_id" in moved["BroadcastExchange"]
    assert not {"body", "title", "description", "position"} & moved["BroadcastExchange"]
