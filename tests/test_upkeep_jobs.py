"""Test store state after partial commits, encoder changes, and interrupted repair and purge."""

from dataclasses import replace
from functools import partial

import pytest

from reelmill.encoders.builtin import HashingTextEncoder, ThumbnailImageEncoder
from reelmill.errors import EncoderMismatchError
from reelmill.jobs import frames, purge, repair, transcribe
from reelmill.operators.embedding import NamedEncoder
from reelmill.queries.defaults import SETTINGS
from reelmill.queries.recovery import run_until_commit
from reelmill.session import run_in_parallel
from reelmill.sources.corpus import PART, Corpus
from reelmill.sources.schemas import MEDIA_FILES, SPEECH_RESULTS, STORES, VIDEOS
from reelmill.sources.snapshot import Snapshot
from tests.building import (
    NOW,
    make_unit_vector,
    make_media_file,
    result,
    table,
    values,
    write_snapshot,
)
from tests.comparing import sorted_rows


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Snapshot:
    def make_points(dim: int) -> list[dict]:
        valid_points = [
            {"id": name, "video_id": name, "vector": make_unit_vector(0, dim)}
            for name in owners
        ]
        return [*valid_points, {"id": "damaged", "video_id": "mine", "vector": [1.0]}]

    owners = ["mine", "theirs", "ghost"]
    snapshot_dir = write_snapshot(
        tmp_path_factory.mktemp("snapshot"),
        handle_list=[{"line_no": 1, "channel_handle": "@MINE"}],
        channels=[{"id": name, "handle": f"@{name}"} for name in owners[:2]],
        video_metadata=[
            {"video_id": name, "channel_id": name, "frames_processed_at": NOW}
            for name in owners[:2]
        ],
        transcripts=[{"video_id": name} for name in owners],
        transcript_chunks=make_points(384),
        video_frames=make_points(512),
        media_files=[make_media_file("theirs")],
    )
    return Snapshot(spark, snapshot_dir)


def assert_recovers_after_interruptions(
    data: Snapshot, job, stop_points: list[str], extra_tables: list[str]
) -> Corpus:
    """Interrupt and rerun the job at each stop point, and assert all final states are equal."""

    def interrupt_and_resume(stop_point: str) -> tuple[Corpus, list]:
        corpus = Corpus.branch(data, *STORES)
        run_until_commit(corpus, stop_point, job)
        job(corpus)
        table_names = [spec.name for spec in STORES] + extra_tables
        return corpus, [
            sorted_rows(corpus.read(name).toArrow()) for name in table_names
        ]

    runs = run_in_parallel(
        data.spark,
        *(
            partial(interrupt_and_resume, stop_point)
            for stop_point in ["never", *stop_points]
        ),
    )
    assert all(state == runs[0][1] for _, state in runs)
    return runs[0][0]


def test_resumed_repair_matches_uninterrupted_run(data):
    job = partial(repair.repair, media=data.media_files, settings=SETTINGS)
    corpus = assert_recovers_after_interruptions(
        data, job, ["video_metadata", "video_frames"], ["downloads", "quarantine"]
    )
    assert values(corpus.read("quarantine"), "source", "record_id", "reason") == [
        ("transcript_chunks", "damaged", "damaged"),
        ("transcript_chunks", "ghost", "no_transcript"),
        ("transcript_chunks", "mine", "damaged_sibling"),
        ("transcripts", "ghost", "unknown_video"),
        ("video_frames", "damaged", "damaged"),
        ("video_frames", "ghost", "unknown_video"),
    ]
    assert values(corpus.read("downloads"), "video_id") == ["mine"]
    rerun_counts_df = corpus.run_counts().filter(
        "measure in ('removed', 'videos_updated') and run_no = 2"
    )
    assert values(rerun_counts_df, "value") == [0, 0]


def test_resumed_purge_matches_uninterrupted_run(data):
    job = partial(purge.purge, handles=data.handle_list, landed=data, settings=SETTINGS)
    corpus = assert_recovers_after_interruptions(
        data, job, ["video_metadata", "channels"], ["purged_files", "purged_rows"]
    )
    assert values(corpus.read("purged_files"), "uri") == ["data/videos/theirs.mp4"]
    assert values(corpus.frames.read(), "id") == ["damaged", "ghost", "mine"]


def test_restarted_run_encodes_only_uncommitted_parts(spark, corpus):
    def encode(images):
        encode_calls.add(1)
        return ThumbnailImageEncoder()(images)

    def run_job(target_corpus: Corpus) -> None:
        frames.extract_frames(
            target_corpus, media_df, replace(SETTINGS, commit_parts=2), encode
        )

    video_ids = [f"v{n}" for n in range(6)]
    encode_calls = spark.sparkContext.accumulator(0)
    corpus.videos.upsert(
        table(spark, VIDEOS, [{"video_id": video_id} for video_id in video_ids])
    )
    media_df = table(
        spark, MEDIA_FILES, [make_media_file(video_id) for video_id in video_ids[1:]]
    )
    run_until_commit(corpus, PART, run_job)
    assert set(values(corpus.frames.read(), "video_id")) == {"v1", "v2"}
    run_job(corpus)
    processed_df = corpus.videos.read().dropna(subset="frames_processed_at")
    assert values(processed_df, "video_id") == video_ids[1:]
    assert encode_calls.value == 5


def test_collection_rejects_different_encoder_until_reset(spark, corpus):
    corpus.ensure_stores()
    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "v1"}]))
    media_df = table(spark, MEDIA_FILES, [make_media_file()])
    speech_results_df = table(spark, SPEECH_RESULTS, [result(1)])
    frames.extract_frames(corpus, media_df, SETTINGS)
    transcribe.transcribe(
        corpus, speech_results_df, SETTINGS, NamedEncoder("mine", HashingTextEncoder())
    )
    assert values(corpus.read("collection_registry"), "encoder") == [
        "mine",
        "thumbnail-8/0",
    ]

    other_encoder = ThumbnailImageEncoder(seed=1)
    with pytest.raises(
        EncoderMismatchError, match="video_frames.*thumbnail-8/0.*thumbnail-8/1"
    ):
        frames.extract_frames(corpus, media_df, SETTINGS, other_encoder)
    branch = Corpus.branch(Snapshot(spark, corpus.path), *STORES)
    with pytest.raises(EncoderMismatchError):
        transcribe.upsert_result_chunks(branch, speech_results_df, SETTINGS)
    frames.reset_frames(corpus, SETTINGS, other_encoder)
    assert (
        frames.extract_frames(corpus, media_df, SETTINGS, other_encoder).inserted == 3
    )
