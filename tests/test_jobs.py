"""Tests for job side outputs, crash recovery and idempotency."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.errors import PySparkException

from reelmill.errors import ConcurrentRunError, DataError
from reelmill.jobs import frames, ingest, refresh, setup, transcribe, videos
from reelmill.plans.audits import require_valid_keys
from reelmill.queries.defaults import SETTINGS
from reelmill.session import run_in_parallel
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import MEDIA_FILES, STORES, VIDEOS
from reelmill.sources.snapshot import Snapshot
from tests.building import (
    NOW,
    WATCH_URL,
    ago,
    make_unit_vector,
    make_fetch,
    make_media_file,
    make_page,
    make_response,
    result,
    table,
    values,
    make_video_body,
    write_snapshot,
)
from tests.comparing import sorted_rows

STRICT_SETTINGS = replace(SETTINGS, strict=True)


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Snapshot:
    playlist_json = (
        '{"entries": ['
        + ", ".join([make_video_body("fresh"), make_video_body("absent"), "{}"])
        + "]}"
    )
    processed_video = {
        "video_id": "done",
        "webpage_url": f"{WATCH_URL}done",
        "storage_uri": "data/videos/done.mp4",
        "frames_processed_at": ago(days=9),
    }
    path = write_snapshot(
        tmp_path_factory.mktemp("snapshot"),
        handle_list=[
            {"line_no": n, "channel_handle": h}
            for n, h in enumerate(["@c1", "@c1", "@x"])
        ],
        channel_responses=[make_response(1)],
        playlist_pages=[
            make_page(1, ["done", "kept", "new", "new", "long", "bad", None])
        ],
        video_infos=[
            make_fetch(1, "done", duration=999),
            make_fetch(2, "kept"),
            make_fetch(3, "new"),
            make_fetch(4, "long", duration=121),
            make_fetch(5, "bad", title=None),
            make_fetch(6, body=playlist_json) | {"kind": "playlist"},
        ],
        speech_results=[
            result(1, "kept", language=None),
            result(2, "kept"),
            result(3, "kept"),
        ],
        media_files=[
            make_media_file("done"),
            make_media_file("kept"),
            make_media_file(uri="data/tmp/fresh.mp4"),
        ],
        video_metadata=[processed_video],
        transcripts=[{"video_id": "done"}, {"video_id": "ghost"}],
        video_frames=[
            {"id": "a", "vector": make_unit_vector(0)},
            {"id": "b", "vector": [1.0]},
        ],
    )
    return Snapshot(spark, path)


@pytest.fixture
def branch(data) -> Corpus:
    return Corpus.branch(data, *STORES)


@pytest.fixture(scope="module")
def refreshed(data) -> Corpus:
    corpus = Corpus.branch(data, *STORES)
    refresh.refresh(corpus, data, SETTINGS)
    return corpus


def read_corpus_state(corpus: Corpus) -> dict[str, list]:
    table_names = [spec.name for spec in STORES] + [
        "downloads",
        "deletions",
        "quarantine",
    ]
    return {name: sorted_rows(corpus.read(name).toArrow()) for name in table_names}


def get_table_versions(corpus: Corpus) -> dict[str, int]:
    return {spec.name: corpus.table(spec).version() for spec in STORES}


def test_refresh_records_downloads_deletions_duplicates_and_quarantined_rows(refreshed):
    assert values(refreshed.read("downloads"), "url", "target_uri") == [
        (f"{WATCH_URL}new", "data/videos/new.mp4")
    ]
    assert values(refreshed.read("deletions"), "video_id") == ["done", "kept"]
    assert values(refreshed.read("duplicate_keys"), "store", "key", "records") == [
        ("channels", "c1", 2),
        ("video_metadata", "new", 2),
    ]
    assert values(refreshed.read("quarantine"), "source", "record_id", "reason") == [
        ("handle_list", "2", "no_response"),
        ("playlist_pages", "1", "items without id or title: [6]"),
        ("speech_results", "1", "invalid"),
        ("video_infos", "5", "title: null"),
        ("video_metadata", "new", "no_file"),
    ]
    assert make_video_body("bad", title=None) in values(
        refreshed.read("quarantine"), "body"
    )


def test_refresh_records_run_counts(refreshed):
    counts = {
        (j, m): v
        for j, m, v in values(refreshed.read("run_counts"), "job", "measure", "value")
    }
    actual = [
        [counts[job, m] for m in ("queued", "processed", "skipped")]
        for job in refresh.JOBS
    ]
    assert actual == [[6, 4, 2], [2, 1, 1], [2, 1, 1]]


def test_refresh_is_idempotent(data, refreshed):
    before = read_corpus_state(refreshed)
    versions = get_table_versions(refreshed)
    refresh.refresh(refreshed, data, SETTINGS)
    assert read_corpus_state(refreshed) == before
    assert get_table_versions(refreshed) == versions | {
        "channels": versions["channels"] + 1
    }


def test_recovery_from_crash_after_each_store_commit_matches_uninterrupted_run(
    spark, data, branch, refreshed
):
    crash_tables = [
        "channels",
        "video_metadata",
        "transcript_chunks",
        "transcripts",
        "video_frames",
    ]
    jobs = [
        "ingest",
        "ingest",
        "transcribe",
        "transcribe",
        "extract_frames",
        "extract_frames",
    ]
    for job, crash_table in zip(jobs, [*crash_tables, "video_metadata"], strict=True):

        def crash(commit_name: str, crash_table: str = crash_table) -> None:
            if commit_name == crash_table:
                raise SimulatedCrash

        with pytest.raises(SimulatedCrash):
            refresh.refresh(Corpus(spark, branch.path, crash), data, SETTINGS, [job])
        if (job, crash_table) == ("ingest", "video_metadata"):
            assert values(branch.channels.read(), "videos_last_processed") == [None]
            refresh.refresh(branch, data, SETTINGS, ["ingest"])
    with pytest.raises(FileNotFoundError):
        branch.read("deletions")
    refresh.refresh(branch, data, SETTINGS)
    assert read_corpus_state(branch) == read_corpus_state(refreshed)


def test_newer_run_preempts_older_run_of_same_job(spark, corpus):
    videos_df = table(spark, VIDEOS, [{"video_id": "v1"}])
    with pytest.raises(ConcurrentRunError), corpus.run("ingest", NOW):
        with Corpus(spark, corpus.path).run("transcribe", NOW):
            corpus.videos.upsert(videos_df)
        with Corpus(spark, corpus.path).run("ingest", NOW):
            corpus.videos.upsert(videos_df.replace("v1", "v2"))
    assert values(corpus.videos.read(), "video_id") == ["v1"]


def test_different_jobs_can_run_concurrently_on_one_corpus(spark, data, branch):
    def run_job(job: str) -> None:
        refresh.refresh(Corpus(spark, branch.path), data, SETTINGS, [job])

    branch.videos.insert(
        table(spark, VIDEOS, [{"video_id": "kept"}, {"video_id": "lost"}])
    )
    run_in_parallel(spark, *(partial(run_job, job) for job in refresh.JOBS))
    rows = values(branch.videos.read(), "video_id", "title", "frames_processed_at")
    assert ("kept", "title of kept", NOW) in rows
    assert {"handle_list", "speech_results", "video_metadata"} < set(
        values(branch.read("quarantine"), "source")
    )
    assert set(values(branch.run_counts(), "job")) == set(refresh.JOBS)


def test_download_stays_queued_until_file_exists_or_is_not_needed(spark, data, branch):
    queued_downloads = [
        {"video_id": video_id, "requested_at": ago(days=8)}
        for video_id in ("kept", "ghost", "new", "open")
    ]
    branch.table(ingest.DOWNLOADS).replace(
        table(spark, ingest.DOWNLOADS, queued_downloads)
    )
    branch.videos.insert(
        table(spark, VIDEOS, [{"video_id": "ghost", "frames_processed_at": NOW}])
    )
    ingest.ingest(branch, data.handle_list, data, SETTINGS)
    assert values(branch.read("downloads"), "video_id", "requested_at") == [
        ("new", ago(days=8)),
        ("open", ago(days=8)),
    ]


def test_ingestion_can_disable_duration_limit_and_keep_storage_uris(
    data, branch, refreshed
):
    assert ("done", "") in values(refreshed.videos.read(), "video_id", "storage_uri")
    settings = replace(SETTINGS, max_duration=0, keep_storage_uri=True)
    ingest.ingest(branch, data.handle_list, data, settings)
    expected = [
        f"data/videos/{video_id}.mp4" for video_id in ("done", "kept", "long", "new")
    ]
    assert values(branch.videos.read(), "storage_uri") == expected


@pytest.mark.parametrize(
    "job",
    [
        lambda corpus, data: ingest.ingest(
            corpus, data.handle_list, data, STRICT_SETTINGS
        ),
        lambda corpus, data: videos.validate(corpus, data.video_infos, strict=True),
        lambda corpus, data: videos.save_metadata(
            corpus, data.video_infos, data.media_files, STRICT_SETTINGS
        ),
        lambda corpus, data: transcribe.transcribe(
            corpus, data.speech_results, STRICT_SETTINGS
        ),
        lambda corpus, data: transcribe.append_transcripts(
            corpus, data.speech_results, STRICT_SETTINGS
        ),
        lambda corpus, data: transcribe.rebuild_chunks(corpus, STRICT_SETTINGS),
    ],
)
def test_strict_mode_fails_and_writes_nothing(spark, data, branch, job):
    branch.videos.insert(table(spark, VIDEOS, [{"video_id": "kept"}]))
    before = get_table_versions(branch)
    with pytest.raises(DataError):
        job(branch, data)
    assert get_table_versions(branch) == before
    for table_name in ("quarantine", videos.ACCEPTED_VIDEOS):
        with pytest.raises(FileNotFoundError):
            branch.read(table_name)


def test_strict_ingestion_writes_no_channels_when_only_a_video_is_invalid(data, branch):
    before = get_table_versions(branch)
    with pytest.raises(DataError, match="playlist_pages"):
        ingest.ingest(
            branch,
            data.handle_list.filter("channel_handle = '@c1'"),
            data,
            STRICT_SETTINGS,
        )
    assert get_table_versions(branch) == before


def test_skipped_video_is_not_counted_as_rejected_and_is_resolved_once_processed(
    spark, corpus
):
    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "v1"}, {"video_id": "v2"}]))
    for files in ([], [make_media_file("v1")]):
        frames.extract_frames(corpus, table(spark, MEDIA_FILES, files), SETTINGS)
    assert values(corpus.read("quarantine"), "job", "record_id", "resolved") == [
        ("extract_frames", "v1", True),
        ("extract_frames", "v2", False),
    ]
    assert set(values(setup.describe_stores(corpus), "rejected_rows")) == {0}


def test_validation_accepts_or_quarantines_each_video_fetch(data, branch):
    videos.validate(branch, data.video_infos)
    assert values(branch.read(videos.ACCEPTED_VIDEOS), "fetch_id") == [1, 2, 3, 4]
    assert values(branch.read("quarantine"), "record_id") == ["5"]


def test_backfill_plans_file_moves_and_reports_missing_files_and_fields(data, branch):
    videos.backfill(branch, data.video_infos, data.media_files, SETTINGS)
    assert values(branch.read(videos.BACKFILLED_VIDEOS), "video_id") == ["fresh"]
    assert values(branch.videos.read(), "video_id") == ["done", "fresh"]
    assert values(branch.read(videos.FILE_MOVES), "source_uri", "target_uri") == [
        ("data/tmp/fresh.mp4", "data/videos/fresh.mp4")
    ]
    assert values(branch.read("quarantine"), "record_id", "reason") == [
        ("6/1", "no_file"),
        ("6/2", "video_id: missing, upload_date: missing"),
    ]


def test_setup_is_idempotent(data, corpus):
    assert setup.set_up(corpus, data) == list(STORES)
    assert values(corpus.read("quarantine"), "record_id") == ["b", "ghost"]
    assert setup.set_up(corpus, data) == []
    assert set(get_table_versions(corpus).values()) == {1}


@pytest.mark.parametrize("keys", [["a", "a"], [None]])
def test_audit_fails_on_duplicate_or_null_keys(spark, keys):
    with pytest.raises(DataError):
        require_valid_keys(
            {VIDEOS: table(spark, VIDEOS, [{"video_id": key} for key in keys])}
        )


def test_image_encoder_gets_rgb_batches_and_failures_skip_only_affected_videos(
    spark, corpus
):
    def encode(images: np.ndarray) -> np.ndarray:
        assert len(images) <= 32 and (images != 255).all()
        return np.pad(images[:, 0, 0], ((0, 0), (0, 509)))

    pixels_by_video = {
        "blue": bytes([9, 0, 0]) * 400,
        "fails late": bytes([9] * 1188 + [255] * 12),
        "gives zeros": bytes(1200),
    }
    corpus.videos.upsert(
        table(spark, VIDEOS, [{"video_id": video_id} for video_id in pixels_by_video])
    )
    files = [
        make_media_file(video_id, 100, pixels=pixels)
        for video_id, pixels in pixels_by_video.items()
    ]
    frames.extract_frames(
        corpus, table(spark, MEDIA_FILES, files), STRICT_SETTINGS, encode
    )
    blue_vector = [0.0, 0.0, 1.0] + [0.0] * 509
    assert (
        values(corpus.frames.read(), "video_id", "vector")
        == [("blue", blue_vector)] * 34
    )
    assert values(
        corpus.videos.read().dropna(subset="frames_processed_at"), "video_id"
    ) == ["blue"]
    assert values(corpus.read("quarantine"), "reason") == ["encoder_failed"] * 2


@pytest.mark.parametrize("job", ["transcribe", "extract_frames"])
def test_job_fails_on_embedding_dimension_mismatch(spark, data, corpus, job):
    def encode(inputs) -> np.ndarray:
        return np.ones((len(inputs), 3))

    corpus.videos.upsert(table(spark, VIDEOS, [{"video_id": "kept"}]))
    with pytest.raises(PySparkException, match="got the shape"):
        refresh.refresh(
            corpus, data, SETTINGS, [job], models=refresh.Models(encode, encode)
        )
    assert set(get_table_versions(corpus).values()) == {1}


def test_deletion_list_is_empty_when_deletion_is_disabled(data, branch):
    settings = replace(SETTINGS, delete_after_processing=False)
    assert frames.write_deletion_list(branch, data.media_files, settings).count == 0
