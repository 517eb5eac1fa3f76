"""Check vector search and similarity operators against brute-force results."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmill.encoders.builtin import HashingTextEncoder
from reelmill.jobs.indexing import update_indexes
from reelmill.models.index import CellIndex
from reelmill.operators import cells, neighbours, tiles
from reelmill.operators import search as exact_search
from reelmill.operators.batches import batch_to_columns, map_batches
from reelmill.queries import search
from reelmill.queries.catalog import discover_queries
from reelmill.queries.defaults import SETTINGS
from reelmill.session import run_in_parallel
from reelmill.sources.schemas import COLLECTIONS, FRAMES
from reelmill.sources.snapshot import Snapshot
from tests import exact
from tests.building import make_unit_vector, make_df, table, values, write_snapshot
from tests.comparing import assert_same_rows, run_reference_sql

HIT_COLUMNS = ["request_id", "rank", "id", "score"]


@pytest.mark.parametrize(
    "name",
    [
        "frame_search",
        "frame_search_filtered",
        "frame_category_scores",
        "video_search_multimodal",
        "campaign_creator_shortlist",
        "scene_segments",
    ],
)
def test_results_are_independent_of_batch_and_block_sizes(
    spark, fragmented, monkeypatch, awkward_rows, name
):
    monkeypatch.setattr(exact_search, "REQUEST_BLOCK", 5)
    monkeypatch.setattr(exact_search, "POINT_BLOCK", 7)
    actual_df = discover_queries()[name](spark, awkward_rows)
    assert_same_rows(actual_df.toArrow(), run_reference_sql(name, awkward_rows))


def test_exact_search_handles_5000_requests_in_one_scan(spark):
    rng = np.random.default_rng(3)
    rows_scanned = spark.sparkContext.accumulator(0)
    points, requests = (
        np.float32(rng.normal(size=(count, 16))) for count in (300, 5000)
    )

    def count_rows(batch: pa.RecordBatch) -> dict:
        rows_scanned.add(batch.num_rows)
        return batch_to_columns(batch)

    schema = "id string, vector array<float>"
    points_df = make_df(spark, schema, [(str(n), row) for n, row in enumerate(points)])
    requests_df = make_df(
        spark, "request_id bigint, vector array<float>", list(enumerate(requests))
    )
    hits_df = exact_search.nearest_points(
        map_batches(points_df, count_rows, schema), requests_df, 16, 3
    )
    unit_points = {
        str(n): exact.normalize(row.astype(float)) for n, row in enumerate(points)
    }
    unit_requests = {
        n: exact.normalize(row.astype(float)) for n, row in enumerate(requests)
    }
    assert (
        exact.compute_recall(
            values(hits_df, *HIT_COLUMNS), unit_requests, unit_points, 3
        )
        == 1
    )
    assert rows_scanned.value == 300


def test_passages_are_embedded_once_regardless_of_block_size(
    spark, awkward_rows, monkeypatch
):
    def count_embedded_texts(block_size: int) -> int:
        counter = spark.sparkContext.accumulator(0)

        def encode(texts: list[str]) -> np.ndarray:
            counter.add(len(texts))
            return HashingTextEncoder()(texts)

        monkeypatch.setattr(exact_search, "REQUEST_BLOCK", block_size)
        search.text_query_search(spark, awkward_rows, encode).collect()
        return counter.value

    assert count_embedded_texts(2) == count_embedded_texts(1024) > 0


def test_quantized_search_has_high_recall(spark, folder):
    hits = values(search.frame_search_int8(spark, folder), *HIT_COLUMNS)
    requests = exact.requests(folder, FRAMES)
    points = exact.points(folder, FRAMES)
    assert exact.compute_recall(hits, requests, points, 10) >= 0.99


@pytest.mark.parametrize("size", ["awkward_rows", "small", "large"])
def test_indexed_search_has_high_recall(spark, request, size):
    folder = request.getfixturevalue(size)
    hits_df = search.indexed_search(spark, folder)
    for spec in COLLECTIONS:
        hits = values(hits_df.filter(F.col("collection") == spec.name), *HIT_COLUMNS)
        requests = exact.requests(folder, spec)
        points = exact.points(folder, spec)
        assert exact.compute_recall(hits, requests, points, 10) >= 0.95


def test_index_reflects_upserts_without_rebuild(spark, corpus, small):
    def upsert_point(vector: list[float] | None) -> None:
        CellIndex(corpus, FRAMES).upsert(
            table(spark, FRAMES, [{"id": "new", "vector": vector}])
        )

    def find_top_hit(degrees: float) -> list[str]:
        requests_df = make_df(
            spark,
            "request_id bigint, vector array<float>",
            [(1, make_unit_vector(degrees))],
        )
        return values(CellIndex(corpus, FRAMES).search(requests_df, 1), "id")

    CellIndex(corpus, FRAMES).build(Snapshot(spark, small).frames)
    upsert_point(make_unit_vector(0))
    assert find_top_hit(0) == ["new"]
    upsert_point(make_unit_vector(180))
    assert find_top_hit(0) != ["new"] == find_top_hit(180)
    upsert_point(None)
    assert find_top_hit(180) != ["new"]


def test_index_job_applies_inserts_updates_and_deletes(spark, corpus):
    def replace_and_index(**angles: float) -> None:
        points = [
            {"id": name, "vector": make_unit_vector(angle)}
            for name, angle in angles.items()
        ]
        corpus.frames.replace(table(spark, FRAMES, points))
        update_indexes(corpus, SETTINGS)

    replace_and_index(kept=20, turned=0, removed=10)
    replace_and_index(kept=20, turned=90, added=30)
    update_indexes(corpus, SETTINGS)
    requests_df = make_df(
        spark, "request_id bigint, vector array<float>", [(1, make_unit_vector(0))]
    )
    hits_df = CellIndex(corpus, FRAMES).search(requests_df)
    assert values(hits_df, "rank", "id") == [(1, "kept"), (2, "added"), (3, "turned")]
    write_counts_df = corpus.run_counts().filter(F.col("measure") == FRAMES.name)
    assert values(write_counts_df, "run_no", "value") == [(1, 3), (2, 3), (3, 0)]
    assert CellIndex(corpus, FRAMES).generation() == 1

    replace_and_index(**{f"at {angle}": angle for angle in range(5, 360, 20)})
    assert CellIndex(corpus, FRAMES).generation() == 2
    assert values(CellIndex(corpus, FRAMES).search(requests_df, 2), "id") == [
        "at 345",
        "at 5",
    ]


def test_text_search_returns_passages_containing_query_terms(spark, large):
    hits_df = search.text_query_search(spark, large).filter(F.col("rank") == 1)
    queries = dict(values(Snapshot(spark, large).requests, "request_id", "query_text"))
    top_hits = dict(values(hits_df, "request_id", "text"))
    assert set(top_hits) == {
        request_id for request_id, text in queries.items() if text and text.strip()
    }
    has_term = [
        any(word in top_hits[n].lower() for word in queries[n].lower().split())
        for n in top_hits
    ]
    assert np.mean(has_term) >= 0.9


def test_text_search_matches_brute_force(spark, tmp_path):
    texts = [
        "red fox",
        "Red fox runs",
        "赤い狐",
        *(f"blue whale {n}" for n in range(12)),
    ]
    segment_lists = [
        [{"id": 0, "start": 0.0, "end": 1.0, "text": text}] for text in [*texts, " "]
    ]
    payloads = [*map(json.dumps, segment_lists), "[]", '[{"id": 0', None]
    queries = ["FOX", "狐", "whale", "", None]
    snapshot_path = write_snapshot(
        tmp_path,
        transcripts=[
            {"video_id": f"{n:02d}", "segments": text}
            for n, text in enumerate(payloads)
        ],
        search_requests=[
            {"request_id": n, "query_text": text} for n, text in enumerate(queries)
        ],
    )
    hits = values(
        search.text_query_search(spark, snapshot_path),
        "request_id",
        "rank",
        "video_id",
        "score",
    )
    requests = dict(enumerate(map(exact.normalize, HashingTextEncoder()(queries[:3]))))
    passages = {
        f"{n:02d}": exact.normalize(row)
        for n, row in enumerate(HashingTextEncoder()(texts))
    }
    assert exact.compute_recall(hits, requests, passages, 10) == 1


def test_recommends_expected_action_for_each_video_profile(spark, tmp_path):
    videos_by_action = {
        "partner_with_creator": {"channel_id": "c", "view_count": 50, "like_count": 5},
        "license_video": {"channel_id": "c", "view_count": 500},
        "use_as_inspiration": {
            "channel_id": "unknown",
            "view_count": 50,
            "like_count": 5,
        },
        "commission_new_content": {
            "channel_id": "c",
            "view_count": 50,
            "like_count": 5,
        },
    }
    snapshot_path = write_snapshot(
        tmp_path,
        channels=[{"id": "c", "handle": "@c", "subscriber_count": 100}],
        video_metadata=[
            video | {"video_id": action} for action, video in videos_by_action.items()
        ],
        video_frames=[
            {"id": action, "video_id": action, "vector": make_unit_vector(degrees)}
            for action, degrees in zip(videos_by_action, [0, 10, 20, 80])
        ],
        search_requests=[
            {"request_id": 1, "image_vector": make_unit_vector(0)},
            {"request_id": 2},
        ],
    )
    actual = values(
        search.campaign_recommendations(spark, snapshot_path),
        "rank",
        "video_id",
        "action",
    )
    assert actual == [
        (rank, action, action) for rank, action in enumerate(videos_by_action, start=1)
    ]


def test_recommendation_includes_speech_visual_and_engagement_evidence(spark, tmp_path):
    segments = [
        {"id": 0, "text": "Hello all."},
        {"id": 1, "text": " My morning Coffee! "},
    ]
    snapshot_path = write_snapshot(
        tmp_path,
        channels=[{"id": "c", "handle": "@c", "subscriber_count": 100}],
        video_metadata=[
            {
                "video_id": "v",
                "title": "T",
                "channel_id": "c",
                "view_count": 200,
                "like_count": 20,
            }
        ],
        transcripts=[{"video_id": "v", "segments": json.dumps(segments)}],
        transcript_chunks=[
            {
                "id": str(n),
                "video_id": "v",
                "vector": make_unit_vector(degrees, 384),
                "segment_ids": [n],
            }
            | {"start_time": 5.0 * n, "end_time": 5.0 * n + 4}
            for n, degrees in enumerate([80, 0])
        ],
        video_frames=[
            {"id": str(n), "video_id": "v", "vector": vector, "timestamp_sec": 3.0 * n}
            for n, vector in enumerate(
                [None, make_unit_vector(90), make_unit_vector(60), make_unit_vector(60)]
            )
        ],
        search_requests=[
            {"request_id": 1, "query_text": "coffee recipes"}
            | {
                "text_vector": make_unit_vector(0, 384),
                "image_vector": make_unit_vector(0),
            }
        ],
    )
    (row,) = search.campaign_recommendations(spark, snapshot_path).collect()
    assert row[:7] == (1, "coffee recipes", 1, "v", "T", "c", "@c")
    assert (row.speech_score, row.visual_score, row.score) == pytest.approx(
        (1, 0.5, 0.75)
    )
    assert (row.passage, row.passage_start, row.passage_end) == (
        "My morning Coffee!",
        5,
        9,
    )
    assert (row.brief_words_spoken, row.frame_sec) == (["coffee"], 6)
    assert (row.view_count, row.engagement_rate, row.views_per_subscriber) == (
        200,
        0.1,
        2,
    )
    assert row.action == "partner_with_creator"
    assert row.reason == "it matches, and 10.0% of its viewers reacted"
    assert row.advice == "Listen from 5 s to 9 s. It says: coffee. Look at 6 s."


def test_recommendations_match_search_ranking_and_call_advisor(spark, small):
    columns = ["request_id", "rank", "video_id", "score"]
    recommendations_df = search.campaign_recommendations(
        spark, small, lambda prompts: [p.upper() for p in prompts]
    )
    assert values(recommendations_df, *columns) == values(
        search.video_search_multimodal(spark, small, 5), *columns
    )
    advice_rows = values(recommendations_df, "action", "advice")
    assert all(f"ACTION: {action.upper()}" in advice for action, advice in advice_rows)
    assert len({action for action, _ in advice_rows}) > 2


@pytest.fixture
def crowded(spark, monkeypatch):
    """Build exact duplicates, near duplicates, a long similarity chain and isolated vectors.

    Tiles are configured to be smaller than the large duplicate clusters.
    """
    monkeypatch.setattr(tiles, "SHARD_ROWS", 16)
    monkeypatch.setattr(tiles, "LANE_ROWS", 64)
    rng, dim = np.random.default_rng(8), 64
    vectors = [make_unit_vector(0, dim)] * 100 + [make_unit_vector(0, dim, plane=3)] * 3
    vectors += list(make_unit_vector(0, dim, plane=1) + rng.normal(0, 0.02, (100, dim)))
    vectors += [make_unit_vector(15 * n, dim) for n in range(1, 20)] + list(
        rng.normal(size=(80, dim))
    )
    names = [f"v{n:03d}" for n in rng.permutation(len(vectors))]
    unit_vectors = {
        name: exact.normalize(np.float32(row).astype(float))
        for name, row in zip(names, vectors)
    }
    items = [(name, list(row)) for name, row in zip(names, vectors)] + [
        ("zero", [0.0] * dim)
    ]
    return make_df(spark, "id string, vector array<float>", items), dim, unit_vectors


def test_nearest_neighbour_recall_with_duplicate_clusters(crowded):
    items_df, dim, unit_vectors = crowded
    actual = values(
        neighbours.nearest_neighbours(items_df, dim, 5),
        "id",
        "rank",
        "neighbour",
        "score",
    )
    assert exact.compute_recall(actual, unit_vectors, unit_vectors, 5) >= 0.95


@pytest.mark.parametrize(
    "size, probes, level_centres",
    [
        (64, neighbours.PROBES, cells.LEVEL_CENTRES),
        (64, 1, 24),
        (6, 1, cells.LEVEL_CENTRES),
    ],
)
def test_neighbours_are_exact_when_cluster_spans_more_cells_than_are_probed(
    spark, monkeypatch, size, probes, level_centres
):
    monkeypatch.setattr(cells, "LEVEL_CENTRES", level_centres)
    rng = np.random.default_rng(3)
    cluster = rng.normal(0, 0.5, size) + rng.normal(size=(2500, size))
    vectors = {f"v{n:04d}": np.float32(row) for n, row in enumerate(cluster)}
    unit_vectors = {
        name: exact.normalize(row.astype(float)) for name, row in vectors.items()
    }
    items_df = make_df(spark, "id string, vector array<float>", list(vectors.items()))
    nearest_df = neighbours.nearest_neighbours(items_df, size, 5, probes)
    assert (
        exact.compute_recall(
            values(nearest_df, "id", "rank", "neighbour", "score"),
            unit_vectors,
            unit_vectors,
            5,
        )
        == 1
    )


def test_similar_pairs_and_groups_with_duplicate_clusters(crowded):
    items_df, dim, unit_vectors = crowded
    exact_pairs = set(exact.close_pairs(unit_vectors, 0.95))
    actual = values(
        neighbours.find_similar_pairs(items_df, dim, 0.95), "first", "second"
    )
    assert set(actual) <= exact_pairs and len(set(actual)) == len(actual) >= 0.99 * len(
        exact_pairs
    )
    groups = dict(
        values(neighbours.find_similar_groups(items_df, dim, 0.95), "id", "group")
    )
    assert groups == exact.find_connected_components(
        list(unit_vectors), list(exact_pairs)
    )


@pytest.mark.parametrize("level_centres", [cells.LEVEL_CENTRES, 24])
def test_recall_on_thousands_of_videos_with_one_and_two_cell_levels(
    spark, monkeypatch, level_centres
):
    monkeypatch.setattr(cells, "LEVEL_CENTRES", level_centres)
    rng, dim = np.random.default_rng(5), 64
    originals = rng.normal(size=(40, dim)).repeat(110, 0) + rng.normal(size=(4400, dim))
    # The last 200 near duplicates all derive from the same clip.
    near_duplicates = originals[np.r_[:400, [400] * 200]] + rng.normal(
        0, 0.25, (600, dim)
    )
    vectors = {
        f"v{n:04d}": np.float32(row)
        for n, row in enumerate([*originals, *near_duplicates])
    }
    unit_vectors = {
        name: exact.normalize(row.astype(float)) for name, row in vectors.items()
    }
    items_df = make_df(spark, "id string, vector array<float>", list(vectors.items()))
    nearest_df, groups = run_in_parallel(
        spark,
        lambda: neighbours.nearest_neighbours(items_df, dim, 5),
        lambda: dict(
            values(neighbours.find_similar_groups(items_df, dim, 0.95), "id", "group")
        ),
    )
    actual = values(nearest_df, "id", "rank", "neighbour", "score")
    assert exact.compute_recall(actual, unit_vectors, unit_vectors, 5) >= 0.95
    assert (
        np.mean(
            [groups[a] == groups[b] for a, b in exact.close_pairs(unit_vectors, 0.95)]
        )
        >= 0.99
    )
