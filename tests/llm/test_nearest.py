import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.llm import nearest
from reelmill.llm.embeddings import normalize_rows
from reelmill.llm.hnsw import Graph
from tests.building import make_invalid_vectors
from tests.llm.samples import cosine_matrix, make_embeddings, select_sorted, run_cases

RNG = np.random.default_rng(0)
DENSE_CLUSTER = RNG.normal(size=24) + RNG.normal(0, 0.05, (300, 24))
VECTORS = np.vstack(
    [RNG.normal(size=(600, 24)), DENSE_CLUSTER, np.ones((100, 24))]
).tolist()
EDGE_CASE_ROWS = [
    *enumerate(make_invalid_vectors(24), start=2000),
    (None, VECTORS[0]),
    (7, VECTORS[7]),
]
SMALL_INPUT_ROWS = [(0, [1.0, 0.0]), (3, [0.0, 2.0]), (2, [0.0, -1.0])]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def build_and_search(session, rows, query_stride):
        vectors_df = make_embeddings(session, rows)
        index_dir = str(index_dirs.pop())
        nearest.GraphIndex.build(vectors_df).save(index_dir)
        queries_df = vectors_df.filter(
            (F.col("vec_id") % query_stride == 0) | (F.col("vec_id") > 1000)
        )
        return nearest.GraphIndex.load(session, index_dir).search(queries_df, 5)

    index_dirs = [tmp_path_factory.mktemp("index") for _ in range(3)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nearest, "_BLOCK_QUERIES", 20)
        return run_cases(
            spark,
            many=lambda s: build_and_search(
                s, [*enumerate(VECTORS), *EDGE_CASE_ROWS], 20
            ),
            few=lambda s: build_and_search(s, SMALL_INPUT_ROWS, 50),
            empty=lambda s: build_and_search(s, [], 1),
        )


def test_search_returns_exact_scores_with_high_recall(results):
    cosines = cosine_matrix(VECTORS)
    np.fill_diagonal(cosines, -2)
    rows = sorted(
        results["many"], key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )
    expected_ranks = [
        (query_id, rank) for query_id in range(0, 1000, 20) for rank in range(1, 6)
    ]
    assert [(row["query_id"], row["rank"]) for row in rows] == expected_ranks
    expected_scores = [cosines[row["query_id"], row["vec_id"]] for row in rows]
    assert [row["score"] for row in rows] == pytest.approx(expected_scores, abs=1e-14)
    fifth_best_scores = np.sort(cosines)[::20, -5].repeat(5)
    assert np.mean(expected_scores >= fifth_best_scores) >= 0.98


def test_breaks_ties_by_smallest_id_and_returns_all_candidates_when_fewer_than_k(
    results,
):
    tied_rows = [row for row in results["many"] if row["query_id"] == 900]
    assert select_sorted(tied_rows, "rank", "vec_id") == [
        (rank, 900 + rank) for rank in range(1, 6)
    ]
    assert select_sorted(results["few"], "rank", "vec_id", "score") == [
        (1, 2, 0.0),
        (2, 3, 0.0),
    ]
    assert results["empty"] == []


def test_recall_on_full_shard_of_random_vectors_after_serialization():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(8292, 64)))
    indexed_vectors = unit_vectors[:8192]
    queries = unit_vectors[8192:]
    neighbours, layer_sizes = Graph.build(
        indexed_vectors, links=16, effort=64, seed=0
    ).flat()
    assert len(layer_sizes) > 2 and layer_sizes == sorted(layer_sizes, reverse=True)
    actual = Graph.from_flat(indexed_vectors, neighbours, layer_sizes).search(
        queries, 5, effort=160
    )
    expected = np.argsort(-queries @ indexed_vectors.T)[:, :5]
    assert (actual[:, :, None] == expected[:, None, :]).any(axis=1).mean() >= 0.9
