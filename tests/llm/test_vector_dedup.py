import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm.direction_codes import DirectionCodes, cosines_to_angles
from reelmill.llm.embeddings import normalize_rows
from reelmill.llm.forest import Forest
from reelmill.llm.vector_dedup import find_near_duplicate_vectors
from tests import exact
from tests.building import make_unit_vector, make_invalid_vectors
from tests.llm.samples import (
    cosine_matrix,
    make_embeddings,
    sort_by_repr,
    select_sorted,
    run_cases,
)

SIZE, RANDOM = 32, np.random.default_rng(0)
VECTORS = np.vstack(
    [
        RANDOM.normal(size=(100, SIZE)),
        [make_unit_vector(0, SIZE, plane=1)] * 40,
        make_unit_vector(0, SIZE, plane=1) + RANDOM.normal(0, 0.015, (150, SIZE)),
        make_unit_vector(25, SIZE, plane=1) + RANDOM.normal(0, 0.015, (30, SIZE)),
        make_unit_vector(0, SIZE, plane=2) + RANDOM.normal(0, 0.06, (40, SIZE)),
        [make_unit_vector(25.8 * n, SIZE) for n in range(8)],
        [make_unit_vector(25.9 * n, SIZE, plane=3) for n in range(4)],
    ]
).tolist()
INVALID_ROWS = list(enumerate(make_invalid_vectors(SIZE) * 2, start=1000))
EDGE_CASE_ROWS = [
    (None, [1.0, 0.0]),
    (4, [2.0, 0.0]),
    (4, [2.0, 0.0]),
    (None, [0.0, 1.0]),
]
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_borderline_pairs(threshold: float) -> list[tuple]:
    """Build 40 vector pairs with cosine similarity alternately 1e-6 above and below `threshold`."""
    anchors, orthogonal = np.random.default_rng(2).normal(size=(2, 40, SIZE))
    anchors = normalize_rows(anchors)
    cosine = threshold + np.resize([[1e-6], [-1e-6]], (40, 1))
    orthogonal = normalize_rows(
        orthogonal - np.vecdot(orthogonal, anchors)[:, None] * anchors
    )
    neighbours = cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
    return list(enumerate(np.vstack([anchors, neighbours]).tolist()))


@pytest.fixture(scope="module")
def results(spark):
    rows = [*enumerate(VECTORS), *INVALID_ROWS]
    return run_cases(
        spark,
        mixed=lambda s: find_near_duplicate_vectors(
            make_embeddings(s, rows), 0.9, 1e-6, leaf_size=25
        ),
        wide=lambda s: find_near_duplicate_vectors(
            make_embeddings(s, make_borderline_pairs(0.9))
        ),
        narrow=lambda s: find_near_duplicate_vectors(
            make_embeddings(s, make_borderline_pairs(0.999)), 0.999
        ),
        odd=lambda s: find_near_duplicate_vectors(make_embeddings(s, EDGE_CASE_ROWS)),
        empty=lambda s: find_near_duplicate_vectors(make_embeddings(s, [])),
    )


def test_link_counts_and_clusters_match_brute_force(results):
    adjacency = cosine_matrix(VECTORS) >= 0.9
    clusters = exact.find_connected_components(
        list(range(len(VECTORS))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, cluster_id, cluster_id == n)
        for n, cluster_id in clusters.items()
    ]
    expected += [(n, 0, n, True) for n, _ in INVALID_ROWS]
    assert select_sorted(results["mixed"], *RESULT_COLUMNS) == sort_by_repr(expected)


@pytest.mark.parametrize("case", ["wide", "narrow"])
def test_pairs_within_quantization_error_of_threshold_are_compared_exactly(
    results, case
):
    expected = [(n, 1 - n % 2) for n in range(80)]
    assert select_sorted(results[case], "vec_id", "n_links") == sort_by_repr(expected)


@pytest.mark.parametrize("angle, code_bytes", [(0.45, SIZE), (0.05, 2 * SIZE)])
def test_angular_quantization_error_is_within_bounds(angle, code_bytes):
    unit_vectors = normalize_rows(np.array(VECTORS))
    quantizer = DirectionCodes(SIZE, angle)
    encoded = pa.table(quantizer.encode(unit_vectors))
    decoded, error_bounds = quantizer.decode(encoded)
    errors = np.abs(
        cosines_to_angles(decoded @ decoded.T)
        - cosines_to_angles(unit_vectors @ unit_vectors.T)
    )
    assert (
        errors <= error_bounds[:, None] + error_bounds
    ).all() and error_bounds.max() < angle / 20
    assert len(encoded["code"][0].as_py()) == code_bytes


def test_handles_null_ids_duplicate_rows_and_empty_input(results):
    expected = [
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 0, None, True),
        (None, 2, 4, False),
    ]
    assert select_sorted(results["odd"], *RESULT_COLUMNS) == expected
    assert results["empty"] == []


def test_deep_forest_meets_target_miss_rate_at_threshold():
    anchors = normalize_rows(RANDOM.normal(size=(2000, SIZE)))
    noise = RANDOM.normal(size=(2000, SIZE))
    neighbours = 0.9 * anchors + 0.19**0.5 * normalize_rows(
        noise - np.vecdot(noise, anchors)[:, None] * anchors
    )
    forest = Forest.sized(10**6, threshold=0.9, miss_rate=0.02, leaf_size=1000)
    anchor_leaves, neighbour_leaves = (
        set(zip(*forest.leaves(vectors))) for vectors in (anchors, neighbours)
    )
    assert len({row for row, _ in anchor_leaves & neighbour_leaves}) >= 0.97 * 2000
    assert len(anchor_leaves) > 1.5 * forest.trees * 2000


def test_tree_batches_match_forest_leaves_with_bounded_replication():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(500, SIZE)))
    forest = Forest(trees=11, depth=7)
    leaves_by_batch = [
        list(zip(*tree_batch.leaves(unit_vectors)))
        for tree_batch in forest.groves(copies=4)
    ]
    assert sorted(sum(leaves_by_batch, [])) == sorted(zip(*forest.leaves(unit_vectors)))
    assert max(map(len, leaves_by_batch)) <= 4 * len(unit_vectors)
    assert [
        tree_batch.trees for tree_batch in Forest(trees=3, depth=30).groves(copies=4)
    ] == [1, 1, 1]
