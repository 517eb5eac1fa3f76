import random
from itertools import combinations

import numpy as np
import pytest

from reelmill.llm.minhash import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelmill.llm.set_links import link_within_buckets
from reelmill.llm.staging import materialize
from tests import exact
from tests.building import make_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents,
    sort_by_repr,
    lower_ascii,
    select_sorted,
    prose,
    run_cases,
    split_words,
)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}.{edit_index}"
    return " ".join(words)


CHAIN_WORDS = prose("chain", 200).split()
TEXTS = [
    *[None, None, "", " \n"],
    *["Tiny text", "tiny\tTEXT", "text tiny", "É", "é"],
    # Jaccard similarities of 30/40 and 29/40: exactly at the threshold and just below it.
    *[prose("in", 44), prose("in", 34), prose("out", 44), prose("out", 33)],
    *[prose("long", 30_000), prose("long", 29_000)],
    *[prose("copy", 50)] * 30,
    *(" ".join(CHAIN_WORDS[start : start + 80]) for start in range(0, 120, 8)),
    *(apply_random_edits(prose("crowd", 150), seed, seed % 8) for seed in range(70)),
    *(f"{prose('boilerplate', 60)} {prose(n, 25)}" for n in range(40)),
]
ROWS = [*enumerate(TEXTS), (4, TEXTS[4])]


def make_shingles(text: str | None) -> set[tuple]:
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def cluster_similar_sets(sets: list[set]) -> dict[int, int]:
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)
    ]
    return exact.find_connected_components(list(range(len(sets))), edges)


EXPECTED_CLUSTERS = cluster_similar_sets(list(map(make_shingles, TEXTS)))
HOT_BUCKET_SETS = [
    set(random.Random(n).sample(range(14), 5 + n % 6)) for n in range(80)
]


def link_one_bucket(spark):
    rows = [
        (text_id, list(items), len(items), [0], 1)
        for text_id, items in enumerate(HOT_BUCKET_SETS)
    ]
    schema = (
        "text_id long, items array<long>, size long, buckets array<long>, company long"
    )
    return link_within_buckets(make_df(spark, schema, rows), 75, materialize)


@pytest.fixture(scope="module")
def results(spark):
    return run_cases(
        spark,
        groups=lambda s: find_near_duplicates(make_documents(s, ROWS)),
        survivors=lambda s: drop_near_duplicates(make_documents(s, ROWS)),
        no_ids=lambda s: find_near_duplicates(
            make_documents(s, [(None, "a"), (7, "A"), (None, "b")])
        ),
        empty=lambda s: find_near_duplicates(make_documents(s, [])),
        one_bucket=link_one_bucket,
    )


def test_clusters_match_brute_force(results):
    expected = [
        (n, len(make_shingles(text)), EXPECTED_CLUSTERS[n], EXPECTED_CLUSTERS[n] == n)
        for n, text in ROWS
    ]
    actual = select_sorted(
        results["groups"], "doc_id", "n_shingles", "component_id", "kept"
    )
    assert actual == sort_by_repr(expected)
    assert (EXPECTED_CLUSTERS[10], EXPECTED_CLUSTERS[12]) == (9, 12)


def test_keeps_one_row_per_cluster_with_all_columns(results):
    expected = [(doc_id, TEXTS[doc_id]) for doc_id in set(EXPECTED_CLUSTERS.values())]
    assert select_sorted(results["survivors"], "doc_id", "text") == sort_by_repr(
        expected
    )
    assert {
        row[name] for row in results["survivors"] for name in CONFLICTING_COLUMNS
    } == {"other"}


def test_hot_bucket_clusters_match_brute_force(results):
    expected = [
        pair
        for pair in cluster_similar_sets(HOT_BUCKET_SETS).items()
        if pair[0] != pair[1]
    ]
    assert select_sorted(results["one_bucket"], "text_id", "group") == sort_by_repr(
        expected
    )
    assert len({cluster_id for _, cluster_id in expected}) > 3


def test_handles_null_ids_and_empty_input(results):
    actual = select_sorted(results["no_ids"], "doc_id", "component_id", "kept")
    assert actual == [(7, 7, True), (None, 7, False), (None, None, True)]
    assert results["empty"] == []


def test_signature_agreement_approximates_jaccard_similarity():
    compute_signature = CirculantMinHash(bands=500).signer()
    items = np.random.default_rng(0).integers(0, 2**63, 6000).astype(np.uint64)
    assert (
        compute_signature(items[:4500]) == compute_signature(items[1500:])
    ).mean() == pytest.approx(0.5, abs=0.04)
