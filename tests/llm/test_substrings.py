from collections import Counter

import numpy as np
import pytest

from reelmill.llm import substrings, suffix_trees
from tests.building import make_df
from tests.llm.samples import (
    make_documents,
    sort_by_repr,
    select_sorted,
    prose,
    run_cases,
    split_words,
)

PASSAGE = prose("passage", 60)
TEXTS = [
    None,
    "",
    " \t\n",
    f"Before.\n\n{PASSAGE}\nAfter  it.",
    PASSAGE.replace(" ", "\t") + " tail",
    prose("just short", 34) + " one",
    prose("just short", 34) + " two",
    "x " + prose("just long", 35),
    prose("just long", 35) + " y",
    prose("just long", 35).upper(),
    "a " * 35,
    "b " * 36,
    "tick tock " * 30,
    f"{prose('own', 40)} between {prose('own', 40)}",
    *["a short copy"] * 2,
    *[prose("copy", 50)] * 3,
    prose("long", 9000) + " " + PASSAGE,
    prose("long", 5000),
    *(f"{prose(n, 9)} {prose('hot', 40)} {prose(-n - 1, 3)}" for n in range(60)),
    *(prose(n, 120, vocabulary=2) for n in range(8)),
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (3, "an id used twice"), (0, None)]


def compute_expected_rows(min_words: int) -> list[tuple]:
    def make_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in ROWS for ngram in make_ngrams(split_words(text))
    )
    expected = []
    for doc_id, text in ROWS:
        words = split_words(text)
        repeat_starts = [
            i for i, ngram in enumerate(make_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_indices = {
            start + offset for start in repeat_starts for offset in range(min_words)
        }
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        expected.append((doc_id, len(words), len(removed_indices), retained_words))
    return sort_by_repr(expected)


@pytest.fixture(scope="module")
def results(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(substrings, "_LEAST_WAVE_BYTES", 700_000)
        return run_cases(
            spark,
            long=lambda s: substrings.remove_repeated_substrings(
                make_documents(s, ROWS), 35, group_size=200
            ),
            short=lambda s: substrings.remove_repeated_substrings(
                make_documents(s, ROWS), 9
            ),
            single=lambda s: substrings.remove_repeated_substrings(
                make_documents(s, ROWS), 1
            ),
            empty=lambda s: substrings.remove_repeated_substrings(
                make_documents(s, [])
            ),
        )


@pytest.mark.parametrize("case, min_words", [("long", 35), ("short", 9), ("single", 1)])
def test_removal_matches_brute_force_ngram_counts(results, case, min_words):
    rows = [row | {"kept": split_words(row["text"])} for row in results[case]]
    assert select_sorted(
        rows, "doc_id", "n_words", "n_removed", "kept"
    ) == compute_expected_rows(min_words)


def test_preserves_non_repeated_text_and_other_columns(results):
    rows = select_sorted(results["long"], "doc_id", "text", "spans", "a.b")
    assert (3, "Before.\n\nAfter  it.", [{"start": 1, "stop": 61}], "other") in rows
    assert [row[1] for row in rows if row[0] in (0, 1, 2)] == [None, None, "", " \t\n"]


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []


def test_subtree_branches_at_longest_common_prefix():
    leaves, lcp_lengths = suffix_trees.build_subtree(
        np.uint16([[2, 0, 0], [1, 5, 7], [1, 5, 6], [1, 5, 7]])
    )
    assert (leaves[0], set(leaves[1:3]), leaves[3]) == (2, {1, 3}, 0)
    assert lcp_lengths.tolist() == [2, 3, 0]


def test_partitioner_extends_only_frequent_prefixes(spark):
    passages = [
        (n, 0, np.uint64([7, 8, 100 + n, 200 + n]).tobytes()) for n in range(20)
    ]
    passages += [(n, 0, np.uint64([n, 8, 9, 10]).tobytes()) for n in range(20, 40)]
    passages_df = make_df(spark, "text_id bigint, start int, words binary", passages)
    partitioner = suffix_trees.build_prefix_partitioner(
        passages_df, depth=4, suffixes=40, group_size=20
    )
    assert {
        length: len(prefixes) for length, prefixes in partitioner.frequent.items()
    } == {1: 1, 2: 1, 4: 0}
