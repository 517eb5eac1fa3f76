from collections import Counter

import pytest

from reelmill.errors import DataError
from reelmill.llm.mixing import (
    Budget,
    assign_schedules_round_robin,
    mix,
    plan_curriculum,
)
from tests.building import make_df
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    make_documents,
    select_sorted,
    prose,
    run_cases,
)

# The sources have weights 5, 2, 1, 5 and 2, and word counts 100, 300, 1000, 0 and 600.
ROWS = [
    *((n, prose(n, 10), "B") for n in range(10)),
    *[(10, prose("same row", 10), "a")] * 30,
    *((n, prose(n, 10), "b") for n in range(100, 200)),
    *[(20, None, "é"), (21, " ", "é")],
    *((None, prose(n, 20), None) for n in range(30)),
]
SCHEDULES = [(4, 6), (2, 2), (2, 0)]
BUDGET = Budget(volume=1.5, max_epochs=2)

BALANCED_ROWS = [(n, prose(n, 10), "xyz"[n % 3]) for n in range(600)]
CURVES = [("x", [2.0, 1.0, 0.0]), ("y", [0.0, 1.0, 2.0])]


def run_with_cycled_schedules(transform, spark, rows):
    docs_df = make_documents(spark, rows)
    return transform(docs_df, assign_schedules_round_robin(docs_df, SCHEDULES), BUDGET)


def plan_from_curves(spark, curves):
    schedules_df = make_df(spark, "source string, weights array<double>", curves)
    return plan_curriculum(
        make_documents(spark, BALANCED_ROWS), schedules_df, Budget(volume=2 / 3)
    )


@pytest.fixture(scope="module")
def results(spark):
    return run_cases(
        spark,
        plan=lambda s: run_with_cycled_schedules(plan_curriculum, s, ROWS),
        mixed=lambda s: run_with_cycled_schedules(mix, s, ROWS[::-1]),
        curves=lambda s: plan_from_curves(s, CURVES),
        long=lambda s: run_with_cycled_schedules(
            plan_curriculum, s, [(1, prose(1, 100_000), "a"), (2, "b", "a")]
        ),
        empty=lambda s: run_with_cycled_schedules(mix, s, []),
    )


def test_redistributes_source_shortfall_by_weight(results):
    targets = {row["source"]: row["target"] for row in results["plan"]}
    assert targets == pytest.approx({"B": 200, "a": 600, "b": 1000, "é": 0, None: 1200})
    words_by_source = Counter()
    for row in results["plan"]:
        assert len(row["positions"]) <= 2
        words_by_source[row["source"]] += row["size"] * len(row["positions"])
    assert words_by_source == pytest.approx(targets)
    assert len(results["plan"]) == len(ROWS)


def test_mix_orders_rows_by_position_and_preserves_columns(results):
    occurrences = [
        (pos, r["row_key"], r["doc_id"])
        for r in results["plan"]
        for pos in r["positions"]
    ]
    assert [row["doc_id"] for row in results["mixed"]] == [
        occurrence[2] for occurrence in sorted(occurrences)
    ]
    assert list(results["mixed"][0]) == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
    ]


@pytest.mark.parametrize("progress", [0.1, 0.25, 0.5, 0.8, 1.0])
def test_cumulative_words_per_source_match_schedule_integral(results, progress):
    words_by_source = Counter()
    for row in results["curves"]:
        words_by_source[row["source"]] += sum(
            10 for pos in row["positions"] if pos <= 4000 * progress
        )
    expected = {
        "x": 2000 * (2 * progress - progress**2),
        "y": 2000 * progress**2,
        "z": 0,
    }
    assert words_by_source == pytest.approx(expected, abs=5.001)


def test_long_document_is_not_split(results):
    assert select_sorted(results["long"], "size", "target") == [
        (1, 150001.5),
        (100_000, 150001.5),
    ]
    assert results["empty"] == []


@pytest.mark.parametrize(
    "bad", [("y", [1, -1, 1]), ("y", [1, 1]), CURVES[0], ("y", None)]
)
def test_rejects_invalid_schedules(spark, bad):
    with pytest.raises(DataError, match="one schedule of 3 weights"):
        plan_from_curves(spark, [CURVES[0], bad])
