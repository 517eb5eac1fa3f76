"""Tests for deduplicating, joining and validating rows by key."""

import pytest
from pyspark.sql import functions as F

from reelmill.errors import DataError
from reelmill.operators import rows as keyed
from reelmill.session import run_in_parallel
from tests.building import make_df, values


@pytest.fixture
def rows(spark):
    data = [
        ("a", 2, "late"),
        ("a", 1, None),
        ("A", 3, "other"),
        (None, 4, "x"),
        (None, 5, "y"),
    ]
    return make_df(spark, "key string, n int, note string", data).repartition(3)


def test_deduplication_keeps_one_row_per_key_and_preserves_nulls(rows):
    first_df, last_df = (
        dedup(rows, ["key"], ["n"])
        for dedup in (keyed.first_per_key, keyed.last_per_key)
    )
    assert values(first_df, "key", "note") == [(None, "x"), ("A", "other"), ("a", None)]
    assert values(last_df, "key", "note") == [
        (None, "y"),
        ("A", "other"),
        ("a", "late"),
    ]


def test_null_join_key_never_matches(rows):
    flagged_df = keyed.flag_matches(rows, rows.filter("n in (1, 4)"), "key", "found")
    assert values(flagged_df.filter("found"), "n") == [1, 2]
    assert values(flagged_df.filter("not found"), "n") == [3, 4, 5]


@pytest.mark.parametrize("limit, is_broadcast", [(2, True), (1, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    rows, configure, monkeypatch, capsys, limit, is_broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(keyed, "BROADCAST_ROWS", limit)
    matched_df = keyed.semi_join(
        rows, keyed.checkpoint_and_count(rows.filter("key = 'a'")).keys("key")
    )
    matched_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert values(matched_df, "n") == [1, 2]


def test_repartition_for_compute_spreads_small_input_across_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    for tasks, expected in ((0, cores), (cores + 1, 2 * cores)):
        repartitioned_df = keyed.repartition_for_compute(
            spark.range(100 * cores, numPartitions=1), "id", tasks
        )
        assert (
            repartitioned_df.select(F.spark_partition_id()).distinct().count()
            == expected
        )


def test_constraint_violation_is_reported_with_examples(rows):
    keyed.require_no_violations(
        keyed.find_duplicate_keys(rows, ["n"]), "numbers are unique"
    )
    with pytest.raises(DataError, match="keys are unique.*'records': 2"):
        keyed.require_no_violations(
            keyed.find_duplicate_keys(rows, ["key"]), "keys are unique"
        )


def test_run_in_parallel_waits_for_all_steps_before_raising(spark, rows):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, lambda: finished.append(rows.count()))
    assert finished == [5]
