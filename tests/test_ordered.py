"""Check sliced window operators and interval lookups against plain Python, with one hot key."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from reelmill.operators import ordered
from reelmill.operators.intervals import with_covering_intervals
from tests.building import make_df, values

pytestmark = pytest.mark.usefixtures("fragmented")

KEY, ORDER = ["key"], ["n"]


@pytest.fixture(params=[12, 400])
def series(request) -> list[tuple]:
    rng = random.Random(request.param)
    keys = ["hot"] * 6 + ["a", "z", None]
    return [(n, rng.choice(keys), rng.randrange(20)) for n in range(request.param)]


@pytest.fixture
def rows(spark, series):
    return make_df(spark, "n int, key string, amount int", series)


def collect_prefix_and_suffix_amounts(series: list[tuple]):
    """Yield (row number, preceding amounts, current and following amounts) within each group."""
    for n, key, _ in series:
        group = [(m, amount) for m, other_key, amount in series if other_key == key]
        yield n, [a for m, a in group if m < n], [a for m, a in group if m >= n]


def test_hot_key_is_split_across_slices(rows):
    sliced_df = ordered.partition_into_slices(rows, KEY, ORDER)
    assert len(set(values(sliced_df.filter(F.col("key") == "hot"), "_slice"))) >= 3


def test_lag_and_lead(rows, series):
    actual_df = ordered.with_lag_and_lead(rows, KEY, ORDER, F.col("amount"))
    expected = [
        (n, [None, *prefix][-1], [*suffix, None][1])
        for n, prefix, suffix in collect_prefix_and_suffix_amounts(series)
    ]
    assert values(actual_df, "n", "previous", "next") == expected


@pytest.mark.parametrize("count", [1, 5, 70])
def test_preceding_values_span_multiple_slices(rows, series, count):
    actual_df = ordered.with_preceding(rows, KEY, ORDER, F.col("amount"), count, "past")
    assert values(actual_df, "n", "past") == [
        (n, prefix[-count:])
        for n, prefix, _ in collect_prefix_and_suffix_amounts(series)
    ]


def test_running_totals(rows, series):
    actual_df = ordered.with_running_total(rows, KEY, ORDER, F.col("amount"))
    expected = [
        (n, sum(prefix), sum(prefix + suffix))
        for n, prefix, suffix in collect_prefix_and_suffix_amounts(series)
    ]
    assert values(actual_df, "n", "total_before", "total") == expected


def test_forward_fill_spans_all_null_slices(spark, series):
    sparse = [(n, key, n if n % 97 == 3 else None) for n, key, _ in series]
    df = make_df(spark, "n int, key string, amount int", sparse)
    expected = [
        (n, max(filter(None, prefix + suffix[:1]), default=None))
        for n, prefix, suffix in collect_prefix_and_suffix_amounts(sparse)
    ]
    assert (
        values(ordered.fill_forward(df, KEY, ORDER, "amount"), "n", "amount")
        == expected
    )


def test_medians(rows, series):
    ranks_df = ordered.rank_distinct_values(rows, KEY, "amount")
    actual_df = ranks_df.groupBy("key").agg(
        ordered.median_from_ranks("amount").alias("median")
    )
    expected = {
        key: statistics.median(a for _, k, a in series if k == key)
        for _, key, _ in series
    }
    assert dict(values(actual_df, "key", "median")) == expected


def test_as_of_join(spark, series):
    history = [(n, key, time) for n, key, time in series[::5] if time > 2]
    actual_df = ordered.as_of_join(
        make_df(spark, "n int, key string, time int", series),
        make_df(spark, "state int, key string, time int", history),
        "key",
        "time",
        "n",
        "state",
    )
    expected = [
        (
            n,
            max(
                ((t, s) for s, k, t in history if k == key and t <= time),
                default=(0, None),
            )[1],
        )
        for n, key, time in series
    ]
    assert values(actual_df, "n", "state") == expected


@pytest.mark.parametrize("list_limit", [0, 20, 1000])
def test_covering_intervals_with_list_and_block_strategies(spark, list_limit):
    rng = random.Random(3)
    keys = ["hot"] * 8 + ["a", "b"]
    events = [
        (n, rng.choice([*keys, "none"]), rng.randrange(-4, 90) / 2) for n in range(300)
    ]
    intervals = [
        (
            f"s{n}",
            rng.choice(keys),
            float(start := rng.randrange(40)),
            start + rng.randrange(-3, 40) / 2,
        )
        for n in range(120)
    ]
    actual_df = with_covering_intervals(
        make_df(spark, "n int, key string, at double", events),
        make_df(spark, "id string, key string, start double, end double", intervals),
        "key",
        list_limit,
    )
    expected = []
    for n, key, time in events:
        covering = [
            (-start, name)
            for name, k, start, end in intervals
            if k == key and start <= time < end
        ]
        expected.append((n, len(covering), min(covering, default=(0, None))[1]))
    assert values(actual_df, "n", "covering", "latest.id") == expected
