"""Point-in-interval range joins that avoid a per-key cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ordered import with_running_total
from reelmill.operators.rows import join_skewed
from reelmill.session import checkpoint

LIST_LIMIT = 256


def with_covering_intervals(
    points: DataFrame, intervals: DataFrame, key: str, list_limit: int = LIST_LIMIT
) -> DataFrame:
    """Add the number of same-key intervals `covering` each time point, and the `latest` of them.

    Args:
        points: Rows with `key` and the time `at`.
        intervals: Rows with `key`, `id`, `start` and `end`; each covers start <= at < end.
        list_limit: Maximum intervals per key for a list scan. Keys with more use a segment tree.

    `latest` is the (id, start, end) of the covering interval with the greatest start, with ties
    broken by lowest id. It is null if no interval covers the point.
    """
    sortable_span = F.struct((-F.col("start")).alias("order"), "id", "start", "end")
    spans = intervals.filter(F.col("start") < F.col("end")).select(
        key, sortable_span.alias("span")
    )
    hot_keys = checkpoint(
        spans.groupBy(key).count().filter(F.col("count") > list_limit).select(key)
    )
    if hot_keys.isEmpty():
        return _match_by_list(points, spans, key)
    regular_dfs = [df.join(hot_keys, key, "left_anti") for df in (points, spans)]
    skewed_dfs = [df.join(hot_keys, key, "left_semi") for df in (points, spans)]
    return _match_by_list(*regular_dfs, key).unionByName(
        _match_by_segment_tree(*skewed_dfs, key)
    )


def _match_by_list(points: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    span_lists = spans.groupBy(key).agg(F.collect_list("span").alias("spans"))
    matches = F.filter(
        "spans", lambda s: (s["start"] <= F.col("at")) & (F.col("at") < s["end"])
    )
    joined = join_skewed(points, span_lists, [key]).withColumn("hits", matches)
    return _select_coverage_columns(
        joined, points, F.array_size("hits"), F.array_min("hits")
    )


def _match_by_segment_tree(points: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Match points to intervals using a segment tree implemented as two aggregations.

    Each key's distinct times are indexed in order. An interval then decomposes into a few aligned
    blocks of 2^level positions, and a point falls in one block per level. Aggregating intervals
    per block and then blocks per point takes O(n log n) rows instead of O(n^2).
    """
    query_times = points.select(key, "at").distinct()
    endpoints = spans.select(
        key, F.explode(F.array("span.start", "span.end")).alias("at")
    )
    numbered = with_running_total(
        query_times.union(endpoints).distinct(), [key], ["at"], F.lit(1)
    )
    positions = checkpoint(numbered.withColumnRenamed("total_before", "place"))

    def with_position(df: DataFrame, time_col: str, output_col: str) -> DataFrame:
        lookup = positions.select(key, "at", F.col("place").alias(output_col))
        return join_skewed(
            df.withColumn("at", F.col(time_col)), lookup, [key, "at"], "inner"
        )

    ranges = with_position(
        with_position(spans, "span.start", "low"), "span.end", "high"
    )
    start = F.expr("shiftright(low - 1, level) + 1")
    stop = F.expr("shiftright(high, level)")
    boundary_blocks = F.array(
        F.when(start.bitwiseAND(1) == 1, start),
        F.when(stop.bitwiseAND(1) == 1, stop - 1),
    )
    blocks = (
        ranges.withColumn("level", _explode_levels(F.col("high") - F.col("low")))
        .filter(start < stop)
        .withColumn("block", F.explode(F.array_compact(boundary_blocks)))
        .groupBy(key, "level", "block")
        .agg(F.count("*").alias("spans"), F.min("span").alias("span"))
    )
    paths = (
        query_times.join(positions, [key, "at"])
        .withColumn("level", _explode_levels(F.col("total")))
        .withColumn("block", F.expr("shiftright(place, level)"))
    )
    coverage = (
        join_skewed(paths, blocks, [key, "level", "block"], "inner")
        .groupBy(key, "at")
        .agg(F.sum("spans").alias("spans"), F.min("span").alias("span"))
    )
    return _select_coverage_columns(
        join_skewed(points, coverage, [key, "at"]),
        points,
        F.col("spans"),
        F.col("span"),
    )


def _explode_levels(num_positions: Column) -> Column:
    """Generate one row per tree level whose block size is at most `num_positions`."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(num_positions)) - 1))


def _select_coverage_columns(
    joined: DataFrame, points: DataFrame, match_count: Column, latest_span: Column
) -> DataFrame:
    return joined.select(
        *points.columns,
        F.zeroifnull(match_count).cast("bigint").alias("covering"),
        latest_span.dropFields("order").alias("latest"),
    )
