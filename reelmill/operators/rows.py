"""Helpers for selecting, joining, deduplicating and validating rows by key."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.errors import DataError
from reelmill.session import checkpoint_with_metrics

SortOrder = Sequence[Column | str]

# Maximum row count for broadcasting a narrow DataFrame (id and numeric columns only).
BROADCAST_ROWS = 500_000


def union(frames: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Catalyst inlines a projected expression into each filter that it pushes down. A generator
    blocks this pushdown, so exploding a one-element array evaluates the expression once per row.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key by `order`. Each task shuffles at most one row per key."""
    return _one_per_key(rows, keys, order, F.min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key by `order`. Each task shuffles at most one row per key."""
    return _one_per_key(rows, keys, order, F.max_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in rows.columns if name not in keys))
    aggregated_df = rows.groupBy(*keys).agg(
        agg_fn(non_key_struct, F.struct(*order)).alias("_row")
    )
    return aggregated_df.select(*keys, "_row.*")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    count: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first `count` rows per key by `order`, ranked from 1.

    For counts up to 1,000, Spark applies the group limit both before and after the shuffle.
    """
    ranked_df = rows.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col(rank) <= count)


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as `records`."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("records"))
        .filter(F.col("records") > 1)
    )


def join_skewed(
    rows: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame that was aggregated by the join keys.

    Adaptive execution splits a skewed partition only when both sides come directly from a shuffle,
    which is not the case when the join reuses the aggregation's partitioning. Passing a key through
    a generator prevents that reuse, and costs nothing when `aggregated_df` can be broadcast.
    """
    return rows.join(
        evaluate_once(aggregated_df, keys[0], F.col(keys[0])), list(keys), how
    )


def flag_matches(
    rows: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` for whether `key` is in `lookup_df`, where it must be unique."""
    joined_df = join_skewed(
        rows, lookup_df.select(key, F.lit(True).alias(flag_col)), [key]
    )
    return joined_df.withColumn(flag_col, F.col(flag_col).isNotNull())


@dataclass(frozen=True)
class CountedRows:
    """Checkpointed `rows` and their exact `count`, used to decide whether to broadcast."""

    rows: DataFrame
    count: int

    def narrow(self, *columns: str) -> DataFrame:
        """Select the given id or numeric columns, with a broadcast hint if within the row limit."""
        selected_df = self.rows.select(*columns)
        return F.broadcast(selected_df) if self.count <= BROADCAST_ROWS else selected_df

    def keys(self, *columns: str) -> DataFrame:
        """Select keys for `semi_join`, deduplicated to avoid skew if too many to broadcast."""
        keys_df = self.narrow(*columns)
        return keys_df if self.count <= BROADCAST_ROWS else keys_df.distinct()


def checkpoint_and_count(rows: DataFrame) -> CountedRows:
    """Checkpoint and count rows in one pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, count=F.count("*"))
    return CountedRows(checkpointed_df, metrics["count"])


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame of id and numeric columns, adding a broadcast hint if it is small."""
    return checkpoint_and_count(narrow).narrow("*")


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that `rows` is shuffled regardless of its estimated size.

    Use this for rows from parsed payloads. Spark's estimate does not grow when a payload is parsed
    but shrinks when the parsed column is dropped, so gigabytes can be estimated as a few megabytes.
    """
    return rows.hint("merge")


def repartition_for_compute(
    rows: DataFrame, key: str, min_partitions: int
) -> DataFrame:
    """Repartition by a unique `key`, rounding `min_partitions` up to a multiple of the core count.

    Use this before compute-intensive stages. Adaptive execution sizes partitions by bytes, and
    would coalesce a model's entire input into a few tasks.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        num_cores * max(1, math.ceil(min_partitions / num_cores)), key
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join on all columns of `keys`. Broadcasting `keys` avoids shuffling `rows`."""
    return rows.join(keys, keys.columns, "left_semi")


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key`, assuming that rows with the same key are identical.

    Duplicates are detected from the key column alone. If few, only their rows are shuffled.
    """
    duplicate_keys = checkpoint_and_count(find_duplicate_keys(rows, [key]).select(key))
    if duplicate_keys.count > BROADCAST_ROWS:
        return rows.dropDuplicates([key])
    deduplicated_df = semi_join(rows, duplicate_keys.narrow(key)).dropDuplicates([key])
    return rows.join(duplicate_keys.narrow(key), key, "left_anti").unionByName(
        deduplicated_df
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `DataError` with a few example rows if `violations_df` is not empty."""
    examples = violations_df.take(3)
    if examples:
        raise DataError(f"{message}, for example {[row.asDict() for row in examples]}")
