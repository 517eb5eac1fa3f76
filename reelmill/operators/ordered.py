"""Window functions for groups that are too large for one task.

A standard window sends an entire group to one task. Here rows are range-partitioned by group keys
and sort order, which splits a large group into consecutive slices of about equal size. The window
runs within each slice, and only a group's few boundary rows are brought together to propagate
values across slices. The result does not depend on the partition boundaries.

In all functions `order_by` must be unique within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmill.session import checkpoint

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def partition_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and add `_slice`. Call directly only to reuse slices across operations."""
    return with_slice_id(df.repartitionByRange(*keys, *order_by))


def with_slice_id(df: DataFrame) -> DataFrame:
    """Add `_slice` to rows that are already range-partitioned by group keys and sort order."""
    return df.withColumn("_slice", F.spark_partition_id())


def _build_slice_windows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return the sliced rows and per-group windows over each slice and over `_seam` rows."""
    sliced_df = (
        df if "_slice" in df.columns else partition_into_slices(df, keys, order_by)
    )
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    boundary_window = Window.partitionBy(
        F.when(~F.col("_seam"), F.col("_slice")), *keys
    ).orderBy(*order_by)
    return sliced_df, slice_window, boundary_window


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    count: int,
    output_col: str,
) -> DataFrame:
    """Collect `value` from up to `count` preceding rows, oldest first. It must not be null."""
    sliced_df, slice_window, boundary_window = _build_slice_windows(df, keys, order_by)
    is_slice_head = F.row_number().over(slice_window) <= count
    is_slice_tail = F.lead("_slice", count).over(slice_window).isNull()
    values = F.collect_list(value)
    windowed_df = sliced_df.withColumns(
        {
            output_col: values.over(slice_window.rowsBetween(-count, -1)),
            "_opens": is_slice_head,
            "_seam": is_slice_head | is_slice_tail,
        }
    )
    boundary_values = values.over(boundary_window.rowsBetween(-count, -1))
    result_df = windowed_df.withColumn(
        output_col,
        F.when(F.col("_opens"), boundary_values).otherwise(F.col(output_col)),
    )
    return result_df.select(*df.columns, output_col)


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add the lag and lead of `value` as `previous` and `next`, null at the group's boundaries."""
    sliced_df, slice_window, boundary_window = _build_slice_windows(df, keys, order_by)
    is_first_in_slice = F.lag("_slice").over(slice_window).isNull()
    is_last_in_slice = F.lead("_slice").over(slice_window).isNull()
    windowed_df = sliced_df.withColumns(
        {
            "previous": F.lag(value).over(slice_window),
            "next": F.lead(value).over(slice_window),
            "_opens": is_first_in_slice,
            "_closes": is_last_in_slice,
            "_seam": is_first_in_slice | is_last_in_slice,
        }
    )
    previous_value = F.when(
        F.col("_opens"), F.lag(value).over(boundary_window)
    ).otherwise(F.col("previous"))
    next_value = F.when(
        F.col("_closes"), F.lead(value).over(boundary_window)
    ).otherwise(F.col("next"))
    return windowed_df.select(
        *df.columns, previous_value.alias("previous"), next_value.alias("next")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add `total_before`, the sum of `amount` over the group's preceding rows, and its `total`.

    Only the first and last group in a slice can span other slices, so two subtotals per slice are
    accumulated across slices and joined back. Checkpointing ensures both steps see the same slices.
    """
    sliced_df, slice_window, _ = _build_slice_windows(df, keys, order_by)
    slice_columns = {
        "_group": F.struct(F.lit(0).alias("_any"), *keys),
        "_before": F.zeroifnull(
            F.sum(amount).over(slice_window.rowsBetween(*_PRECEDING_ROWS))
        ),
        "_subtotal": F.sum(amount).over(slice_window.rowsBetween(*_ALL_ROWS)),
    }
    windowed_df = checkpoint(sliced_df.withColumns(slice_columns))

    group_subtotal = F.struct("_group", "_subtotal")
    boundary_subtotals = F.array_distinct(
        F.array(F.min(group_subtotal), F.max(group_subtotal))
    ).alias("_ends")
    subtotals_df = (
        windowed_df.filter(F.col("_before") == 0)
        .groupBy("_slice")
        .agg(boundary_subtotals)
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    subtotal_sum = F.sum("_subtotal")
    offsets_df = subtotals_df.select("_slice", F.inline("_ends")).select(
        "_slice",
        "_group",
        subtotal_sum.over(group_window.rowsBetween(*_PRECEDING_ROWS)).alias("_offset"),
        subtotal_sum.over(group_window.rowsBetween(*_ALL_ROWS)).alias("_total"),
    )
    return windowed_df.join(
        F.broadcast(offsets_df), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        (F.zeroifnull("_offset") + F.col("_before")).alias("total_before"),
        F.coalesce("_total", "_subtotal").alias("total"),
    )


def fill_forward(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Forward-fill nulls in `value_col` with the group's most recent non-null value."""
    sliced_df, slice_window, boundary_window = _build_slice_windows(df, keys, order_by)
    last_non_null = F.last(value_col, ignorenulls=True)
    windowed_df = sliced_df.withColumns(
        {
            "_seam": F.row_number().over(slice_window) == 1,
            "_closing": last_non_null.over(slice_window.rowsBetween(*_ALL_ROWS)),
        }
    )
    initial_value = F.last("_closing", ignorenulls=True).over(
        boundary_window.rowsBetween(*_PRECEDING_ROWS)
    )
    propagated_df = windowed_df.withColumn("_opening", initial_value)
    filled_value = F.coalesce(
        last_non_null.over(slice_window), F.first("_opening").over(slice_window)
    )
    return propagated_df.withColumn(value_col, filled_value).select(*df.columns)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    key: str,
    time_col: str,
    row_id_col: str,
    history_id_col: str,
) -> DataFrame:
    """Join each row to the latest `history_df` row for its key at or before its `time_col`.

    Ties go to the highest `history_id_col`. Both sides are unioned into one sorted timeline, so
    the cost stays linear regardless of how many rows on each side share a key.
    """
    state_columns = [name for name in history_df.columns if name not in (key, time_col)]
    states_df = history_df.select(
        key,
        time_col,
        F.lit(False).alias("_asks"),
        F.col(history_id_col).alias("_id"),
        F.struct(*state_columns).alias("_state"),
    )
    left_df = df.withColumns({"_asks": F.lit(True), "_id": F.col(row_id_col)})
    timeline_df = left_df.unionByName(states_df, allowMissingColumns=True)
    filled_df = fill_forward(timeline_df, [key], [time_col, "_asks", "_id"], "_state")
    return filled_df.filter("_asks").select(*df.columns, "_state.*")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows equal to (`ties`) and below (`total_before`) each distinct value per group."""
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    return with_running_total(counts_df, keys, [value_col], F.col("ties"))


def median_from_ranks(value_col: str) -> Column:
    """Return an aggregate for the exact median over the output of `rank_distinct_values`."""

    def value_at(position: Column) -> Column:
        offset = position - F.col("total_before")
        contains_position = (offset >= 0) & (offset < F.col("ties"))
        return F.max(F.when(contains_position, F.col(value_col).cast("double")))

    total = F.col("total")
    return (value_at(F.shiftright(total - 1, 1)) + value_at(F.shiftright(total, 1))) / 2
