"""Tests for the helpers that run NumPy code on Arrow batches in Spark tasks."""

import numpy as np
import pyarrow as pa

from reelmill.operators import batches
from tests.building import values


def test_map_batches_preserves_all_rows_when_large_output_is_split(spark):
    def add_padding(batch: pa.RecordBatch) -> dict:
        return {
            "id": batch["id"],
            "filling": batches.pack_matrix(np.ones((batch.num_rows, 4096))),
        }

    wide_df = batches.map_batches(
        spark.range(0, 1000, 1, 2), add_padding, "id bigint, filling binary"
    )
    assert wide_df.selectExpr("sum(id)", "sum(length(filling))").first() == (
        499_500,
        32_768_000,
    )


def test_matrix_conversions_round_trip_after_slicing():
    matrix = np.arange(12.0).reshape(4, 3)
    assert np.array_equal(
        batches.unpack_matrix(batches.pack_matrix(matrix)[1:3], np.float64, 3),
        matrix[1:3],
    )
    assert np.array_equal(
        batches.list_array_to_matrix(batches.matrix_to_list_array(matrix)[1:3], 3),
        matrix[1:3],
    )


def test_merges_partial_aggregates_for_hot_key_across_batches(spark, fragmented):
    keys = np.where(np.arange(90) % 3 == 0, -1, np.arange(90) // 4)
    amounts = np.column_stack([np.ones(90), np.arange(90.0)])
    partials_df = spark.createDataFrame(
        pa.table({"key": keys, "partial": batches.pack_matrix(amounts)})
    )

    def finalize(group_keys: pa.Array, sums: np.ndarray) -> dict:
        return {"key": group_keys, "rows": sums[:, 0], "total": sums[:, 1]}

    schema = "key bigint, rows double, total double"
    merged_df = batches.merge_partial_aggregates(
        partials_df, 2, np.add, finalize, schema
    )
    expected = [(key, *amounts[keys == key].sum(axis=0)) for key in np.unique(keys)]
    assert values(merged_df, "key", "rows", "total") == expected
