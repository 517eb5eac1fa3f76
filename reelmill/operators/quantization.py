"""Scalar quantization of vectors to int8, and candidate search over the quantized vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    coalesce_batches,
    map_batches,
    map_partitions,
    pack_matrix,
    get_schema_string,
    matrix_to_list_array,
    unpack_matrix,
)
from reelmill.operators.ordered import with_running_total
from reelmill.operators.rows import join_skewed, top_n_per_key
from reelmill.operators.search import (
    POINT_BLOCK,
    SharedRequests,
    kth_best_scores,
    gather_masked_pairs,
    request_unit_vectors,
)
from reelmill.operators.vectors import (
    payload_columns,
    unit_vectors,
    filter_usable_points,
)
from reelmill.session import checkpoint

LEVELS = 255
MIN_CODE = -128

# Size of the quantile summary for each batch, and then each task. This bounds the rank error.
_SUMMARY_VALUES = 4096
# Error margin of an approximate score, in standard deviations of the quantization error.
_DEVIATIONS = 4.0


def component_bounds(
    points: DataFrame, size: int, coverage: float
) -> tuple[float, float]:
    """Return the bounds that contain the fraction `coverage` of all unit-vector components.

    Each bound is an observed component, with a quantile rank error of at most 1/2048.
    """

    def summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sorted_components = (
            np.sort(unit_vectors(batch["vector"], size).units, None)
            for batch in batches
        )
        batch_summaries = [
            _compress_quantile_summary(values, np.ones(len(values), np.int64))
            for values in sorted_components
        ]
        if batch_summaries:
            merged = pa.concat_tables(map(pa.table, batch_summaries)).sort_by("value")
            yield _compress_quantile_summary(
                merged["value"].to_numpy(), merged["weight"].to_numpy()
            )

    summaries_df = map_partitions(
        points.select("vector"), summarise_partition, "value double, weight bigint"
    )
    weights_df = summaries_df.groupBy("value").agg(F.sum("weight").alias("weight"))
    ranked_df = with_running_total(weights_df, [], ["value"], F.col("weight"))
    fraction_below = F.col("total_before") / F.col("total")
    quantiles = ((1 - coverage) / 2, (1 + coverage) / 2)
    low, high = ranked_df.agg(
        *(F.max(F.when(fraction_below <= q, F.col("value"))) for q in quantiles)
    ).first()
    return (0.0, 0.0) if low is None else (low, high)


def _compress_quantile_summary(values: np.ndarray, weights: np.ndarray) -> Columns:
    """Split sorted values into equal-weight bins, each represented by its median."""
    bin_edges = np.unique(
        np.linspace(0, weights.sum(), _SUMMARY_VALUES + 1).astype(np.int64)
    )
    median_indices = np.searchsorted(
        np.cumsum(weights), (bin_edges[:-1] + bin_edges[1:]) // 2, side="right"
    )
    return {"value": values[median_indices], "weight": np.diff(bin_edges)}


def quantize(points: DataFrame, size: int, low: float, high: float) -> DataFrame:
    """Replace usable vectors with `codes`, bounds `lo` and `hi`, and the quantization `error` norm.

    The codes are signed bytes; code c decodes to lo + (c + 128) * (hi - lo) / 255.
    """
    step = (high - low) / LEVELS

    def quantize_batch(batch: pa.RecordBatch) -> Columns:
        payload, units = filter_usable_points(batch, size)
        levels = np.rint((np.clip(units, low, high) - low) / (step or 1.0))
        errors = levels * step + low - units
        return batch_to_columns(payload) | {
            "codes": pack_matrix((levels + MIN_CODE).astype(np.int8)),
            "error": np.sqrt(np.vecdot(errors, errors)),
        }

    schema = (
        get_schema_string(points, *payload_columns(points))
        + ", codes binary, error double"
    )
    return map_batches(points, quantize_batch, schema).withColumns(
        {"lo": F.lit(low), "hi": F.lit(high)}
    )


def codes_as_arrays(quantized_df: DataFrame, size: int) -> DataFrame:
    """Unpack the binary `codes` into an integer array, returned as the last column."""

    def unpack_codes(batch: pa.RecordBatch) -> Columns:
        return batch_to_columns(batch) | {
            "codes": matrix_to_list_array(unpack_matrix(batch["codes"], np.int8, size))
        }

    passthrough_schema = get_schema_string(
        quantized_df, *quantized_df.drop("codes").columns
    )
    return map_batches(
        quantized_df, unpack_codes, passthrough_schema + ", codes array<tinyint>"
    )


def select_candidates(
    quantized_df: DataFrame, requests: DataFrame, size: int, count: int
) -> DataFrame:
    """Return the ids of points that may be in a request's top `count`, based on their codes.

    The number of candidates is not fixed. Each approximate score has bounds derived from the
    quantization error. A point is pruned only if `count` lower bounds exceed its upper bound.
    """
    shared_requests = SharedRequests.write(requests)

    def find_partition_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        thresholds = {}
        for batch in coalesce_batches(batches, POINT_BLOCK):
            for block_index, request_block in enumerate(shared_requests.blocks()):
                lower_bounds, upper_bounds = _score_bounds(
                    batch, request_unit_vectors(request_block, size).astype(np.float32)
                )
                thresholds[block_index] = np.maximum(
                    thresholds.get(block_index, -np.inf),
                    kth_best_scores(lower_bounds, count),
                )
                point_ids = batch.select(["id"])
                request_ids = request_block["request_id"].to_numpy()
                candidate_mask = upper_bounds >= thresholds[block_index]
                yield gather_masked_pairs(
                    point_ids,
                    request_ids,
                    candidate_mask,
                    floor=lower_bounds,
                    ceiling=upper_bounds,
                )

    codes_df = quantized_df.select("id", "codes", "lo", "hi", "error")
    schema = "id string, request_id bigint, floor double, ceiling double"
    candidates_df = checkpoint(
        map_partitions(codes_df, find_partition_candidates, schema)
    )
    top_candidates_df = top_n_per_key(
        candidates_df, ["request_id"], [F.desc("floor")], count
    )
    thresholds_df = top_candidates_df.groupBy("request_id").agg(
        F.min("floor").alias("bar")
    )
    filtered_df = join_skewed(candidates_df, thresholds_df, ["request_id"]).filter(
        F.col("ceiling") >= F.col("bar")
    )
    return filtered_df.select("id").distinct()


def _score_bounds(
    batch: pa.RecordBatch, query_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate lower and upper cosine similarity bounds for each quantized point and request."""
    size = query_vectors.shape[1]
    low, high, error = (
        batch[name].to_numpy()[:, None] for name in ("lo", "hi", "error")
    )
    levels = unpack_matrix(batch["codes"], np.int8, size).astype(np.float32) - MIN_CODE
    approx_scores = levels @ query_vectors.T * (
        high - low
    ) / LEVELS + low * query_vectors.sum(axis=1)
    margin = _DEVIATIONS * error / np.sqrt(size) + 1e-5
    return approx_scores - margin, approx_scores + margin
