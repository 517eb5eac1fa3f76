"""Exact cosine similarity search in one scan, for any number of requests.

Requests are written once to shared storage. Each task reads them in blocks and scores every block
against the points in its partition. The collection is therefore read once and never shuffled,
and no request is collected to the driver.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    coalesce_batches,
    map_partitions,
    get_schema_string,
)
from reelmill.operators.rows import top_n_per_key
from reelmill.operators.vectors import (
    UsablePoints,
    payload_columns,
    unit_vectors,
    filter_usable_points,
)
from reelmill.session import new_scratch_path

# Number of requests and points that a task compares at a time, producing 16 to 32 MB of scores.
REQUEST_BLOCK = 1024
POINT_BLOCK = 2048

# Exceeds the floating-point difference between matrix products of the same two unit vectors.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SharedRequests:
    """Requests staged as Parquet `files` on shared storage, which PyArrow must be able to read."""

    files: tuple[str, ...]
    count: int

    @classmethod
    def write(cls, requests: DataFrame) -> "SharedRequests":
        spark = requests.sparkSession
        observation = Observation()
        scratch_path = new_scratch_path(spark, "requests")
        requests.observe(observation, F.count("*").alias("count")).write.parquet(
            scratch_path
        )
        files = spark.read.schema(requests.schema).parquet(scratch_path).inputFiles()
        return cls(tuple(sorted(files)), observation.get["count"])

    def blocks(self, *columns: str) -> Iterator[pa.RecordBatch]:
        """Yield request batches in a fixed order, optionally only `columns`. For use in tasks."""
        for uri in self.files:
            filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                selected_columns = list(columns) or None
                yield from file.iter_batches(
                    REQUEST_BLOCK, columns=selected_columns, use_threads=False
                )


def map_point_blocks(
    points: DataFrame,
    size: int,
    block_fn: Callable[[UsablePoints], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `block_fn` to each block of usable points."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, POINT_BLOCK):
            if len((usable_points := filter_usable_points(batch, size)).units):
                yield from block_fn(usable_points)

    return map_partitions(points, process_partition, schema)


def request_unit_vectors(
    request_block: pa.RecordBatch, size: int, column: str = "vector"
) -> np.ndarray:
    """Return one unit vector per request. Unusable vectors become all NaN and match nothing."""
    usable_mask, units, _ = unit_vectors(request_block[column], size)
    matrix = np.full((request_block.num_rows, size), np.nan)
    matrix[usable_mask] = units
    return matrix


def exact_scores(
    units: np.ndarray, wanted: np.ndarray, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each candidate (point, request) pair, and NaN elsewhere.

    A matrix product is fast enough to select candidates, but its rounding depends on row position.
    Scoring each pair separately ensures that identical vectors get identical scores.
    """
    scores = np.full(candidate_mask.shape, np.nan)
    pairs = np.argwhere(candidate_mask)
    for rows, columns in (
        chunk.T for chunk in np.array_split(pairs, 1 + len(pairs) // POINT_BLOCK)
    ):
        scores[rows, columns] = np.vecdot(units[rows], wanted[columns])
    return scores


def kth_best_scores(scores: np.ndarray, count: int) -> np.ndarray:
    """Return each column's `count`-th highest score, or -inf if it has fewer. NaN is ignored."""
    if len(scores) < count:
        return np.full(scores.shape[1], -np.inf)
    column_scores = np.fmax(scores.T, -np.inf, order="C")
    return np.partition(column_scores, -count, axis=1)[:, -count]


def top_k_row_mask(scores: np.ndarray, row_ids: pa.Array, count: int) -> np.ndarray:
    """Return a mask of each column's top `count` non-NaN scores, breaking ties by lowest id."""
    thresholds = kth_best_scores(scores, count)
    mask = scores >= thresholds
    excess_counts = mask.sum(axis=0) - count
    for column in np.flatnonzero(excess_counts > 0):
        tied_rows = np.flatnonzero(scores[:, column] == thresholds[column])
        sorted_ties = tied_rows[pc.sort_indices(row_ids.take(tied_rows)).to_numpy()]
        mask[sorted_ties[-excess_counts[column] :], column] = False
    return mask


def text_equality_mask(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the pairwise equality mask of two string arrays. Nulls never match."""
    distinct_values = pc.unique(right).drop_null()
    left_codes = pc.index_in(left, distinct_values).fill_null(-1).to_numpy()
    return (
        left_codes[:, None]
        == pc.index_in(right, distinct_values).fill_null(-2).to_numpy()
    )


def gather_masked_pairs(
    payload: pa.RecordBatch,
    request_ids: np.ndarray,
    mask: np.ndarray,
    **matrices: np.ndarray,
) -> Columns:
    """Return one row per (point, request) pair set in `mask`, with its value from each matrix."""
    point_indices, request_indices = np.nonzero(mask)
    value_columns = {
        name: matrix[point_indices, request_indices]
        for name, matrix in matrices.items()
    }
    return (
        batch_to_columns(payload.take(point_indices))
        | {"request_id": request_ids[request_indices]}
        | value_columns
    )


def channel_filter_mask(
    payload: pa.RecordBatch, request_block: pa.RecordBatch
) -> np.ndarray:
    """Return a mask of the points that pass each request's channel filter."""
    requested_channels = request_block["channel_id"]
    is_unfiltered = requested_channels.is_null().to_numpy(zero_copy_only=False)
    return text_equality_mask(payload["channel_id"], requested_channels) | is_unfiltered


def top_k_hits(
    points: UsablePoints, request_block: pa.RecordBatch, count: int
) -> Columns:
    """Return each request's top `count` hits among `points`, breaking ties by lowest `id`."""
    payload, units = points
    query_vectors = request_unit_vectors(request_block, units.shape[1])
    approx_scores = units @ query_vectors.T
    scores = exact_scores(
        units,
        query_vectors,
        approx_scores >= kth_best_scores(approx_scores, count) - ROUNDING_TOLERANCE,
    )
    top_k_mask = top_k_row_mask(scores, payload["id"], count)
    return gather_masked_pairs(
        payload, request_block["request_id"].to_numpy(), top_k_mask, score=scores
    )


def hit_schema(points: DataFrame) -> str:
    """Return the schema of search hits: the payload columns plus `request_id` and `score`."""
    return (
        get_schema_string(points, *payload_columns(points))
        + ", request_id bigint, score double"
    )


def rank_hits(hits: DataFrame, count: int, tie: str = "id") -> DataFrame:
    """Return each request's top `count` hits with their `rank`."""
    return top_n_per_key(hits, ["request_id"], [F.desc("score"), tie], count)


def nearest_points(
    points: DataFrame, requests: DataFrame, size: int, count: int
) -> DataFrame:
    """Return the `count` nearest points per (request_id, vector), breaking ties by lowest `id`."""
    shared_requests = SharedRequests.write(requests)

    def search_block(usable_points: UsablePoints) -> Iterator[Columns]:
        return (
            top_k_hits(usable_points, request_block, count)
            for request_block in shared_requests.blocks()
        )

    return rank_hits(
        map_point_blocks(points, size, search_block, hit_schema(points)), count
    )


def range_search(
    points: DataFrame, requests: SharedRequests, size: int, least: float
) -> DataFrame:
    """Return all points with cosine similarity >= `least` for each (request_id, vector).

    A request with a `channel_id` matches only points in that channel.
    """

    def search_block(usable_points: UsablePoints) -> Iterator[Columns]:
        payload, units = usable_points
        for request_block in requests.blocks():
            query_vectors = request_unit_vectors(request_block, size)
            candidate_mask = units @ query_vectors.T >= least - ROUNDING_TOLERANCE
            if "channel_id" in request_block.column_names:
                candidate_mask &= channel_filter_mask(payload, request_block)
            scores = exact_scores(units, query_vectors, candidate_mask)
            request_ids = request_block["request_id"].to_numpy()
            yield gather_masked_pairs(
                payload, request_ids, scores >= least, score=scores
            )

    return map_point_blocks(points, size, search_block, hit_schema(points))
