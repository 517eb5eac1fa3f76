"""Scene detection, image classification and speech alignment for stored key frames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators import search
from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    reduce_rows_by_key,
    map_batches,
    get_schema_string,
    matrix_to_list_array,
)
from reelmill.operators.intervals import with_covering_intervals
from reelmill.operators.ordered import (
    with_slice_id,
    with_lag_and_lead,
    with_running_total,
)
from reelmill.operators.vectors import UsablePoints, filter_usable_points
from reelmill.sources.schemas import FRAMES


def split_scenes(frames: DataFrame, least: float = 0.8) -> DataFrame:
    """Return one row per scene, splitting where adjacent frames have cosine similarity < `least`.

    Vectors are shuffled once, to sort them. Each batch is reduced to runs of similar frames. Only
    its first and last runs keep a boundary vector, which is used to merge runs across batches.
    """

    def find_runs(batch: pa.RecordBatch) -> Columns:
        payload, unit_vectors = filter_usable_points(batch, FRAMES.size)
        video_ids = payload["video_id"]
        is_run_start = np.ones(len(unit_vectors), bool)
        is_run_start[1:] = pc.not_equal(video_ids[1:], video_ids[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start[1:] |= np.vecdot(unit_vectors[1:], unit_vectors[:-1]) < least
        run_starts = np.flatnonzero(is_run_start)
        run_lengths = np.diff(run_starts, append=len(unit_vectors))
        run_ends = run_starts + run_lengths - 1
        vectors = matrix_to_list_array(unit_vectors)
        return batch_to_columns(payload.take(run_starts)) | {
            "end_sec": payload["timestamp_sec"].take(run_ends),
            "frames": run_lengths,
            "head": vectors.take(pa.array(run_starts, mask=run_starts > 0)),
            "tail": vectors.take(
                pa.array(run_ends, mask=run_ends < len(unit_vectors) - 1)
            ),
        }

    group_cols = ["video_id"]
    order_cols = ["timestamp_sec", "id"]
    points = frames.select(*group_cols, *order_cols, "vector")
    sorted_points = points.repartitionByRange(
        *group_cols, *order_cols
    ).sortWithinPartitions(*group_cols, *order_cols)
    schema = "end_sec double, frames bigint, head array<double>, tail array<double>"
    runs = map_batches(
        sorted_points,
        find_runs,
        f"{get_schema_string(points, *group_cols, *order_cols)}, {schema}",
    )
    runs = with_lag_and_lead(with_slice_id(runs), group_cols, order_cols, F.col("tail"))

    products = F.zip_with("head", "previous", lambda a, b: a * b)
    is_same_scene = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x) >= least
    runs = runs.withColumn("opens", F.when(is_same_scene, 0).otherwise(1))
    numbered_runs = with_running_total(runs, group_cols, order_cols, F.col("opens"))
    scene_no = (F.col("total_before") + F.col("opens") - 1).cast("int")
    return numbered_runs.groupBy("video_id", scene_no.alias("scene_no")).agg(
        F.min("timestamp_sec").alias("start_sec"),
        F.max("end_sec").alias("end_sec"),
        F.sum("frames").alias("frames"),
        F.min(F.struct(*order_cols))["id"].alias("first_frame_id"),
    )


def align_speech(frames: DataFrame, chunks: DataFrame) -> DataFrame:
    """Match each key frame to the latest-starting speech chunk that covers its timestamp."""
    frame_times = frames.select(
        F.col("id").alias("frame_id"), "video_id", F.col("timestamp_sec").alias("at")
    )
    intervals = chunks.withColumnsRenamed({"start_time": "start", "end_time": "end"})
    return with_covering_intervals(frame_times, intervals, "video_id").select(
        "frame_id",
        "video_id",
        F.col("at").alias("timestamp_sec"),
        F.col("latest.id").alias("chunk_id"),
        F.col("latest.start").alias("start_time"),
        F.col("latest.end").alias("end_time"),
        F.col("covering").alias("covering_chunks"),
    )


def classify_frames(
    frames: DataFrame, requests: DataFrame, count: int = 3
) -> DataFrame:
    """Return the top `count` categories per key frame, each scored by its nearest example."""
    points = frames.select("id", "video_id", "timestamp_sec", "vector")
    examples = requests.dropna(subset="category").select(
        "category", FRAMES.request_column
    )
    shared_examples = search.SharedRequests.write(examples.toDF("category", "vector"))

    def classify_points(usable_points: UsablePoints) -> Iterator[Columns]:
        running_top_k = []
        for block in shared_examples.blocks():
            block_scores = _category_scores(usable_points.units, block, count)
            running_top_k = [
                _top_k_categories(
                    pa.concat_tables([*running_top_k, block_scores]), count
                )
            ]
        for top_k in running_top_k:
            row_indices = top_k["row"].to_numpy()
            category_cols = {
                name: top_k[name].combine_chunks() for name in ("category", "score")
            }
            yield batch_to_columns(
                usable_points.payload.take(row_indices)
            ) | category_cols | {"rank": _positions_within_group(row_indices) + 1}

    payload_schema = get_schema_string(points, "id", "video_id", "timestamp_sec")
    schema = f"{payload_schema}, rank int, category string, score double"
    return search.map_point_blocks(points, FRAMES.size, classify_points, schema).select(
        "id", "rank", "video_id", "timestamp_sec", "category", "score"
    )


def _category_scores(
    unit_vectors: np.ndarray, block: pa.RecordBatch, count: int
) -> pa.Table:
    """Return (row, category, score) candidates for each row's top `count` categories."""
    labels, example_vectors = filter_usable_points(block, FRAMES.size)
    approx_scores = example_vectors @ unit_vectors.T
    _, max_scores = reduce_rows_by_key(labels["category"], approx_scores, np.maximum)
    candidate_mask = (
        approx_scores
        >= search.kth_best_scores(max_scores, count) - search.ROUNDING_TOLERANCE
    ).T
    row_indices, example_indices = np.nonzero(candidate_mask)
    scores = search.exact_scores(unit_vectors, example_vectors, candidate_mask)[
        candidate_mask
    ]
    return pa.table(
        {
            "row": row_indices,
            "category": labels["category"].take(example_indices),
            "score": scores,
        }
    )


def _top_k_categories(scores: pa.Table, count: int) -> pa.Table:
    """Return each row's top `count` categories by descending score."""
    max_scores = scores.group_by(["row", "category"], use_threads=False).aggregate(
        [("score", "max")]
    )
    sort_keys = [
        ("row", "ascending"),
        ("score", "descending"),
        ("category", "ascending"),
    ]
    ranked = max_scores.rename_columns({"score_max": "score"}).sort_by(sort_keys)
    return ranked.filter(_positions_within_group(ranked["row"].to_numpy()) < count)


def _positions_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based position among equal keys. The input must be sorted."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
