"""Sample key frames at a fixed interval and extract them from decoded video."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.errors import UnusableVideo
from reelmill.functions.ids import point_id
from reelmill.functions.scalars import is_finite, let
from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    map_partitions,
    get_schema_string,
    matrix_to_list_array,
)
from reelmill.operators.embedding import IMAGE_BATCH_SIZE, ImageEncoder, embed_images
from reelmill.plans.storage import frame_bytes, complete_frame_count, select_video_files
from reelmill.settings import Settings
from reelmill.sources.media import Decoder, KeyFrames, open_keyframes, repartition_files
from reelmill.sources.schemas import FRAMES

_FRAMES_PER_OUTPUT_BATCH = 2048


def sample_key_frames(
    media: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Return each stored file's key frame `indices` and `pictures`, or its `fault` if unusable.

    Sampling runs in the scan stage, so only key frames reach a join, never whole videos.
    `passthrough_cols` are included in the output.
    """
    fps = F.col("fps")
    declared_count = F.col("frame_count")
    has_dimensions = ((F.col("width") > 0) & (F.col("height") > 0)).eqNullSafe(True)
    is_unreadable = (
        fps.isNull()
        | declared_count.isNull()
        | ~has_dimensions
        | F.col("pixels").isNull()
    )
    step = F.floor(fps * settings.frame_interval)
    # The header may declare more or fewer frames than the file contains.
    frame_count = F.least(declared_count, complete_frame_count())
    fault = (
        F.when(is_unreadable, "unreadable")
        .when(~is_finite(fps) | (step < 1), "bad_rate")
        .when(frame_count < 1, "no_frames")
    )

    def slice_frames(pixels: Column) -> Column:
        frame_size = frame_bytes().cast("int")
        return F.transform(
            "indices",
            lambda i: pixels.substr((i * frame_size + 1).cast("int"), frame_size),
        )

    indices = F.sequence(
        F.lit(0).cast("bigint"), frame_count - 1, F.least(step, frame_count)
    )
    files = select_video_files(media, settings.media).withColumn("fault", fault)
    return files.withColumn("indices", F.when(F.col("fault").isNull(), indices)).select(
        "video_id",
        *passthrough_cols,
        "size_bytes",
        "modified_at",
        "fps",
        "width",
        "height",
        "fault",
        "indices",
        let(F.col("pixels"), slice_frames).alias("pictures"),
    )


def _join_queued_samples(queue: DataFrame, samples: DataFrame) -> DataFrame:
    valid_samples = samples.where(F.col("fault").isNull()).drop(
        "fault", "size_bytes", "modified_at"
    )
    return valid_samples.join(queue.select("video_id", "channel_id"), "video_id")


def plan_frames(queue: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the index, timestamp and point id of every key frame in the queued videos."""
    frames = _join_queued_samples(queue, samples).withColumn(
        "frame_idx", F.explode("indices")
    )
    timestamped = frames.select(
        "video_id", "frame_idx", F.expr("frame_idx / fps as timestamp_sec")
    )
    return timestamped.withColumn(
        "id", point_id(F.col("video_id"), F.col("timestamp_sec"))
    )


def encode_landed(
    queue: DataFrame, media: DataFrame, settings: Settings, encoder: ImageEncoder
) -> DataFrame:
    """Extract and embed key frames from the queued videos' landed pixels in the scan stage.

    Args:
        queue: Rows of `video_id` and `channel_id`, optionally with the `modified_at` of the file to
            process. The queue is broadcast, so the caller must limit its size.

    Returns:
        For each file, identified by `file_no`, either all its points or one row with its `fault`.
    """

    def extract_frames(file: dict) -> KeyFrames:
        if file["fault"]:
            raise UnusableVideo(file["fault"])
        shape = (file["height"], file["width"], 3)
        indices = file["indices"]
        images = (
            np.frombuffer(buffer, np.uint8).reshape(shape)
            for buffer in file["pictures"]
        )
        return KeyFrames(file["fps"], indices[1] if len(indices) > 1 else 1, images)

    join_keys = [name for name in queue.columns if name != "channel_id"]
    queued_files = select_video_files(media, settings.media).join(
        F.broadcast(queue), join_keys
    )
    return _encode_key_frames(
        sample_key_frames(queued_files, settings, "channel_id"), extract_frames, encoder
    )


def encode_files(
    queue: DataFrame,
    media: DataFrame,
    settings: Settings,
    encoder: ImageEncoder,
    decoder: Decoder,
) -> DataFrame:
    """Like `encode_landed`, but decode the listed files. Only their URIs are shuffled."""
    files = select_video_files(media, settings.media).select("video_id", "uri")
    queued_files = repartition_files(files.join(F.broadcast(queue), "video_id"))
    interval = settings.frame_interval
    return _encode_key_frames(
        queued_files,
        lambda file: open_keyframes(file["uri"], decoder, interval),
        encoder,
    )


def _encode_key_frames(
    files: DataFrame, extract_frames: Callable[[dict], KeyFrames], encoder: ImageEncoder
) -> DataFrame:
    passthrough_cols = ["file_no", "video_id", "channel_id"]

    def encode_file(file: dict) -> tuple[str | None, np.ndarray, np.ndarray]:
        try:
            fps, step, images = extract_frames(file)
            vectors = embed_images(images, encoder, FRAMES.size)
        except UnusableVideo as exc:
            return str(exc), np.zeros(1), np.zeros((1, FRAMES.size), np.float32)
        return None, np.arange(len(vectors)) * step / fps, vectors

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            results, row_indices = [], []
            for row_idx, file in enumerate(batch.to_pylist()):
                results.append(encode_file(file))
                row_indices += [row_idx] * len(results[-1][1])
                if (
                    len(row_indices) >= _FRAMES_PER_OUTPUT_BATCH
                    or row_idx == batch.num_rows - 1
                ):
                    faults, timestamps, vectors = zip(*results)
                    yield batch_to_columns(
                        batch.select(passthrough_cols).take(row_indices)
                    ) | {
                        "fault": pa.array(faults, pa.string()).take(
                            np.array(row_indices) - row_indices[0]
                        ),
                        "timestamp_sec": np.concatenate(timestamps),
                        "vector": matrix_to_list_array(np.concatenate(vectors)),
                    }
                    results, row_indices = [], []

    numbered_files = files.withColumn("file_no", F.monotonically_increasing_id())
    result_fields = "fault string, timestamp_sec double, vector array<float>"
    encoded = map_partitions(
        numbered_files,
        encode_partition,
        f"{get_schema_string(numbered_files, *passthrough_cols)}, {result_fields}",
    )
    point_cols = {"id": point_id(F.col("video_id"), F.col("timestamp_sec"))}
    point_cols |= {name: F.col(name) for name in ("timestamp_sec", "vector")}
    is_valid = F.col("fault").isNull()
    return encoded.withColumns(
        {name: F.when(is_valid, value) for name, value in point_cols.items()}
    )


def build_encoder_batches(queue: DataFrame, samples: DataFrame) -> DataFrame:
    """Convert key frames to RGB bytes and assign them to batches that never span videos."""

    def bgr_to_rgb(images: pd.Series) -> pd.Series:
        pixel_arrays = images.map(
            lambda bgr: np.frombuffer(bgr, np.uint8).reshape(-1, 3)
        )
        return pixel_arrays.map(lambda pixels: pixels[:, ::-1].tobytes())

    exploded_frames = F.posexplode(F.arrays_zip("indices", "pictures")).alias(
        "number", "frame"
    )
    frames = _join_queued_samples(queue, samples).select(
        "video_id", "width", "height", exploded_frames
    )
    return frames.select(
        "video_id",
        F.col("frame.indices").alias("frame_idx"),
        F.floor(F.col("number") / IMAGE_BATCH_SIZE).cast("int").alias("batch_no"),
        (F.col("number") % IMAGE_BATCH_SIZE).alias("batch_slot"),
        "width",
        "height",
        F.pandas_udf(bgr_to_rgb, "binary")("frame.pictures").alias("rgb"),
    )


def find_skipped_videos(queue: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the queued videos that produce no key frames, each with its `reason`."""
    files = samples.select(
        "video_id", "size_bytes", "fault", F.lit(True).alias("found")
    )
    reason = F.when(F.col("found").isNull(), "no_file").otherwise(F.col("fault"))
    joined = queue.join(files, "video_id", "left").where(reason.isNotNull())
    return joined.select("video_id", "channel_id", reason.alias("reason"), "size_bytes")
