"""List encoded media files and process them with a video decoder or speech model.

Codecs and speech models are not part of this library. They are passed in as picklable callables
that take a file's bytes, and Spark distributes the files across executors. A path without a scheme
is opened locally on the executor, so on a cluster use URIs or a mount shared by all executors.
"""

import json
import logging
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.errors import DataError, UnusableVideo
from reelmill.operators.batches import (
    Columns,
    split_batches,
    map_batches,
    map_partitions,
)
from reelmill.operators.rows import checkpoint_and_count, repartition_for_compute

# Keep tasks small so that losing an executor costs minutes of inference rather than hours.
_FILES_PER_TASK = 200

_NAMES_AT_ONCE = 10_000


class DecodedVideo(NamedTuple):
    """A video's unverified header metadata and ordered frames, each height x width x 3 bytes.

    Frames use BGR channel order. `frames` may be a generator; only keyframes are retained.
    """

    fps: float
    frame_count: int
    frames: Iterable[np.ndarray]


class KeyFrames(NamedTuple):
    """Frames sampled every `step` frames, starting at the first, as BGR images in `pictures`."""

    fps: float
    step: int
    pictures: Iterable[np.ndarray]


Decoder = Callable[[bytes], DecodedVideo]


class SpeechModel(NamedTuple):
    """A speech recognition model and the `name` under which its transcripts are stored.

    `recognise` returns a dict with 'text', 'language' and 'segments', a list of dicts with 'id',
    'start', 'end' and 'text'.
    """

    name: str
    recognise: Callable[[bytes], dict]


def list_files(
    spark: SparkSession, *folders: str, inventory: str | None = None
) -> DataFrame:
    """List the files in `folders` non-recursively as (uri, size_bytes, modified_at).

    Spark's built-in file source would skip videos whose ID starts with an underscore. Instead, one
    task streams the file names of a mounted directory, and the expensive stat calls run in
    parallel. An object store returns names and metadata together to a single task; for a large
    store, pass its `inventory` instead.

    Args:
        inventory: Path to a Parquet table in S3 Inventory format that lists all objects in the
            object store folders. It is read in parallel instead of listing the stores.
    """
    schema = "uri string, size_bytes bigint, modified_at timestamp"

    def to_file_columns(uris: list[str], infos: list[FileInfo]) -> Columns:
        files = [(uri, info) for uri, info in zip(uris, infos) if info.is_file]
        return {
            "uri": [uri for uri, _ in files],
            "size_bytes": [info.size for _, info in files],
            "modified_at": [info.mtime for _, info in files],
        }

    def list_objects(folder: str) -> Iterator[Columns]:
        filesystem, path = _resolve_filesystem(folder)
        infos = filesystem.get_file_info(FileSelector(path))
        for start in range(0, len(infos), _NAMES_AT_ONCE):
            batch = infos[start : start + _NAMES_AT_ONCE]
            yield to_file_columns(
                [f"{folder}/{info.base_name}" for info in batch], batch
            )

    def list_local_paths(folder: str) -> Iterator[Columns]:
        with os.scandir(folder) as entries:
            while uris := [entry.path for entry in islice(entries, _NAMES_AT_ONCE)]:
                yield {"uri": uris}

    def stat_files(batch: pa.RecordBatch) -> Columns:
        uris = batch["uri"].to_pylist()
        return to_file_columns(uris, LocalFileSystem().get_file_info(uris))

    store_uris = [folder for folder in folders if "://" in folder]
    mounts = [folder for folder in folders if folder not in store_uris]
    paths_df = _map_folders(spark, mounts, list_local_paths, "uri string").repartition(
        "uri"
    )
    if inventory:
        objects_df = _list_from_inventory(spark.read.parquet(inventory), store_uris)
    else:
        objects_df = _map_folders(spark, store_uris, list_objects, schema)
    return map_batches(paths_df, stat_files, schema).union(objects_df)


def _list_from_inventory(objects_df: DataFrame, folders: list[str]) -> DataFrame:
    """List current objects directly under `folders`. The inventory must cover all their buckets."""
    uri_by_path = {
        folder.partition("://")[2].rstrip("/"): folder.rstrip("/") for folder in folders
    }
    for bucket in {path.partition("/")[0] for path in uri_by_path}:
        if objects_df.filter(F.col("bucket") == bucket).isEmpty():
            raise DataError(f"the inventory does not list the bucket {bucket}")
    if "is_latest" in objects_df.columns:
        objects_df = objects_df.filter(
            "is_latest is not false and is_delete_marker is not true"
        )
    path = F.concat_ws("/", "bucket", "key")
    files_df = objects_df.filter(~path.endswith("/")).withColumns(
        {
            "path": F.regexp_replace(path, r"/[^/]*\z", ""),
            "name": F.substring_index(path, "/", -1),
        }
    )
    folders_df = objects_df.sparkSession.createDataFrame(
        list(uri_by_path.items()), "path string, folder string"
    )
    return files_df.join(F.broadcast(folders_df), "path").select(
        F.concat_ws("/", "folder", "name").alias("uri"),
        F.col("size").cast("bigint").alias("size_bytes"),
        F.col("last_modified_date").cast("timestamp").alias("modified_at"),
    )


def _map_folders(
    spark: SparkSession,
    folders: list[str],
    read: Callable[[str], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, 1):
            yield from read(folders[batch["id"][0].as_py()].rstrip("/"))

    return map_partitions(
        spark.range(0, len(folders), 1, len(folders) or 1), process_partition, schema
    )


def open_keyframes(uri: str, decoder: Decoder, interval: float) -> KeyFrames:
    """Open a video file and return its lazily decoded keyframes.

    Raises:
        UnusableVideo: On open or during decoding, if the file is missing, corrupt or has an
            invalid frame rate.
    """
    with _handle_decode_errors(uri):
        fps, frame_count, frames = decoder(_read_bytes(uri))
        step = math.floor(fps * interval) if math.isfinite(fps) else 0
    if step < 1:
        raise UnusableVideo("bad_rate")

    def iter_keyframes() -> Iterator[np.ndarray]:
        with _handle_decode_errors(uri):
            for frame in islice(frames, 0, max(frame_count, 0), step):
                # Copy each frame immediately, because the decoder may reuse its buffer.
                yield np.array(frame, np.uint8)

    return KeyFrames(fps, step, iter_keyframes())


@contextmanager
def _handle_decode_errors(uri: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        logging.getLogger(__name__).exception("could not decode %s", uri)
        raise UnusableVideo("unreadable") from error


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by `uri` to distribute per-file processing across tasks."""
    checkpointed = checkpoint_and_count(files_df)
    return repartition_for_compute(
        checkpointed.rows, "uri", checkpointed.count // _FILES_PER_TASK
    )


def recognise_speech(
    files_df: DataFrame, model: SpeechModel, finished_at: datetime
) -> DataFrame:
    """Transcribe files with a `video_id` into `speech_results` rows for the transcription job.

    Failures are returned as error payloads, which that job then quarantines.
    """

    def transcribe_file(uri: str) -> str:
        try:
            return json.dumps(model.recognise(_read_bytes(uri)))
        except Exception as error:
            return json.dumps({"error": repr(error)})

    def transcribe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file in split_batches(batches, 1):
            yield {
                "video_id": file["video_id"],
                "body": [transcribe_file(file["uri"][0].as_py())],
            }

    repartitioned_df = repartition_files(files_df.select("video_id", "uri"))
    return map_partitions(
        repartitioned_df, transcribe_partition, "video_id string, body string"
    ).select(
        F.xxhash64("video_id", F.lit(model.name), F.lit(finished_at)).alias(
            "result_id"
        ),
        "video_id",
        F.lit(model.name).alias("model_name"),
        F.lit(finished_at).alias("finished_at"),
        "body",
    )


def _read_bytes(uri: str) -> bytes:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.readall()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri) if "://" in uri else (LocalFileSystem(), uri)
