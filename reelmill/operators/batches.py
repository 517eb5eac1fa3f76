"""Helpers for running NumPy over Arrow batches and aggregating partial results across tasks."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = dict[str, pa.Array | np.ndarray]

# Approximate limit on the number of partial rows that `sum_matrices` collects to the driver.
_SUM_BUCKETS = 4096

# Target size of the batches that tasks return to the JVM.
_OUTPUT_BYTES = 2**20


def get_schema_string(df: DataFrame, *names: str) -> str:
    """Return the DDL schema string for the named columns."""
    return ", ".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}" for name in names
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def batch_to_columns(batch: pa.RecordBatch) -> Columns:
    """Return a batch's columns as a dict keyed by name, which callers can extend."""
    return dict(zip(batch.schema.names, batch.columns))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that min_rows <= batch size < 2 * min_rows. The last batch may be smaller."""
    buffer = []
    for batch in split_batches(batches, min_rows):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's non-empty batches. `func` yields dicts of columns."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            result = pa.RecordBatch.from_pydict(columns, schema=output_schema)
            num_slices = 1 + result.nbytes // _OUTPUT_BYTES
            yield from split_batches(
                [result], max(1, math.ceil(result.num_rows / num_slices))
            )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty batch. `func` returns a dict of columns."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an array of lists, each of length `width`, to a matrix. Null elements become NaN."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False).reshape(-1, width)


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Serialise a matrix to a binary column, which Spark shuffles without per-element overhead."""
    data = np.ascontiguousarray(matrix)
    row_type = pa.binary(data.shape[1] * data.itemsize)
    return pa.Array.from_buffers(row_type, len(data), [None, pa.py_buffer(data)]).cast(
        pa.binary()
    )


def unpack_matrix(packed: pa.Array, dtype: type, width: int) -> np.ndarray:
    """Deserialise a binary column produced by `pack_matrix`."""
    data = b"".join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(data, dtype).reshape(-1, width)


def reduce_rows_by_key(
    keys: pa.Array, matrix: np.ndarray, reducer: np.ufunc
) -> tuple[pa.Array, np.ndarray]:
    """Reduce matrix rows by key. Keys are returned in order of first appearance."""
    encoded = pc.dictionary_encode(keys)
    if len(encoded.dictionary) == len(keys):
        return keys, matrix
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    counts = np.bincount(codes)
    starts = np.cumsum(counts) - counts
    reduced = matrix[order[starts]]
    for key in np.flatnonzero(counts > 1):
        reducer.reduce(
            matrix[order[starts[key] : starts[key] + counts[key]]], out=reduced[key]
        )
    return encoded.dictionary, reduced


def merge_partial_aggregates(
    partials: DataFrame,
    width: int,
    reducer: np.ufunc,
    finalise: Callable[[pa.Array, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Reduce (key, partial) rows of packed doubles by key and pass the results to `finalise`.

    Rows are streamed in key order, so a key's partials do not all need to fit in memory at once.
    """

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_key, pending_row = None, None
        for batch in batches:
            keys = batch["key"]
            matrix = unpack_matrix(batch["partial"], np.float64, width)
            if pending_key is not None:
                keys = pa.concat_arrays([pending_key, keys])
                matrix = np.vstack([pending_row, matrix])
            keys, matrix = reduce_rows_by_key(keys, matrix, reducer)
            pending_key, pending_row = keys[-1:], matrix[-1:]
            yield finalise(keys[:-1], matrix[:-1])
        if pending_key is not None:
            yield finalise(pending_key, pending_row)

    return map_partitions(
        partials.repartition("key").sortWithinPartitions("key"), merge_partition, schema
    )


def sum_matrices(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the matrices of fixed `shape` that `summarise` returns for each batch."""
    return accumulate_matrix(
        df, lambda batch, total: np.add(total, summarise(batch), out=total), shape
    )


def accumulate_matrix(
    df: DataFrame,
    add_batch: Callable[[pa.RecordBatch, np.ndarray], object],
    shape: tuple[int, int],
) -> np.ndarray:
    """Accumulate all batches into a matrix of fixed `shape`, which `add_batch` updates in place.

    Each task computes a partial sum. The partials are merged by salted row index on the executors,
    then combined on the driver.
    """
    height, width = shape
    num_salts = max(1, _SUM_BUCKETS // height)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            add_batch(batch, total)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        salt = TaskContext.get().partitionId() % num_salts
        yield {
            "key": nonzero_rows * num_salts + salt,
            "partial": pack_matrix(total[nonzero_rows]),
        }

    schema = "key bigint, partial binary"
    sums = merge_partial_aggregates(
        map_partitions(df, sum_partition, schema),
        width,
        np.add,
        lambda keys, matrix: {"key": keys, "partial": pack_matrix(matrix)},
        schema,
    ).toArrow()
    total = np.zeros(shape)
    for batch in sums.to_batches():
        row_indices = batch["key"].to_numpy() // num_salts
        np.add.at(
            total, row_indices, unpack_matrix(batch["partial"], np.float64, width)
        )
    return total
