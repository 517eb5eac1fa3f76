"""Word tokenization and exact text deduplication helpers for the document operators.

A word is a run of characters other than ASCII whitespace. Null text is treated as empty.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import to_binary_array, lengths_to_offsets, from_binary_array
from reelmill.operators.batches import Columns, map_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """A batch of texts split into words.

    `starts` and `ends` are each word's byte offsets in the UTF-8 `data`. `bounds` holds each text's
    offsets into those two arrays.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = from_binary_array(texts)
        in_word = np.pad(_is_word_byte(data), 1)
        is_boundary = in_word[:-1] != in_word[1:]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_bytes = self.data[_is_word_byte(self.data)]
        encoded = pc.dictionary_encode(
            to_binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))
        )
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes[encoded.indices.to_numpy()]


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a string or binary value for use as a join key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Nest each document in a `row` struct to avoid name collisions, and add its text `digest`."""
    return docs.select(
        F.struct("*").alias("row"), digest(text_or_empty()).alias("digest")
    )


def unwrap_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `new_columns`, replacing columns of the same name."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct `text` with its `digest`. Duplicates are also dropped map-side."""
    texts = docs.select(
        digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    return texts.dropDuplicates(["digest"])


def sketch_texts(
    docs: DataFrame,
    sketch_factory: Callable[[], Callable[[pa.Array], Columns]],
    schema: str,
) -> DataFrame:
    """Return one row per distinct text, computing the `schema` columns before the shuffle.

    Each task calls `sketch_factory` once to create the function it applies to batches of texts.
    Rows also include the text's `digest`, its number of `copies`, their lowest id as `first_doc`,
    and a `text_id`, which is stable only after the result is materialized.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        sketch_fn = None
        for batch in batches:
            sketch_fn = sketch_fn or sketch_factory()
            yield {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                **sketch_fn(batch["text"]),
            }

    texts = docs.select(
        F.col("doc_id").cast("long"), digest(text_or_empty()).alias("digest"), "text"
    )
    sketches = map_partitions(
        texts, sketch_partition, f"doc_id bigint, digest binary, {schema}"
    )
    deduplicated = sketches.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("doc_id").alias("first_doc"),
        *(F.first(name).alias(name) for name in sketches.columns[2:]),
    )
    return deduplicated.withColumn("text_id", F.monotonically_increasing_id())
