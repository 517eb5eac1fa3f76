"""Substring deduplication: remove long passages that occur more than once in a corpus.

Repeats are found at the full-depth internal nodes of a suffix tree (see `suffix_trees`). A maximal
repeat appears as a run of consecutive suffixes, which is merged into one span.

Two lossless steps keep the tree small. First, identical texts are deduplicated. Second, each suffix
gets an anchor (minimizer): the lowest n-gram hash in its first `min_words` words. Suffixes that
share those words have the same anchor, so suffixes whose anchor occurs only once can be pruned.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm import suffix_trees
from reelmill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    ngram_hashes,
    expand_ranges,
    find_run_offsets,
)
from reelmill.llm.staging import Materializer, materialize, staging_scope
from reelmill.llm.texts import (
    Words,
    wrap_rows,
    deduplicate_texts,
    sketch_texts,
    unwrap_rows,
)
from reelmill.operators.batches import Columns, map_batches
from reelmill.operators.rows import join_skewed, union

# Maximum suffixes per passage, so that very long texts are split across tasks.
_PASSAGE_SUFFIXES = 2048

# Shuffles smaller than this are not worth splitting into waves.
_LEAST_WAVE_BYTES = 2**28


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 35, group_size: int = 200_000
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once.

    All occurrences are removed, including those within one document and those in duplicate rows.
    Repeats are detected on the original input. Each span is removed with its trailing whitespace;
    the rest of the text is preserved. Null and empty texts are unchanged, and ids have no effect.

    Args:
        docs: Rows with `doc_id` and `text`.
        min_words: Minimum length of a repeat, in words.
        group_size: Approximate number of suffixes a task holds in memory at a time.

    Returns:
        Every input row, with the cleaned `text`, the original `n_words`, `n_removed`, and the
        removed `spans` as zero-based (start, stop) word indices. These replace input columns of
        the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    with staging_scope(docs.sparkSession) as store:
        spans = materialize(_find_repeated_spans(docs, min_words, group_size, store))
    return unwrap_rows(
        wrap_rows(docs).join(spans, "digest", "left"),
        text=F.arrow_udf(_remove_spans, "string")("row.text", "spans"),
        n_words=F.col("n_words"),
        n_removed=F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.stop - span.start,
        ),
        spans=F.col("spans"),
    )


def _find_repeated_spans(
    docs: DataFrame, depth: int, group_size: int, store: Materializer
) -> DataFrame:
    """Return the `digest`, `n_words` and repeated `spans` of each distinct text."""
    schema = "n_words bigint, n_bytes bigint, runs array<struct<anchor bigint, start int, n int>>"
    texts = store(
        sketch_texts(
            docs, lambda: lambda batch: _find_anchor_runs(batch, depth), schema
        )
    )
    passages = store(_find_candidate_passages(docs, texts, depth))
    num_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 0
    partitioner = suffix_trees.build_prefix_partitioner(
        passages, depth, num_suffixes, group_size
    )

    # Process in waves to bound the leaves on disk by the text size, however repetitive the corpus.
    max_wave_bytes = max(texts.agg(F.sum("n_bytes")).first()[0] or 0, _LEAST_WAVE_BYTES)
    num_waves = max(
        1,
        math.ceil(
            num_suffixes * suffix_trees.estimate_leaf_bytes(depth) / max_wave_bytes
        ),
    )
    repeated_suffixes = union(
        [
            store(
                suffix_trees.find_repeated_suffixes(
                    passages, partitioner, wave, num_waves
                )
            )
            for wave in range(num_waves)
        ]
    )
    starts = F.sort_array(F.collect_list("start")).alias("starts")
    merged_spans = map_batches(
        repeated_suffixes.groupBy("text_id").agg(starts),
        lambda batch: {
            "text_id": batch["text_id"],
            "spans": _merge_spans(batch["starts"], depth),
        },
        "text_id bigint, spans array<struct<start bigint, stop bigint>>",
    )
    return texts.join(merged_spans, "text_id", "left").select(
        "digest", "n_words", _spans_including_duplicates(depth).alias("spans")
    )


def _spans_including_duplicates(depth: int) -> Column:
    """Return `spans`, or one full-text span for exact duplicates of at least `depth` words."""
    full_span = F.struct(
        F.lit(0).cast("long").alias("start"), F.col("n_words").alias("stop")
    )
    is_duplicate = (F.col("copies") > 1) & (F.col("n_words") >= depth)
    return F.when(is_duplicate, F.array(full_span)).otherwise(
        F.coalesce("spans", F.array())
    )


def _find_anchor_runs(texts: pa.Array, depth: int) -> Columns:
    """Split each text's suffixes into `runs` that share the same anchor occurrence."""
    words = Words.of(texts)
    ngram_size = max(1, 2 * depth // 5)
    window_size = depth - ngram_size + 1
    hashes = ngram_hashes(words.hashes(), ngram_size)
    word_counts = np.diff(words.bounds)
    rows, positions = expand_ranges(
        words.bounds[:-1], np.maximum(word_counts - depth + 1, 0)
    )
    anchors = _sliding_minimum(hashes, window_size)[positions]
    # In periodic text the same anchor re-enters the window and must count as a new occurrence.
    occurrence_ids = np.cumsum(hashes[positions + window_size - 1] == anchors)
    offsets = find_run_offsets(rows, anchors, occurrence_ids)
    run_starts = offsets[:-1]
    fields = {
        "anchor": anchors[run_starts].view(np.int64),
        "start": (positions[run_starts] - words.bounds[rows[run_starts]]).astype(
            np.int32
        ),
        "n": np.diff(offsets).astype(np.int32),
    }
    return {
        "n_words": word_counts,
        "n_bytes": pc.binary_length(texts).fill_null(0),
        "runs": _build_struct_lists(fields, rows[run_starts], len(texts)),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_candidate_passages(
    docs: DataFrame, texts: DataFrame, depth: int
) -> DataFrame:
    """Return passages covering all suffixes whose anchor occurs more than once."""
    runs = texts.select("text_id", F.inline("runs"))
    repeated_anchors = (
        runs.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    candidates = (
        join_skewed(runs, repeated_anchors, ["anchor"], "left_semi")
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("runs"))
        .join(texts.select("text_id", "digest"), "text_id")
    )

    def extract_passages(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        run_rows, (run_starts, run_lengths) = _flatten_struct_lists(batch["runs"])
        run_ids, starts = expand_ranges(run_starts, run_lengths)
        offsets = find_run_offsets(
            run_rows[run_ids],
            starts - np.arange(len(run_ids)),
            starts // _PASSAGE_SUFFIXES,
        )
        rows = run_rows[run_ids[offsets[:-1]]]
        starts = starts[offsets[:-1]]
        suffix_counts = np.diff(offsets)
        lengths = suffix_counts + depth - 1
        _, positions = expand_ranges(words.bounds[rows] + starts, lengths)
        return {
            "text_id": batch["text_id"].take(rows),
            "start": starts,
            "suffixes": suffix_counts,
            "words": to_binary_array(
                words.hashes()[positions], lengths_to_offsets(lengths)
            ),
        }

    with_texts = candidates.join(deduplicate_texts(docs), "digest").drop("digest")
    return map_batches(
        with_texts,
        extract_passages,
        "text_id bigint, start int, suffixes int, words binary",
    )


def _merge_spans(starts: pa.Array, depth: int) -> pa.Array:
    """Merge each text's overlapping or adjacent `depth`-word repeats, given sorted `starts`."""
    rows = pc.list_parent_indices(starts).to_numpy()
    flat_starts = starts.flatten().to_numpy()
    flat_starts = flat_starts.astype(np.int64)
    offsets = find_run_offsets(rows, np.cumsum(np.diff(flat_starts, prepend=0) > depth))
    fields = {
        "start": flat_starts[offsets[:-1]],
        "stop": flat_starts[offsets[1:] - 1] + depth,
    }
    return _build_struct_lists(fields, rows[offsets[:-1]], len(starts))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = from_binary_array(texts)
    words = Words.of(texts)
    rows, (span_starts, span_stops) = _flatten_struct_lists(spans)
    byte_starts = words.starts[words.bounds[rows] + span_starts]
    next_word_starts = np.append(words.starts, len(data))[
        words.bounds[rows] + span_stops
    ]
    byte_ends = np.minimum(next_word_starts, offsets[rows + 1])
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_bytes = np.bincount(rows, byte_ends - byte_starts, len(texts)).astype(
        np.int64
    )
    cleaned = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(removed_bytes)
    ).view(pa.string())
    return pc.if_else(texts.is_valid(), cleaned, None)


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    fields = [field.to_numpy() for field in lists.flatten().flatten()]
    return pc.list_parent_indices(lists).to_numpy(), fields


def _build_struct_lists(
    fields: dict[str, np.ndarray], rows: np.ndarray, height: int
) -> pa.Array:
    """Build a list-of-structs column with `height` rows. Inverse of `_flatten_struct_lists`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(structs, np.searchsorted(rows, np.arange(height + 1)))
