"""Pack documents into fixed-length token windows that mix sources in given proportions.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each round, a queue is credited its share of one window, emits as many whole packets as the credit
covers, and carries the remainder over as its deficit. The output is split into windows without
gaps.

The deficits after any number of rounds depend only on the credits. Each task can therefore compute
them independently for the rounds that contain its documents, and the combined output is identical
to that of a single sequential pass over the corpus.

This requires a table of all queues in every task. When there are too many sources, the small ones
share a single queue and are interleaved within it by a second, sort-based round-robin.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    expand_ranges,
    find_run_offsets,
)
from reelmill.llm.staging import materialize
from reelmill.llm.texts import text_or_empty
from reelmill.llm.tokens import Encoder, Vocabulary, broadcast_encoder
from reelmill.operators.batches import (
    Columns,
    map_batches,
    get_schema_string,
    matrix_to_list_array,
)
from reelmill.operators.ordered import with_running_total

_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_key bigint, doc_tokens bigint, start bigint, "
    "length bigint, sequence_id bigint, offset bigint, ids binary"
)

_SHARED_QUEUE = 0


@dataclass(frozen=True)
class PackingConfig:
    """Window size and source mixture settings for sequence packing.

    Attributes:
        window: Number of tokens per sequence.
        packet: Number of tokens a queue emits at a time. Deficits stay below this value. Larger
            packets split documents less often, but only meet the proportions over several windows.
        proportions: Share of each window for the listed sources, until they are exhausted. Other
            sources default to their share of all tokens, at which all queues drain together.
        phases: Number of equal-sized parts to split the ordered documents into. Each is packed
            with its own shares, which preserves a mixture that varies over the document order.
        max_queues: Number of largest sources that get a dedicated queue. Sources in `proportions`
            always get one. The rest share a single queue, in which each still gets its own share.
    """

    window: int = 2048
    packet: int = 16
    proportions: Mapping[str | None, float] = field(default_factory=dict)
    phases: int = 1
    max_queues: int = 256

    def __post_init__(self) -> None:
        if min(self.window, self.packet, self.phases, *self.proportions.values()) <= 0:
            raise ValueError("window, packet, phases and proportions must be positive")


@dataclass(frozen=True)
class RoundRobinSchedule:
    """Queue `lengths` (in tokens) and `quanta` (in packets), indexed by queue and phase."""

    lengths: np.ndarray
    quanta: np.ndarray
    packet: int

    def places(
        self, queues: np.ndarray, phases: np.ndarray, packet_indices: np.ndarray
    ) -> np.ndarray:
        """Return each packet's token position in the combined output of all queues."""
        quanta = self.quanta[queues, phases]
        rounds = np.ceil((packet_indices + 1) / quanta)
        # Floating-point division can be one round off from the multiplication other tasks rely on.
        rounds -= np.floor((rounds - 1) * quanta) > packet_indices
        rounds += np.floor(rounds * quanta) <= packet_indices
        positions = (
            lengths_to_offsets(self.lengths.sum(axis=0))[phases]
            + packet_indices * self.packet
        )
        for other_queue, (lengths, quanta) in enumerate(zip(self.lengths, self.quanta)):
            credit = (rounds - (other_queue > queues)) * quanta[phases]
            emitted_tokens = np.minimum(np.floor(credit) * self.packet, lengths[phases])
            positions += emitted_tokens.astype(np.int64) * (other_queue != queues)
        return positions


def file_row_order() -> Column:
    """Return a sort key that preserves the row order of the input files."""
    return F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    order_by: Column | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill every sequence except the last.

    Each document is encoded as its token ids plus an end token, so a null or empty text is one
    token. A null source is treated as a separate source. All rows are packed, including those with
    null or duplicate ids. Other columns are ignored.

    Args:
        docs: DataFrame with `doc_id`, `source` and `text` columns.
        vocabulary: Tokenizer vocabulary.
        config: Window size and source mixture settings.
        order_by: Sort key for documents within their queues. Defaults to a hash of id and text.

    Returns:
        One row per piece: `doc_id`, `source`, a `doc_key` that distinguishes rows with the same id,
        the document's token count `doc_tokens`, the piece's `start` and `length` in the document,
        its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian uint32.
    """
    id_type = Encoder(vocabulary).id_type
    order_by = F.xxhash64("doc_id", text_or_empty()) if order_by is None else order_by
    encoded = materialize(_encode(docs, vocabulary, order_by))
    assignments, schedule = _assign_queues(
        encoded.select("number", "source", "order", "doc_tokens"), config
    )
    return map_batches(
        encoded.drop("order").join(assignments, "number"),
        lambda batch: _split_into_pieces(batch, id_type, schedule, config.window),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window_size: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of `sequence_id`, padded `input_ids`, `n_tokens` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )

    def pad_batch(batch: pa.RecordBatch) -> Columns:
        token_mask = np.arange(window_size) < batch["n_tokens"].to_numpy()[:, None]
        input_ids = np.full(token_mask.shape, pad_id, np.int32)
        input_ids[token_mask], _ = from_binary_array(batch["ids"].flatten(), "<u4")
        return {
            "sequence_id": batch["sequence_id"],
            "input_ids": matrix_to_list_array(input_ids),
            "n_tokens": batch["n_tokens"],
            "offsets": batch["offset"],
        }

    return map_batches(
        sequences.select("sequence_id", "n_tokens", "parts.offset", "parts.ids"),
        pad_batch,
        "sequence_id bigint, input_ids array<int>, n_tokens bigint, offsets array<bigint>",
    )


def _encode(docs: DataFrame, vocabulary: Vocabulary, order_by: Column) -> DataFrame:
    """Replace each text with its token `ids` and token count, and add a unique row id `number`."""
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    passthrough_cols = ("doc_id", "source", "order")

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = get_encoder()(batch["text"])
        columns = {name: batch[name] for name in passthrough_cols}
        return columns | {
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }

    input_df = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        order_by.alias("order"),
        "text",
    )
    schema = f"{get_schema_string(input_df, *passthrough_cols)}, doc_tokens bigint, ids binary"
    return map_batches(input_df, encode_batch, schema).withColumn(
        "number", F.monotonically_increasing_id()
    )


def _assign_queues(
    df: DataFrame, config: PackingConfig
) -> tuple[DataFrame, RoundRobinSchedule]:
    """Assign rows to queues and build the round-robin schedule.

    Each row gets a `queue`, a `phase` and `ahead`, its token offset within its source and phase.
    Rows in the shared queue also get `slots`, their token offsets within that queue.
    """
    doc_tokens = F.col("doc_tokens")
    source_sizes = df.groupBy("source").agg(F.sum(doc_tokens).alias("tokens"))
    top_sources = (
        source_sizes.orderBy(F.desc("tokens"), "source")
        .limit(config.max_queues)
        .toArrow()
    )
    source_names = top_sources["source"].to_pylist()
    source_names += [name for name in config.proportions if name not in source_names]
    queue = F.when(
        F.col("source").isNull(),
        source_names.index(None) + 1 if None in source_names else 0,
    )
    queue = queue.otherwise(
        F.array_position(F.lit(source_names).cast("array<string>"), F.col("source"))
    )

    phase = F.lit(0)
    if config.phases > 1:
        df = materialize(with_running_total(df, [], ["order", "number"], doc_tokens))
        phase = F.expr(f"total_before * {config.phases} div total")
    df = df.select(
        "number",
        "source",
        "order",
        doc_tokens,
        queue.alias("queue"),
        phase.alias("phase"),
    )

    lengths = np.zeros((len(source_names) + 1, config.phases), np.int64)
    for row in (
        df.groupBy("queue", "phase").agg(F.sum(doc_tokens).alias("tokens")).collect()
    ):
        lengths[row.queue, row.phase] = row.tokens
    shares = lengths / np.maximum(lengths.sum(axis=0), 1)
    for queue_index, name in enumerate(source_names, start=1):
        if lengths[queue_index].any():
            shares[queue_index] = config.proportions.get(name, shares[queue_index])
    totals = shares.sum(axis=0)
    quanta = shares / np.where(totals > 0, totals, 1) * config.window / config.packet

    with_offsets = with_running_total(
        df, ["source", "phase"], ["order", "number"], doc_tokens
    )
    with_offsets = with_offsets.withColumnRenamed("total_before", "ahead")
    assignments = with_offsets.select("number", "queue", "phase", "ahead")
    if lengths[_SHARED_QUEUE].any():
        shared_queue_df = with_offsets.filter(F.col("queue") == _SHARED_QUEUE)
        assignments = assignments.join(
            _interleave_shared_queue(shared_queue_df, config.packet), "number", "left"
        )
    return assignments, RoundRobinSchedule(lengths, quanta, config.packet)


def _interleave_shared_queue(df: DataFrame, packet_size: int) -> DataFrame:
    """Compute each row's `slots`: its token offset in the shared queue for each packet it spans.

    A source's packets are scheduled evenly across the phase, so each source is served in proportion
    to its share and all drain together. Each source's initial deficit comes from a hash of its
    name. Without this jitter, all sources of the same size would be scheduled at once, leaving the
    rest of the phase to larger sources.
    """
    doc_start = F.col("ahead")
    doc_end = F.col("ahead") + F.col("doc_tokens")
    packet_start = F.col("opens")
    packet_starts = F.sequence(
        doc_start - doc_start % packet_size, doc_end - 1, F.lit(packet_size)
    )
    part_start = F.greatest(doc_start, packet_start)
    jitter = F.shiftrightunsigned(F.xxhash64("source"), 12) / 2.0**52
    due_time = (
        packet_start
        + jitter * F.least(F.col("total") - packet_start, F.lit(packet_size))
    ) / F.col("total")
    parts = df.withColumn("opens", F.explode(packet_starts)).select(
        "number",
        "source",
        "phase",
        due_time.alias("due"),
        part_start.alias("first"),
        (F.least(doc_end, packet_start + packet_size) - part_start).alias("length"),
    )
    interleaved = with_running_total(
        parts, ["phase"], ["due", "source", "first"], F.col("length")
    )
    return interleaved.groupBy("number").agg(
        F.sort_array(F.collect_list("total_before")).alias("slots")
    )


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Split ranges at multiples of `step`, returning each part's range index, start and length."""
    range_indices, bins = expand_ranges(
        starts // step, (stops - 1) // step - starts // step + 1
    )
    part_starts = np.maximum(starts[range_indices], bins * step)
    return (
        range_indices,
        part_starts,
        np.minimum(stops[range_indices], (bins + 1) * step) - part_starts,
    )


def _split_into_pieces(
    batch: pa.RecordBatch, id_type: str, schedule: RoundRobinSchedule, window_size: int
) -> Columns:
    queues, phases, source_offsets = (
        batch[name].to_numpy() for name in ("queue", "phase", "ahead")
    )
    ids, doc_offsets = from_binary_array(batch["ids"], id_type)

    # A document spans consecutive packets, and packets emitted in the same round stay contiguous.
    doc_indices, starts, lengths = _split_ranges(
        source_offsets, source_offsets + np.diff(doc_offsets), schedule.packet
    )
    if "slots" in batch.column_names:
        # A source's last packet may be partial, so its packets may not align with the queue's.
        starts[queues[doc_indices] == _SHARED_QUEUE] = (
            batch["slots"].flatten().to_numpy()
        )
        part_indices, starts, lengths = _split_ranges(
            starts, starts + lengths, schedule.packet
        )
        doc_indices = doc_indices[part_indices]
    packet_indices, offsets_in_packet = np.divmod(starts, schedule.packet)
    positions = (
        schedule.places(queues[doc_indices], phases[doc_indices], packet_indices)
        + offsets_in_packet
    )
    batch_offsets = lengths_to_offsets(lengths)
    runs = find_run_offsets(doc_indices, positions - batch_offsets[:-1])
    doc_indices, positions, lengths = (
        doc_indices[runs[:-1]],
        positions[runs[:-1]],
        np.diff(batch_offsets[runs]),
    )

    run_indices, positions, lengths = _split_ranges(
        positions, positions + lengths, window_size
    )
    doc_indices, piece_offsets = doc_indices[run_indices], lengths_to_offsets(lengths)
    return {
        name: batch[name].take(doc_indices)
        for name in ("doc_id", "source", "doc_tokens")
    } | {
        "doc_key": positions[find_run_offsets(doc_indices)[:-1]][doc_indices],
        "start": piece_offsets[:-1] - doc_offsets[doc_indices],
        "length": lengths,
        "sequence_id": positions // window_size,
        "offset": positions % window_size,
        "ids": to_binary_array(ids.astype("<u4"), piece_offsets),
    }
