"""A word-level suffix tree, partitioned into independent subtrees that each fit in one task.

As in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long
Strings" (2011), frequent prefixes are extended until their suffix count is within a limit. The
suffixes under each resulting prefix form a subtree, and small subtrees are batched into groups.

The tree is truncated at a given depth. Its symbols are 16 bits of each word's hash, and every path
ends in a 64-bit checksum of all its words, which distinguishes paths whose symbols collide.

The input is a table of passages: `text_id`, the index `start` of the passage's first word in that
text, and the hashes of its `words`. Every suffix with at least `depth` words is a leaf.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import from_binary_array, ngram_hashes, expand_ranges, mix64
from reelmill.operators.batches import Columns, map_batches, pack_matrix

# Maximum number of prefixes extended at each length. Bounds the data shipped to tasks.
_MAX_FREQUENT_PREFIXES = 2**20

_CHECKSUM_SYMBOLS = 4
_LEAF_SCHEMA = "group int, text_id bigint, start int, crowded boolean, path binary"
_REPEAT_SCHEMA = "text_id bigint, start int"


class _Suffixes(NamedTuple):
    """Suffixes of a passage batch: offsets into `words` (`places`) and source text locations."""

    words: np.ndarray
    places: np.ndarray
    text_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, passages: pa.RecordBatch, depth: int) -> "_Suffixes":
        words, offsets = from_binary_array(passages["words"], np.uint64)
        rows, positions = expand_ranges(offsets[:-1], np.diff(offsets) - depth + 1)
        starts = passages["start"].to_numpy()[rows] + positions - offsets[rows]
        return cls(words, positions, passages["text_id"].to_numpy()[rows], starts)


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partitions suffixes by variable-length prefix.

    `frequent` maps each prefix length to the hashes of prefixes too frequent for one subtree.
    """

    depth: int
    groups: int
    frequent: dict[int, np.ndarray]

    def descend(self, suffixes: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest infrequent prefix hash and a mask of those with none."""
        prefixes = np.zeros(len(suffixes.places), np.uint64)
        is_frequent = np.ones(len(prefixes), bool)
        for length, frequent_prefixes in self.frequent.items():
            prefixes[is_frequent] = ngram_hashes(suffixes.words, length)[
                suffixes.places[is_frequent]
            ]
            is_frequent[is_frequent] = np.isin(prefixes[is_frequent], frequent_prefixes)
        return prefixes, is_frequent


def estimate_leaf_bytes(depth: int) -> int:
    """Estimate the shuffle size of one suffix in bytes, including its path and start position."""
    return 2 * (depth + _CHECKSUM_SYMBOLS) + 20


def build_prefix_partitioner(
    passages: DataFrame, depth: int, suffixes: int, group_size: int
) -> PrefixPartitioner:
    """Build a partitioner by counting prefixes of 1, 2, 4, ... words, extending only frequent ones.

    Subtrees are capped at a quarter of `group_size` so that hash partitioning balances the groups.
    """
    max_subtree_size = max(group_size // 4, suffixes // _MAX_FREQUENT_PREFIXES, 1)
    partitioner = PrefixPartitioner(depth, max(1, math.ceil(suffixes / group_size)), {})
    length = 1
    while True:
        frequent_prefixes = _find_frequent_prefixes(
            passages, partitioner, length, max_subtree_size
        )
        partitioner = PrefixPartitioner(
            depth,
            partitioner.groups,
            partitioner.frequent | {length: frequent_prefixes},
        )
        if length == depth or not len(frequent_prefixes):
            return partitioner
        length = min(2 * length, depth)


def _find_frequent_prefixes(
    passages: DataFrame,
    partitioner: PrefixPartitioner,
    length: int,
    max_subtree_size: int,
) -> np.ndarray:
    def count_prefixes(batch: pa.RecordBatch) -> Columns:
        suffixes = _Suffixes.of(batch, partitioner.depth)
        _, is_frequent = partitioner.descend(suffixes)
        extended_prefixes = ngram_hashes(suffixes.words, length)[
            suffixes.places[is_frequent]
        ]
        prefixes, counts = np.unique(extended_prefixes, return_counts=True)
        return {"prefix": prefixes.view(np.int64), "suffixes": counts}

    counts = map_batches(passages, count_prefixes, "prefix bigint, suffixes bigint")
    totals = counts.groupBy("prefix").agg(F.sum("suffixes").alias("suffixes"))
    return (
        totals.filter(F.col("suffixes") > max_subtree_size)
        .toArrow()["prefix"]
        .to_numpy()
        .view(np.uint64)
    )


def find_repeated_suffixes(
    passages: DataFrame, partitioner: PrefixPartitioner, wave: int, num_waves: int
) -> DataFrame:
    """Build every `num_waves`-th group and find the suffixes under full-depth internal nodes.

    Returns the `text_id` and `start` of each suffix. A prefix that is still frequent at full depth
    is already such a node, so its suffixes are salted across all groups.
    """

    def assign_groups(batch: pa.RecordBatch) -> Columns:
        suffixes = _Suffixes.of(batch, partitioner.depth)
        prefixes, is_frequent = partitioner.descend(suffixes)
        salted_keys = mix64(suffixes.text_ids) + suffixes.starts.astype(np.uint64)
        groups = (
            np.where(is_frequent, salted_keys, prefixes) % partitioner.groups
        ).astype(np.int64)
        in_wave = groups % num_waves == wave
        return {
            "group": groups[in_wave] // num_waves,
            "text_id": suffixes.text_ids[in_wave],
            "start": suffixes.starts[in_wave],
            "crowded": is_frequent[in_wave],
            "path": pack_matrix(
                _build_suffix_paths(
                    suffixes.words, suffixes.places[in_wave], partitioner.depth
                )
            ),
        }

    def find_group_repeats(leaves: pa.Table) -> pa.Table:
        symbols, _ = from_binary_array(leaves["path"].combine_chunks(), np.uint16)
        is_repeated = _has_full_depth_parent(symbols.reshape(leaves.num_rows, -1))
        return leaves.select(["text_id", "start"]).filter(
            is_repeated | leaves["crowded"].to_numpy()
        )

    # Groups are few and large, so assign them round-robin; hash partitioning would cause skew.
    shuffle_partitions = int(
        passages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(shuffle_partitions, math.ceil(partitioner.groups / num_waves))
    partitioned = map_batches(passages, assign_groups, _LEAF_SCHEMA).repartitionById(
        num_partitions, "group"
    )
    return partitioned.groupBy("group").applyInArrow(find_group_repeats, _REPEAT_SCHEMA)


def _build_suffix_paths(
    words: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the root-to-leaf symbols and checksum of each suffix starting at `positions`."""
    symbols = sliding_window_view(words.astype(np.uint16), depth)[positions]
    checksums = (
        ngram_hashes(words, depth)[positions]
        .view(np.uint16)
        .reshape(-1, _CHECKSUM_SYMBOLS)
    )
    return np.hstack([symbols, checksums])


def build_subtree(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the subtree for `paths` as a suffix array and a longest common prefix (LCP) array.

    LCP entry i is the depth of the lowest common ancestor of sorted leaves i and i + 1.
    """
    suffix_array = np.argsort(paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel())
    sorted_paths = paths[suffix_array]
    mismatches = sorted_paths[1:] != sorted_paths[:-1]
    return suffix_array, np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), paths.shape[1]
    )


def _has_full_depth_parent(paths: np.ndarray) -> np.ndarray:
    """Flag leaves whose parent is at full depth. Parent depth is the larger adjacent LCP value."""
    suffix_array, lcp = build_subtree(paths)
    parent_depths = np.empty(len(suffix_array), np.int64)
    parent_depths[suffix_array] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    return parent_depths == paths.shape[1]
