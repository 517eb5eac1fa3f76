"""Similarity self-joins over (id, vector) rows.

The vector space is partitioned into about sqrt(n) cells (`operators.cells`). Each row is then
compared only with the members of cells that could contain its neighbours (`operators.tiles`).
Nearest-neighbour search is exact. For similar pairs and groups, cell selection is the only
approximation. Every reported score is an exact cosine similarity.

Within a tile, `members` are the rows assigned to a cell and `visitors` are the queries probing it.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.batches import (
    Columns,
    coalesce_batches,
    map_batches,
    map_partitions,
    pack_matrix,
    unpack_matrix,
)
from reelmill.operators.cells import (
    CentreSelector,
    centre_cosines,
    top_k_mask,
    fit_cells,
)
from reelmill.operators.graph import connected_components, build_star_edges
from reelmill.operators.rows import (
    CountedRows,
    checkpoint_and_count,
    join_skewed,
    top_n_per_key,
    union,
)
from reelmill.operators.search import SharedRequests
from reelmill.operators.tiles import NO_DENSE_GROUP, compare_in_tiles
from reelmill.operators.vectors import filter_usable_points
from reelmill.session import checkpoint

# Minimum number of closest cells that each item probes for its nearest neighbours.
PROBES = 16

_NEIGHBOUR_SCHEMA = "id string, neighbour string, score double"
# Approximate number of cell members that a task buffers while streaming all queries.
_MAX_BUFFERED_MEMBERS = 8192
# Upper bound on the rounding error of a single-precision cosine similarity.
_COSINE_TOLERANCE = 1e-4

# Dense groups are detected by random-hyperplane LSH: minimum bucket size and hyperplane count.
_DENSE_GROUP_MIN_MEMBERS = 8
_DENSE_GROUP_HYPERPLANES = 20
# Only the largest dense groups get an anchor. Members of the rest are compared as ordinary items.
_DENSE_GROUP_MAX_ANCHORS = 4096

# A row probes a cell if its boundary is within a fraction of the maximum pair distance. The full
# factor applies to the row's closest cells, and the short factor to all others.
_CLOSEST_CELLS = 4
_FULL_RADIUS_FACTOR = 0.5
_SHORT_RADIUS_FACTOR = 0.15


def nearest_neighbours(
    items: DataFrame, size: int, count: int, probes: int = PROBES
) -> DataFrame:
    """Return each item's exact top `count` neighbours by cosine as (id, neighbour, score, rank).

    Each item searches its `probes` closest cells, then every other cell that could improve on the
    lowest-ranked neighbour found there. `probes` therefore affects the cost but not the result.
    """
    # No cell is empty, so count + 1 cells always contain at least `count` other items.
    num_probes = max(probes, count + 1)

    def select_closest_centres(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return top_k_mask(centre_cosines(units, centres), num_probes)

    def select_top_neighbours(candidates: DataFrame) -> DataFrame:
        non_self_pairs = candidates.filter(F.col("id") != F.col("neighbour"))
        return top_n_per_key(
            non_self_pairs, ["id"], [F.desc("score"), "neighbour"], count
        )

    # Fetch one extra neighbour because a query matches itself in its own cell.
    compare = partial(_top_k_in_tile, size=size, count=count + 1)
    assigned = _assign_cells(_checkpoint_vectors(items), size, select_closest_centres)
    # Ties are broken by lowest id, so duplicates beyond the first count + 1 are never neighbours.
    members = top_n_per_key(assigned, ["fingerprint"], ["id"], count + 1)
    probed_matches = checkpoint(
        select_top_neighbours(
            compare_in_tiles(members, assigned, compare, _NEIGHBOUR_SCHEMA)
        )
    )

    thresholds = probed_matches.filter(F.col("rank") == count).select(
        "id", F.col("score").alias("bar")
    )
    queries = (
        assigned.select("id", "unit", "visits")
        .join(thresholds, "id", "left")
        .fillna({"bar": -1.0})
    )
    unprobed_matches = _top_k_in_unprobed_cells(
        members, SharedRequests.write(queries), size, count
    )
    return select_top_neighbours(union([probed_matches.drop("rank"), unprobed_matches]))


def find_similar_pairs(items: DataFrame, size: int, least: float) -> DataFrame:
    """Return (first, second, score) pairs with first < second and cosine similarity >= `least`.

    Each pair is emitted by exactly one tile, so the output needs no shuffle to deduplicate it.
    """

    def compare(members: pa.Table, visitors: pa.Table) -> Columns:
        member_idx, query_idx, scores = _similar_pairs_in_tile(
            members, visitors, size, least
        )
        ids = _concat_ids(members, visitors)
        id_ranks = pc.rank(ids, tiebreaker="dense").to_numpy()
        is_ordered = id_ranks[member_idx] < id_ranks[members.num_rows + query_idx]
        emit_mask = (
            is_ordered
            | ~_reciprocal_probe_mask(members, visitors)[member_idx, query_idx]
        )
        a = ids.take(member_idx[emit_mask])
        b = ids.take(members.num_rows + query_idx[emit_mask])
        return {"a": a, "b": b, "score": scores[emit_mask]}

    assigned = _assign_cells(
        _checkpoint_vectors(items), size, partial(_select_border_cells, least=least)
    )
    schema = "a string, b string, score double"
    required_cols = ["id", "unit", "home", "visits"]
    return compare_in_tiles(assigned, assigned, compare, schema, required_cols).select(
        F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second"), "score"
    )


def find_similar_groups(items: DataFrame, size: int, least: float) -> DataFrame:
    """Assign each item a `group`: the lowest id in its connected component of similar pairs.

    The full set of pairs is never materialised. Exact duplicates are linked to their lowest id,
    each tile emits at most one edge per item, and items that share a dense group anchor are not
    compared with each other.
    """
    checkpointed = _checkpoint_vectors(items)
    anchors = _find_dense_group_anchors(checkpointed.rows, size, least)

    def assign_dense_groups(units: np.ndarray) -> np.ndarray:
        group_ids = np.full(len(units), NO_DENSE_GROUP)
        np.maximum.at(group_ids, *np.nonzero(units @ anchors.T >= least))
        return group_ids

    def compare(members: pa.Table, visitors: pa.Table) -> Columns:
        member_idx, query_idx, _ = _similar_pairs_in_tile(
            members, visitors, size, least
        )
        return build_star_edges(
            _concat_ids(members, visitors), member_idx, members.num_rows + query_idx
        )

    assigned = _assign_cells(
        checkpointed,
        size,
        partial(_select_border_cells, least=least),
        assign_dense_groups,
    )
    deduplicated = checkpoint(top_n_per_key(assigned, ["fingerprint"], ["id"], 1))
    edges = compare_in_tiles(
        deduplicated, deduplicated, compare, "node string, parent string"
    )
    groups = connected_components(union([edges, _build_known_edges(assigned)]))
    grouped = assigned.join(groups.withColumnRenamed("node", "id"), "id", "left")
    return grouped.select("id", F.coalesce("parent", "id").alias("group"))


def _checkpoint_vectors(items: DataFrame) -> CountedRows:
    return checkpoint_and_count(items.select("id", "vector"))


def _build_known_edges(assigned: DataFrame) -> DataFrame:
    """Link exact duplicates, and link members of each dense group, which its anchor connects."""
    dense_group = F.nullif("crowd", F.lit(NO_DENSE_GROUP)).cast("string")
    keyed_nodes = assigned.select(
        F.col("id").alias("node"), F.coalesce(dense_group, "fingerprint").alias("kin")
    )
    roots = keyed_nodes.groupBy("kin").agg(F.min("node").alias("parent"))
    return (
        join_skewed(keyed_nodes, roots, ["kin"])
        .filter(F.col("node") != F.col("parent"))
        .drop("kin")
    )


def _find_dense_group_anchors(items: DataFrame, size: int, least: float) -> np.ndarray:
    """Return mutually dissimilar anchor vectors for dense groups, with the largest group last."""
    hyperplanes = np.random.default_rng(0).normal(size=(size, _DENSE_GROUP_HYPERPLANES))

    def hash_vectors(batch: pa.RecordBatch) -> Columns:
        payload, units = filter_usable_points(batch, size)
        return {
            "id": payload["id"],
            "sides": (units @ hyperplanes > 0)
            @ 2 ** np.arange(_DENSE_GROUP_HYPERPLANES),
        }

    buckets = map_batches(items, hash_vectors, "id string, sides bigint").groupBy(
        "sides"
    )
    bucket_stats = buckets.agg(F.min("id").alias("id"), F.count("*").alias("company"))
    dense_buckets = bucket_stats.filter(
        F.col("company") >= _DENSE_GROUP_MIN_MEMBERS
    ).orderBy(F.desc("company"), "id")
    representatives = items.join(
        F.broadcast(dense_buckets.limit(_DENSE_GROUP_MAX_ANCHORS)), "id"
    ).toArrow()
    _, candidates = filter_usable_points(
        representatives.sort_by([("company", "descending"), ("id", "ascending")]), size
    )
    anchor_indices = []
    for index, unit in enumerate(candidates):
        if not (candidates[anchor_indices] @ unit >= least).any():
            anchor_indices.append(index)
    return candidates[anchor_indices[::-1]]


def _select_border_cells(
    units: np.ndarray, centres: np.ndarray, least: float
) -> np.ndarray:
    """Return a mask of each vector's own cell and cells with a boundary within its probe radius.

    If a boundary separates a pair, one vector is within half the pair's distance of it. This full
    radius is used for the closest cells. The rest use a shorter radius, which misses a pair only if
    much of its distance lies along the boundary normal, one direction out of hundreds.
    """
    scores = centre_cosines(units, centres)
    centre_distances = np.sqrt(
        np.maximum(2 - 2 * centres[scores.argmax(axis=1)] @ centres.T, 0)
    )
    radius_factor = np.where(
        top_k_mask(scores, _CLOSEST_CELLS), _FULL_RADIUS_FACTOR, _SHORT_RADIUS_FACTOR
    )
    return (
        scores.max(axis=1, keepdims=True) - scores
        <= radius_factor * np.sqrt(2 - 2 * least) * centre_distances
    )


def _assign_cells(
    items: CountedRows,
    size: int,
    selector: CentreSelector,
    assign_dense_groups: Callable[[np.ndarray], np.ndarray] = lambda units: np.full(
        len(units), NO_DENSE_GROUP
    ),
) -> DataFrame:
    """Assign usable items to cells for `compare_in_tiles`, with a `fingerprint` for deduplication."""
    cells = fit_cells(items.rows, size, items.count)

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        payload, units = filter_usable_points(batch, size)
        return {
            "id": payload["id"],
            "unit": pack_matrix(units.astype(np.float32)),
            "home": cells.homes(units),
            "visits": cells.visits(units, selector),
            "crowd": assign_dense_groups(units),
        }

    schema = "id string, unit binary, home int, visits array<int>, crowd int"
    assigned = map_batches(items.rows, assign_batch, schema)
    return checkpoint(assigned.withColumn("fingerprint", F.sha1("unit")))


def _unpack_unit_vectors(tile: pa.Table, size: int) -> np.ndarray:
    return unpack_matrix(tile["unit"], np.float32, size)


def _concat_ids(members: pa.Table, visitors: pa.Table) -> pa.Array:
    return pa.concat_arrays([*members["id"].chunks, *visitors["id"].chunks])


def _similar_pairs_in_tile(
    members: pa.Table, visitors: pa.Table, size: int, least: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member index, query index and cosine similarity of each pair scoring >= `least`."""
    scores = (
        _unpack_unit_vectors(members, size).astype(np.float64)
        @ _unpack_unit_vectors(visitors, size).T
    )
    member_idx, query_idx = np.nonzero(scores >= least)
    return member_idx, query_idx, scores[member_idx, query_idx]


def _top_k_in_tile(
    members: pa.Table, visitors: pa.Table, size: int, count: int
) -> Columns:
    """Return each query's `count` closest members, selected in float32 and rescored in float64."""
    members = members.sort_by("id")
    candidates = _unpack_unit_vectors(members, size)
    queries = _unpack_unit_vectors(visitors, size)
    approx_scores = queries @ candidates.T
    query_idx = np.arange(len(queries))
    top_indices = []
    for _ in range(min(count, len(candidates))):
        top_indices.append(approx_scores.argmax(axis=1))
        approx_scores[query_idx, top_indices[-1]] = -np.inf
    scores = [
        np.einsum("ij,ij->i", queries, candidates[idx], dtype=np.float64)
        for idx in top_indices
    ]
    return {
        "id": visitors["id"].take(np.tile(query_idx, len(top_indices))),
        "neighbour": members["id"].take(np.concatenate(top_indices)),
        "score": np.concatenate(scores),
    }


def _top_k_in_unprobed_cells(
    members: DataFrame, queries: SharedRequests, size: int, count: int
) -> DataFrame:
    """Return each query's top `count` per unprobed cell where a member meets its `bar` threshold.

    A query may need to check most cells. To avoid shuffling it to each one, tasks buffer their
    members and stream the queries from the shared directory.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, _MAX_BUFFERED_MEMBERS):
            cell_ids = pc.unique(batch["home"])
            cells = [
                batch.filter(pc.equal(batch["home"], cell_id)) for cell_id in cell_ids
            ]
            cell_vectors = [_unpack_unit_vectors(cell, size) for cell in cells]
            axes, radii = map(np.array, zip(*map(_bounding_cone, cell_vectors)))
            for block in queries.blocks():
                units = _unpack_unit_vectors(block, size)
                thresholds = block["bar"].to_numpy() - _COSINE_TOLERANCE
                # By the triangle inequality, no member is closer than the edge of its cell's cone.
                min_angles = np.maximum(
                    _cosines_to_angles(units @ axes.T + _COSINE_TOLERANCE) - radii, 0
                )
                search_mask = (
                    np.cos(min_angles) >= thresholds[:, None]
                ) & ~_probed_cell_mask(block["visits"], cell_ids)
                for cell, candidates, query_idx in zip(
                    cells, cell_vectors, map(np.flatnonzero, search_mask.T)
                ):
                    query_idx = query_idx[
                        (units[query_idx] @ candidates.T).max(axis=1)
                        >= thresholds[query_idx]
                    ]
                    if len(query_idx):
                        yield _top_k_in_tile(cell, block.take(query_idx), size, count)

    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * (
        1 + queries.count // (parallelism * _MAX_BUFFERED_MEMBERS)
    )
    by_cell = members.select("id", "unit", "home").repartitionByRange(
        num_partitions, "home", "id"
    )
    return map_partitions(
        by_cell.sortWithinPartitions("home"), search_partition, _NEIGHBOUR_SCHEMA
    )


def _bounding_cone(units: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the axis (normalised mean) and half-angle of a cone containing all the vectors."""
    total = units.sum(axis=0, dtype=np.float64)
    axis = (total / (np.linalg.norm(total) or 1)).astype(np.float32)
    return axis, _cosines_to_angles(units @ axis - _COSINE_TOLERANCE).max()


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1), dtype=np.float64)


def _reciprocal_probe_mask(members: pa.Table, visitors: pa.Table) -> np.ndarray:
    """Return whether each member probes each query's own cell, so the pair is also compared there."""
    query_cells = visitors["home"].combine_chunks().dictionary_encode()
    return _probed_cell_mask(
        members["visits"].combine_chunks(), query_cells.dictionary
    )[:, query_cells.indices]


def _probed_cell_mask(probe_lists: pa.Array, cell_ids: pa.Array) -> np.ndarray:
    """Return a mask of which `cell_ids` appear in each probe list. `cell_ids` must be distinct."""
    sentinel_idx = len(cell_ids)
    columns = pc.index_in(probe_lists.flatten(), cell_ids).fill_null(sentinel_idx)
    mask = np.zeros((len(probe_lists), sentinel_idx + 1), bool)
    mask[probe_lists.value_parent_indices(), columns] = True
    return mask[:, :sentinel_idx]
