"""Find near-duplicate embeddings: compare within forest leaves, verify, and group into components.

Hyperplanes cannot split a dense cluster of near-duplicates (the `crowd` column), and it has too
many pairs to enumerate, so a few pilot trees detect these clusters first. Vectors within half the
threshold angle of a cluster's centroid are all linked by the triangle inequality; they are counted,
and compared only with vectors outside the cluster.

A vector is shuffled once per leaf it reaches, which is hundreds of times in a large forest. To
limit shuffle size, vectors are encoded as compact codes and the trees are searched in passes. Each
pass materializes its pairs and frees its shuffle data before the next one starts. Pairs that the
codes are too imprecise to decide are verified once at the end.
"""

import math
from collections.abc import Callable
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm import direction_codes
from reelmill.llm.arrays import to_list_array
from reelmill.llm.embeddings import (
    as_matrix,
    normalize_rows,
    most_common_dimension,
    deduplicate_vectors,
    add_vector_keys,
)
from reelmill.llm.forest import Forest
from reelmill.llm.staging import Materializer, materialize, staging_scope
from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    map_batches,
    get_schema_string,
)
from reelmill.operators.graph import connected_components
from reelmill.operators.rows import broadcast_if_small, join_skewed, union
from reelmill.operators.vectors import mean_vectors

_NO_CLUSTER = -1
_PILOT_TREES = 3

# Approximate cap on shuffled copies of a vector per pass, unless a single tree exceeds it.
_COPIES_PER_PASS = 8

# Exceeds the rounding error of any double-precision cosine.
_TOLERANCE = 1e-9

# The two row indices of each pair, and whether the link is already proven.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    leaf_size: int = 1024,
) -> DataFrame:
    """Group vectors into connected components, linking pairs with cosine similarity >= `threshold`.

    Vectors are never linked if they are null, are zero, contain a null or non-finite value, or
    differ from the most common dimension. Duplicate rows are linked to each other. A row with a
    null id is linked like any other, but is marked as kept only if its component has no non-null
    ids. Other columns are ignored.

    Args:
        vectors: Rows of `vec_id` and `embedding`.
        threshold: Minimum cosine similarity, in (0, 1]. Links are verified in double precision.
        miss_rate: Probability of missing a link right at the threshold; lower for closer pairs.
        leaf_size: Approximate maximum vectors per leaf. Leaves over twice this size are split
            into blocks.

    Returns:
        One row per input row, with `vec_id`, `n_links` (number of other rows directly linked),
        `component_id` (the component's lowest id) and `kept` (whether the row has that id).
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    size = most_common_dimension(vectors)
    keyed = add_vector_keys(vectors, size)
    search = _LeafSearch(size, threshold, 2 * leaf_size)
    with staging_scope(vectors.sparkSession) as stage:
        with staging_scope(vectors.sparkSession) as stage_temp:
            distinct = stage_temp(deduplicate_vectors(keyed))
            forest = Forest.sized(distinct.count(), threshold, miss_rate, leaf_size)
            clusters = search.crowds(
                distinct, replace(forest, trees=_PILOT_TREES), stage_temp
            )
            nodes = stage(distinct.join(clusters, "node", "left"))
        pairs_per_pass = [
            stage(search.pairs(nodes, subforest))
            for subforest in forest.groves(_COPIES_PER_PASS)
        ]
        links = stage(_verify_pairs(union(pairs_per_pass), nodes, threshold))
        components = materialize(_assign_components(nodes.drop("vector"), links))
    vec_id = F.col("vec_id")
    component_id = F.coalesce("component_id", "vec_id")
    return keyed.join(components, "key", "left").select(
        vec_id,
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(vec_id).alias("kept"),
    )


class _LeafSearch:
    """Compares the vectors in each leaf, using tiles of one or two bounded-size blocks."""

    def __init__(self, size: int, threshold: float, block_size: int) -> None:
        self.codes = direction_codes.DirectionCodes(size, math.acos(threshold))
        self.block_size = block_size

    def crowds(
        self, nodes: DataFrame, pilot_forest: Forest, stage: Materializer
    ) -> DataFrame:
        """Map each `node` in a dense cluster to its cluster id (`crowd`), a connected node's id."""
        codes = self.codes
        size = self.codes.size
        angle = self.codes.angle

        def find_first_neighbours(tile: pa.Table) -> Pairs:
            units, errors = codes.decode(tile)
            # In high dimensions, this is the angle between members of the widest allowed cluster.
            max_angle = max(min(angle / math.sqrt(2), angle - 2 * errors.max()), 0)
            is_close = np.tril(units @ units.T >= math.cos(max_angle) + _TOLERANCE, -1)
            rows = np.flatnonzero(is_close.any(axis=1))
            return rows, is_close[rows].argmax(axis=1), np.ones(len(rows), bool)

        leaf_rows = self._in_leaves(nodes.select("node", "vector"), pilot_forest)
        leaf_sizes = broadcast_if_small(leaf_rows.groupBy("leaf").count())
        tiled = leaf_rows.join(leaf_sizes, "leaf").withColumn(
            "tile", self._block_among(F.col("count"))
        )
        components = connected_components(
            stage(self._compare(tiled, find_first_neighbours).drop("proven"))
        )
        members = components.union(
            components.select("parent", "parent").distinct()
        ).toDF("node", "crowd")
        members = stage(members.join(nodes.select("node", "vector"), "node"))
        centroids = mean_vectors(members, "crowd", size).select(
            "crowd", F.col("vector").alias("mid")
        )
        in_radius = _cosine("vector", "mid") >= math.cos(angle / 2) + _TOLERANCE
        return stage(
            members.join(centroids, "crowd").filter(in_radius).select("node", "crowd")
        )

    def pairs(self, nodes: DataFrame, forest: Forest) -> DataFrame:
        """Return candidate (node, parent, proven) pairs, excluding those within a dense cluster."""
        codes, angle = self.codes, self.codes.angle

        def find_candidate_pairs(tile: pa.Table) -> Pairs:
            units, errors = codes.decode(tile)
            blocks, clusters = _numbers(tile, "block", "crowd")
            block_ids = tile["tile"][0].as_py()
            left, right = (np.flatnonzero(blocks == block) for block in block_ids)
            is_eligible = (clusters[left, None] != clusters[right]) | (
                clusters[right] == _NO_CLUSTER
            )
            cosines = units[left] @ units[right].T
            rows, columns = np.nonzero(
                is_eligible & (cosines >= math.cos(angle + 2 * errors.max()))
            )
            left_idx, right_idx = left[rows], right[columns]
            margin = angle - direction_codes.cosines_to_angles(cosines[rows, columns])
            error_bound = errors[left_idx] + errors[right_idx]
            is_candidate = (margin >= -error_bound) & (
                (left_idx > right_idx) | (block_ids[0] != block_ids[1])
            )
            return (
                left_idx[is_candidate],
                right_idx[is_candidate],
                (margin >= error_bound)[is_candidate],
            )

        cluster_id = F.coalesce("crowd", F.lit(_NO_CLUSTER)).alias("crowd")
        leaf_rows = self._in_leaves(nodes.select("node", "vector", cluster_id), forest)
        return self._compare(
            self._in_tiles(leaf_rows), find_candidate_pairs, "block", "crowd"
        ).distinct()

    def _in_leaves(self, nodes: DataFrame, forest: Forest) -> DataFrame:
        """Encode each vector and emit one row per `leaf` it reaches. Routing is deterministic."""
        codes = self.codes
        passthrough_cols = nodes.drop("vector").columns

        def assign_leaves(batch: pa.RecordBatch) -> Columns:
            units = normalize_rows(as_matrix(batch["vector"], codes.size))
            rows, leaves = forest.leaves(units)
            order = np.argsort(rows, kind="stable")
            offsets = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
            encoded = batch_to_columns(batch.select(passthrough_cols)) | codes.encode(
                units
            )
            return encoded | {"leaf": to_list_array(leaves[order], offsets)}

        schema = f"{get_schema_string(nodes, *passthrough_cols)}, {direction_codes.SCHEMA}, leaf array<bigint>"
        return map_batches(nodes, assign_leaves, schema).withColumn(
            "leaf", F.explode("leaf")
        )

    def _in_tiles(self, leaf_rows: DataFrame) -> DataFrame:
        """Build a tile per block pair in a leaf, skipping pairs within its largest cluster."""
        cluster_size = F.when(F.col("crowd") != _NO_CLUSTER, F.struct("count", "crowd"))
        per_leaf = leaf_rows.groupBy("leaf", "crowd").count().groupBy("leaf")
        sizes = per_leaf.agg(
            F.sum("count").alias("all"), F.max(cluster_size).alias("largest")
        )
        # A leaf that fits in one block is not worth splitting.
        largest = F.when(F.col("all") > self.block_size, F.col("largest"))
        rest = F.col("all") - F.zeroifnull(largest["count"])
        layout = broadcast_if_small(
            sizes.withColumns({"largest": largest, "rest": rest})
        )

        rest_blocks = self._blocks(F.col("rest"))
        total_blocks = rest_blocks + self._blocks(F.zeroifnull("largest.count"))
        in_largest = F.col("crowd") == F.col("largest.crowd")
        block = F.when(
            in_largest, rest_blocks + self._block_among(F.col("largest.count"))
        )
        num_partners = F.when(in_largest, rest_blocks).otherwise(total_blocks)
        return (
            leaf_rows.join(layout.filter("rest > 0"), "leaf")
            .withColumn("block", block.otherwise(self._block_among(F.col("rest"))))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
            .withColumn("tile", F.sort_array(F.array("block", "partner")))
        )

    def _blocks(self, num_vectors: Column) -> Column:
        return F.ceil(num_vectors / self.block_size)

    def _block_among(self, num_vectors: Column) -> Column:
        return F.pmod(F.xxhash64("node", "leaf"), self._blocks(num_vectors))

    @staticmethod
    def _compare(
        tiled: DataFrame, compare: Callable[[pa.Table], Pairs], *extra_cols: str
    ) -> DataFrame:
        """Apply `compare` to each tile, sorted by node, and map its row indices to node ids."""

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            *row_indices, proven = compare(tile)
            lower, higher = np.sort(
                tile["node"].to_numpy()[np.array(row_indices)], axis=0
            )
            return pa.table({"node": higher, "parent": lower, "proven": proven})

        tiles = tiled.select("leaf", "tile", "node", "code", "blur", *extra_cols)
        schema = "node bigint, parent bigint, proven boolean"
        return tiles.groupBy("leaf", "tile").applyInArrow(compare_tile, schema)


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (node, parent) links that are proven or pass an exact cosine check."""
    vectors = nodes.select("node", "vector")
    unverified = pairs.filter("not proven").select("node", "parent").distinct()
    joined = unverified.join(vectors, "node").join(
        vectors.toDF("parent", "other"), "parent"
    )
    verified = joined.filter(_cosine("vector", "other") >= threshold).select(
        "node", "parent"
    )
    return pairs.filter("proven").select("node", "parent").union(verified).distinct()


def _numbers(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _cosine(left: str, right: str) -> Column:
    return _dot(left, right) / F.sqrt(_dot(left, left) * _dot(right, right))


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector `key`."""
    symmetric_links = links.union(links.select("parent", "node"))
    weighted_links = symmetric_links.join(
        nodes.select(F.col("node").alias("parent"), "copies"), "parent"
    )
    external_degrees = weighted_links.groupBy("node").agg(
        F.sum("copies").alias("outside")
    )
    clustered_nodes = nodes.dropna(subset="crowd")
    memberships = clustered_nodes.select("node", "crowd")
    cluster_sizes = clustered_nodes.groupBy("crowd").agg(
        F.sum("copies").alias("inside")
    )
    components = connected_components(links.union(memberships.filter("node != crowd")))
    labelled_nodes = (
        nodes.drop("crowd")
        .join(external_degrees, "node", "left")
        .join(join_skewed(memberships, cluster_sizes, ["crowd"]), "node", "left")
        .join(components, "node", "left")
        .withColumn("parent", F.coalesce("parent", "node"))
    )
    component_ids = labelled_nodes.groupBy("parent").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.coalesce("inside", "copies") - 1 + F.zeroifnull("outside")
    return join_skewed(labelled_nodes, component_ids, ["parent"]).select(
        "key", n_links.alias("n_links"), "component_id"
    )
