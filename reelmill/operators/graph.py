"""Connected components and PageRank, implemented as iterative joins and aggregations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.batches import Columns, map_batches
from reelmill.operators.rows import CountedRows, checkpoint_and_count, join_skewed
from reelmill.session import checkpoint

# PageRank iterations per Spark job. Twelve is a multiple of every short cycle length except five.
_STEPS_PER_PASS = 12


def label_local_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0..num_nodes-1 of an in-memory graph with the lowest node in their component."""
    labels = np.arange(num_nodes)
    while not np.array_equal(a := labels[left], b := labels[right]):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def build_star_edges(
    node_ids: pa.Array, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Reduce edges, given as indices into `node_ids`, to at most one (node, parent) per node."""
    sorted_ids = pc.unique(node_ids).sort()
    codes = pc.index_in(node_ids, sorted_ids).to_numpy()
    labels = label_local_components(codes[left], codes[right], len(sorted_ids))
    children = np.flatnonzero(labels != np.arange(len(sorted_ids)))
    return {
        "node": sorted_ids.take(children),
        "parent": sorted_ids.take(labels[children]),
    }


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite (node, parent) edges so each non-root node points to its component's lowest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so the iteration count is logarithmic in the longest path length.
    Each task also reduces its local edges to stars.
    """
    while True:
        edges = checkpoint(
            map_batches(edges.distinct(), _build_local_star_edges, edges.schema.toDDL())
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _build_local_star_edges(batch: pa.RecordBatch) -> Columns:
    indices = np.arange(batch.num_rows)
    node_ids = pa.concat_arrays([batch["node"], batch["parent"]])
    return build_star_edges(node_ids, indices, indices + batch.num_rows)


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "parent").union(edges.select("parent", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one neighbour."""
    per_node = _symmetrise_edges(edges).groupBy("node")
    neighbour_stats = per_node.agg(
        F.min("parent").alias("low"), F.count("*").alias("n")
    )
    return neighbour_stats.filter(
        (F.col("low") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    joined = join_skewed(edges, min_neighbours, ["parent"])
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_skewed(edges, min_neighbours, ["node"], "inner")
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each node's PageRank as `influence`, given distinct (source, target) edges.

    Dangling nodes distribute their rank across all nodes. This only rescales the result, so the
    iteration solves weight = 1 + damping * incoming weight and normalises at the end.

    Closed cycles converge slowest, at exactly the damping rate. Every second pass extrapolates to
    cancel that error term (Haveliwala et al., "Computing PageRank using Power Extrapolation",
    2003). Iteration stops when no weight's relative change over a pass exceeds `tolerance`.
    """
    out_degrees = edges.groupBy("source").agg(F.count("*").alias("degree"))
    weighted_edges = join_skewed(edges, out_degrees, ["source"]).select(
        "source", "target", (damping / F.col("degree")).alias("share")
    )
    # Zero-weight self-loops keep every node in the output of each iteration.
    self_loops = nodes.select(
        F.col("node").alias("source"), F.col("node").alias("target"), F.lit(0.0)
    )
    transitions = checkpoint_and_count(
        weighted_edges.union(self_loops).withColumnRenamed("source", "node")
    )

    weight = F.col("weight")
    previous_weight = F.col("before")
    decay = damping**_STEPS_PER_PASS
    ranks = nodes.select("node", F.lit(1.0).alias("weight"))
    extrapolate = False
    while True:
        ranks = ranks.withColumn("before", weight)
        for _ in range(_STEPS_PER_PASS):
            ranks = _propagate_weights(transitions, ranks)
        ranks = checkpoint(ranks)
        max_change, total = ranks.agg(
            F.max(F.abs(1 - previous_weight / weight)), F.sum(weight)
        ).first()
        if max_change is None or max_change <= tolerance:
            return ranks.select("node", (weight / F.lit(total)).alias("influence"))
        if extrapolate:
            extrapolated_weight = (weight - decay * previous_weight) / (1 - decay)
            ranks = ranks.withColumn(
                "weight", F.greatest(extrapolated_weight, F.lit(1.0))
            )
        extrapolate = not extrapolate


def _propagate_weights(transitions: CountedRows, ranks: DataFrame) -> DataFrame:
    """Run one PageRank iteration, propagating `weight` along edges and preserving `before`."""
    contributions = join_skewed(transitions.narrow("*"), ranks, ["node"], "inner")
    return contributions.groupBy(F.expr("target as node")).agg(
        F.expr("1 + sum(weight * share) as weight"),
        F.expr("max(before) filter (where node = target) as before"),
    )
