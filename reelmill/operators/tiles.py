"""Pairwise vector comparison within cells, split into tiles of bounded size.

Each vector is a member of one cell and, as a query, probes the few cells that can contain its
neighbours. Both sides are salted by a hash of the id: members into `shards` and queries into
`lanes`. A tile pairs one bucket from each side, so a skewed cell becomes many small groups and no
task ever holds more than a few thousand vectors.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.batches import Columns, arrow_schema
from reelmill.operators.rows import broadcast_if_small

SHARD_ROWS = 2048
LANE_ROWS = 4096

# Vectors in the same dense group (`crowd`) are known to belong together and are not compared again.
NO_DENSE_GROUP = -1


def compare_in_tiles(
    members_df: DataFrame,
    queries_df: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    columns: Sequence[str] = ("id", "unit"),
) -> DataFrame:
    """Apply `compare_fn` per tile, covering each (member, query) pair in a cell once.

    Args:
        members_df: Rows with `id`, assigned cell (`home`) and dense group (`crowd`).
        queries_df: Rows with `id`, the array of cells to probe (`visits`) and `crowd`.
        compare_fn: Called with the members and the queries of a tile.
        schema: Output schema of `compare_fn`.
        columns: Columns to pass to `compare_fn`, from whichever side has them.
    """
    cell_members_df = members_df.withColumn("cell", F.col("home"))
    probes_df = queries_df.withColumn("cell", F.explode("visits"))
    probes_df = probes_df.withColumnRenamed("crowd", "own_crowd")
    needs_comparison = (F.col("crowd") == NO_DENSE_GROUP) | (
        F.col("crowd") != F.col("own_crowd")
    )

    shard_counts_df = cell_members_df.groupBy("cell", "crowd").agg(
        F.ceil(F.count("*") / SHARD_ROWS).alias("shards")
    )
    probe_counts_df = (
        probes_df.groupBy("cell", "own_crowd")
        .count()
        .join(shard_counts_df, "cell")
        .filter(needs_comparison)
    )
    num_query_buckets = F.ceil(F.sum("count") / LANE_ROWS).alias("lanes")
    layout_df = broadcast_if_small(
        probe_counts_df.groupBy("cell", "crowd", "shards").agg(num_query_buckets)
    )

    left_df = _replicate_to_tiles(
        cell_members_df.join(layout_df, ["cell", "crowd"]),
        one_of="shards",
        all_of="lanes",
    )
    right_df = _replicate_to_tiles(
        probes_df.join(layout_df, "cell").filter(needs_comparison),
        one_of="lanes",
        all_of="shards",
    )
    # Both sides may share lineage; re-alias the columns to avoid ambiguous references.
    left_df, right_df = (
        df.drop(*set(df.columns) - {"tile", *columns}) for df in (left_df, right_df)
    )
    left_df, right_df = (df.toDF(*df.columns) for df in (left_df, right_df))
    output_schema = arrow_schema(schema)

    def compare_tile(members: pa.Table, queries: pa.Table) -> pa.Table:
        if not (members.num_rows and queries.num_rows):
            return output_schema.empty_table()
        return pa.Table.from_pydict(compare_fn(members, queries), schema=output_schema)

    return (
        left_df.groupBy("tile")
        .cogroup(right_df.groupBy("tile"))
        .applyInArrow(compare_tile, schema)
    )


def _replicate_to_tiles(rows: DataFrame, one_of: str, all_of: str) -> DataFrame:
    """Salt each row into one bucket on its side and replicate it for every bucket on the other."""
    salted_df = rows.withColumn(one_of, F.pmod(F.xxhash64("id"), F.col(one_of)))
    replicated_df = salted_df.withColumn(
        all_of, F.explode(F.sequence(F.lit(0), F.col(all_of) - 1))
    )
    return replicated_df.withColumn(
        "tile", F.concat_ws("/", "cell", "crowd", "shards", "lanes")
    )
