"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are deduplicated and hash-partitioned into shards, so clusters of near duplicates are spread
evenly and exact duplicates share a node. Queries are sent to every shard in blocks, and the
per-shard results are merged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.embeddings import (
    as_matrix,
    normalize_rows,
    most_common_dimension,
    rowwise_cosine,
    deduplicate_vectors,
    add_vector_keys,
)
from reelmill.llm.hnsw import NO_NODE, Graph
from reelmill.llm.staging import materialize, staging_scope
from reelmill.operators.batches import (
    Columns,
    arrow_schema,
    map_partitions,
    get_schema_string,
)
from reelmill.operators.rows import top_n_per_key

_MIN_SHARDS = 4
_BLOCK_QUERIES = 2048

# Graph traversal uses single precision, so rerank this many extra candidates with exact scores.
_EXTRA_RERANK_CANDIDATES = 10


@dataclass(frozen=True)
class GraphIndex:
    """A sharded HNSW vector index.

    Rows are skipped if their id is null, or if their vector is null, is all zeros, contains a null
    or non-finite value, or does not have the most common dimension. Other columns are ignored.

    Attributes:
        shards: One row per `shard`, with flat arrays: node ids in `node`, each node's lowest
            `vec_id` in `first_id`, the concatenated vectors in `vector`, and the graph's
            `neighbours` and `layer_sizes`.
        members: Mapping from the `vec_id` of each indexed row to the `node` for its vector.
    """

    shards: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_size: int = 8192,
        links: int = 16,
        effort: int = 64,
    ) -> "GraphIndex":
        """Build an index over the given vectors.

        Args:
            vectors: DataFrame with `vec_id` and `embedding` columns.
            shard_size: Approximate maximum vectors per shard. Every query searches every shard.
            links: Neighbours per node in each layer (HNSW `M`), at least 2. Doubled in the bottom
                layer.
            effort: Number of candidates considered when selecting a new node's neighbours (HNSW
                `efConstruction`).
        """
        dimension = most_common_dimension(vectors)
        keyed = add_vector_keys(vectors, dimension).filter(F.col("vec_id").isNotNull())
        with staging_scope(vectors.sparkSession) as stage:
            nodes = stage(deduplicate_vectors(keyed))
            num_shards = max(_MIN_SHARDS, math.ceil(nodes.count() / shard_size))
            shard = F.pmod("key.high", F.lit(num_shards)).cast("int").alias("shard")
            sharded_nodes = nodes.select(shard, "key.low", "node", "first_id", "vector")
            members = keyed.join(nodes.select("key", "node"), "key").select(
                "node", "vec_id"
            )
            graphs = _build_shard_graphs(
                sharded_nodes.repartitionById(num_shards, "shard"),
                dimension,
                links,
                effort,
            )
            return cls(materialize(graphs), materialize(members.distinct()))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GraphIndex":
        return cls(
            spark.read.parquet(f"{folder}/shards"),
            spark.read.parquet(f"{folder}/members"),
        )

    def save(self, folder: str) -> None:
        """Write the index as Parquet to `folder`, which must not already contain an index."""
        self.shards.write.parquet(f"{folder}/shards")
        self.members.write.parquet(f"{folder}/members")

    def search(self, queries: DataFrame, count: int, effort: int = 160) -> DataFrame:
        """Find each query's `count` approximate nearest neighbours, excluding its own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision cosine
        similarity of the original vectors. Ties are broken by lowest id. Rows with the same id, in
        the queries or the index, are merged using their best score. Invalid queries return no rows.

        Args:
            queries: DataFrame of any size with `vec_id` and `embedding` columns.
            count: Number of neighbours per query.
            effort: Candidate list size per shard (HNSW `efSearch`). Higher values improve recall.
        """
        dimension, max_shard = self.shards.agg(
            F.max(F.expr("size(vector) div size(node)")), F.max("shard")
        ).first()
        valid_queries = add_vector_keys(queries, dimension or 1).dropna(
            subset=["vec_id", "key"]
        )
        num_blocks = max(1, math.ceil(valid_queries.count() / _BLOCK_QUERIES))
        query_blocks = valid_queries.groupBy(
            F.pmod(F.hash("vec_id", "key"), F.lit(num_blocks)).alias("block")
        ).agg(F.collect_set(F.struct("vec_id", "vector")).alias("queries"))
        num_shards = (max_shard or 0) + 1

        def replicate_to_tasks(
            df: DataFrame, replica_col: str, num_replicas: int
        ) -> DataFrame:
            replicated = df.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            task_id = F.col("block").cast("long") * num_shards + F.col("shard")
            return replicated.withColumn("task", task_id).drop("block", "shard")

        tasks = replicate_to_tasks(self.shards, "block", num_blocks).join(
            replicate_to_tasks(query_blocks, "shard", num_shards).hint("merge"), "task"
        )
        return self._merge(_search_shards(tasks, dimension, count + 1, effort), count)

    def _merge(self, candidates: DataFrame, count: int) -> DataFrame:
        """Merge per-shard candidates and expand the top nodes into ranked rows.

        Keeps one extra node per query and one extra row per node to allow for a self-match.
        """
        score_desc: Column = F.desc("score")
        top_nodes = top_n_per_key(
            candidates, ["query_id"], [score_desc, "first_id"], count + 1
        ).drop("rank")
        top_members = top_n_per_key(self.members, ["node"], ["vec_id"], count + 1).drop(
            "rank"
        )
        neighbours = top_nodes.join(top_members, "node").filter(
            F.col("vec_id") != F.col("query_id")
        )
        best_scores = neighbours.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_n_per_key(best_scores, ["query_id"], [score_desc, "vec_id"], count)
        return ranked.select("query_id", "rank", "vec_id", "score")


def _build_shard_graphs(
    sharded_nodes: DataFrame, size: int, links: int, effort: int
) -> DataFrame:
    schema = (
        f"shard int, node array<bigint>, first_id array<bigint>, {get_schema_string(sharded_nodes, 'vector')}, "
        "neighbours array<int>, layer_sizes array<int>"
    )
    output_schema = arrow_schema(schema)

    def build_graph(nodes: pa.Table) -> pa.Table:
        nodes, shard = nodes.sort_by("low"), nodes["shard"][0].as_py()
        graph = Graph.build(
            normalize_rows(as_matrix(nodes["vector"], size)), links, effort, shard
        )
        flat_vectors = nodes["vector"].combine_chunks().flatten()
        arrays = [
            column.to_numpy()
            for column in (nodes["node"], nodes["first_id"], flat_vectors)
        ]
        return pa.table(
            [[value] for value in (shard, *arrays, *graph.flat())], schema=output_schema
        )

    return sharded_nodes.groupBy("shard").applyInArrow(build_graph, schema)


def _search_shards(tasks: DataFrame, size: int, count: int, effort: int) -> DataFrame:
    """Return the top `count` nodes per query for each task (a shard and a block of `queries`)."""

    def search_shard(task: pa.RecordBatch) -> Columns:
        arrays = {name: task[name].flatten() for name in task.schema.names}
        matrix = arrays["vector"].to_numpy().reshape(-1, size).astype(np.float64)
        neighbours = arrays["neighbours"].to_numpy()
        layer_sizes = arrays["layer_sizes"].to_pylist()
        query_ids, query_vectors = arrays["queries"].flatten()
        queries = as_matrix(query_vectors, size)
        graph = Graph.from_flat(normalize_rows(matrix), neighbours, layer_sizes)
        candidates = graph.search(
            normalize_rows(queries), count + _EXTRA_RERANK_CANDIDATES, effort
        )
        scores = np.column_stack(
            [rowwise_cosine(queries, matrix[column]) for column in candidates.T]
        )
        order = np.lexsort(
            [arrays["first_id"].to_numpy()[candidates], -scores, candidates == NO_NODE]
        )
        top_nodes, scores = (
            np.take_along_axis(a, order[:, :count], 1) for a in (candidates, scores)
        )
        is_valid = top_nodes != NO_NODE
        return {
            "query_id": query_ids.take(np.nonzero(is_valid)[0]),
            "node": arrays["node"].take(top_nodes[is_valid]),
            "first_id": arrays["first_id"].take(top_nodes[is_valid]),
            "score": scores[is_valid],
        }

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return (
            search_shard(batch.slice(row, 1))
            for batch in batches
            for row in range(batch.num_rows)
        )

    schema = "query_id bigint, node bigint, first_id bigint, score double"
    return map_partitions(tasks.drop("task"), search_partition, schema)
