"""Helpers for small edge-case test inputs. All texts and vectors are synthetic."""

import random
import re
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.session import run_in_parallel, configure_session
from tests.building import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "size",
    "spans",
    "number",
    "key",
    "node",
    "position",
    "a.b",
)

Case = Callable[[SparkSession], DataFrame]


def run_cases(spark: SparkSession, **cases: Case) -> dict[str, list[dict]]:
    """Collect each case's rows concurrently, using multiple partitions and tiny Arrow batches."""

    def run_case(case: Case) -> list[dict]:
        session = configure_session(spark.newSession())
        session.conf.set("spark.sql.shuffle.partitions", "3")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
        return case(session).toArrow().to_pylist()

    return dict(
        zip(
            cases,
            run_in_parallel(
                spark, *(partial(run_case, case) for case in cases.values())
            ),
        )
    )


def make_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: list[tuple]
) -> DataFrame:
    df = make_df(spark, schema, rows).repartition(3)
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return make_df_with_conflicting_columns(
        spark, "doc_id bigint, text string, source string", rows
    )


def make_embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df_with_conflicting_columns(
        spark, "vec_id bigint, embedding array<float>", rows
    )


def prose(seed: object, count: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}é" for _ in range(count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def select_sorted(rows: list[dict], *columns: str) -> list[tuple]:
    """Return the given columns as tuples, sorted for order-independent comparison."""
    return sort_by_repr(tuple(row[column] for column in columns) for row in rows)


def sort_by_repr(rows) -> list:
    return sorted(rows, key=repr)


def cosine_matrix(vectors: list) -> np.ndarray:
    matrix = np.float32(vectors).astype(float)
    norms = np.sqrt(np.vecdot(matrix, matrix))
    return np.vecdot(matrix[:, None], matrix[None]) / np.outer(norms, norms)
