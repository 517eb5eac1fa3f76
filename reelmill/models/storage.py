"""Store small model matrices and evaluation scores as corpus tables."""

import numpy as np
import pyarrow as pa

from reelmill.operators.batches import list_array_to_matrix, matrix_to_list_array
from reelmill.sources.corpus import Corpus, create_literal_df
from reelmill.sources.schemas import TableSpec

MODEL_SCORES = TableSpec(
    "model_scores",
    ("model",),
    {
        "model": "string",
        "measure": "string",
        "held_out_rows": "bigint",
        "score": "double",
        "baseline_score": "double",
    },
)


def save_matrix(
    corpus: Corpus, name: str, matrix: np.ndarray, **columns: np.ndarray
) -> None:
    """Write a matrix as (number, vector) rows, plus any extra columns of the same length."""
    table = pa.table(
        {"number": np.arange(len(matrix)), "vector": matrix_to_list_array(matrix)}
        | columns
    )
    corpus.publish(name, ["number"], corpus.spark.createDataFrame(table).coalesce(1))


def load_matrix(corpus: Corpus, name: str, width: int) -> tuple[np.ndarray, pa.Table]:
    """Load a matrix written by `save_matrix` and return it with its Arrow table."""
    table = corpus.read(name).toArrow().sort_by("number")
    return list_array_to_matrix(table["vector"], width), table


def report_score(
    corpus: Corpus,
    model: str,
    measure: str,
    held_out: int,
    score: float | None,
    baseline: float | None,
) -> None:
    """Upsert a model's score on held-out rows, along with the baseline score."""
    row = (model, measure, held_out, score, baseline)
    corpus.table(MODEL_SCORES).upsert(
        create_literal_df(corpus.spark, MODEL_SCORES, [row])
    )
