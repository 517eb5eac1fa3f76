import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.llm import recipe
from reelmill.llm.quality import ResamplingConfig, select_documents
from tests.building import make_df
from tests.llm.samples import make_documents, select_sorted, prose, run_cases

# Synthetic low-quality text: all caps, symbol spam and keyword stuffing.
CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: (text.split()[0] + " ") * 60,
)
TEXTS = [
    CORRUPTIONS[n % 3](prose(n, 80)) if n % 4 == 0 else prose(n, 80, 300)
    for n in range(200)
]
EDGE_CASE_ROWS = [(200, None), (201, ""), (None, TEXTS[1]), (101, TEXTS[101])]
EDGE_CASE_ROWS += [(202, prose("long", 50_000, 300))]
LABELS = [*((n, n % 4 > 0) for n in range(100)), (None, True), (5, None), (4, True)]
SMALL_MODEL_PARAMS = {"buckets": 4096}


def select(spark, rows, labels=LABELS, **settings):
    docs_df = make_documents(spark, rows)
    labels_df = make_df(spark, "doc_id bigint, good boolean", labels)
    return docs_df, select_documents(
        docs_df, labels_df, ResamplingConfig(**SMALL_MODEL_PARAMS, **settings)
    )


def get_retained_documents(spark):
    docs_df, selection = select(spark, [*enumerate(TEXTS), *EDGE_CASE_ROWS])
    return docs_df.filter(selection.is_kept)


@pytest.fixture(scope="module")
def results(spark):
    alternating_rows = [(n, "ab"[n % 2]) for n in range(6000)]
    skewed_labels = [(n, True) for n in [*range(0, 600, 2), *range(1, 200, 2)]]
    return run_cases(
        spark,
        scores=lambda s: select(s, [*enumerate(TEXTS), *EDGE_CASE_ROWS])[1].scores,
        survivors=get_retained_documents,
        draw=lambda s: select(s, alternating_rows, skewed_labels, count=600)[1].scores,
        unlabelled=lambda s: select(s, EDGE_CASE_ROWS, labels=[])[1].scores,
        empty=lambda s: select(s, [])[1].scores,
    )


def test_drops_only_low_quality_and_empty_documents(results):
    dropped_ids = {row["doc_id"] for row in results["scores"] if not row["kept"]}
    assert dropped_ids == {*range(0, 200, 4), 200, 201}
    assert len(results["scores"]) == len(TEXTS) + len(EDGE_CASE_ROWS)


def test_filter_predicate_matches_kept_flag(results):
    retained_rows = [row for row in results["scores"] if row["kept"]]
    assert select_sorted(results["survivors"], "doc_id") == select_sorted(
        retained_rows, "doc_id"
    )


def test_gumbel_top_k_samples_in_proportion_to_weights(results):
    ranked_rows = sorted(results["draw"], key=lambda row: -row["gumbel_key"])
    assert [row["kept"] for row in ranked_rows] == [True] * 600 + [False] * 5400
    weights = {row["doc_id"] % 2: math.exp(row["log_weight"]) for row in ranked_rows}
    odd_id_fraction = np.mean([row["doc_id"] % 2 for row in ranked_rows[:600]])
    assert (
        0.05
        < odd_id_fraction
        == pytest.approx(weights[1] / sum(weights.values()), abs=0.04)
    )


def test_keeps_all_non_empty_documents_when_no_labels_exist(results):
    assert {row["doc_id"] for row in results["unlabelled"] if not row["kept"]} == {
        200,
        201,
    }
    assert results["empty"] == []


def test_accuracy_on_held_out_labels(spark, large):
    labels_df = recipe.read_quality_labels(spark, large)
    is_held_out = F.col("doc_id") % 3 == 0
    docs_df = recipe.read_table(spark, large, "documents")
    scores_df = select_documents(docs_df, labels_df.filter(~is_held_out)).scores
    scores_by_label = scores_df.join(labels_df.filter(is_held_out), "doc_id").groupBy(
        "good"
    )
    retention_rates = dict(
        scores_by_label.agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[True] > 0.99 and retention_rates[False] < 0.05
