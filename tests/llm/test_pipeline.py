from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelmill.llm.staging import materialize, staging_scope
from reelmill.session import get_shared_folder
from tests.llm.samples import prose

# Synthetic documents: clean text, low-quality text, duplicates and two that share a passage.
PASSAGE = prose("passage", 55, 300)
TEXTS = {n: prose(n, 120, 300) for n in range(60)}
TEXTS |= {n: prose(n, 120).upper().replace(" ", "!! ") for n in range(60, 70)}
TEXTS |= {70: None, 71: TEXTS[1], 72: TEXTS[2] + " w1é"}
TEXTS |= {n: f"{prose(n, 90, 300)}\n{PASSAGE}" for n in (73, 74)}
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> tuple[str, str]:
    input_dir = tmp_path_factory.mktemp("tables")
    output_dir = tmp_path_factory.mktemp("stages")
    rows = [
        (n, text, None, ["a", "b", None][n % 3], text and len(text))
        for n, text in TEXTS.items()
    ]
    labels = [{"doc_id": n, "quality": int(n < 60)} for n in range(0, 70, 2)]
    docs = pa.Table.from_pylist([dict(zip(COLUMNS, row)) for row in rows + rows[:1]])
    pq.write_table(
        docs.set_column(2, "lang", docs["source"]), input_dir / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels), input_dir / "labels.parquet")
    corpus_pipeline.run(spark, str(input_dir), str(output_dir))
    return str(input_dir), str(output_dir)


@pytest.fixture(scope="module")
def stages(folders) -> list[list[dict]]:
    return [
        pq.read_table(f"{folders[1]}/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES
    ]


def ids(rows: list[dict]) -> list[int]:
    return sorted(row["doc_id"] for row in rows)


def test_filters_remove_only_low_quality_and_duplicate_content(stages):
    assert ids(stages[0]) == [0, *range(60), 71, 72, 73, 74]
    assert ids(stages[1]) == ids(stages[2]) == [*range(60), 73, 74]
    for row in stages[2]:
        assert row["text"] == TEXTS[row["doc_id"]].replace(PASSAGE, "")
        assert row["n_chars"] == len(row["text"])
    assert all(list(rows[0]) == COLUMNS for rows in stages[:-1])


def test_packs_every_document_occurrence_in_mix(stages):
    doc_counts = Counter(ids(stages[3]))
    assert set(doc_counts.values()) == {1, 2} and doc_counts.total() == pytest.approx(
        1.5 * 62, abs=3
    )
    assert (
        Counter(chunk["doc_id"] for chunk in stages[4] if chunk["start"] == 0)
        == doc_counts
    )


def test_packing_preserves_mix_order_within_each_source(stages):
    first_chunks = sorted(
        (chunk for chunk in stages[4] if chunk["start"] == 0),
        key=lambda row: row["doc_key"],
    )
    for source in ("a", "b", None):
        packed_doc_ids = [
            chunk["doc_id"] for chunk in first_chunks if chunk["source"] == source
        ]
        assert packed_doc_ids == [
            row["doc_id"] for row in stages[3] if row["source"] == source
        ]


def test_rerun_resumes_from_completed_stages(spark, folders, stages, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, *folders).count() == len(stages[4])


def test_staging_scope_deletes_only_its_own_tables(spark):
    with staging_scope(spark) as stage:
        staged_df = stage(spark.range(3))
        result_df = materialize(staged_df)
    (staged_file, *_), (result_file, *_) = (
        staged_df.inputFiles(),
        result_df.inputFiles(),
    )
    assert get_shared_folder(spark) in staged_file and result_df.count() == 3
    assert pq.read_table(result_file).column_names == ["id"]
    with pytest.raises(FileNotFoundError):
        pq.read_table(staged_file)
