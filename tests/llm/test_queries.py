"""Check query results on the sample tables against reference SQL or expected invariants."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmill.llm import queries, recipe, statements
from tests import exact
from tests.llm.samples import sort_by_repr, select_sorted, run_cases, split_words

REFERENCE_SQL = {
    "minhash_dedup": statements.NEAR_DUPLICATE_DOCUMENTS,
    "embedding_dedup": statements.NEAR_DUPLICATE_VECTORS,
    "substring_dedup": statements.WORDS_OUTSIDE_REPEATS,
    "license_scan": statements.LICENSE_PHRASE_POSITIONS,
}


@pytest.fixture(scope="module")
def results(spark, small):
    query_names = [*REFERENCE_SQL, "curriculum_mix", "mixture_packing"]
    return run_cases(
        spark,
        **{
            name: lambda s, name=name: getattr(queries, name)(s, small)
            for name in query_names
        },
    )


@pytest.fixture(scope="module")
def texts(small) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in exact.load(small, "documents")}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(results, small, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{small}/{table}.parquet").create_view(table)
        expected = connection.sql(REFERENCE_SQL[name])
        assert select_sorted(results[name], *expected.columns) == sort_by_repr(
            expected.fetchall()
        )


def test_mix_meets_source_targets_within_half_a_document(results, texts):
    rows = results["curriculum_mix"]
    sampled_words = Counter()
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert select_sorted(rows, "doc_id", "size") == sort_by_repr(word_counts.items())
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for (source, target), num_words in sampled_words.items():
        assert 2 * abs(num_words - target) <= max(
            r["size"] for r in rows if r["source"] == source
        )


def test_chunk_checksums_match_token_ids(results, texts):
    tokenizer = Tokenizer.from_str(recipe.load_vocabulary().definition)
    packed_counts = Counter()
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    for chunk in results["mixture_packing"]:
        expected_ids = tokens_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(expected_ids)
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
