import random
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from reelmill.llm import recipe, tokens
from reelmill.llm.packing import PackingConfig, pack_documents, assemble_sequences
from reelmill.llm.tokens import Encoder, Vocabulary
from tests.llm.samples import make_documents, sort_by_repr, prose, run_cases

VOCABULARY = recipe.load_vocabulary()
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
ENCODER = Encoder(VOCABULARY)

FRAGMENTS = [*"  \n\t\xa0\x85 　\x1caé'1.赤🔥", "'s", "<|endoftext|>"]
ROWS = [(n, prose(n, n % 40), "aabc"[n % 4]) for n in range(160)]
EDGE_CASE_ROWS = [
    (None, "no id", "a"),
    (200, None, None),
    (201, "", None),
    (202, prose("long", 9000), "b"),
]
NULL_SOURCE_ROWS = [(n, prose(n, 30), None) for n in range(300, 500)]
SOURCE_PROPORTIONS = {"a": Fraction(1, 2), "c": Fraction(3, 8), "b": Fraction(1, 8)}
PROPORTIONAL_PACKING = PackingConfig(
    window=64,
    packet=16,
    proportions={name: float(n) for name, n in SOURCE_PROPORTIONS.items()},
)
SOURCE_SHIFT_ROWS = [
    (n, "one two three", "early" if n < 100 else "late") for n in range(200)
]
MANY_SOURCE_ROWS = [(n, "one two three " * 25, f"s{n % 1000:03d}") for n in range(2000)]
UPWEIGHTED_PACKING = PackingConfig(proportions={"small": 0.25, "absent": 0.5})


def encode_text(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def results(spark):
    def pack_rows(session, rows, config, order_by=None):
        return pack_documents(
            make_documents(session, rows), VOCABULARY, config, order_by
        )

    doc_id_col = F.col("doc_id")
    return run_cases(
        spark,
        pieces=lambda s: pack_rows(
            s, ROWS + EDGE_CASE_ROWS + ROWS[:9], PackingConfig(window=250, packet=3)
        ),
        windows=lambda s: assemble_sequences(
            pack_rows(s, ROWS, PROPORTIONAL_PACKING, doc_id_col), 64, pad_id=-1
        ),
        phased=lambda s: pack_rows(
            s, SOURCE_SHIFT_ROWS, PackingConfig(window=100, phases=2), doc_id_col
        ),
        shared=lambda s: pack_rows(
            s,
            ROWS + EDGE_CASE_ROWS + NULL_SOURCE_ROWS,
            PackingConfig(250, 3, phases=2, max_queues=1),
        ),
        many=lambda s: pack_rows(s, MANY_SOURCE_ROWS, PackingConfig()),
        favoured=lambda s: pack_rows(
            s,
            [*MANY_SOURCE_ROWS, (2000, "one two three " * 30, "small")],
            UPWEIGHTED_PACKING,
        ),
        empty=lambda s: pack_rows(s, [], PackingConfig(phases=2)),
    )


@settings(deadline=None, max_examples=100, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(texts):
    token_ids, offsets = ENCODER(pa.array(texts))
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(encode_text, texts)
    )


def test_uncached_words_encode_independently_of_adjacent_words(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2**12)
    rng = random.Random(0)
    encoder = Encoder(VOCABULARY)
    fragments = [*FRAGMENTS, "<|endof", "text|>", " samestart"]
    for _ in range(300):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(40)
        ]
        token_ids, offsets = encoder(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
            map(encode_text, texts)
        )


def test_encodes_invalid_utf8_as_replacement_characters():
    # Synthetic input containing two bytes that are not valid UTF-8.
    invalid_utf8 = b"one t\xffo thr\xc3 four"
    assert ENCODER(pa.array([invalid_utf8]))[0].tolist() == encode_text(
        invalid_utf8.decode(errors="replace")
    )


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(VOCABULARY.definition)
    tokenizer.normalizer = normalizers.Replace("two words", "one")
    encoder = Encoder(Vocabulary(tokenizer.to_str(), end_id=70_000))
    assert ENCODER.by_word and not encoder.by_word
    assert encoder(pa.array(["two words", None]))[0].tolist() == [
        encode_text("one")[0],
        70_000,
        70_000,
    ]


def test_chunks_reassemble_into_document_token_ids(results):
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(results["pieces"], key=lambda row: row["start"]):
        doc_tokens = tokens_by_doc[
            chunk["doc_key"], chunk["doc_id"], chunk["doc_tokens"]
        ]
        assert (chunk["start"], 4 * chunk["length"]) == (
            len(doc_tokens),
            len(chunk["ids"]),
        )
        doc_tokens += np.frombuffer(chunk["ids"], "<u4").tolist()
    expected = [
        (doc_id, len(encode_text(text)), encode_text(text))
        for doc_id, text, _ in ROWS + EDGE_CASE_ROWS + ROWS[:9]
    ]
    assert sort_by_repr(
        (*key[1:], token_ids) for key, token_ids in tokens_by_doc.items()
    ) == sort_by_repr(expected)


def test_sequences_are_full_and_preserve_source_proportions(results):
    position = 0
    source_counts = Counter()
    counts_by_sequence = defaultdict(Counter)
    for chunk in sorted(
        results["pieces"], key=lambda row: (row["sequence_id"], row["offset"])
    ):
        assert divmod(position, 250) == (chunk["sequence_id"], chunk["offset"])
        assert 0 < chunk["length"] <= 250 - chunk["offset"]
        position += chunk["length"]
        source_counts[chunk["source"]] += chunk["length"]
        counts_by_sequence[chunk["sequence_id"]][chunk["source"]] += chunk["length"]
    for sequence_id in range(position // 250):
        for source, count in source_counts.items():
            assert counts_by_sequence[sequence_id][source] == pytest.approx(
                250 * count / position, abs=10
            )


def test_sequences_match_sequential_deficit_round_robin(results):
    queues = {name: deque() for name in SOURCE_PROPORTIONS}
    deficits = Counter()
    expected = []
    for _, text, source in ROWS:
        queues[source] += encode_text(text)
    assert list(queues) == sorted(queues, key=lambda name: -len(queues[name]))
    while any(queues.values()):
        for source, queue in queues.items():
            deficits[source] += 64 * SOURCE_PROPORTIONS[source]
            while queue and deficits[source] >= 16:
                deficits[source] -= 16
                expected += [queue.popleft() for _ in range(min(16, len(queue)))]
    sequences = sorted(results["windows"], key=lambda row: row["sequence_id"])
    assert [
        token_id for row in sequences for token_id in row["input_ids"]
    ] == expected + [-1] * (-len(expected) % 64)


def test_many_equal_sources_each_get_at_most_one_packet_per_sequence(results):
    token_counts = Counter()
    for chunk in results["many"]:
        token_counts[chunk["sequence_id"], chunk["source"]] += chunk["length"]
    assert token_counts.total() == sum(
        len(encode_text(text)) for _, text, _ in MANY_SOURCE_ROWS
    )
    assert max(token_counts.values()) <= PackingConfig().packet


def test_smallest_of_many_sources_gets_configured_proportion(results):
    chunks = [chunk for chunk in results["favoured"] if chunk["source"] == "small"]
    assert {chunk["sequence_id"] for chunk in chunks} == {0}


def test_shared_queue_packs_all_tokens_in_order_without_gaps(results):
    position, tokens_by_doc = 0, defaultdict(list)
    for chunk in sorted(
        results["shared"], key=lambda row: (row["sequence_id"], row["offset"])
    ):
        assert divmod(position, 250) == (chunk["sequence_id"], chunk["offset"])
        assert chunk["start"] == len(tokens_by_doc[chunk["doc_id"]])
        tokens_by_doc[chunk["doc_id"]] += np.frombuffer(chunk["ids"], "<u4").tolist()
        position += chunk["length"]
    assert tokens_by_doc == {
        doc_id: encode_text(text)
        for doc_id, text, _ in ROWS + EDGE_CASE_ROWS + NULL_SOURCE_ROWS
    }


def test_phases_preserve_shift_in_source_mixture(results):
    actual = {(chunk["sequence_id"], chunk["source"]) for chunk in results["phased"]}
    assert actual == {(n, "early" if n < 4 else "late") for n in range(8)}
    assert results["empty"] == []
