import random

import pytest

from reelmill.plans.chunking import split_into_chunks
from reelmill.sources.schemas import SPEECH_RESULTS
from reelmill.sources.speech_payloads import parse_results
from tests.building import make_point_id, result, segments, table, values


def run_chunking(spark, transcripts: list[list[dict]], word_budget: int = 200):
    results = [
        result(n, segments=transcript) for n, transcript in enumerate(transcripts)
    ]
    return split_into_chunks(
        parse_results(table(spark, SPEECH_RESULTS, results)), word_budget
    )


@pytest.mark.parametrize(
    "words, chunks",
    [
        ([], []),
        ([0], [[0]]),
        ([200], [[0]]),
        ([200, 0, 1], [[0, 1], [2]]),
        ([199, 1, 1], [[0, 1], [2]]),
        ([250, 0], [[0], [1]]),
        ([0, 0, 201], [[0, 1], [2]]),
    ],
)
def test_chunk_boundaries(spark, words, chunks):
    assert values(run_chunking(spark, [segments(*words)]), "segment_ids") == chunks


def test_chunk_uses_first_and_last_segment_times_and_keeps_blank_segments(spark):
    transcript = [
        {"id": 7, "start": 12.34, "end": 50.0, "text": "\u00a0one  two "},
        {"id": 7, "start": 1.0, "end": 2.0, "text": " "},
        {"id": 3, "start": 2.0, "end": 3.0, "text": "three\n"},
    ]
    actual = values(
        run_chunking(spark, [transcript]),
        "id",
        "start_time",
        "end_time",
        "segment_ids",
        "text",
        "words",
    )
    assert actual == [
        (make_point_id("v1", 12.34), 12.34, 3.0, [7, 7, 3], "one  two  three", 3)
    ]


def test_chunks_cover_all_segments_and_greedily_fill_word_budget(spark):
    rng, word_budget = random.Random(4), 20
    word_counts = [
        rng.choices([0, 1, 5, 9, 20, 25], k=rng.randrange(40)) for _ in range(100)
    ]
    word_counts.append(rng.choices(range(12), k=20_000))
    chunks_df = run_chunking(
        spark, [segments(*counts) for counts in word_counts], word_budget
    )
    rows = values(chunks_df, "result_id", "chunk_no", "segment_ids", "words")
    for index, counts in enumerate(word_counts):
        chunks = [
            (ids, total) for result_id, _, ids, total in rows if result_id == index
        ]
        assert [n for ids, _ in chunks for n in ids] == list(range(len(counts)))
        assert all(total == sum(counts[n] for n in ids) for ids, total in chunks)
        assert all(total <= word_budget or len(ids) == 1 for ids, total in chunks)
        assert all(
            total + counts[ids[-1] + 1] > word_budget for ids, total in chunks[:-1]
        )
