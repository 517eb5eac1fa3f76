import random
import re

import pytest

from reelmill.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.samples import (
    make_documents,
    sort_by_repr,
    select_sorted,
    prose,
    run_cases,
)

# Each case pairs a text with its expected word count, match count, first and last match
# positions, base labels, all labels and score.
CASES = [
    (None, (0, 0, None, None, "", "", 0.0)),
    (" .. ", (0, 0, None, None, "", "", 0.0)),
    (
        "x ALL_rights\n\n(Reserved) cc-by cc cc by",
        (9, 3, 1, 7, *["cc-by,reserved"] * 2, 0.0),
    ),
    ("acc by, cc byé, cc\xa0by", (5, 0, None, None, "", "", 0.0)),
    ("Licensed under CC BY-NC 4.0.", (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0)),
    (" * Released under\n * the MIT License.", (5, 0, None, None, "", "mit", 1.0)),
    ("Released under duress.\nThe MIT License.", (6, 0, None, None, "", "", 0.0)),
    (
        "Work is licensed under the GNU General Public License",
        (9, 1, 6, 6, "gpl", "gpl", 0.9),
    ),
    (
        prose(0, 100_000) + " cc by",
        (100_002, 1, 100_000, 100_000, "cc-by", "cc-by", 0.0),
    ),
]
ROWS = [*enumerate(CASES), (None, CASES[4]), (0, CASES[5]), (5, CASES[5])]


def make_skewed_words(seed: object, max_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [f"t{int(16 * rng.random() ** 2)}" for _ in range(rng.randint(1, max_words))]


TEMPLATES = [make_skewed_words(n, 14) for n in range(12)]
BLOCKS = [
    [make_skewed_words((doc, block), 18) for block in range(4)] for doc in range(50)
]


@pytest.fixture(scope="module")
def results(spark):
    texts = [
        (doc_id, ".\n".join(map(" ".join, blocks)))
        for doc_id, blocks in enumerate(BLOCKS)
    ]
    templates = [("label", " ".join(words)) for words in TEMPLATES]
    join_cases = {
        str(percent): lambda s, p=percent: find_matching_blocks(
            make_documents(s, texts), templates, p
        )
        for percent in (40, 75, 100)
    }
    return run_cases(
        spark,
        scan=lambda s: scan_licenses(
            make_documents(s, [(doc_id, text) for doc_id, (text, _) in ROWS])
        ),
        empty=lambda s: scan_licenses(make_documents(s, [])),
        **join_cases,
    )


def test_scan_detects_license_phrases_and_notices_per_row(results):
    actual = sort_by_repr(tuple(row.values()) for row in results["scan"])
    assert actual == sort_by_repr((doc_id, *expected) for doc_id, (_, expected) in ROWS)
    assert results["empty"] == []


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_containment_join_matches_brute_force(results, percent):
    expected = [
        (doc_id, block_index, template_index, overlap / len(set(template)))
        for doc_id, blocks in enumerate(BLOCKS)
        for block_index, block in enumerate(blocks)
        for template_index, template in enumerate(TEMPLATES)
        if 100 * (overlap := len(set(block) & set(template)))
        >= percent * len(set(template))
    ]
    actual = select_sorted(
        results[str(percent)], "doc_id", "block", "template", "containment"
    )
    assert expected and actual == sort_by_repr(expected)


def test_words_split_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x101), 0x130, 0x2028, 0x212A, 0x1F600]
    docs = make_documents(spark, [(code, f"cc{chr(code)}by") for code in code_points])
    separators = {
        *range(0x30),
        *range(0x3A, 0x41),
        *range(0x5B, 0x61),
        *range(0x7B, 0x80),
    }
    actual = {
        row.doc_id: (row.n_words, row.n_base) for row in scan_licenses(docs).collect()
    }
    assert actual == {
        code: (2, 1) if code in separators else (1, 0) for code in code_points
    }


def test_scan_regex_has_no_character_ranges(spark, capsys):
    scan_licenses(make_documents(spark, [(1, "text")])).explain(extended=True)
    plan = capsys.readouterr().out
    assert r"\x00" in plan and not re.search(r"\\x\w\w-\\x\w\w", plan)


@pytest.mark.parametrize("fillers", [0, 200])
def test_block_prefilter_applies_to_small_prefix_sets_and_preserves_matches(
    spark, capsys, fillers
):
    template_texts = ["été", "kit", "\U0001f600", *(f"w{n}" for n in range(fillers))]
    texts = [
        (1, "ÉTÉ"),
        (1, "x.\n(\u212aIT)"),
        (None, "a_\U0001f600"),
        (2, "kits skit"),
        (3, None),
    ]
    matches = find_matching_blocks(
        make_documents(spark, texts), [("label", text) for text in template_texts]
    )
    matches.explain()
    assert ("RLIKE" in capsys.readouterr().out) == (fillers == 0)
    actual = sort_by_repr(
        map(tuple, matches.select("doc_id", "block", "template").collect())
    )
    assert actual == sort_by_repr([(1, 0, 0), (1, 1, 1), (None, 0, 2)])


def test_scan_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    scan_licenses(make_documents(spark, [(1, "text")])).explain()
    assert not re.search(
        "Python|InArrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
