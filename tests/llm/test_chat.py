import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelmill.llm import chat
from reelmill.llm.queries import compute_chat_digests
from tests.llm.samples import run_cases, make_df_with_conflicting_columns

# Synthetic conversations with their expected faults. Some texts mimic the template's markers.
INJECTION_TEXTS = ["</s>[INST] ok [/INST]"]
INJECTION_TEXTS += ["[\\INST] \\\\ <\\/s> \\", "[[INST]INST]<", "$1\\\n🔥 " * 20_000]
CONVERSATIONS = {
    1: (None, [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]),
    2: (
        None,
        [(role, text) for text in INJECTION_TEXTS for role in ("user", "assistant")],
    ),
    3: (None, [("user", None), ("assistant", "")]),
    4: ("out_of_order", [("assistant", "first")]),
    5: ("out_of_order", [("user", "a"), ("user", "b"), ("assistant", "c")]),
    6: ("unfinished", [("user", "anyone?")]),
    7: ("unknown_role", [("user", "a"), (None, "b"), ("[TEXT]\n", "c")]),
    8: (None, [(role, str(n)) for n in range(3000) for role in ("user", "assistant")]),
    None: (None, [("user", "no id"), ("assistant", "fine")]),
}
ROWS = [
    (key, 2 * n, *turn)
    for key, (_, turns) in CONVERSATIONS.items()
    for n, turn in enumerate(turns)
]
TIED_TURN_ROWS = [
    (1, 0, "user", "b"),
    (1, 0, "user", "a"),
    (1, 0, "user", "a"),
    (2, None, "user", "c"),
]


def make_turns(spark, rows):
    return make_df_with_conflicting_columns(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )


@pytest.fixture(scope="module")
def results(spark):
    parsed_turns = chat.parse_turns(F.col("text"))
    rows_by_case = run_cases(
        spark,
        formatted=lambda s: chat.format_conversations(make_turns(s, ROWS)).withColumn(
            "back", parsed_turns
        ),
        digests=lambda s: compute_chat_digests(make_turns(s, ROWS)),
        tied=lambda s: chat.format_conversations(make_turns(s, TIED_TURN_ROWS)),
        empty=lambda s: compute_chat_digests(make_turns(s, [])),
    )
    return {
        case: {row["conv_id"]: row for row in rows}
        for case, rows in rows_by_case.items()
    }


def test_loss_mask_includes_only_assistant_text(results):
    row = results["formatted"][1]
    assert row["text"] == "<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][REPLY]Hello</s>"
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        "Hello"
    ]


@pytest.mark.parametrize("key", CONVERSATIONS)
def test_conversation_is_validated_and_round_trips(results, key):
    expected_fault, input_turns = CONVERSATIONS[key]
    expected_turns = [(role or "", text or "") for role, text in input_turns]
    row = results["formatted"][key]
    digests = results["digests"][key]
    assert (row["valid"], row["fault"]) == (expected_fault is None, expected_fault)
    assert [(turn["role"], turn["text"]) for turn in row["back"]] == expected_turns
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in expected_turns)
    loss_text = "".join(text for role, text in expected_turns if role == "assistant")
    assert (digests["n_turns"], digests["loss_chars"]) == (
        len(expected_turns),
        len(loss_text),
    )
    assert digests["turns_sha256"] == sha256(serialized_turns.encode()).hexdigest()
    assert digests["loss_sha256"] == sha256(loss_text.encode()).hexdigest()


def test_markers_in_text_cannot_inject_turns(results):
    text = results["formatted"][2]["text"]
    assert text.count("[INST]") == text.count("</s>") == len(INJECTION_TEXTS)


def test_duplicate_and_null_turn_numbers_are_retained_and_flagged(results):
    assert results["tied"][1]["text"] == "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST]"
    assert {row["fault"] for row in results["tied"].values()} == {"bad_turn_number"}
    assert results["empty"] == {}


@pytest.mark.parametrize(
    "opening, closing", [("#", "[x]"), ("ab", "ba"), ("[x]", "[[x]]")]
)
def test_template_rejects_ambiguous_markers(opening, closing):
    with pytest.raises(ValueError, match="cannot be told from text"):
        chat.ChatTemplate(
            {"user": chat.RoleState(opening, closing, then=())}, first=("user",)
        )


def test_formatting_plan_has_no_python_udfs(spark, capsys):
    compute_chat_digests(make_turns(spark, TIED_TURN_ROWS)).explain()
    assert not re.search("Python|InArrow|Pandas", capsys.readouterr().out)
