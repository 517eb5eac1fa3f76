import uuid
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.functions import json_values, text
from reelmill.functions.ids import format_plain_decimal, point_id, url_uuid5
from reelmill.functions.locations import MediaFolder
from reelmill.settings import Settings, parse_bool_flag
from reelmill.sources.snapshot import Snapshot
from tests.building import make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, spark_type="string"):
        df = make_df(spark, f"n int, x {spark_type}", list(enumerate(inputs)))
        table = df.select("n", column_fn(F.col("x")).alias("y")).toArrow()
        return table.sort_by("n")["y"].to_pylist()

    return evaluate


def test_url_uuid5_matches_standard_library(apply):
    names = ["", "v:0.0", "видео:12.34", "🔥", *(f"name {n}" for n in range(200))]
    assert apply(url_uuid5, names) == [
        str(uuid.uuid5(uuid.NAMESPACE_URL, n)) for n in names
    ]


def test_numbers_are_formatted_as_shortest_plain_decimals(apply):
    samples = 10 ** np.random.default_rng(0).uniform(-9, 15, 2000)
    numbers = [
        0.0,
        12.34,
        7.640000000000001,
        1e-4,
        -2.5e-7,
        1e7,
        12345678.9,
        2e23,
        *samples,
    ]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert apply(format_plain_decimal, numbers, "double") == expected


def test_point_ids_match_stored_frame_ids(spark, small):
    frames = Snapshot(spark, small).frames
    assert frames.filter(
        F.col("id") != point_id(frames.video_id, frames.timestamp_sec)
    ).isEmpty()


def test_word_count_splits_on_unicode_whitespace_only(apply):
    texts = [
        "",
        " \t\n",
        "a\u00a0b\u3000c",
        "a\u200bb",
        *(f"a{space}b" for space in text.WHITE_SPACE),
    ]
    assert apply(text.word_count, texts) == [0, 0, 3, 1] + [2] * len(text.WHITE_SPACE)


def test_strip_removes_only_leading_and_trailing_whitespace(apply):
    texts = [f"{text.WHITE_SPACE}a  b{text.WHITE_SPACE}", "\u200ba", "\u3000"]
    assert apply(text.strip, texts) == ["a  b", "\u200ba", ""]


def test_clean_tags_normalizes_and_deduplicates(apply):
    tag_lists = [None, [" Cat ", "cat", None, "", " ", "\tdog"]]
    assert apply(text.clean_tags, tag_lists, "array<string>") == [[], ["cat", "\tdog"]]


def test_parse_json_requires_exactly_one_valid_value(apply):
    # Synthetic malformed JSON documents.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1}, {}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
    ]
    malformed += ["", None, '{"a": 1}],"x":[1', '{"a": 1}]}', '1],"values":[1,{"a": 1}']
    parsed = apply(
        lambda x: F.to_json(json_values.parse_json(x)),
        [*malformed, ' {"a": 1, "a": 2}\n'],
    )
    assert parsed == [None] * len(malformed) + ['{"a":2}']
    as_object = apply(
        lambda x: F.to_json(json_values.parse_json(x, ["a"])), [*malformed, '{"a": 1}']
    )
    assert as_object == [None] * len(malformed) + ['{"a":1}']


@pytest.mark.parametrize(
    "read, cases",
    [
        (
            json_values.as_string,
            {'"a"': "a", '""': "", "1": None, "null": None, '["a"]': None},
        ),
        (json_values.as_boolean, {"true": True, '"true"': None, "1": None}),
        (
            json_values.as_double,
            {"1": 1.0, "1e-2": 0.01, '"1"': None, "true": None, "[]": None},
        ),
        (
            json_values.as_count,
            {"12.0": 12, "1e3": 1000, '"007"': 7, "-3": -3, str(2**63 - 1): 2**63 - 1},
        ),
        (
            json_values.as_count,
            dict.fromkeys(["1.5", '"-3"', '"1\\n"', '"١"', "1e19", str(2**63)]),
        ),
        (
            json_values.as_string_array,
            {"[]": [], '["a"]': ["a"], "[null]": None, '["a", 1]': None},
        ),
        (
            json_values.as_compact_date,
            dict.fromkeys(['"20230229"', '"00000101"', "20230101"]),
        ),
        (
            json_values.as_timestamp,
            {'"2020-01-01T02:00:00+02:00"': datetime(2020, 1, 1, tzinfo=UTC)},
        ),
        (
            json_values.as_timestamp,
            dict.fromkeys(['"2020-01-01T02:00:00"', '"2020-01-01T25:00:00Z"']),
        ),
        (
            json_values.json_type,
            {"1.5": "number", '"1"': "string", "null": "null", "{}": "object"},
        ),
    ],
)
def test_json_type_conversions_are_strict(apply, read, cases):
    assert apply(lambda x: read(json_values.parse_json(x)), list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "prefix, key",
    [("videos", "videos/v.mp4"), ("videos//", "videos/v.mp4"), ("", "/v.mp4")],
)
def test_object_uris_have_one_slash_after_the_prefix(apply, prefix, key):
    folder = MediaFolder.in_bucket("bucket", prefix)
    assert apply(folder.uri, ["v"]) == [f"s3://bucket/{key}"]
    assert apply(folder.video_id, [f"s3://bucket/{key}"]) == ["v"]


@pytest.mark.parametrize("bucket", [None, ""])
def test_object_store_requires_bucket(bucket):
    with pytest.raises(ValueError, match="bucket"):
        MediaFolder.in_bucket(bucket)


def test_parse_bool_flag():
    assert all(map(parse_bool_flag, ["true", "TRUE", "1", "Yes", "y"]))
    assert not any(map(parse_bool_flag, [None, "", "on", "0", " yes"]))


@pytest.mark.parametrize(
    "wrong",
    [{"run_time": datetime(2024, 1, 1)}, {"word_budget": 0}, {"max_duration": -1}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
