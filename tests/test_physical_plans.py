"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from reelmill.operators.ordered import with_running_total
from reelmill.operators.rows import join_skewed
from reelmill.queries.catalog import discover_queries


@pytest.fixture
def plan_of(spark, small, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.debug.maxToStringFields", "200")

    def explain(name: str) -> str:
        discover_queries()[name](spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchange_inputs
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    "name, heavy",
    [
        ("frame_search", "vector"),
        ("frame_search_filtered", "vector"),
        ("video_search_multimodal", "vector"),
        ("campaign_creator_shortlist", "vector"),
        ("keyframe_pixels", "pixels"),
        ("keyframe_plan", "pictures"),
        ("frame_failures", "pixels"),
        ("video_parse", "body"),
        ("view_velocity", "description"),
    ],
)
def test_large_columns_are_not_shuffled(plan_of, name, heavy):
    assert heavy not in get_shuffled_columns(plan_of(name))


@pytest.mark.parametrize(
    "name, unread",
    [
        ("integrity_audit", "vector"),
        ("frame_speech_alignment", "vector"),
        ("channel_backlog", "pixels"),
        ("storage_reconcile", "pixels"),
        ("transcript_queue", "segments"),
        ("approx_daily_coverage", "body"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unread):
    assert f"{unread}:" not in " ".join(re.findall(r"ReadSchema: .*", plan_of(name)))


@pytest.mark.parametrize(
    "name", ["chunk_transcripts", "view_velocity", "channel_growth"]
)
def test_payloads_are_parsed_once_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_chunking_shuffles_only_duplicate_result_bodies(plan_of):
    plan = plan_of("chunk_transcripts")
    assert (
        len(re.findall(r"\) Exchange\n", plan)) == 1 and "LeftSemi BuildRight" in plan
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[tuple[str, list[str]]]:
    """Record the plan and columns of every checkpointed DataFrame."""
    calls, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    explain_mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )

    def record_checkpoint(df):
        calls.append((df._jdf.queryExecution().explainString(explain_mode), df.columns))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return calls


def test_running_total_shuffles_rows_twice(spark, checkpointed, capsys):
    df = spark.range(100).selectExpr("id", "id % 3 as key", "string(id) as payload")
    with_running_total(df, ["key"], ["id"], F.lit(1)).explain("formatted")
    plans = capsys.readouterr().out + "".join(plan for plan, _ in checkpointed)
    assert len(re.findall(r"\) Exchange\nInput .*payload", plans)) == 2


@pytest.mark.parametrize(
    "name, most", [("phrase_mentions", 3), ("frame_search_filtered", 3)]
)
def test_reports_stay_within_exchange_limit(plan_of, name, most):
    assert len(re.findall(r"\) Exchange\n", plan_of(name))) <= most


@pytest.mark.parametrize("name", ["extract_frames_job", "stream_frame_points"])
def test_image_data_is_not_shuffled_or_checkpointed(
    spark, awkward_rows, checkpointed, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    discover_queries()[name](session, awkward_rows)
    plans = "".join(plan for plan, _ in checkpointed)
    checkpointed_columns = {column for _, columns in checkpointed for column in columns}
    assert "pictures" in plans
    assert not {"pictures", "pixels"} & (
        checkpointed_columns | get_shuffled_columns(plans)
    )


def test_queue_filters_are_pushed_down(plan_of):
    filters = " ".join(re.findall(r"PushedFilters: .*", plan_of("keyframe_plan")))
    assert (
        "IsNull(frames_processed_at)" in filters and "StringStartsWith(uri" in filters
    )


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("frame_search"))


def test_join_skewed_lets_aqe_split_hot_key(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    joined_df.toArrow()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
