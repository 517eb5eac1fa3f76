"""Tests for approximate aggregates, rankings and models that have no SQL reference query."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmill.models import tag_suggestions, view_counts
from reelmill.queries import analytics
from reelmill.queries.defaults import TRAINING_CUTOFF
from reelmill.sources.snapshot import Snapshot
from tests import exact
from tests.building import values, write_snapshot


def modify_newer_videos(videos, **overrides):
    is_newer = F.col("upload_date") >= F.lit(TRAINING_CUTOFF)
    return videos.withColumns(
        {n: F.when(is_newer, v).otherwise(F.col(n)) for n, v in overrides.items()}
    )


def test_virality_rises_with_views_and_reactions_and_falls_with_subscribers_and_age(
    spark, folder
):
    scores_df = analytics.virality_score(spark, folder).dropna(subset="score")
    matrix = np.array(
        values(scores_df, "views", "reactions", "subscribers", "age_days", "score")
    )
    signed_features = matrix[:, :4] * [1, 1, -1, -1]
    scores = matrix[:, 4]
    assert ((0 < scores) & (scores < 1)).all()
    for row, score in zip(signed_features, scores):
        dominates = (signed_features >= row).all(axis=1) & (signed_features > row).any(
            axis=1
        )
        assert (scores[dominates] > score).all()


def test_approx_view_quantiles_are_within_rank_tolerance(spark, folder):
    views = defaultdict(list)
    for video in exact.load(folder, "video_metadata"):
        if (video["view_count"] or 0) > 0:
            for month in ("all", str(video["upload_date"] or "unknown")[:7]):
                views[month].append(video["view_count"])
    rows = analytics.approx_view_quantiles(spark, folder).collect()
    assert {row.upload_month: row.videos for row in rows} == {
        k: len(v) for k, v in views.items()
    }
    for row in rows:
        counts = np.array(views[row.upload_month])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in counts
            assert (
                (counts < estimate).mean() - 0.001
                <= quantile
                <= (counts <= estimate).mean() + 0.001
            )


def test_approx_daily_coverage_is_close_to_exact_distinct_counts(spark, folder):
    urls = defaultdict(list)
    for row in exact.load(folder, "video_infos"):
        if row["kind"] == "video":
            urls[row["fetched_at"].date()].append(row["url"])
    rows = analytics.approx_daily_coverage(spark, folder).collect()
    assert {row.fetch_day: row.deliveries for row in rows} == {
        k: len(v) for k, v in urls.items()
    }
    for row in rows:
        for days, estimate in (
            (1, row.urls_day),
            (7, row.urls_week),
            (9999, row.urls_total),
        ):
            window = [day for day in urls if 0 <= (row.fetch_day - day).days < days]
            assert estimate == pytest.approx(
                len({u for day in window for u in urls[day]}), rel=0.02
            )


def test_creator_influence_matches_page_rank_of_mention_graph(spark, folder):
    edges = exact.extract_mention_edges(folder)
    ranks = exact.page_rank(
        [channel["id"] for channel in exact.load(folder, "channels")], edges
    )
    rows = analytics.creator_influence(spark, folder).collect()
    assert {row.channel_id: row.influence for row in rows} == pytest.approx(
        ranks, rel=1e-7
    )
    out_degree, in_degree = map(Counter, zip(*edges))
    assert all(row.mentions == out_degree[row.channel_id] for row in rows)
    assert all(row.mentioned_by == in_degree[row.channel_id] for row in rows)


def test_view_model_beats_mean_baseline_without_label_leakage(spark, corpus, large):
    data = Snapshot(spark, large)
    predictions = view_counts.backtest(
        corpus, data.videos, data.channels, TRAINING_CUTOFF
    )
    ((score, baseline),) = values(
        corpus.read("model_scores"), "score", "baseline_score"
    )
    assert score == pytest.approx(
        np.sqrt(np.mean(np.square(values(predictions, "surprise"))))
    )
    assert score < 0.6 * baseline

    modified_df = modify_newer_videos(
        data.videos, view_count=F.col("view_count") * 9, like_count=1
    )
    rerun_df = view_counts.backtest(corpus, modified_df, data.channels, TRAINING_CUTOFF)
    before, after = (
        dict(values(df, "video_id", "predicted")) for df in (predictions, rerun_df)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize(
    "older, expected", [(0, 0.0), (1, np.log(100)), (3, np.log(100))]
)
def test_view_model_handles_empty_or_tiny_training_set(
    spark, tmp_path, older, expected
):
    days = [date(2023, 1, 1)] * older + [TRAINING_CUTOFF]
    videos = [
        {"video_id": str(n), "upload_date": day, "view_count": 99}
        for n, day in enumerate(days)
    ]
    predictions = analytics.view_count_model(
        spark, write_snapshot(tmp_path, video_metadata=videos)
    )
    assert values(predictions, "predicted") == pytest.approx([expected])


def test_view_model_learns_synthetic_relationship_and_handles_missing_features(
    spark, tmp_path
):
    channels = [{"id": f"c{n}", "subscriber_count": 10**n} for n in range(2, 8)]
    videos = [
        {
            "video_id": f"{n} {day}",
            "channel_id": f"c{n}",
            "upload_date": day,
            "view_count": 10**n,
        }
        for n in range(2, 8)
        for day in (date(2023, 1, 1), TRAINING_CUTOFF, None)
    ]
    videos.append({"video_id": "bare", "upload_date": TRAINING_CUTOFF, "view_count": 5})
    videos.append(
        {"video_id": "unseen", "upload_date": TRAINING_CUTOFF, "view_count": 0}
    )
    path = write_snapshot(tmp_path, video_metadata=videos, channels=channels)
    residuals = dict(
        values(analytics.view_count_model(spark, path), "video_id", "surprise")
    )
    assert np.isfinite(residuals.pop("bare"))
    assert list(residuals.values()) == pytest.approx([0] * 6, abs=0.05)


def test_tag_suggestions_reflect_word_cooccurrence_in_training_data(spark, tmp_path):
    topics = {"Soup": [" Food", None], "Goal": ["sport", "SPORT"], "Chat": ["vlog", ""]}
    train_rows = [{"title": word, "tags": tags} for word, tags in topics.items()] * 5
    train_rows += [{"title": None, "tags": ["vlog"]}, {"title": "Soup", "tags": None}]
    train_date = date(2023, 1, 1)
    videos = [
        row | {"video_id": str(n), "upload_date": train_date}
        for n, row in enumerate(train_rows)
    ]
    videos += [
        {
            "video_id": "titled",
            "upload_date": TRAINING_CUTOFF,
            "title": "SOUP!",
            "tags": ["food"],
        },
        {"video_id": "spoken", "upload_date": TRAINING_CUTOFF},
    ]
    transcripts = [{"video_id": "spoken", "full_text": "what a goal"}]
    path = write_snapshot(tmp_path, video_metadata=videos, transcripts=transcripts)
    top_tags_df = analytics.tag_suggestions(spark, path).filter(F.col("rank") == 1)
    assert values(top_tags_df, "video_id", "tag", "is_own_tag") == [
        ("spoken", "sport", False),
        ("titled", "food", True),
    ]


def test_tag_suggestions_beat_most_frequent_baseline_without_label_leakage(
    spark, corpus, large
):
    data = Snapshot(spark, large)
    columns = ["video_id", "rank", "tag"]
    suggestions = tag_suggestions.backtest(
        corpus, data.videos, data.transcripts, TRAINING_CUTOFF
    )
    dated_videos = [
        video for video in exact.load(large, "video_metadata") if video["upload_date"]
    ]
    labels = {
        v["video_id"]: exact.clean_tags(v)
        for v in dated_videos
        if v["upload_date"] >= TRAINING_CUTOFF
    }
    rows = values(suggestions, *columns, "is_own_tag")
    assert [row[:2] for row in rows] == [
        (video_id, rank) for video_id in sorted(labels) for rank in (1, 2, 3)
    ]
    assert all(is_hit == (tag in labels[video_id]) for video_id, _, tag, is_hit in rows)
    ((score, baseline),) = values(
        corpus.read("model_scores"), "score", "baseline_score"
    )
    assert (
        score == pytest.approx(np.mean([row[3] for row in rows]))
        and score > 2 * baseline > 0
    )

    modified_df = modify_newer_videos(data.videos, tags=F.array(F.lit("leak")))
    rerun_df = tag_suggestions.backtest(
        corpus, modified_df, data.transcripts, TRAINING_CUTOFF
    )
    assert values(rerun_df, *columns) == [row[:3] for row in rows]


def test_video_without_features_falls_back_to_most_frequent_tags(spark, tmp_path):
    videos = [
        {
            "video_id": "a",
            "upload_date": date(2023, 1, 1),
            "channel_id": "c",
            "tags": ["X", "y"],
        },
        {
            "video_id": "b",
            "upload_date": date(2023, 1, 1),
            "channel_id": "c",
            "tags": ["y"],
        },
        {"video_id": "bare", "upload_date": TRAINING_CUTOFF},
    ]
    suggestions = analytics.tag_suggestions(
        spark, write_snapshot(tmp_path, video_metadata=videos)
    )
    assert values(suggestions, "rank", "tag", "is_own_tag") == [
        (1, "y", False),
        (2, "x", False),
    ]
