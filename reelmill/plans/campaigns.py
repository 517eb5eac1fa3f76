"""Build creator shortlists and recommended actions from campaign briefs."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.scalars import safe_divide
from reelmill.functions.text import tokenize_for_search
from reelmill.functions.vectors import cosine
from reelmill.operators.batches import (
    Columns,
    batch_to_columns,
    map_batches,
    get_schema_string,
)
from reelmill.operators.rows import (
    CountedRows,
    checkpoint_and_count,
    evaluate_once,
    first_per_key,
    join_skewed,
    semi_join,
    top_n_per_key,
    union,
)
from reelmill.operators.search import SharedRequests, range_search
from reelmill.plans.engagement import reactions, visible_subscriber_count
from reelmill.plans.search import search_multimodal_videos, request_vectors
from reelmill.plans.speech import with_chunk_text
from reelmill.session import checkpoint
from reelmill.sources.schemas import CHUNKS, FRAMES, CollectionSpec

# Maps prompts to responses, typically by calling a language model. Runs on the executors.
Advisor = Callable[[Sequence[str]], Sequence[str]]

MIN_MATCH_COSINE = 0.55
STRONG_ENGAGEMENT_RATE = 0.05

_REQUEST_VIDEO_KEY = ["request_id", "video_id"]


def shortlist_creators(
    chunks: DataFrame,
    frames: DataFrame,
    requests: DataFrame,
    videos: DataFrame,
    channels: DataFrame,
    count: int = 5,
) -> DataFrame:
    """Return the top channels per brief by total views of videos with a speech or visual match."""

    def find_matches(points: DataFrame, spec: CollectionSpec) -> DataFrame:
        queries = SharedRequests.write(request_vectors(requests, spec))
        return range_search(
            points.select("video_id", "vector"), queries, spec.size, MIN_MATCH_COSINE
        )

    matches = union([find_matches(chunks, CHUNKS), find_matches(frames, FRAMES)])
    video_metrics = videos.select(
        "video_id",
        "channel_id",
        F.zeroifnull("view_count").alias("views"),
        reactions().alias("reactions"),
    )
    per_channel = (
        matches.select("request_id", "video_id")
        .distinct()
        .join(video_metrics, "video_id")
        .join(requests.select("request_id", "min_views"), "request_id")
        .filter(F.col("min_views").isNull() | (F.col("views") >= F.col("min_views")))
        .groupBy("request_id", "channel_id")
        .agg(
            F.count("*").alias("matching_videos"),
            F.sum("views").alias("matching_views"),
            safe_divide(F.sum("reactions"), F.sum("views")).alias("engagement_rate"),
        )
    )
    handles = channels.select(F.col("id").alias("channel_id"), "handle")
    candidates = per_channel.join(handles, "channel_id")
    ranked = top_n_per_key(
        candidates, ["request_id"], [F.desc("matching_views"), "channel_id"], count
    )
    return ranked.select(
        "request_id",
        "rank",
        "channel_id",
        "handle",
        "matching_videos",
        "matching_views",
        "engagement_rate",
    )


def build_match_evidence(
    chunks: DataFrame,
    frames: DataFrame,
    requests: DataFrame,
    videos: DataFrame,
    channels: DataFrame,
    transcripts: DataFrame,
    count: int = 5,
) -> DataFrame:
    """Return each brief's top videos with their best passage, best frame and engagement metrics."""
    hits = checkpoint_and_count(
        search_multimodal_videos(chunks, frames, requests, count)
    )
    video_ids = hits.keys("video_id")
    best_chunks = checkpoint(
        _closest_points(hits, chunks, CHUNKS, requests, "start_time")
    )
    distinct_chunks = best_chunks.select("id", "video_id", "segment_ids").distinct()
    chunk_texts = with_chunk_text(
        distinct_chunks, semi_join(transcripts, video_ids)
    ).select("id", "text")
    best_frames = _closest_points(hits, frames, FRAMES, requests, "timestamp_sec")
    engagement_rate = safe_divide(reactions(), F.col("view_count")).alias(
        "engagement_rate"
    )
    video_metrics = videos.select(
        "video_id", "title", "channel_id", "view_count", engagement_rate
    )
    creators = channels.select(
        F.col("id").alias("channel_id"),
        "handle",
        visible_subscriber_count().alias("subscribers"),
    )
    enriched = (
        hits.rows.join(requests.select("request_id", "query_text"), "request_id")
        .join(best_chunks.join(chunk_texts, "id"), _REQUEST_VIDEO_KEY, "left")
        .join(
            best_frames.select(*_REQUEST_VIDEO_KEY, "timestamp_sec"),
            _REQUEST_VIDEO_KEY,
            "left",
        )
        .join(semi_join(video_metrics, video_ids), "video_id", "left")
    )
    matched_tokens = F.array_intersect(
        tokenize_for_search(F.col("query_text")), tokenize_for_search(F.col("text"))
    )
    return join_skewed(enriched, creators, ["channel_id"]).select(
        *(
            "request_id",
            "query_text",
            "rank",
            "video_id",
            "title",
            "channel_id",
            "handle",
            "score",
        ),
        "speech_score",
        F.col("text").alias("passage"),
        F.col("start_time").alias("passage_start"),
        F.col("end_time").alias("passage_end"),
        matched_tokens.alias("brief_words_spoken"),
        "visual_score",
        F.col("timestamp_sec").alias("frame_sec"),
        *("view_count", "engagement_rate"),
        safe_divide(F.col("view_count"), F.col("subscribers")).alias(
            "views_per_subscriber"
        ),
    )


def _closest_points(
    hits: CountedRows,
    points: DataFrame,
    spec: CollectionSpec,
    requests: DataFrame,
    time_col: str,
) -> DataFrame:
    """For each hit, return the video's point closest to the brief, taking the earliest on ties."""
    queries = request_vectors(requests, spec).withColumnRenamed("vector", "wanted")
    pairs = points.join(hits.narrow(*_REQUEST_VIDEO_KEY), "video_id").join(
        queries, "request_id"
    )
    scored = evaluate_once(pairs, "cosine", cosine("vector", "wanted", spec.size))
    valid_scores = scored.drop("vector", "wanted").filter(F.col("cosine").isNotNull())
    return first_per_key(
        valid_scores, _REQUEST_VIDEO_KEY, [-F.col("cosine"), time_col, "id"]
    )


def recommend_actions(evidence: DataFrame, advisor: Advisor | None = None) -> DataFrame:
    """Add `action`, `reason` and `advice` columns to the output of `build_match_evidence`.

    The action is rule-based. The advice is the advisor's response to a prompt containing the brief
    and the evidence; without an advisor, it lists the matching timestamps.
    """
    best_score = F.greatest("speech_score", "visual_score")
    engagement_rate = F.col("engagement_rate")
    views_per_subscriber = F.col("views_per_subscriber")
    rules = {
        "commission_new_content": (
            best_score < MIN_MATCH_COSINE,
            F.format_string("its best match with the brief is only %.2f", best_score),
        ),
        "partner_with_creator": (
            F.col("handle").isNotNull() & (engagement_rate >= STRONG_ENGAGEMENT_RATE),
            F.format_string(
                "it matches, and %.1f%% of its viewers reacted", 100 * engagement_rate
            ),
        ),
        "license_video": (
            views_per_subscriber >= 1,
            F.format_string(
                "it matches, and drew %.1f views per subscriber", views_per_subscriber
            ),
        ),
        "use_as_inspiration": (
            F.lit(True),
            F.lit("it matches, but shows no strong audience"),
        ),
    }
    actions = evidence.withColumns(
        {
            "action": F.coalesce(
                *(F.when(condition, name) for name, (condition, _) in rules.items())
            ),
            "reason": F.coalesce(
                *(F.when(condition, reason) for condition, reason in rules.values())
            ),
        }
    )
    if advisor is None:
        return actions.withColumn("advice", _describe_match_locations())

    def add_advice(batch: pa.RecordBatch) -> Columns:
        return batch_to_columns(batch) | {
            "advice": list(advisor(batch["prompt"].to_pylist()))
        }

    context_lines = (
        F.concat(F.lit(f"{name}: "), F.col(name).cast("string"))
        for name in actions.columns
    )
    instruction = F.lit(
        "Recommend how a campaign with this brief should use this video."
    )
    prompts = actions.withColumn(
        "prompt", F.concat_ws("\n", instruction, *context_lines)
    )
    return map_batches(
        prompts,
        add_advice,
        get_schema_string(actions, *actions.columns) + ", advice string",
    )


def _describe_match_locations() -> Column:
    """Build the default advice from the passage's time range, matched words and frame timestamp."""
    passage_hint = F.format_string(
        "Listen from %.0f s to %.0f s.", "passage_start", "passage_end"
    )
    words_hint = F.concat(
        F.lit("It says: "), F.array_join("brief_words_spoken", ", "), F.lit(".")
    )
    return F.concat_ws(
        " ",
        F.when(F.col("passage_start").isNotNull(), passage_hint),
        F.when(F.size("brief_words_spoken") > 0, words_hint),
        F.when(
            F.col("frame_sec").isNotNull(),
            F.format_string("Look at %.0f s.", "frame_sec"),
        ),
    )
