"""Search and campaign queries over saved search requests and campaign briefs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.jobs.transcribe import DEFAULT_ENCODER
from reelmill.models import compression
from reelmill.models.index import CellIndex
from reelmill.operators.embedding import TextEncoder
from reelmill.operators.rows import union
from reelmill.operators.search import nearest_points
from reelmill.plans import campaigns, search
from reelmill.plans.search import DEFAULT_HIT_COUNT, request_vectors
from reelmill.queries.defaults import SETTINGS
from reelmill.session import run_in_parallel
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import CHUNKS, COLLECTIONS, FRAMES, CollectionSpec
from reelmill.sources.snapshot import Snapshot

_HIT_COLUMNS = ["request_id", "rank", "id", "video_id"]


def chunk_search(
    spark: SparkSession, folder: str, count: int = DEFAULT_HIT_COUNT
) -> DataFrame:
    """Return the nearest transcript chunks for each request, with the video title.

    Runs an exact cosine similarity search on the request's `text_vector`, breaking ties by lowest
    id. Request filters are ignored, and a request without a valid vector returns no hits.
    """
    snapshot = Snapshot(spark, folder)
    points = snapshot.chunks.drop("segment_ids")
    hits = nearest_points(
        points, request_vectors(snapshot.requests, CHUNKS), CHUNKS.size, count
    )
    hits_with_title = search.with_video_columns(
        hits, snapshot.videos.select("video_id", "title")
    )
    return hits_with_title.select(
        *_HIT_COLUMNS, "start_time", "end_time", "title", "score"
    )


def frame_search(
    spark: SparkSession, folder: str, count: int = DEFAULT_HIT_COUNT
) -> DataFrame:
    """Return the nearest key frames for each request.

    Runs an exact cosine similarity search on the request's `image_vector`, breaking ties by lowest
    id. All hits may come from one video; use `frame_search_filtered` to rank videos instead.
    """
    snapshot = Snapshot(spark, folder)
    hits = nearest_points(
        snapshot.frames, request_vectors(snapshot.requests, FRAMES), FRAMES.size, count
    )
    return hits.select(*_HIT_COLUMNS, "channel_id", "timestamp_sec", "score")


def frame_search_filtered(
    spark: SparkSession, folder: str, count: int = DEFAULT_HIT_COUNT
) -> DataFrame:
    """Return the top videos that pass each request's channel and view filters.

    Filters apply before ranking, so a selective filter still returns up to `count` hits. A video
    with a null view count fails any `min_views`. Each video appears once, with its nearest key
    frame.
    """
    snapshot = Snapshot(spark, folder)
    hits = search.search_filtered_videos(
        snapshot.frames, snapshot.requests, snapshot.videos, count
    )
    return hits.select("request_id", "rank", "video_id", "id", "timestamp_sec", "score")


def frame_search_int8(
    spark: SparkSession, folder: str, count: int = DEFAULT_HIT_COUNT
) -> DataFrame:
    """Search key frames using int8-quantized vectors, then rescore the candidates exactly.

    The collection is quantized and written first. The quantized vectors, a quarter of the original
    size, are used to prune points that cannot reach the top `count` even allowing for quantization
    error. Only the remaining candidates are compared at full precision.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot)
    points = snapshot.frames.select("id", "video_id", "vector")
    compression.store_quantized(corpus, FRAMES, points)
    requests = request_vectors(snapshot.requests, FRAMES)
    hits = compression.search_quantized(corpus, FRAMES, points, requests, count)
    return hits.select(*_HIT_COLUMNS, "score")


def indexed_search(
    spark: SparkSession, folder: str, count: int = DEFAULT_HIT_COUNT
) -> DataFrame:
    """Index both collections and run the requests against the persisted indexes.

    The search is approximate: it reads only the cells near each request, so it may miss a few
    exact hits. Scores are exact cosine similarities. The indexes are independent of the requests,
    and `jobs.indexing` updates them incrementally.
    """
    snapshot = Snapshot(spark, folder)
    corpus = Corpus.branch(snapshot)

    def build_and_search_index(spec: CollectionSpec) -> DataFrame:
        index = CellIndex(corpus, spec)
        index.build(snapshot.read(spec))
        hits = index.search(request_vectors(snapshot.requests, spec), count)
        return hits.select(F.lit(spec.name).alias("collection"), *_HIT_COLUMNS, "score")

    return union(
        run_in_parallel(
            spark, *(partial(build_and_search_index, spec) for spec in COLLECTIONS)
        )
    )


def video_search_multimodal(
    spark: SparkSession, folder: str, count: int = DEFAULT_HIT_COUNT
) -> DataFrame:
    """Rank videos for each request by combined speech and visual similarity.

    `speech_score` is the cosine similarity of the video's nearest chunk, and `visual_score` that of
    its nearest key frame. `score` is their mean, treating a missing score as 0, which favors videos
    that match in both modalities.
    """
    snapshot = Snapshot(spark, folder)
    return search.search_multimodal_videos(
        snapshot.chunks, snapshot.frames, snapshot.requests, count
    )


def text_query_search(
    spark: SparkSession, folder: str, encoder: TextEncoder = DEFAULT_ENCODER
) -> DataFrame:
    """Return the transcript passages most similar to each request's query text.

    Requests and transcript chunks are embedded with the same `encoder`. Each request containing
    words gets ten passages with their timestamps and text. The default encoder is lexical; pass a
    neural encoder for semantic search.
    """
    snapshot = Snapshot(spark, folder)
    return search.search_passages_by_text(
        snapshot.transcripts, snapshot.requests, encoder, SETTINGS.word_budget
    )


def campaign_creator_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five creators for each campaign brief.

    A video matches if a chunk or key frame has a cosine similarity of at least 0.55 with the brief
    and its view count meets the brief's `min_views`. Known channels are ranked by the total views
    of their matching videos.
    """
    snapshot = Snapshot(spark, folder)
    return campaigns.shortlist_creators(
        snapshot.chunks,
        snapshot.frames,
        snapshot.requests,
        snapshot.videos,
        snapshot.channels,
    )


def campaign_recommendations(
    spark: SparkSession, folder: str, advisor: campaigns.Advisor | None = None
) -> DataFrame:
    """Recommend an action for each campaign's five best-matching videos.

    Each row includes the match evidence: the `passage` most similar to the brief, its timestamps
    and the words it shares with the brief, the timestamp of the nearest key frame, and the video's
    audience. `action` is rule-based, and `reason` identifies the rule: 'commission_new_content' for
    a weak match, 'partner_with_creator' for high engagement, 'license_video' for reach beyond the
    creator's audience, and otherwise 'use_as_inspiration'. No language model is bundled: `advice`
    cites the matching timestamps unless an `advisor` is passed to generate it.
    """
    snapshot = Snapshot(spark, folder)
    evidence = campaigns.build_match_evidence(
        snapshot.chunks,
        snapshot.frames,
        snapshot.requests,
        snapshot.videos,
        snapshot.channels,
        snapshot.transcripts,
    )
    return campaigns.recommend_actions(evidence, advisor)
