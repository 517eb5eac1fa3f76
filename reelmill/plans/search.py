"""Searching the corpus by what is said and what is shown."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.text import word_count
from reelmill.operators import search
from reelmill.operators.batches import (
    Columns,
    merge_partial_aggregates,
    reduce_rows_by_key,
    pack_matrix,
)
from reelmill.operators.embedding import TextEncoder, embed_texts
from reelmill.operators.rows import (
    checkpoint_and_count,
    first_per_key,
    semi_join,
    union,
)
from reelmill.operators.search import (
    ROUNDING_TOLERANCE,
    SharedRequests,
    nearest_points,
    rank_hits,
    top_k_row_mask,
)
from reelmill.operators.vectors import UsablePoints, dot_products
from reelmill.plans.chunking import split_into_chunks
from reelmill.plans.speech import with_chunk_text
from reelmill.session import checkpoint
from reelmill.sources.schemas import CHUNKS, COLLECTIONS, FRAMES, CollectionSpec
from reelmill.sources.speech_payloads import is_readable, with_speech

DEFAULT_HIT_COUNT = 10

_CHUNK_PAYLOAD = ("start_time", "end_time", "segment_ids")
_MOMENT_SORT_KEY = ("video_id", "timestamp_sec", "id")
_VIDEO_SCORES_SCHEMA = (
    "video_id string, moments array<struct<timestamp_sec double, id string>>, "
    "request_id array<bigint>, min_views array<bigint>, score array<double>, moment array<int>"
)

# The digits of the number of a block of requests, where it leads a key.
_BLOCK_DIGITS = 8


def request_vectors(
    requests: DataFrame, collection: CollectionSpec, *filters: str
) -> DataFrame:
    """Requests as (request_id, vector) in the space of a collection."""
    return requests.select(
        "request_id", F.col(collection.request_column).alias("vector"), *filters
    )


def with_video_columns(hits: DataFrame, *tables: DataFrame) -> DataFrame:
    """Add the columns of tables keyed by `video_id`. Few hits spare those tables a shuffle."""
    kept = checkpoint_and_count(hits)
    described = kept.rows
    for table in tables:
        described = described.join(
            semi_join(table, kept.keys("video_id")), "video_id", "left"
        )
    return described


def search_filtered_videos(
    frames: DataFrame,
    requests: DataFrame,
    videos: DataFrame,
    count: int = DEFAULT_HIT_COUNT,
) -> DataFrame:
    """Each request's best videos within its channel and view filters, with their best moment.

    Points are reduced to one row of scores per video before they meet the view counts. For a
    request without `min_views`, only the leading videos get a score at all.
    """
    shared = SharedRequests.write(
        request_vectors(requests, FRAMES, "channel_id", "min_views")
    )

    def answer(usable: UsablePoints) -> Iterator[Columns]:
        order = pc.sort_indices(
            usable.payload, [(name, "ascending") for name in _MOMENT_SORT_KEY]
        )
        points = UsablePoints(
            usable.payload.take(order), usable.units[order.to_numpy()]
        )
        return (_best_moments(points, block, count) for block in shared.blocks())

    points = frames.select(*_MOMENT_SORT_KEY, "channel_id", "vector")
    scored = search.map_point_blocks(
        points, FRAMES.size, answer, _VIDEO_SCORES_SCHEMA
    ).repartition("video_id")
    moment = F.col("moments")[F.col("moment")]
    qualified = (
        scored.join(videos.select("video_id", "view_count"), "video_id", "left")
        .select(
            "video_id",
            "view_count",
            "moments",
            F.inline(F.arrays_zip(*scored.columns[2:])),
        )
        .filter(
            F.col("min_views").isNull() | (F.col("view_count") >= F.col("min_views"))
        )
        .select(
            "request_id",
            "video_id",
            "score",
            *(moment[n].alias(n) for n in _MOMENT_SORT_KEY[1:]),
        )
    )
    best = first_per_key(
        qualified, ["request_id", "video_id"], [-F.col("score"), *_MOMENT_SORT_KEY[1:]]
    )
    return rank_hits(best, count, tie="video_id")


def _best_moments(points: UsablePoints, block: pa.RecordBatch, count: int) -> Columns:
    """From points in the order of `_MOMENT`, each video's first best one for each request."""
    payload, units = points
    wanted = search.request_unit_vectors(block, FRAMES.size)
    videos = pc.dictionary_encode(payload["video_id"])
    video_of = videos.indices.to_numpy()
    bounds = np.searchsorted(video_of, np.arange(len(videos.dictionary) + 1))

    rough = np.where(
        search.channel_filter_mask(payload, block), units @ wanted.T, np.nan
    )
    rough_best = np.fmax.reduceat(rough, bounds[:-1])
    needs_views = block["min_views"].is_valid().to_numpy(zero_copy_only=False)
    cuts = np.where(needs_views, -np.inf, search.kth_best_scores(rough_best, count))
    finalists = rough >= np.fmax(rough_best, cuts)[video_of] - ROUNDING_TOLERANCE
    scores = search.exact_scores(units, wanted, finalists)

    best = np.fmax.reduceat(scores, bounds[:-1])
    places = np.where(
        scores == best[video_of], np.arange(len(units))[:, None], len(units)
    )
    moments = np.minimum.reduceat(places, bounds[:-1]) - bounds[:-1, None]
    found = ~np.isnan(best)
    requests = np.nonzero(found)[1]
    offsets = np.append(0, np.cumsum(found.sum(axis=1)))
    per_request = {
        name: block[name].take(requests) for name in ("request_id", "min_views")
    }
    per_request |= {"score": best[found], "moment": moments[found].astype(np.int32)}
    columns = {
        "video_id": videos.dictionary,
        "moments": pa.ListArray.from_arrays(
            bounds, payload.select(_MOMENT_SORT_KEY[1:]).to_struct_array()
        ),
    } | {
        name: pa.ListArray.from_arrays(offsets, flat)
        for name, flat in per_request.items()
    }
    return {name: column.filter(found.any(axis=1)) for name, column in columns.items()}


def search_multimodal_videos(
    chunks: DataFrame,
    frames: DataFrame,
    requests: DataFrame,
    count: int = DEFAULT_HIT_COUNT,
) -> DataFrame:
    """Each request's best videos by the mean of their best speech and best picture score.

    A video's best scores for a whole block of requests travel as one packed row.
    """
    vectors = requests.select(
        "request_id", *(spec.request_column for spec in COLLECTIONS)
    )
    shared = SharedRequests.write(vectors)
    width = max(1, min(shared.count, search.REQUEST_BLOCK))

    def best_scores(points: DataFrame, side: int) -> DataFrame:
        spec = COLLECTIONS[side]

        def answer(usable: UsablePoints) -> Iterator[Columns]:
            for number, block in enumerate(shared.blocks(spec.request_column)):
                wanted = search.request_unit_vectors(
                    block, spec.size, spec.request_column
                )
                scores = dot_products(usable.units, wanted)
                videos, best = reduce_rows_by_key(
                    usable.payload["video_id"], scores, np.fmax
                )
                both = np.full((len(best), 2, width), np.nan)
                both[:, side, : len(wanted)] = best
                keys = pc.binary_join_element_wise(
                    f"{number:0{_BLOCK_DIGITS}d}", videos, ""
                )
                yield {"key": keys, "partial": pack_matrix(both.reshape(len(best), -1))}

        narrow = points.select("video_id", "vector")
        return search.map_point_blocks(
            narrow, spec.size, answer, "key string, partial binary"
        )

    def choose(keys: pa.Array, both: np.ndarray) -> Columns:
        blocks = (
            pc.utf8_slice_codeunits(keys, 0, _BLOCK_DIGITS).cast(pa.int64()).to_numpy()
        )
        videos = pc.utf8_slice_codeunits(keys, _BLOCK_DIGITS)
        speech, visual = both[:, :width], both[:, width:]
        score = (np.nan_to_num(speech) + np.nan_to_num(visual)) / 2
        score[np.isnan(speech) & np.isnan(visual)] = np.nan
        marked = np.zeros(score.shape, bool)
        request_ids = np.zeros(score.shape, np.int64)
        for number, block in enumerate(shared.blocks("request_id")):
            if (rows := blocks == number).any():
                marked[rows] = top_k_row_mask(score[rows], videos.filter(rows), count)
                request_ids[rows, : block.num_rows] = block["request_id"].to_numpy()
        matrices = {"speech_score": speech, "visual_score": visual, "score": score}
        return {name: matrix[marked] for name, matrix in matrices.items()} | {
            "video_id": videos.take(np.nonzero(marked)[0]),
            "request_id": request_ids[marked],
        }

    schema = (
        "video_id string, request_id bigint, speech_score double, visual_score double"
    )
    partials = union([best_scores(chunks, 0), best_scores(frames, 1)])
    leading = merge_partial_aggregates(
        partials, 2 * width, np.fmax, choose, schema + ", score double"
    )
    ranked = rank_hits(leading, count, tie="video_id")
    sides = (
        F.nanvl(name, F.lit(None)).alias(name)
        for name in ("speech_score", "visual_score")
    )
    return ranked.select("request_id", "rank", "video_id", *sides, "score")


def embed_requests(requests: DataFrame, encoder: TextEncoder) -> DataFrame:
    """The requests whose `query_text` has a word, as (request_id, vector)."""
    typed = requests.select("request_id", F.col("query_text").alias("text"))
    asked = embed_texts(
        typed.filter(word_count(F.col("text")) > 0), encoder, CHUNKS.size
    )
    return checkpoint(asked.drop("text"))


def enrich_passage_hits(
    hits: DataFrame, chunks: DataFrame, transcripts: DataFrame, videos: DataFrame
) -> DataFrame:
    """Ranked hits among the stored chunks with their times, their words and their video's title."""
    found = checkpoint_and_count(
        hits.select("request_id", "rank", "score", "id", "video_id")
    )
    owners = found.keys("video_id")
    payloads = semi_join(chunks.select("id", *_CHUNK_PAYLOAD), found.keys("id"))
    worded = with_chunk_text(
        found.rows.join(payloads, "id"), semi_join(transcripts, owners)
    )
    titles = semi_join(videos.select("video_id", "title"), owners)
    return worded.join(titles, "video_id", "left").select(
        "request_id",
        "rank",
        "score",
        "video_id",
        "title",
        "start_time",
        "end_time",
        "text",
    )


def search_passages_by_text(
    transcripts: DataFrame,
    requests: DataFrame,
    encoder: TextEncoder,
    word_budget: int,
    count: int = DEFAULT_HIT_COUNT,
) -> DataFrame:
    """The passages closest to each request's typed text, cut and embedded from the transcripts.

    Both sides go through `encoder`, so this works whatever made the stored vectors.
    """
    readable = with_speech(transcripts).filter(is_readable())
    chunks = split_into_chunks(
        readable.withColumn("result_id", F.lit(None)), word_budget
    )
    passages = chunks.filter(F.col("words") > 0).select(
        F.format_string("%s/%08d", "video_id", "chunk_no").alias("id"),
        "video_id",
        "chunk_no",
        "start_time",
        "end_time",
        "text",
    )
    points = embed_texts(passages, encoder, CHUNKS.size)
    return nearest_points(
        points, embed_requests(requests, encoder), CHUNKS.size, count
    ).select(
        "request_id",
        "rank",
        "video_id",
        "chunk_no",
        "start_time",
        "end_time",
        "text",
        "score",
    )
