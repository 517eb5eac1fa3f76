"""Search a corpus's stored passages with text queries."""

from pyspark.sql import DataFrame

from reelmill.models.index import CellIndex
from reelmill.operators.embedding import TextEncoder, get_encoder_name
from reelmill.operators.search import nearest_points
from reelmill.plans.search import DEFAULT_HIT_COUNT, enrich_passage_hits, embed_requests
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import CHUNKS


def search_passages(
    corpus: Corpus,
    requests: DataFrame,
    encoder: TextEncoder,
    count: int = DEFAULT_HIT_COUNT,
    indexed: bool = False,
) -> DataFrame:
    """Return the nearest passages for each (request_id, query_text), with text and video metadata.

    Raises:
        EncoderMismatchError: If the collection or its index was built with a different encoder.
    """
    chunks = corpus.table(CHUNKS, get_encoder_name(encoder)).read()
    query_vectors = embed_requests(requests, encoder)
    if indexed:
        hits = CellIndex(corpus, CHUNKS, get_encoder_name(encoder)).search(
            query_vectors, count
        )
    else:
        points = chunks.select("id", "video_id", "vector")
        hits = nearest_points(points, query_vectors, CHUNKS.size, count)
    return enrich_passage_hits(
        hits, chunks, corpus.transcripts.read(), corpus.videos.read()
    )
