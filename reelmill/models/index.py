"""Inverted file (IVF) index: points are stored by cell, and a search reads only nearby cells."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.models.storage import load_matrix, save_matrix
from reelmill.operators.batches import Columns, batch_to_columns, map_batches
from reelmill.operators.cells import Cells, centre_cosines, top_k_mask, fit_cells
from reelmill.operators.rows import checkpoint_and_count, semi_join, union
from reelmill.operators.search import top_k_hits, rank_hits
from reelmill.operators.tiles import NO_DENSE_GROUP, compare_in_tiles
from reelmill.operators.vectors import unit_vectors, filter_usable_points
from reelmill.session import checkpoint
from reelmill.sources.corpus import Corpus
from reelmill.sources.schemas import CollectionSpec, TableSpec
from reelmill.sources.table import Table

# Rebuild the index once the collection exceeds this multiple of its size at training time.
REBUILD_GROWTH_FACTOR = 4

_POSTING_COLUMNS = {
    "id": "string",
    "video_id": "string",
    "vector": "array<float>",
    "cell": "int",
}
_UNSEARCHABLE_CELL = -1

# Minimum number of nearest cells to probe per request.
PROBES = 16
# Push a cell filter down to the scan for up to this many cells, so it skips other cells' files.
_MAX_FILTER_CELLS = 10_000
# Also probe cells that trail the best score by at most this fraction of the best-to-median gap.
_NEAR_BEST_MARGIN = 0.3


class CellIndex:
    """The IVF index of one collection, stored as two corpus tables: cells and postings.

    Each build writes a new generation of both tables, postings last, so searches keep using the
    previous generation until the new one is complete.

    Args:
        encoder: Name of the encoder that produced the points or requests. It is recorded at build
            time, after which the index rejects any other encoder.
    """

    def __init__(
        self, corpus: Corpus, collection: CollectionSpec, encoder: str | None = None
    ) -> None:
        self._encoder = encoder
        self._corpus = corpus
        self._collection = collection

    def generation(self) -> int:
        """Return the number of completed builds, or 0 if there is no index yet."""
        num_builds = 0
        while self._postings(num_builds + 1).exists():
            num_builds += 1
        return num_builds

    def build(self, points: DataFrame) -> int:
        """Fit cells to all points, index the points and return the number indexed."""
        num_points = points.count()
        generation = self.generation() + 1
        cells = fit_cells(points, self._collection.size, num_points)
        centres = np.vstack([cells.regions, cells.parts])
        metadata = {
            "is_part": np.arange(len(centres)) >= len(cells.regions),
            "learnt_from": np.full(len(centres), num_points),
        }
        save_matrix(self._corpus, self._cells_name(generation), centres, **metadata)
        return self._postings(generation).upsert(_build_postings(points, cells)).count

    def upsert(self, points: DataFrame) -> int:
        """Upsert postings for only the given new or changed points and return their count."""
        postings, cells, _ = self._load()
        return postings.upsert(_build_postings(points, cells)).count

    def synchronise(self, points: DataFrame) -> int:
        """Sync the index with the full collection and return the number of changed postings.

        Runs a full build if the index is missing, the collection has outgrown it or the encoder
        differs. Otherwise compares ids and checksums and writes only the differences. Deleted
        points are marked unsearchable.
        """
        if not self.generation():
            return self.build(points)
        postings, _, training_size = self._load()
        if (
            postings.encoder() != self._encoder
            or points.count() > REBUILD_GROWTH_FACTOR * training_size
        ):
            return self.build(points)
        checksum = F.when(F.col("vector").isNotNull(), F.xxhash64("video_id", "vector"))
        expected = points.select("id", checksum.alias("wanted"))
        indexed = postings.read().select("id", checksum.alias("indexed"))
        diff = expected.join(indexed, "id", "full").filter(
            "wanted is distinct from indexed"
        )
        stale = checkpoint_and_count(
            diff.select("id", F.col("wanted").isNull().alias("gone"))
        )
        changed = semi_join(points.dropna(subset="vector"), stale.narrow("id"))
        return self.upsert(union([changed, stale.rows.filter("gone")]))

    def search(
        self, requests: DataFrame, count: int = 10, probes: int = PROBES
    ) -> DataFrame:
        """Return `count` approximate nearest neighbours for each (request_id, vector).

        Requests are joined to the postings of their `probes` nearest cells and scored by exact
        cosine similarity. More probes improve recall.
        """
        size = self._collection.size
        postings, cells, _ = self._load()
        select_cells = partial(_select_probe_cells, probes=max(probes, count))

        def route_requests(batch: pa.RecordBatch) -> Columns:
            usable, units, _ = unit_vectors(batch["vector"], size)
            return batch_to_columns(batch.filter(usable)) | {
                "visits": cells.visits(units, select_cells)
            }

        def score_tile(points: pa.Table, queries: pa.Table) -> Columns:
            points, queries = (
                pa.concat_batches(table.to_batches()) for table in (points, queries)
            )
            return top_k_hits(filter_usable_points(points, size), queries, count)

        schema = "request_id bigint, vector array<float>, visits array<int>"
        routed = checkpoint(map_batches(requests, route_requests, schema))
        probed_cells = checkpoint_and_count(
            routed.select(F.explode("visits").alias("cell")).distinct()
        )
        candidates = postings.read()
        if probed_cells.count <= _MAX_FILTER_CELLS:
            candidates = candidates.filter(
                F.col("cell").isin(probed_cells.rows.toArrow()["cell"].to_pylist())
            )
        hits = compare_in_tiles(
            candidates.withColumns(
                {"home": F.col("cell"), "crowd": F.lit(NO_DENSE_GROUP)}
            ),
            routed.withColumns(
                {"id": F.col("request_id"), "crowd": F.lit(NO_DENSE_GROUP)}
            ),
            score_tile,
            "id string, video_id string, request_id bigint, score double",
            ["id", "video_id", "request_id", "vector"],
        )
        return rank_hits(hits, count)

    def _load(self) -> tuple[Table, Cells, int]:
        """Load the current postings, the cells and the number of points they were trained on."""
        # An initial build on empty input writes cells but no postings, and is still searchable.
        generation = max(self.generation(), 1)
        name = self._cells_name(generation)
        size = self._collection.size
        centres, table = load_matrix(self._corpus, name, size)
        is_part = table["is_part"].to_numpy()
        cells = Cells(centres[~is_part], centres[is_part])
        return self._postings(generation), cells, table["learnt_from"][0].as_py()

    def _postings(self, generation: int) -> Table:
        name = f"{self._collection.name}_postings_{generation}"
        spec = TableSpec(name, ("id",), _POSTING_COLUMNS, clustered_by=("cell",))
        return self._corpus.table(spec, self._encoder)

    def _cells_name(self, generation: int) -> str:
        return f"{self._collection.name}_cells_{generation}"


def _build_postings(points: DataFrame, cells: Cells) -> DataFrame:
    """Build one posting per point, including unusable vectors, which may overwrite valid ones."""

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        usable, units, _ = unit_vectors(vectors, cells.regions.shape[1])
        cell_ids = np.full(len(vectors), _UNSEARCHABLE_CELL, np.int32)
        cell_ids[usable] = cells.homes(units)
        return pa.array(cell_ids)

    return points.select(
        "id", "video_id", "vector", assign_cell("vector").alias("cell")
    )


def _select_probe_cells(
    units: np.ndarray, centres: np.ndarray, probes: int
) -> np.ndarray:
    """Return a mask of the cells to probe for each request.

    The top `probes` cells suffice for a request that resembles an indexed point. A broad request is
    about equally close to all cells of its theme, so cells scoring near the best are also included.
    """
    scores = centre_cosines(units, centres)
    best = scores.max(axis=1, keepdims=True)
    median = np.median(scores, axis=1, keepdims=True)
    return top_k_mask(scores, probes) | (
        scores >= best - _NEAR_BEST_MARGIN * (best - median)
    )
