"""Near-duplicate document detection using circulant MinHash.

Based on Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An
initial permutation is applied to a document's shingles, and a second one, circularly shifted by k,
gives coordinate k of the signature. All coordinates of a shingle are therefore one slice of a
lookup table. Documents that match on a band of coordinates share an LSH bucket, and `set_links`
verifies the candidate pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    ngram_hashes,
    find_run_offsets,
    mix64,
)
from reelmill.llm.set_links import link_within_buckets
from reelmill.llm.staging import materialize, staging_scope
from reelmill.llm.texts import (
    WORD_PATTERN,
    Words,
    wrap_rows,
    deduplicate_texts,
    sketch_texts,
    unwrap_rows,
)
from reelmill.operators.batches import Columns
from reelmill.operators.rows import first_per_key, join_skewed

# Number of shingles processed at a time when computing the signature of a long text.
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CirculantMinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability about (1 - s^band_size)^bands. With
    the defaults, this false negative rate is one in four million at the threshold and much lower
    above it.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text becomes a single shingle.
        percent: Minimum Jaccard similarity, in percent, for two documents to be linked.
        bands: Number of LSH bands. Each document is assigned to one bucket per band.
        band_size: Number of signature coordinates that must match to share a bucket.
        universe: Size of the permuted hash space that shingles are mapped into.
        seed: Random seed for the two permutations.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4
    universe: int = 2**22
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text after ASCII lowercasing."""
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        width = self.shingle_words
        ngrams = ngram_hashes(word_hashes, width)
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= width:
                shingles = np.sort(ngrams[start : stop - width + 1])
                sets.append(shingles[find_run_offsets(shingles)[:-1]])
            else:
                sets.append(ngram_hashes(word_hashes[start:stop], max(stop - start, 1)))
        return sets

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the MinHash signature of a shingle set."""
        rng = np.random.default_rng(self.seed)
        num_hashes = self.bands * self.band_size
        indices = np.arange(self.universe, dtype=np.uint32)
        initial_perm = rng.permutation(indices)
        circulant_perm = rng.permutation(indices)
        shifts = sliding_window_view(
            np.resize(circulant_perm, self.universe + num_hashes - 1), num_hashes
        )

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            signature = np.full(num_hashes, self.universe, np.uint32)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = initial_perm[
                    shingles[start : start + _SHINGLE_BATCH_SIZE] % self.universe
                ]
                np.minimum(signature, shifts[permuted].min(axis=0), out=signature)
            return signature

        return compute_signature

    def sketcher(self) -> Callable[[pa.Array], Columns]:
        """Return a function that computes each text's shingle set `size` and LSH `buckets`."""
        compute_signature = self.signer()

        def sketch(texts: pa.Array) -> Columns:
            sets = self.shingle_sets(texts)
            sizes = np.array([len(shingles) for shingles in sets])
            signatures = np.array([compute_signature(shingles) for shingles in sets])[
                sizes > 0
            ]
            buckets = mix64(np.arange(self.bands))
            for band_row in range(self.band_size):
                buckets = mix64(buckets + signatures[:, band_row :: self.band_size])
            offsets = lengths_to_offsets((sizes > 0) * self.bands)
            return {
                "size": sizes,
                "buckets": to_list_array(buckets.ravel().view(np.int64), offsets),
            }

        return sketch


def find_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Cluster documents into connected components linked by high Jaccard similarity.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the lowest id in the
    component) and `kept` (whether that id is the row's own). Texts that are null or have no words
    are never linked. Duplicate rows get identical results. A row with a null id is linked as usual,
    but is marked as kept only if every id in its component is null. Columns other than `doc_id` and
    `text` are ignored.
    """
    clustered = wrap_rows(docs).join(_cluster_texts(docs, minhash), "digest", "left")
    doc_id = F.col("row.doc_id")
    component_id = F.when(F.col("size") > 0, F.col("component_id")).otherwise(doc_id)
    return clustered.select(
        doc_id,
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: CirculantMinHash = CirculantMinHash()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` cluster, preserving all columns."""
    clusters = _cluster_texts(docs, minhash)
    # Texts without words are not duplicates of each other, so key them by document id.
    doc_id = F.col("row.doc_id")
    has_words = F.col("row.text").rlike(WORD_PATTERN)
    dedup_key = F.when(has_words, F.col("digest")).otherwise(
        doc_id.cast("string").cast("binary")
    )
    keyed = wrap_rows(docs).withColumn("digest", dedup_key)
    deduplicated = first_per_key(keyed, ["digest"], [doc_id.isNull(), doc_id])
    return unwrap_rows(
        deduplicated.join(clusters, "digest", "left").filter(
            F.coalesce("leads", F.lit(True))
        )
    )


def _cluster_texts(docs: DataFrame, minhash: CirculantMinHash) -> DataFrame:
    """Return `digest`, shingle set `size`, `component_id` and `leads` for each distinct text.

    `leads` is true for the representative text of each cluster.
    """
    with staging_scope(docs.sparkSession) as stage:
        sketches = stage(
            sketch_texts(docs, minhash.sketcher, "size bigint, buckets array<bigint>")
        )
        clusters = link_within_buckets(
            stage(_find_candidates(docs, sketches, minhash)), minhash.percent, stage
        )
        clustered = sketches.drop("buckets").join(clusters, "text_id", "left")
        clustered = clustered.withColumn("group", F.coalesce("group", "text_id"))
        order_by = [F.col("first_doc").isNull(), "first_doc", "digest"]
        representatives = first_per_key(
            clustered.select("group", "first_doc", "digest"), ["group"], order_by
        )
        joined = join_skewed(
            clustered,
            representatives.toDF("group", "component_id", "leader"),
            ["group"],
        )
        is_representative = (F.col("digest") == F.col("leader")).alias("leads")
        return materialize(
            joined.select("digest", "size", "component_id", is_representative)
        )


def _find_candidates(
    docs: DataFrame, sketches: DataFrame, minhash: CirculantMinHash
) -> DataFrame:
    """Return texts that share a bucket, with their full shingle sets, for `link_within_buckets`."""
    memberships = sketches.select("text_id", F.explode("buckets").alias("bucket"))
    shared_buckets = memberships.groupBy("bucket").count().filter(F.col("count") > 1)
    candidates = (
        join_skewed(memberships, shared_buckets, ["bucket"], "inner")
        .groupBy("text_id")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )

    @F.arrow_udf("array<bigint>")
    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        sets = minhash.shingle_sets(batch)
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    return (
        candidates.join(sketches.select("text_id", "digest", "size"), "text_id")
        .join(deduplicate_texts(docs), "digest")
        .select(
            "text_id",
            "buckets",
            "company",
            "size",
            compute_shingle_sets("text").alias("items"),
        )
    )
