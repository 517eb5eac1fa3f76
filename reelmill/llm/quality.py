"""Quality-based document selection using importance resampling (DSIR).

Follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): one
hashed bag-of-n-grams model is fitted to the target text and another to the raw corpus. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top k gives a weighted sample of k documents without replacement.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.arrays import lengths_to_offsets, mix64
from reelmill.llm.staging import materialize
from reelmill.llm.texts import Words, text_or_empty
from reelmill.operators.batches import sum_matrices
from reelmill.operators.ordered import with_running_total

# Word unigrams, word bigrams and word-shape bigrams, each hashed into a separate count table.
_NUM_NGRAM_TYPES = 3

# Number of buckets per row when the count tables are summed across the cluster.
_ROW_BUCKETS = 1024

# Log ratios are quantized to multiples of this step so that their sums do not depend on batching.
_QUANTIZATION_STEP = 2.0**-20

# Maps a word's first and last bytes to character classes for its shape. Punctuation maps to itself.
_CHAR_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.uint64)


@dataclass(frozen=True)
class ResamplingConfig:
    """Configuration for the n-gram models and for sampling.

    Attributes:
        count: Number of documents to sample. Defaults to the number above the weight threshold
            that best separates positively and negatively labelled documents.
        max_labelled: Maximum number of labelled documents, sampled by id hash, used to fit the
            target model and that threshold. The raw model is fitted on all documents.
        buckets: Number of hash buckets per n-gram type. Must be a multiple of 1024.
        prior: Pseudocount that smooths each target bucket towards the raw model, so that rare
            n-grams have a ratio near one.
        horizon: Log weights of longer texts are normalized to this many words so that length
            does not dominate. Texts are not truncated.
        seed: Seed for the Gumbel noise, which is determined by the seed, the id and the text.
    """

    count: int | None = None
    max_labelled: int = 200_000
    buckets: int = 2**18
    prior: float = 30.0
    horizon: int = 200
    seed: int = 0


@dataclass(frozen=True)
class Selection:
    """The result of importance resampling.

    Attributes:
        scores: One row per input row: `doc_id`, `log_weight`, `gumbel_key` and `kept`.
        is_kept: A predicate on `doc_id` and `text` equivalent to `kept`, for filtering the
            documents without a shuffle.
    """

    scores: DataFrame
    is_kept: Column


def select_documents(
    docs: DataFrame, labels: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> Selection:
    """Sample the documents that most resemble the positively labelled ones.

    Texts that are null or have no words get a null weight and are never selected. Duplicate rows
    share a Gumbel key, and all rows tied with the k-th are selected. Null ids count as unlabelled.
    If there are no positive labels, all weights are equal. Unless both label classes are present,
    every text with words is selected by default. Extra columns are ignored.

    Args:
        docs: Rows with `doc_id` and `text`.
        labels: Rows with `doc_id` and the boolean `good`. Nulls are dropped, and an id with
            multiple labels is positive only if all of them are.
        settings: Model and sampling configuration.
    """
    labels_by_doc = labels.select("doc_id", "good").dropna().groupBy("doc_id")
    ordered_labels = labels_by_doc.agg(F.bool_and("good").alias("good")).orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    label_sample = F.broadcast(materialize(ordered_labels.limit(settings.max_labelled)))
    log_weight = _log_weight(
        docs, _fit_log_ratios(docs, label_sample, settings), settings
    )
    uniform = F.shiftrightunsigned(
        F.xxhash64(F.lit(settings.seed), "doc_id", text_or_empty()), 12
    )
    noise = -F.log(-F.log((uniform + 0.5) / 2.0**52))
    weighted = docs.select(
        "doc_id", log_weight.alias("log_weight"), noise.alias("noise")
    )
    scores = materialize(
        weighted.selectExpr("doc_id", "log_weight", "log_weight + noise as gumbel_key")
    )
    count = (
        _estimate_good_count(scores, label_sample)
        if settings.count is None
        else settings.count
    )
    threshold = _find_top_k_threshold(scores, count)
    return Selection(
        scores.withColumn(
            "kept", F.coalesce(F.col("gumbel_key") >= threshold, F.lit(False))
        ),
        F.coalesce(log_weight + noise >= threshold, F.lit(False)),
    )


def hashed_ngrams(words: Words, buckets: int) -> list[np.ndarray]:
    """Return, for each n-gram type, the hash bucket of the n-gram ending at each word.

    A word's shape encodes its first and last character classes and whether it repeats the previous
    word. Shapes let the models detect all caps, symbols and keyword stuffing in unseen words.
    """
    first_word_indices = words.bounds[:-1][np.diff(words.bounds) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    hashes = words.hashes()
    prev_hashes = lag(hashes)
    first_class = _CHAR_CLASSES[words.data[words.starts]]
    last_class = _CHAR_CLASSES[words.data[words.ends - 1]]
    shapes = first_class << 9 | last_class << 1 | (hashes == prev_hashes)
    ngrams = hashes, mix64(prev_hashes) + hashes, mix64(lag(shapes) << 32 | shapes)
    return [(ngram % buckets).astype(np.int64) for ngram in ngrams]


def _fit_log_ratios(
    docs: DataFrame, label_sample: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Fit both models in one scan and return each bucket's target-to-raw log probability ratio."""
    buckets = settings.buckets
    labelled = docs.select("doc_id", "text").join(label_sample, "doc_id", "left")

    def count_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        words = Words.of(batch["text"])
        is_good = batch["good"].fill_null(False).to_numpy(zero_copy_only=False)
        in_target = np.repeat(is_good, np.diff(words.bounds))
        ngrams = hashed_ngrams(words, buckets)
        bucket_ids = ngrams + [ngram[in_target] for ngram in ngrams]
        counts = np.concatenate(
            [np.bincount(ids, minlength=buckets) for ids in bucket_ids]
        )
        return counts.reshape(-1, _ROW_BUCKETS)

    shape = (2 * _NUM_NGRAM_TYPES * buckets // _ROW_BUCKETS, _ROW_BUCKETS)
    raw_counts, target_counts = sum_matrices(labelled, count_ngrams, shape).reshape(
        2, _NUM_NGRAM_TYPES, buckets
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + settings.prior) / (expected_counts + settings.prior))


def _log_weight(
    docs: DataFrame, log_ratios: np.ndarray, settings: ResamplingConfig
) -> Column:
    quantized_ratios = docs.sparkSession.sparkContext.broadcast(
        np.rint(log_ratios / _QUANTIZATION_STEP).astype(np.int32)
    )

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        ngrams = hashed_ngrams(words, settings.buckets)
        word_scores = sum(
            table[ngram] for table, ngram in zip(quantized_ratios.value, ngrams)
        )
        sums = np.diff(lengths_to_offsets(word_scores)[words.bounds])
        word_counts = np.diff(words.bounds)
        return pa.array(
            sums * _QUANTIZATION_STEP / np.maximum(word_counts / settings.horizon, 1),
            mask=word_counts == 0,
        )

    return log_weight(text_or_empty())


def _estimate_good_count(scores: DataFrame, label_sample: DataFrame) -> int:
    """Count the documents above the log-weight threshold that minimizes errors on the labels."""
    weighted = scores.dropna(subset="log_weight")
    labelled = weighted.join(label_sample, "doc_id").groupBy("doc_id", "good")
    labelled_weights = (
        labelled.agg(F.min("log_weight").alias("weight")).toArrow().sort_by("weight")
    )
    weights = labelled_weights["weight"].to_numpy()
    is_good = labelled_weights["good"].to_numpy()
    if is_good.all() or not is_good.any():
        return weighted.count()
    thresholds = np.append(-np.inf, (weights[:-1] + weights[1:]) / 2)
    # Raising the threshold past a positive example adds an error; passing a negative removes one.
    errors = lengths_to_offsets(np.where(is_good, 1, -1))[
        np.searchsorted(weights, thresholds, side="right")
    ]
    return weighted.filter(
        F.col("log_weight") > float(thresholds[errors.argmin()])
    ).count()


def _find_top_k_threshold(scores: DataFrame, count: int) -> float:
    """Return the exact `count`-th largest key, via a range sort as `count` grows with the corpus."""
    key_counts = (
        scores.groupBy((-F.col("gumbel_key")).alias("negated")).count().dropna()
    )
    ranked = with_running_total(key_counts, [], ["negated"], F.col("count"))
    top_k = ranked.filter(F.col("total_before") < count)
    negated_threshold = top_k.agg(F.max("negated")).first()[0]
    return math.inf if negated_threshold is None else -negated_threshold
