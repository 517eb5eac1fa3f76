"""Create and bulk-load the missing stores of a corpus."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.rows import flag_matches, union
from reelmill.session import run_in_parallel
from reelmill.sources.corpus import Corpus, to_quarantine_rows
from reelmill.sources.schemas import (
    QUARANTINE,
    STORES,
    TRANSCRIPTS,
    VIDEOS,
    CollectionSpec,
    TableSpec,
)
from reelmill.sources.snapshot import Snapshot

_JOB = "set_up"


def set_up(
    corpus: Corpus, source: Snapshot, stores: Sequence[TableSpec] = STORES
) -> list[TableSpec]:
    """Load any missing `stores` from `source` and return their specs.

    Each store is created together with its rows and settings, after its rejected rows are
    quarantined, so an interrupted setup is safe to retry.
    """
    missing_specs = [spec for spec in stores if not corpus.table(spec).exists()]
    if not missing_specs:
        return missing_specs
    videos = source.videos if VIDEOS in missing_specs else corpus.videos.read()
    validated = {
        spec: _with_rejection_reason(spec, source.read(spec), videos)
        for spec in missing_specs
    }
    error = F.col("fault")
    rejected = [
        to_quarantine_rows(df, spec, error, body=F.to_json(F.struct(*spec.columns)))
        for spec, df in validated.items()
    ]
    corpus.quarantine(*rejected, job=_JOB)
    load_tasks = [
        partial(
            corpus.table(spec, source.encoder(spec)).replace, df.filter(error.isNull())
        )
        for spec, df in validated.items()
    ]
    run_in_parallel(corpus.spark, *load_tasks)
    return missing_specs


def _with_rejection_reason(
    spec: TableSpec, df: DataFrame, videos: DataFrame
) -> DataFrame:
    """Add a `fault` column with the rejection reason, or null for valid rows."""
    if isinstance(spec, CollectionSpec):
        has_expected_size = F.array_size("vector").eqNullSafe(spec.size)
        return df.withColumn("fault", F.when(~has_expected_size, "wrong vector size"))
    if spec is TRANSCRIPTS:
        flagged = flag_matches(df, videos, "video_id", "known")
        return flagged.withColumn("fault", F.when(~F.col("known"), "unknown_video"))
    return df.withColumn("fault", F.lit(None).cast("string"))


def describe_stores(corpus: Corpus) -> DataFrame:
    """Return each store's key column, settings, and stored and rejected row counts."""
    stored_counts = union(
        [
            corpus.table(spec)
            .read()
            .agg(F.count("*").alias("stored_rows"))
            .withColumns({"store": F.lit(spec.name), "key_column": F.lit(spec.key[0])})
            for spec in STORES
        ]
    )
    registry = corpus.registry().withColumnRenamed("collection", "store")
    rejected = corpus.table(QUARANTINE).read().filter(F.col("job") == _JOB)
    rejected_counts = rejected.groupBy(F.col("source").alias("store")).count()
    return (
        stored_counts.join(registry, "store", "left")
        .join(rejected_counts, "store", "left")
        .select(
            "store",
            "key_column",
            *registry.columns[1:],
            "stored_rows",
            F.zeroifnull("count").alias("rejected_rows"),
        )
    )
