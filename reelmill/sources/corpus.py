"""Corpus storage: three tables, two vector collections and job run metadata."""

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.errors import ConcurrentRunError
from reelmill.operators.batches import arrow_schema
from reelmill.operators.rows import find_duplicate_keys, semi_join, union
from reelmill.session import configure_session, new_scratch_path
from reelmill.sources import schemas
from reelmill.sources.files import Folder
from reelmill.sources.schemas import CollectionSpec, TableSpec, to_ddl
from reelmill.sources.snapshot import Snapshot
from reelmill.sources.table import Table, Written

PART = "part"

_log = logging.getLogger(__name__)


def to_quarantine_rows(
    df: DataFrame, source: TableSpec, reason: Column, body: Column | None = None
) -> DataFrame:
    """Build quarantine entries for the `source` rows with a non-null `reason`.

    Args:
        body: The payload to store for inspection. Defaults to the `body` column.
    """
    return df.filter(reason.isNotNull()).select(
        *_record_id_columns(source),
        reason.alias("reason"),
        (F.col("body") if body is None else body).cast("string").alias("body"),
    )


def select_record_ids(df: DataFrame, source: TableSpec) -> DataFrame:
    """Select the (source, record_id) pair that identifies each row in the quarantine table."""
    return df.select(*_record_id_columns(source))


def _record_id_columns(source: TableSpec) -> tuple[Column, Column]:
    return F.lit(source.name).alias("source"), F.concat_ws("/", *source.key).alias(
        "record_id"
    )


def create_literal_df(
    spark: SparkSession, spec: TableSpec, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small, single-partition DataFrame from Python values with the schema of `spec`."""
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema=arrow_schema(to_ddl(spec.columns)))
    return spark.createDataFrame(table).coalesce(1)


def _table_property(spec: TableSpec) -> property:
    return property(lambda corpus: corpus.table(spec), doc=f"The table {spec.name}.")


class Corpus:
    """The stores and job output tables under one root directory.

    Args:
        after_commit: Callback invoked with the table name after each write, and with `PART`
            after each completed part of a work queue.
    """

    channels = _table_property(schemas.CHANNELS)
    videos = _table_property(schemas.VIDEOS)
    transcripts = _table_property(schemas.TRANSCRIPTS)
    chunks = _table_property(schemas.CHUNKS)
    frames = _table_property(schemas.FRAMES)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_commit: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = configure_session(spark)
        self.path = path.rstrip("/")
        self._after_commit = after_commit
        self._folder = Folder(spark, self.path)
        self._next_ticket: str | None = None
        self._job: str | None = None

    @classmethod
    def branch(cls, snapshot: Snapshot, *stores: TableSpec) -> "Corpus":
        """Shallow-clone the snapshot's `stores` into a new corpus in the shared scratch directory.

        No data is copied, and writes to the branch never modify the snapshot.
        """
        corpus = cls(snapshot.spark, new_scratch_path(snapshot.spark, "corpus"))
        for spec in stores:
            corpus.table(spec, snapshot.encoder(spec)).create(snapshot.layers(spec))
        return corpus

    def table(self, spec: TableSpec, encoder: str | None = None) -> Table:
        """Return the table declared by `spec`. It is created on first write.

        If `encoder` is given, reading or adding rows fails if a different encoder built the table.
        """
        return Table(
            self.spark, f"{self.path}/{spec.name}", spec, self._committing, encoder
        )

    def open(self, name: str) -> Table:
        """Open an existing table for reading, using its stored schema."""
        return Table.open(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, key: Sequence[str], df: DataFrame) -> Written:
        """Write `df` as the derived table `name`, overwriting any existing contents."""
        return self.table(TableSpec(name, tuple(key), dict(df.dtypes))).replace(df)

    def read(self, name: str) -> DataFrame:
        """Read any corpus table by name."""
        if name == schemas.RUN_COUNTS.name:
            return self.run_counts()
        if name == schemas.COLLECTION_REGISTRY.name:
            return self.registry()
        return self.open(name).read()

    def registry(self) -> DataFrame:
        """Return the settings and encoder of each existing collection.

        This metadata is stored in the collection's own commits, so it always matches its points.
        """
        existing = [
            self.open(s.name) for s in schemas.COLLECTIONS if self.table(s).exists()
        ]
        rows = [
            (
                spec.name,
                spec.size,
                spec.distance,
                spec.quantization,
                spec.quantile,
                encoder,
            )
            for spec, encoder in ((table.spec, table.encoder()) for table in existing)
        ]
        return create_literal_df(self.spark, schemas.COLLECTION_REGISTRY, rows)

    def collection(self, spec: CollectionSpec, encoder: str) -> Table:
        """Return a collection for writing, creating it with `encoder` if it does not exist.

        Raises:
            EncoderMismatchError: If the collection has a different recorded encoder.
        """
        table = self.table(spec, encoder)
        table.create()
        table.require_encoder()
        return table

    def ensure_stores(self) -> list[TableSpec]:
        """Create any missing stores as empty tables and return their specs."""
        return [spec for spec in schemas.STORES if self.table(spec).create()]

    def quarantine(
        self,
        *entries: DataFrame,
        job: str | None = None,
        mended: DataFrame | None = None,
    ) -> int:
        """Upsert `to_quarantine_rows` output, deduplicated per job and record; return the count.

        Args:
            job: The job that rejected the records. Defaults to the running job.
            mended: `select_record_ids` output for records that this job has now accepted. Their
                entries are marked as resolved.
        """
        table = self.table(schemas.QUARANTINE)
        job = job or self._job
        if job is None:
            raise ValueError(
                "outside a run, quarantine entries need the name of their job"
            )
        if mended is not None and table.exists():
            unresolved_df = table.read().filter(
                (F.col("job") == job) & ~F.col("resolved")
            )
            table.update(
                semi_join(unresolved_df, mended).withColumn("resolved", F.lit(True))
            )
        rejected_df = union(entries).dropDuplicates(["source", "record_id"])
        quarantine_df = rejected_df.withColumns(
            {"job": F.lit(job), "resolved": F.lit(False)}
        )
        return table.upsert(quarantine_df).count

    def report_duplicates(self, batches: Mapping[TableSpec, DataFrame]) -> int:
        """Record and count the duplicate keys in each store's batch."""
        key_dfs = [
            batch.select(
                F.lit(store.name).alias("store"), F.col(*store.key).alias("key")
            )
            for store, batch in batches.items()
        ]
        duplicates_df = find_duplicate_keys(union(key_dfs), schemas.DUPLICATE_KEYS.key)
        return self.table(schemas.DUPLICATE_KEYS).upsert(duplicates_df).count

    @contextmanager
    def run(self, job: str, run_time: datetime) -> Iterator[dict[str, int]]:
        """Start a job run and yield a dict of counts that is recorded if the run succeeds.

        Each run claims a sequential ticket as a fencing token. Once a newer run of the job starts,
        an older one fails at its next commit, so a crashed run leaves no stale lock. Different jobs
        may run concurrently, each with its own `Corpus` instance.
        """
        ticket_pattern = f"runs/{job}-{{:08d}}"
        run_no = self._folder.last_number(ticket_pattern) + 1
        if not self._folder.publish(
            ticket_pattern.format(run_no), run_time.isoformat()
        ):
            raise ConcurrentRunError(f"another run of {job} started at the same moment")
        _log.info("Run %d of %s has started", run_no, job)
        self._job, self._next_ticket = job, ticket_pattern.format(run_no + 1)
        counts: dict[str, int] = {}
        try:
            self.ensure_stores()
            yield counts
        finally:
            self._job = self._next_ticket = None
        self._record(job, run_no, run_time, counts)
        _log.info("Run %d of %s has finished: %s", run_no, job, counts)

    def report_progress(
        self, part_no: int, num_parts: int, counts: dict[str, int]
    ) -> None:
        """Report that the running job has committed another part of its work queue."""
        _log.info(
            "%s has committed part %d of %d: %s", self._job, part_no, num_parts, counts
        )
        if self._after_commit:
            self._after_commit(PART)

    def run_counts(self) -> DataFrame:
        """Return one row per completed run and metric, e.g. 'queued', 'processed' or 'skipped'."""
        spec = schemas.RUN_COUNTS
        return self.spark.read.schema(to_ddl(spec.columns)).json(
            self._folder.make(spec.name)
        )

    def _record(
        self, job: str, run_no: int, run_time: datetime, counts: dict[str, int]
    ) -> None:
        """Write each run's counts to a separate file to avoid write conflicts between runs."""
        spec = schemas.RUN_COUNTS
        rows = [
            (job, run_no, run_time.isoformat(), *metric) for metric in counts.items()
        ]
        json_lines = "".join(
            json.dumps(dict(zip(spec.columns, row))) + "\n" for row in rows
        )
        self._folder.publish(f"{spec.name}/{job}-{run_no:08d}.json", json_lines)

    @contextmanager
    def _committing(self, table_name: str) -> Iterator[None]:
        if self._next_ticket and self._folder.has(self._next_ticket):
            raise ConcurrentRunError(
                f"{self._next_ticket} has taken over from this run"
            )
        yield
        if self._after_commit:
            self._after_commit(table_name)
