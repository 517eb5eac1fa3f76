"""Read streams from a landing zone and replay snapshots through it."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmill.session import configure_session, new_scratch_path
from reelmill.sources.corpus import Corpus
from reelmill.sources.files import Folder
from reelmill.sources.schemas import TableSpec, to_ddl
from reelmill.sources.snapshot import Snapshot

NUM_DELIVERIES = 3


class LandingZone:
    """A directory for incoming Parquet files, with one subdirectory per input table."""

    def __init__(
        self, spark: SparkSession, path: str, max_batch_bytes: int = 256 << 30
    ) -> None:
        self.spark = configure_session(spark)
        self.folder = Folder(spark, path)
        self._options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": max_batch_bytes,
        }

    def stream(self, spec: TableSpec) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(spec.columns)).options(
            **self._options
        )
        return reader.parquet(self.folder.make(spec.name))


def build_batch_writer(
    corpus: Corpus,
    name: str,
    stream: DataFrame,
    merge_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls `merge_fn` per micro-batch and checkpoints inside the corpus."""
    checkpoint_path = f"{corpus.path}/streams/{name}"
    return stream.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(merge_fn)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    snapshot: Snapshot,
    arrival_order: Mapping[TableSpec, Column],
    build_writer: Callable[..., DataStreamWriter],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay all rows of the given snapshot tables through a stream in several deliveries.

    The stream stops after each delivery and resumes from its checkpoint for the next.

    Args:
        arrival_order: For each table, a numeric column giving the ascending delivery order.
        build_writer: Builds the writer from one input stream per table.
    """
    landing = LandingZone(snapshot.spark, new_scratch_path(snapshot.spark, "landing"))
    for spec, order_col in arrival_order.items():
        df = snapshot.read(spec)
        quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
        boundaries = (
            df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
        )
        delivery = sum(
            ((order_col > boundary).cast("int") for boundary in boundaries), F.lit(0)
        )
        staging_writer = df.withColumn("delivery", delivery).write.partitionBy(
            "delivery"
        )
        staging_writer.parquet(f"{landing.folder.path}/staged/{spec.name}")

    writer = build_writer(*map(landing.stream, arrival_order))
    for delivery_id in range(num_deliveries):
        for spec in arrival_order:
            if landing.folder.has(
                staged_path := f"staged/{spec.name}/delivery={delivery_id}"
            ):
                landing.folder.move(staged_path, f"{spec.name}/{delivery_id}")
        run_available_now(writer)
