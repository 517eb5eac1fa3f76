"""Spark session settings and the shared folder that holds intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Required for correct results or skew handling. All can be set on a running session.
REQUIRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session. Payloads and vectors are CPU-intensive per stored
# byte, so even modest files are worth splitting across all cores. Small Arrow batches let Python
# process one batch while the JVM prepares the next.
DEFAULT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Used when the library starts the session itself. A stream plans the same few hundred operators
# for every micro-batch, which exceeds Spark's default codegen cache size.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the spark-submit value is used."""
    builder = SparkSession.builder.appName("reelmill")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required and default settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be set except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="reelmill-")
        # Safe to delete on exit: this process owns both the folder and the local session.
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(df.observe(observation, *metric_columns)), observation.get


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent steps concurrently so that a small step does not leave the cluster idle.

    Waits for all steps to finish before returning their results or raising the first error.
    """

    def run_step(step: Callable[[], Any]) -> Any:
        return step()

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_step), step)
            for step in steps
        ]
    return tuple(future.result() for future in futures)
