"""Materialization of intermediate operator results as Parquet tables in shared storage.

Like a checkpoint, a staged table survives executor loss. It is also compressed and lets downstream
steps benefit from column pruning.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmill.session import new_scratch_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into a table, which is retained because lazy results read it later."""
    return _write(rows, new_scratch_path(rows.sparkSession, "result"))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    staging_dir = new_scratch_path(spark, "steps")
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(staging_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield lambda rows: _write(rows, f"{staging_dir}/{uuid.uuid4().hex}")
    finally:
        # The recursive delete only affects the uniquely named directory created above.
        fs.delete(path, True)


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, having Spark clean up upstream shuffle files immediately."""
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(path)
