"""Split a video queue into batches so that an interrupted run keeps its completed work."""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.ordered import with_running_total
from reelmill.operators.rows import CountedRows
from reelmill.session import new_scratch_path

# Cap the batch size because a batch's video ids may be broadcast.
MAX_VIDEOS_PER_BATCH = 500_000


class Part(NamedTuple):
    """A batch of `rows`, with its 1-based `number` and the `total` number of batches."""

    number: int
    total: int
    rows: DataFrame


def split_into_batches(queue: CountedRows, least: int = 1) -> Iterator[Part]:
    """Range-partition rows by their unique `video_id` into `least` or more equal-sized batches."""
    num_batches = max(least, math.ceil(queue.count / MAX_VIDEOS_PER_BATCH))
    if num_batches == 1:
        yield Part(1, 1, queue.rows)
        return
    spark, df = queue.rows.sparkSession, queue.rows
    ranked = with_running_total(df.select("video_id"), [], ["video_id"], F.lit(1))
    batch_assignments = ranked.selectExpr(
        "video_id", f"int(total_before * {num_batches} div total) + 1 as part"
    )
    # Spark greatly underestimates the size of parsed rows and would broadcast the whole queue.
    batched = df.join(batch_assignments.hint("shuffle_hash"), "video_id")
    scratch_path = new_scratch_path(spark, "parts")
    batched.hint("rebalance", "part").write.partitionBy("part").parquet(scratch_path)
    staged = spark.read.schema(batched.schema).parquet(scratch_path)
    for batch_number in range(1, num_batches + 1):
        yield Part(
            batch_number,
            num_batches,
            staged.filter(F.col("part") == batch_number).drop("part"),
        )
