"""JSON Lines archive of raw responses, partitioned as 'source=<log>/landing_day=<day>'."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.scalars import utc_date
from reelmill.operators.rows import union
from reelmill.sources.files import Folder
from reelmill.sources.schemas import (
    CHANNEL_RESPONSES,
    PLAYLIST_PAGES,
    VIDEO_INFOS,
    TableSpec,
    to_ddl,
)

ARCHIVED_LOGS = (CHANNEL_RESPONSES, PLAYLIST_PAGES, VIDEO_INFOS)

_LANDING_TIME_COLUMNS = {
    CHANNEL_RESPONSES.name: "fetched_at",
    PLAYLIST_PAGES.name: "listed_at",
    VIDEO_INFOS.name: "fetched_at",
}
# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Archive:
    """Append-only, deduplicated archive of the response logs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def add(self, logs: Sequence[tuple[TableSpec, DataFrame]]) -> None:
        """Append the rows that are not already archived.

        Writes are append-only and idempotent. Rerunning a day, including after a failure, adds only
        its missing rows and does not read or modify other days' partitions.
        """
        new_rows = union([self._missing(spec, df) for spec, df in logs])
        new_rows.hint("rebalance", "source", "landing_day").write.options(
            **_JSON_OPTIONS
        ).partitionBy("source", "landing_day").json(
            self._folder.path, mode="append", ignoreNullFields=True
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the archived rows of one log, including the `landing_day` partition column."""
        reader = self.spark.read.schema(to_ddl(spec.columns | {"landing_day": "date"}))
        path = self._folder.make(f"source={spec.name}")
        return reader.options(**_JSON_OPTIONS).json(path, mode="FAILFAST")

    def summary(self) -> DataFrame:
        """Return response counts, body sizes and id ranges per source and landing day."""
        responses = union(
            [
                self.read(spec).select(
                    F.lit(spec.name).alias("source"),
                    "landing_day",
                    F.col(spec.key[0]).alias("id"),
                    "body",
                )
                for spec in ARCHIVED_LOGS
            ]
        )
        return responses.groupBy("source", "landing_day").agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("body").isNull()).alias("null_bodies"),
            F.sum(F.zeroifnull(F.octet_length("body"))).alias("body_bytes"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )

    def _missing(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        key_columns = ["landing_day", *spec.key]
        incoming = df.withColumn(
            "landing_day", utc_date(_LANDING_TIME_COLUMNS[spec.name])
        )
        if self._folder.has(f"source={spec.name}"):
            landing_days = incoming.agg(F.collect_set("landing_day")).first()[0]
            archived = self.read(spec).filter(F.col("landing_day").isin(landing_days))
            incoming = incoming.join(archived, key_columns, "left_anti")
        return incoming.dropDuplicates(key_columns).withColumn(
            "source", F.lit(spec.name)
        )
