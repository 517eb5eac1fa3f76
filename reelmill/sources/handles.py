"""Read and write the CSV list of channel handles to track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.sources.schemas import HANDLE_LIST, to_ddl

# Use RFC 4180 quoting and preserve leading and trailing whitespace in handles.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_handles(handles: DataFrame, path: str) -> None:
    """Write (line_no, channel_handle) rows to a new directory as CSV with a header."""
    handles.select(*HANDLE_LIST.columns).write.options(**_CSV_OPTIONS).csv(
        path, quoteAll=True
    )


def read_handles(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the header 'line_no,channel_handle'."""
    reader = spark.read.schema(to_ddl(HANDLE_LIST.columns)).options(**_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )


def read_unnumbered_handles(spark: SparkSession, path: str) -> DataFrame:
    """Read one manually maintained CSV file with a 'channel_handle' column and number its rows."""
    handles_df = spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True)
    return handles_df.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"), "channel_handle"
    )
