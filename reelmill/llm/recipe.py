"""Input readers and configuration shared by the queries and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm.mixing import Budget
from reelmill.llm.tokens import Vocabulary
from reelmill.session import configure_session

# Source weights at the start and end of training, averaging 5, 2 and 1. Weight shifts from the
# lowest-weighted sources to the highest-weighted ones.
SCHEDULES = ((4.5, 5.5), (2.0, 2.0), (1.5, 0.5))

BUDGET = Budget(volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table '<name>.parquet' from `folder`."""
    return configure_session(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document labels, setting `good` to true where `quality` is 1."""
    is_good = F.col("quality") == 1
    return read_table(spark, folder, "labels").select("doc_id", is_good.alias("good"))


def load_vocabulary(tokenizer_folder: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary, with id 1 as the end-of-document token."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=1, folder=tokenizer_folder)
