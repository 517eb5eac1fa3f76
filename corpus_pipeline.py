"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and consumes the previous stage's full output. All but the
last preserve the document schema. Run it as `corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm import mixing, recipe
from reelmill.llm.minhash import drop_near_duplicates
from reelmill.llm.packing import PackingConfig, pack_documents, file_row_order
from reelmill.llm.quality import select_documents
from reelmill.llm.substrings import remove_repeated_substrings
from reelmill.llm.texts import unwrap_rows
from reelmill.session import build_session, configure_session, new_scratch_path
from reelmill.sources.files import Folder

# Number of curriculum phases in the packed output.
_CURRICULUM_PHASES = 16


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality."""
    return docs.filter(
        select_documents(docs, recipe.read_quality_labels(spark, sf_dir)).is_kept
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that lose all their words as a result."""
    configure_session(spark)
    row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = remove_repeated_substrings(docs.select("doc_id", "text", row_struct))
    retained = cleaned.filter("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unwrap_rows(retained, text=F.col("text"), n_chars=n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in training order."""
    configure_session(spark)
    return mixing.mix(
        docs, mixing.assign_schedules_round_robin(docs, recipe.SCHEDULES), recipe.BUDGET
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixture and split it into segments of full sequences, preserving order."""
    configure_session(spark)
    config = PackingConfig(phases=_CURRICULUM_PHASES)
    return pack_documents(docs, recipe.load_vocabulary(), config, file_row_order())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Each stage is written as Parquet to a subfolder of `output`, which defaults to a new path in
    shared scratch storage. Completed stages are skipped, so an interrupted run can be resumed.
    """
    output_dir = Folder(spark, output or new_scratch_path(spark, "pipeline"))
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir.path}/{name}"
        if not output_dir.has(name):
            temp_name = f"_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir.path}/{temp_name}")
            output_dir.move(temp_name, name)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one subfolder per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
