"""Queries that apply each operator to a full input table, as functions of (spark, folder)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.llm import chat, mixing, recipe
from reelmill.llm.licenses import scan_licenses
from reelmill.llm.main_text import extract_main_text, train_block_classifier
from reelmill.llm.minhash import find_near_duplicates
from reelmill.llm.nearest import GraphIndex
from reelmill.llm.packing import pack_documents
from reelmill.llm.page_examples import generate_example_pages
from reelmill.llm.quality import select_documents
from reelmill.llm.recipe import read_table
from reelmill.llm.substrings import remove_repeated_substrings
from reelmill.llm.texts import text_or_empty, words
from reelmill.llm.vector_dedup import find_near_duplicate_vectors


def curriculum_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first use."""
    docs = read_table(spark, folder, "documents")
    schedules = mixing.assign_schedules_round_robin(docs, recipe.SCHEDULES)
    plan = mixing.plan_curriculum(docs, schedules, recipe.BUDGET)
    sampled_word_count = (F.col("size") * F.size("positions")).alias("taken")
    ordered = plan.orderBy(F.get("positions", 0).asc_nulls_last(), "row_key")
    return ordered.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_word_count,
        "source",
        "positions",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect license names and notices in each document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute importance weights from the positive labels and flag the sampled documents."""
    docs = read_table(spark, folder, "documents")
    return select_documents(docs, recipe.read_quality_labels(spark, folder)).scores


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return GraphIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), count=5
    )


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(
        pages, train_block_classifier(generate_example_pages(spark))
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edge count, cluster and keep flag at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        read_table(spark, folder, "documents"), recipe.load_vocabulary()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated substrings of 35+ words and hash the remainder."""
    cleaned = remove_repeated_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    cleaned_digest = F.sha2(F.array_join(words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_words", "n_removed", cleaned_digest)


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    parsed = chat.format_conversations(turns).withColumns(
        {
            "turns": chat.parse_turns(F.col("text")),
            "trained": chat.extract_loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        *("valid", "fault"),
    )
