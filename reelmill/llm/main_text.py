"""Extract the main text from web pages.

Based on Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010). Each page
is parsed into a flat list of text blocks, and a decision tree classifies each block using the word
count and link density of the block and its two neighbours, plus a few structural features from the
surrounding markup. All processing is row-wise, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.llm.decision_tree import Tree, fit_tree, predict
from reelmill.llm.html_blocks import BLOCK_SCHEMA, extract_text_blocks
from reelmill.operators.batches import arrow_schema

_SHALLOW_FEATURES = ("words", "link_density")
_STRUCTURAL_FEATURES = ("in_furniture", "in_article", "group_share", "heading", "prose")


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (one block per line) and `n_chars`.

    The text is empty if `html` is null or empty, or if the page has no main content blocks. Rows
    are processed independently, regardless of id or length. Other columns are ignored.
    """
    blocks = F.col("blocks")
    main_blocks = F.filter(
        blocks, lambda _, index: predict(tree, _block_features(blocks, index))
    )
    parsed = pages.select("page_id", "url", _blocks(F.col("html")).alias("blocks"))
    texts = parsed.select(
        "page_id", "url", F.array_join(main_blocks.text, "\n").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def labelled_blocks(examples: DataFrame) -> DataFrame:
    """Explode rows of `html` and `main_text` into per-block features and an `is_main` label."""
    parsed = examples.select(_blocks(F.col("html")).alias("blocks"), "main_text")
    blocks = F.col("blocks")
    main_lines = F.split(F.coalesce("main_text", F.lit("")), "\n")

    def label_block(block: Column, index: Column) -> Column:
        features = (
            value.alias(name) for name, value in _block_features(blocks, index).items()
        )
        return F.struct(
            *features, F.array_contains(main_lines, block.text).alias("is_main")
        )

    return parsed.select(F.inline(F.transform(blocks, label_block)))


def train_block_classifier(
    examples: DataFrame, max_pages: int = 2000, max_depth: int = 8, min_leaf: int = 10
) -> Tree:
    """Fit a decision tree on the blocks of up to `max_pages` labelled pages, sampled by hash."""
    sample = examples.orderBy(F.xxhash64("html")).limit(max_pages)
    table = labelled_blocks(sample).toArrow()
    features = {name: table[name].to_numpy() for name in table.column_names}
    labels = features.pop("is_main")
    return fit_tree(features, labels, max_depth, min_leaf)


def _blocks(html: Column) -> Column:
    arrow_type = arrow_schema(f"blocks array<{BLOCK_SCHEMA}>").field("blocks").type

    @F.arrow_udf(f"array<{BLOCK_SCHEMA}>")
    def parse_html(batch: pa.Array) -> pa.Array:
        raw_pages = batch.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [extract_text_blocks(page.decode(errors="replace")) for page in raw_pages],
            arrow_type,
        )

    return parse_html(html)


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return the features of the block at `index`. A missing neighbour's features default to 0."""
    features = {
        name: F.get(blocks, index)[name]
        for name in _STRUCTURAL_FEATURES + _SHALLOW_FEATURES
    }
    for prefix, offset in (("previous", -1), ("next", 1)):
        for name in _SHALLOW_FEATURES:
            features[f"{prefix}_{name}"] = F.coalesce(
                F.get(blocks, index + offset)[name], F.lit(0)
            )
    return features
