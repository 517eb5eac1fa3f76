"""Finding license notices by an exact set-similarity join, with built-in functions only.

A block of text matches a template if it contains a set percentage of the template's distinct words.
The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008):
words are ordered from rare to common over the whole corpus, and a block is a candidate only if it
has one of a template's rarest words. Length, prefix and positional filters come before the exact
count. None of them loses a match, and no text is shuffled.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.scalars import let
from reelmill.llm.license_templates import PHRASES, TEMPLATES
from reelmill.llm.texts import text_or_empty
from reelmill.operators.rows import evaluate_once

LabelledTexts = Sequence[tuple[str, str]]

# Words are made of ASCII letters and digits and of everything beyond ASCII. The separators are
# listed singly, because Java looks those up in one table but tests ranges one after another.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# A block ends with a line that closes a sentence or is blank, so wrapped notices stay whole.
_BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*\n"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# The templates are broadcast, so they may not have more words than this in all.
_MAX_TEMPLATE_WORDS = 100_000

# A pattern tries its words one after another, so for many it is cheaper to split the text.
_MAX_PATTERN_WORDS = 100


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    percent: int = 90,
) -> DataFrame:
    """Label each document by the phrases that it has and the templates that its blocks match.

    Templates match in any case, and phrases in any case of A-Z. A null text is empty. Every row
    gets its own result, whether its id is null or repeated. Other columns are ignored.

    Returns:
        One row per input row: `doc_id`, `n_words`; for the phrases their places `n_base`, the
        `first_word` and `last_word` at which one starts and the `base_labels`; the `labels` of
        phrases and templates; and as `score` the highest containment of a matched template, or 0.
        Labels are distinct, sorted and joined by commas.
    """
    matched = (
        find_matching_blocks(docs, templates, percent)
        .groupBy(
            F.col("doc_id").alias("matched_id"),
            F.col("text_hash").alias("matched_hash"),
        )
        .agg(F.collect_set("label").alias("found"), F.max("containment").alias("score"))
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    n_words = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("long").alias("n_words")
    scanned = evaluate_once(
        texts, "places", _find_phrase_positions(F.col("text"), phrases)
    ).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        n_words,
        "places.start",
        "places.label",
    )
    same_row = F.expr("doc_id <=> matched_id and text_hash = matched_hash")
    return scanned.join(matched, same_row, "left").select(
        "doc_id",
        "n_words",
        F.size("start").cast("long").alias("n_base"),
        F.array_min("start").alias("first_word"),
        F.array_max("start").alias("last_word"),
        _join_labels(F.col("label")).alias("base_labels"),
        _join_labels(F.concat("label", F.coalesce("found", F.array()))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame, templates: LabelledTexts = TEMPLATES, percent: int = 90
) -> DataFrame:
    """Every pair of a block and a template of whose distinct words it contains `percent` or more.

    Gives `doc_id`, a `text_hash` that tells rows of one id apart, the `block` by number and its
    text as `notice`, the `template` by number, its `label`, and the `containment` from 0 to 1.
    """
    sets = [set(re.findall(_WORD_PATTERN, wording.lower())) for _, wording in templates]
    if not (0 < percent <= 100 and sets and all(sets)):
        raise ValueError(
            "percent must be from 1 to 100, and every template needs a word"
        )
    if sum(map(len, sets)) > _MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates may have {_MAX_TEMPLATE_WORDS} words in all")
    ordered = _sort_words_by_frequency(docs, set().union(*sets))
    prefixes, described, prefix_words = _build_prefix_index(
        docs, templates, sets, ordered, percent
    )

    blocks = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    blocks = blocks.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", _BLOCK_END_PATTERN)).alias("block", "notice"),
    )
    blocks = blocks.filter(_might_contain_any(F.lower("notice"), prefix_words))
    probes = evaluate_once(blocks, "words", F.array_distinct(_words(F.lower("notice"))))
    hits = probes.withColumn("word", F.explode("words")).join(
        F.broadcast(prefixes), "word"
    )

    # Words that no template has cannot add to an overlap, so they are left out of the order.
    ranked = evaluate_once(hits, "ranked", F.array_intersect(F.lit(ordered), "words"))
    pairs = ranked.join(F.broadcast(described), "template")
    needed = F.col("needed")
    place = F.array_position("ranked", F.col("word")) - 1
    long_enough = F.size("ranked") >= needed
    # At the first common word, what follows in both sets bounds the overlap. This also confines
    # the word to the block's own prefix, and yields each pair once.
    enough_follows = (
        F.least(F.size("ranked") - place, F.size("wanted") - F.col("place")) >= needed
    )
    is_first = ~F.arrays_overlap(F.slice("wanted", 1, F.col("place")), "ranked")
    overlap = F.size(F.array_intersect("wanted", "ranked"))
    return pairs.filter(
        long_enough & enough_follows & is_first & (overlap >= needed)
    ).select(
        *("doc_id", "text_hash", "block", "notice", "template", "label"),
        (overlap / F.size("wanted")).alias("containment"),
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _might_contain_any(text: Column, words: set[str]) -> Column:
    """False only if the text has none of the `words`, which is found out without splitting it."""
    if len(words) > _MAX_PATTERN_WORDS:
        return F.lit(True)
    initials = "".join(sorted({word[0] for word in words}))
    pattern = (
        f"[{_SEPARATORS}](?=[{initials}])(?:{'|'.join(sorted(words))})[{_SEPARATORS}]"
    )
    return F.concat(F.lit(" "), text, F.lit(" ")).rlike(pattern)


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _sort_words_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words, ordered by how often they occur in all documents."""
    used = docs.select(F.explode_outer(_words(F.lower("text"))).alias("word"))
    counts = dict(
        used.filter(F.col("word").isin(vocabulary)).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    docs: DataFrame,
    templates: LabelledTexts,
    sets: list[set[str]],
    ordered: list[str],
    percent: int,
) -> tuple[DataFrame, DataFrame, set[str]]:
    """Each template's prefix `word` by `place`; and its `label`, `wanted` and `needed` words.

    The third result holds the words of all prefixes.
    """
    ranks = {word: rank for rank, word in enumerate(ordered)}
    prefixes, described = [], []
    for number, ((label, _), words) in enumerate(zip(templates, sets)):
        wanted = sorted(words, key=ranks.get)
        needed = -(-len(words) * percent // 100)
        described.append(
            {"template": number, "label": label, "wanted": wanted, "needed": needed}
        )
        for place, word in enumerate(wanted[: len(wanted) - needed + 1]):
            prefixes.append({"template": number, "word": word, "place": place})
    frames = (pa.Table.from_pylist(rows) for rows in (prefixes, described))
    return *map(docs.sparkSession.createDataFrame, frames), {
        row["word"] for row in prefixes
    }


def _find_phrase_positions(text: Column, phrases: LabelledTexts) -> Column:
    """The (start, label) of every place where the words of a phrase stand in a row."""
    nowhere = F.array().cast("array<struct<start bigint, label string>>")
    sought = [
        (label, re.findall(_WORD_PATTERN, said.translate(_LOWER_CASE)))
        for label, said in phrases
    ]
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)

    def places(words: Column, label: str, phrase: list[str]) -> Column:
        def place(word: Column, start: Column) -> Column:
            here = (word == phrase[0]) & (
                F.slice(words, start + 1, len(phrase)) == F.lit(phrase)
            )
            return F.when(
                here,
                F.struct(
                    start.cast("long").alias("start"), F.lit(label).alias("label")
                ),
            )

        return F.array_compact(F.transform(words, place))

    def all_places(words: Column) -> Column:
        return F.concat(
            nowhere, *(places(words, label, phrase) for label, phrase in sought)
        )

    anywhere = "|".join(f"[{_SEPARATORS}]+".join(phrase) for _, phrase in sought)
    has_any = text.rlike(f"(?i){anywhere}")
    return F.when(has_any, let(_words(lowered), all_places)).otherwise(nowhere)
