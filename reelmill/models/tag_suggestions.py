"""Suggest video tags from feature-tag co-occurrence.

A video's features (`cues`) are its channel and the words in its title, description and transcript.
Each feature votes for a tag based on how far it raises the tag's probability above its prior. The
most common tags serve as a fallback.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.text import clean_tags, tokenize_for_search
from reelmill.models.storage import report_score
from reelmill.operators.rows import join_skewed, top_n_per_key
from reelmill.session import checkpoint, checkpoint_with_metrics, run_in_parallel
from reelmill.sources.corpus import Corpus

TAG_VOTES = "tag_model"
TAG_USES = "tag_model_uses"
SUGGESTIONS = 3

# Pseudo-count of videos without the tag, which down-weights rare features.
_SMOOTHING = 4
# Smaller gains are noise. Dropping them also keeps common words out of the model.
_MIN_GAIN = 0.07
# Votes are scaled to integers so that their sums, and therefore ties, do not depend on row order.
_VOTE_SCALE = 1_000_000


def build_examples(videos: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return the distinct features (`cues`) and cleaned `tags` of videos with an upload date."""
    dated = videos.filter(F.col("upload_date").isNotNull())
    words = tokenize_for_search(F.concat_ws(" ", "title", "description", "full_text"))
    channel = F.concat_ws(":", F.lit("channel"), F.coalesce("channel_id", F.lit("")))
    return dated.join(
        transcripts.select("video_id", "full_text"), "video_id", "left"
    ).select(
        "video_id",
        "upload_date",
        F.array_append(F.array_distinct(words), channel).alias("cues"),
        clean_tags("tags").alias("tags"),
    )


def train(corpus: Corpus, train_df: DataFrame) -> None:
    """Count features and tags in `build_examples` output, and write the votes and tag counts."""
    tagged = train_df.filter(F.size("tags") > 0)
    tag_rows = tagged.withColumn("tag", F.explode("tags"))
    tag_counts = tag_rows.groupBy("tag").agg(F.count("*").alias("uses"))
    saved_tag_counts, num_videos = run_in_parallel(
        corpus.spark,
        lambda: corpus.publish(TAG_USES, ["tag"], tag_counts),
        tagged.count,
    )
    feature_rows = tagged.select(F.explode("cues").alias("cue"))
    feature_counts = feature_rows.groupBy("cue").agg(F.count("*").alias("seen"))
    cooccurrences = (
        tag_rows.select("tag", F.explode("cues").alias("cue"))
        .groupBy("cue", "tag")
        .count()
    )

    probability = F.col("count") / (F.col("seen") + _SMOOTHING)
    gain = probability - F.col("uses") / max(num_videos, 1)
    votes = (
        join_skewed(cooccurrences, feature_counts, ["cue"], "inner")
        .filter(probability >= _MIN_GAIN)
        .join(saved_tag_counts.rows, "tag")
        .filter(gain >= _MIN_GAIN)
        .select("cue", "tag", F.ceil(gain * gain * _VOTE_SCALE).alias("vote"))
    )
    corpus.publish(TAG_VOTES, ["cue", "tag"], votes)


def get_most_common_tags(corpus: Corpus, count: int = SUGGESTIONS) -> list[str]:
    """Return the most common tags in the training data, in descending order of frequency."""
    return [
        row.tag
        for row in corpus.read(TAG_USES).orderBy(F.desc("uses"), "tag").take(count)
    ]


def suggest_tags(
    corpus: Corpus, examples: DataFrame, count: int = SUGGESTIONS
) -> DataFrame:
    """Return the saved model's top tags for each `build_examples` row, ignoring existing tags."""
    features = examples.select("video_id", F.explode("cues").alias("cue"))
    votes = features.join(corpus.read(TAG_VOTES), "cue").drop("cue")
    common_tags = F.lit(get_most_common_tags(corpus, count)[::-1]).cast("array<string>")
    fallbacks = examples.select(
        "video_id", F.posexplode(common_tags).alias("vote", "tag")
    )
    totals = (
        votes.unionByName(fallbacks)
        .groupBy("video_id", "tag")
        .agg(F.sum("vote").alias("votes"))
    )
    top_tags = top_n_per_key(totals, ["video_id"], [F.desc("votes"), "tag"], count)
    return top_tags.select("video_id", "rank", "tag")


def backtest(
    corpus: Corpus, videos: DataFrame, transcripts: DataFrame, cutoff: date
) -> DataFrame:
    """Train on uploads before `cutoff`, suggest tags for the rest, and record the hit rate."""
    examples = checkpoint(build_examples(videos, transcripts))
    before_cutoff = F.col("upload_date") < F.lit(cutoff)
    train(corpus, examples.filter(before_cutoff))
    test_df = examples.filter(~before_cutoff)

    common_tags = F.lit(get_most_common_tags(corpus)).cast("array<string>")
    is_hit = F.array_contains("tags", F.col("tag"))
    is_baseline_hit = F.array_contains("tags", F.get(common_tags, F.col("rank") - 1))
    suggestions, metrics = checkpoint_with_metrics(
        suggest_tags(corpus, test_df).join(
            test_df.select("video_id", "tags"), "video_id"
        ),
        held_out=F.count("*"),
        score=F.avg(is_hit.cast("int")),
        baseline=F.avg(is_baseline_hit.cast("int")),
    )
    report_score(corpus, TAG_VOTES, "hit_rate", **metrics)
    return suggestions.select("video_id", "rank", "tag", is_hit.alias("is_own_tag"))
