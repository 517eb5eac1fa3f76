"""Predict view counts with a ridge regression on log(1 + views).

The features are the channel's subscriber count and the video's age, duration, tag count and
description length. A video's own views, likes and comments are never used as features.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.models.storage import report_score
from reelmill.plans.engagement import age_days, has_known_views, with_subscribers
from reelmill.session import checkpoint
from reelmill.sources.corpus import Corpus, create_literal_df
from reelmill.sources.schemas import TableSpec

VIEW_MODEL = TableSpec(
    "view_count_model", ("feature",), {"feature": "string", "weight": "double"}
)

_INTERCEPT = "intercept"
_RIDGE_PENALTY = 0.02


def _feature_columns() -> dict[str, Column]:
    """Return the log of each raw feature, plus an indicator for null or non-positive values."""
    raw_features = {
        "subscribers": F.col("subscribers"),
        "age": age_days(),
        "duration": F.col("duration_seconds"),
        "tags": F.array_size("tags"),
        "description": F.length("description"),
    }
    features = {}
    for name, value in raw_features.items():
        features[f"log_{name}"] = F.when(value > 0, F.log(value)).otherwise(0.0)
        features[f"no_{name}"] = F.when(value > 0, 0.0).otherwise(1.0)
    return features


def build_examples(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return features and log views (`actual`) for videos with an upload date and known views."""
    labelled_videos = videos.filter(
        F.col("upload_date").isNotNull() & has_known_views()
    )
    return with_subscribers(labelled_videos, channels).select(
        "video_id",
        "upload_date",
        F.log1p("view_count").alias("actual"),
        *(value.alias(name) for name, value in _feature_columns().items()),
    )


def train(corpus: Corpus, train_df: DataFrame) -> None:
    """Fit on `build_examples` output and save the weights. With no rows, the model predicts 0."""
    weights = [(_INTERCEPT, 0.0)]
    if not train_df.isEmpty():
        feature_names = list(_feature_columns())
        assembled = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(train_df)
        model = LinearRegression(
            labelCol="actual", regParam=_RIDGE_PENALTY, solver="normal"
        ).fit(assembled)
        weights = [
            (_INTERCEPT, model.intercept),
            *zip(feature_names, map(float, model.coefficients)),
        ]
    corpus.table(VIEW_MODEL).replace(
        create_literal_df(corpus.spark, VIEW_MODEL, weights)
    )


def predict(corpus: Corpus, examples: DataFrame) -> DataFrame:
    """Score `build_examples` output with the saved model; `surprise` is actual minus predicted."""
    weights = dict(corpus.table(VIEW_MODEL).read().collect())
    intercept = F.lit(weights.pop(_INTERCEPT))
    predicted = sum(
        (F.col(name) * weight for name, weight in sorted(weights.items())), intercept
    )
    scored = examples.select("video_id", "actual", predicted.alias("predicted"))
    return scored.withColumn("surprise", F.col("actual") - F.col("predicted"))


def backtest(
    corpus: Corpus, videos: DataFrame, channels: DataFrame, cutoff: date
) -> DataFrame:
    """Train on uploads before `cutoff`, predict on the rest, and record the RMSE."""
    examples = checkpoint(build_examples(videos, channels))
    before_cutoff = F.col("upload_date") < F.lit(cutoff)
    train(corpus, examples.filter(before_cutoff))
    predictions = predict(corpus, examples.filter(~before_cutoff))
    training_mean = (
        examples.filter(before_cutoff).agg(F.avg("actual")).first()[0] or 0.0
    )
    errors = (F.col("surprise"), F.col("actual") - training_mean)
    metrics = predictions.agg(
        F.count("*"), *(F.sqrt(F.avg(error**2)) for error in errors)
    ).first()
    report_score(corpus, VIEW_MODEL.name, "root_mean_square_error", *metrics)
    return predictions
