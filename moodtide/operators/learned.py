"""A sentiment classifier learned from stored labels, and samples for labelling by hand."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.text import tokens
from moodtide.session import reliable_checkpoint

LABELS = ["negative", "neutral", "positive"]
FOLDS = 3
#: Places that tokens are hashed to.
FEATURES = 1 << 16


def labelled_messages(messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    """All messages (id, text_clean) with their stored label; null if they have none of the three."""
    known = sentiment.where(F.col("label").isin(LABELS)).select("id", F.col("label").alias("stored"))
    return messages.select("id", "text_clean").join(known, "id", "left")


def train_sentiment(labelled: DataFrame) -> PipelineModel | None:
    """Fit a classifier on rows with ``words`` and ``stored``; None if there are none.

    The model can be saved with ``write().save(path)`` and labels messages with ``predict_sentiment``.
    """
    if labelled.isEmpty():
        return None
    place = F.array_position(F.array(*map(F.lit, LABELS)), F.col("stored")) - 1
    learner = LogisticRegression(featuresCol="features", labelCol="target", regParam=0.001, maxIter=25, family="multinomial")
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES)
    return Pipeline(stages=[counts, learner]).fit(labelled.select("words", place.cast("double").alias("target")))


def with_words(messages: DataFrame) -> DataFrame:
    return messages.withColumn("words", tokens("text_clean"))


def predict_sentiment(messages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted ``label`` to rows with ``words``; null without a model."""
    if model is None:
        return messages.withColumn("label", F.lit(None).cast("string"))
    found = model.transform(messages)
    return found.select(*messages.columns, F.get(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int")).alias("label"))


def learned_sentiment(labelled: DataFrame, model_path: str) -> DataFrame:
    """Label every message (id, text_clean, stored) by a classifier that was not told its stored label.

    Labelled messages fall into folds by text, and each fold is labelled by a model that was
    trained on the others. The rest are labelled by a model trained on all, which is saved
    under ``<model_path>/model``. ``<model_path>/accuracy`` holds the report on the folds.
    """
    rows = reliable_checkpoint(with_words(labelled).withColumn("fold", F.when(
        F.col("stored").isNotNull(), F.pmod(F.xxhash64("text_clean"), F.lit(FOLDS)))))
    known = rows.where(F.col("stored").isNotNull())
    final = train_sentiment(known)
    if final is not None:
        final.write().save(f"{model_path}/model")
    found = predict_sentiment(rows.where(F.col("fold").isNull()), final)
    for fold in range(FOLDS):
        found = found.unionByName(predict_sentiment(rows.where(F.col("fold") == fold), train_sentiment(known.where(F.col("fold") != fold))))
    found = reliable_checkpoint(found.select("id", "label", "stored"))
    accuracy_by_label(found).write.parquet(f"{model_path}/accuracy")
    return found.select("id", "label", F.col("stored").isNotNull().alias("held_out"))


def accuracy_by_label(predicted: DataFrame) -> DataFrame:
    """Per stored label, how many messages have it and how many of these were given it."""
    right = F.count_if(F.col("label") == F.col("stored"))
    return predicted.where(F.col("stored").isNotNull()).groupBy("stored").agg(
        F.count(F.lit(1)).alias("messages"), right.alias("right"), (right / F.count(F.lit(1))).alias("accuracy"))


def review_sample(labelled: DataFrame, per_label: int = 200, seed: int = 1) -> DataFrame:
    """Messages to label by hand: up to ``per_label`` of each stored label, drawn by a hash of their ids.

    ``weight`` says how many messages each drawn one stands for. The draw depends on
    nothing but the ids, so it is the same however the table is stored.
    """
    known = labelled.where(F.col("stored").isNotNull())
    order = Window.partitionBy("stored").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    drawn = known.select("id", "stored", F.row_number().over(order).alias("place")).where(F.col("place") <= per_label).select("id")
    totals = known.groupBy("stored").agg(F.count(F.lit(1)).alias("n"))
    return known.join(F.broadcast(drawn), "id").join(F.broadcast(totals), "stored").select(
        "id", "text_clean", F.col("stored").alias("label"), (F.col("n") / F.least("n", F.lit(per_label))).alias("weight"))
