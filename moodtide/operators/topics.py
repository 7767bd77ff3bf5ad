"""Messages grouped by their wording."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.text import tokens
from moodtide.session import reliable_checkpoint

#: Places that tokens are hashed to, for each different token and at most; the driver holds one centre of this length for each topic.
ROOM, FEATURES = 16, 1 << 18


def message_topics(messages: DataFrame, topics: int = 10, seed: int = 1) -> DataFrame:
    """The topic, from 0, of every message; null if it holds no token that tells messages apart.

    Messages are compared by the angle between their token counts, in which rare tokens
    weigh more (TF-IDF), and grouped by k-means. Messages with equal texts have equal
    topics. The numbers carry no meaning.
    """
    rows = reliable_checkpoint(messages.select("id", tokens("text_clean").alias("words")))
    n = rows.count()
    used = reliable_checkpoint(rows.select(F.explode(F.array_distinct("words")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("docs")))
    # what every message holds tells nothing; there are no more such tokens than the shortest message has
    everywhere = F.array(*[F.lit(r.token) for r in used.where(F.col("docs") == n).collect()]).cast("array<string>")
    some = rows.where(F.size(F.array_except("words", everywhere)) > 0)
    if some.isEmpty():
        return rows.select("id", F.lit(None).cast("int").alias("topic"))
    room = min(FEATURES, 1 << (ROOM * used.count()).bit_length())
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=room).transform(some)
    docs = np.array(IDF(inputCol="counts", outputCol="_").fit(counts).docFreq, np.float64)
    weights = np.maximum(np.log(n / np.maximum(docs, 1)), 1e-9)  # never a vector of zeros, which has no angle
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="features").transform(counts)
    found = KMeans(k=topics, distanceMeasure="cosine", maxIter=60, tol=1e-6, seed=seed).fit(scaled).transform(scaled)
    return rows.select("id").join(found.select("id", F.col("prediction").alias("topic")), "id", "left")


def typical_tokens(messages: DataFrame, topics: DataFrame, n: int = 10) -> DataFrame:
    """The tokens that set each topic apart: those with most weight in its messages against all messages."""
    words = messages.select("id", F.explode(F.array_distinct(tokens("text_clean"))).alias("token"))
    held = words.join(topics.where(F.col("topic").isNotNull()), "id").groupBy("topic", "token").agg(F.count(F.lit(1)).alias("docs"))
    every = held.groupBy("token").agg(F.sum("docs").alias("all"))
    sizes = topics.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # how many more messages hold the token than would if all topics used it alike, in standard deviations
    expected = F.col("all") * F.col("size") / F.lit(total)
    weighed = held.join(every, "token").join(F.broadcast(sizes), "topic").withColumn("weight", (F.col("docs") - expected) / F.sqrt(expected))
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "token")
    return weighed.select("topic", F.row_number().over(order).alias("rank"), "token", "docs").where(F.col("rank") <= n)
