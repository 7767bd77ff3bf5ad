"""Whether a post's mood carries over to those who answer it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.labels import sentiment_label
from moodtide.operators.threads import reply_edges
from moodtide.session import reliable_checkpoint


def last_before(scored: DataFrame) -> DataFrame:
    """For each author and instant with a post, the author's last post at an earlier instant.

    Takes (author, created_at, id, compound) and returns (author, created_at, prior), of
    several posts at one instant the one with the smallest id. An author's posts are
    searched hour by hour, and only the last post of each hour is carried on to the next,
    so no task holds all posts of a busy author.
    """
    hour = F.date_trunc("hour", "created_at").alias("hour")
    posts = scored.where(F.col("author").isNotNull()).groupBy("author", "created_at", hour).agg(
        F.min_by(F.struct("id", "compound"), "id").alias("post"))
    posts = reliable_checkpoint(posts)
    last = posts.groupBy("author", "hour").agg(F.max_by("post", "created_at").alias("last"))
    carried = last.select("author", "hour", F.lag("last").over(Window.partitionBy("author").orderBy("hour")).alias("carried"))
    within = F.lag("post").over(Window.partitionBy("author", "hour").orderBy("created_at"))
    return posts.withColumn("within", within).join(carried, ["author", "hour"]).select("author", "created_at", F.coalesce("within", "carried").alias("prior"))


def reply_mood(raw: DataFrame, messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Each scored reply with its author's last score before it and the score of the post it answers."""
    scored = messages.select("id", "author", "created_at").join(sentiment.where(F.col("compound").isNotNull()).select("id", "compound"), "id")
    scored = reliable_checkpoint(scored)
    replies = scored.join(reply_edges(raw), "id")
    parents = scored.select(F.col("id").alias("parent"), F.col("compound").alias("parent_compound"))
    found = replies.join(last_before(scored), ["author", "created_at"], "left").join(parents, "parent", "left")
    return found.select("id", "compound", F.col("prior.id").alias("prior_id"), (F.col("compound") - F.col("prior.compound")).alias("change"), "parent_compound")


def mood_by_parent(replies: DataFrame) -> DataFrame:
    """How much authors' scores changed, on average, when they answered posts of each label."""
    return replies.where(F.col("change").isNotNull() & F.col("parent_compound").isNotNull()).groupBy(
        sentiment_label("parent_compound").alias("parent_label")).agg(F.count(F.lit(1)).alias("replies"), F.avg("change").alias("mean_change"))
