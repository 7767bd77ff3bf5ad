"""Periods that no search covered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.sources.search import body_problem
from moodtide.sources.tables import distinct_events


def search_gaps(pages: DataFrame, raw: DataFrame, hours: int = 24) -> DataFrame:
    """Periods between good search pages that lie more than ``hours`` apart, with the posts stored for them all the same.

    A page covers the ``hours`` before it was fetched. Pages that far apart never fall in one
    period of that length, so only the first and last page of each have to be put in order.
    """
    length = hours * 3600
    good = pages.where(body_problem(F.col("status"), F.col("body")).isNull()).select(F.unix_seconds("fetched_at").alias("at"))
    ends = good.groupBy(F.floor(F.col("at") / length).alias("part")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    before = F.lag("last").over(Window.orderBy("part"))
    gaps = ends.select(before.alias("start"), (F.col("first") - length).alias("finish")).where(F.col("start") < F.col("finish"))
    # both sides meet by part of time, so each post is compared with the gaps of its part only
    at = F.unix_micros("created_at") / 1e6
    posts = distinct_events(raw.where(F.col("source") == "hn"), "created_at").select(at.alias("at"), F.floor(at / length).alias("part"))
    parts = gaps.withColumn("part", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor(F.col("finish") / length))))
    stored = parts.join(posts, "part").where((F.col("at") > F.col("start")) & (F.col("at") <= F.col("finish"))).groupBy("start").agg(
        F.count(F.lit(1)).alias("stored"))
    return gaps.join(stored, "start", "left").select(
        F.timestamp_seconds("start").alias("start"), F.timestamp_seconds("finish").alias("finish"), F.coalesce("stored", F.lit(0)).alias("stored"))
