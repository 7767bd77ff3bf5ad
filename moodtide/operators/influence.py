"""Authors ranked by who replies to them, and by who replies to those."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.operators.threads import reply_edges
from moodtide.session import reliable_checkpoint
from moodtide.sources.tables import distinct_events

#: Steps between two looks at the error; each look stores the state.
STEPS = 6


def author_replies(raw: DataFrame) -> DataFrame:
    """(author, target, replies) for every two different authors of whom the first answered the second."""
    authors = distinct_events(raw.where(F.col("author").isNotNull()), "author").select("id", "author")
    answers = reply_edges(raw)
    pairs = answers.join(authors, "id").join(authors.select(F.col("id").alias("parent"), F.col("author").alias("target")), "parent")
    return pairs.where(F.col("author") != F.col("target")).groupBy("author", "target").agg(F.count(F.lit(1)).alias("replies"))


def author_influence(raw: DataFrame, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """``replies_received`` and ``influence`` of every author who wrote or drew a reply.

    Influence is the share of time that a reader spends on an author's posts who goes from
    a reply to the post that it answers with probability ``damping``, and otherwise, or if an
    author answered no one, to any author. It sums to 1.

    The walk's weights are summed by length of path. If the paths of one more step add at
    most ``c`` to anyone, then all longer ones together add at most ``c`` times what an author
    has, as every author starts with 1. So the relative error is known at every step, and
    the sum ends once it is below ``error``.
    """
    replies = reliable_checkpoint(author_replies(raw))
    written = replies.groupBy("author").agg(F.sum("replies").alias("_all"))
    received = replies.groupBy(F.col("target").alias("author")).agg(F.sum("replies").alias("replies_received"))
    authors = reliable_checkpoint(replies.select("author").union(replies.select("target")).distinct())
    # a link to oneself carries an author's total on, so that a step is one join and one sum
    kept = authors.select("author", F.col("author").alias("target"), F.lit(None).cast("double").alias("weight"))
    passed = replies.join(written, "author").select("author", "target", damping * F.col("replies") / F.col("_all"))
    links = reliable_checkpoint(kept.union(passed))
    state = authors.select("author", F.lit(1.0).alias("total"), F.lit(1.0).alias("added"))
    while True:
        for _ in range(STEPS):
            more = F.coalesce(F.sum(F.col("weight") * F.col("added")), F.lit(0.0))
            own = F.sum(F.when(F.col("weight").isNull(), F.col("total")))
            state = state.join(links, "author").groupBy(F.col("target").alias("author")).agg((own + more).alias("total"), more.alias("added"))
        state = reliable_checkpoint(state)
        most, total = state.agg(F.max("added"), F.sum("total")).first()
        # dividing by the sum can double the error
        if most is None or most <= error / 2:
            break
    return state.join(received, "author", "left").select(
        "author", F.coalesce("replies_received", F.lit(0)).alias("replies_received"), (F.col("total") / F.lit(total)).alias("influence"))
