"""Reply chains of search posts: depth and root by pointer jumping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.session import reliable_checkpoint
from moodtide.sources.tables import distinct_events

#: Rounds whose results are kept apart; more would make plans long.
PARTS = 6


def reply_edges(raw: DataFrame) -> DataFrame:
    """(id, parent) for every search post that answers a stored post.

    Posts without a parent never reach the join, where they would all share one task.
    """
    posts = distinct_events(raw.where(F.col("source") == "hn"), "meta")
    edges = posts.select("id", F.concat(F.lit("hn_"), F.get_json_object("meta", "$.parent_id")).alias("parent"))
    return edges.where(F.col("parent").isNotNull()).join(posts.select(F.col("id").alias("parent")), "parent", "left_semi").select("id", "parent")


def comment_depth(raw: DataFrame) -> DataFrame:
    """(id, depth, root_id) for every search post; NULL depth and root on a cycle.

    Each round replaces a reply's pointer by its pointer's pointer, so a chain of length L
    resolves in about log2(L) rounds, each one join. A reply is done once it points to a
    post that answers none. Only replies that are not done yet are stored again. Each round
    finishes all chains up to twice the length of the last; once it finishes none, the
    replies that are left go round in a circle.
    """
    edges = reliable_checkpoint(reply_edges(raw))
    inner = edges.select(F.col("id").alias("anc"), F.lit(False).alias("done"))
    step = edges.select("id", F.col("parent").alias("anc"), F.lit(1).cast("long").alias("dist")).join(inner, "anc", "left")
    step = reliable_checkpoint(step.select("id", "anc", "dist", F.coalesce("done", F.lit(True)).alias("done")))
    done, left = [step.where("done")], step.where("not done")
    while not left.isEmpty():
        if len(done) > PARTS:
            done = [reliable_checkpoint(reduce(DataFrame.unionByName, done))]
        known = reduce(DataFrame.unionByName, done, left).select(
            F.col("id").alias("anc"), F.col("anc").alias("next"), F.col("dist").alias("more"), "done")
        step = reliable_checkpoint(left.drop("done").join(known, "anc").select("id", F.col("next").alias("anc"), (F.col("dist") + F.col("more")).alias("dist"), "done"))
        found, left = step.where("done"), step.where("not done")
        if found.isEmpty():
            break
        done.append(found)
    replies = reduce(DataFrame.unionByName, done).select("id", F.col("dist").cast("int").alias("depth"), F.col("anc").alias("root_id"))
    circles = left.select("id", F.lit(None).cast("int").alias("depth"), F.lit(None).cast("string").alias("root_id"))
    stories = raw.where(F.col("source") == "hn").select("id").distinct().join(edges.select("id"), "id", "left_anti").select(
        "id", F.lit(0).alias("depth"), F.col("id").alias("root_id"))
    return stories.unionByName(replies).unionByName(circles)
