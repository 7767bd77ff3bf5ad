"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the smallest node names a component.

    Alternates two steps until nothing changes: every node hands its larger, then its
    smaller neighbours to its smallest neighbour. The number of links never grows and
    the number of rounds is logarithmic in practice. A node with very many links is
    aggregated map-side, and its join can be split between tasks.
    """
    held, before = _keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = held.unionByName(held.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("low").alias("b"))
        held, now = _keep(small)
        if now == before:
            break
        before = now
    names = held.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return held.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(names)


def _keep(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links in the shared folder, with a count and checksum to tell when they stay the same."""
    held = reliable_checkpoint(links.distinct())
    mixed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return held, tuple(held.agg(F.count("*"), F.sum(mixed)).first())
