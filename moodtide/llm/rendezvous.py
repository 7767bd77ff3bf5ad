"""Weighted rendezvous sharding of stable record keys, in Spark SQL functions only.

Every (key, shard) pair draws an exponential waiting time whose rate is the
shard's weight; the shard that waits least takes the key. A key's draws depend on
nothing but the key and the shard number, so a new shard takes keys only for
itself and leaves every other key where it was, and shards fill in proportion to
their weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.session import reliable_checkpoint


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based position in ``weights``) that takes ``key``.

    Shards of weight 0 take nothing. A null key is a key like any other. Equal
    waiting times go to the lower shard number.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    name = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("null"))
    waits = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 53 hash bits as a number strictly between 0 and 1
            u = (F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
            waits.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*waits))["shard"]


def number_rows(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add gapless positions from 0 within each shard, in input order.

    Rows are numbered inside (input partition, shard) groups, then shifted by the
    sizes of the groups before, so no task ever holds a whole shard. The rows are
    checkpointed first: numbering and counting then see the same partitions even
    when executors are lost.
    """
    held = reliable_checkpoint(rows.withColumn("_row", F.monotonically_increasing_id()))
    held = held.withColumn("_part", F.shiftright("_row", 33))
    sizes = held.groupBy("_part", shard).agg(F.count("*").alias("_n"))
    before = F.expr(f"sum(_n) over (partition by `{shard}` order by _part rows between unbounded preceding and 1 preceding)")
    starts = sizes.select("_part", shard, F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.expr(f"row_number() over (partition by _part, `{shard}` order by _row)")
    return (
        held.withColumn("_place", place)
        .join(starts, ["_part", shard])
        .withColumn(slot, (F.col("_start") + F.col("_place") - 1).cast("long"))
        .drop("_part", "_row", "_n", "_start", "_place")
    )


def assign_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, slot and size of every document, for equally weighted shards.

    Columns: the key, ``size`` (UTF-8 bytes of the text plus 16 for the record
    header), ``text_crc32``, ``law`` ('key': the key and the shard count decide),
    ``shard``, ``slot`` (gapless from 0 per shard) and ``grown_shard`` (the shard
    if there were one more). Null texts count as empty. Other columns are left
    out, so their names cannot clash. Repeated rows all get slots of their own; an
    empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(16)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col(key), [1.0] * shards).alias("shard"),
        shard_of(F.col(key), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_rows(placed).select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
