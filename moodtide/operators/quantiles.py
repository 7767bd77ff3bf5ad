"""Exact nearest-rank quantiles per group without sorting a whole group in one task.

Pass 1 counts values per coarse bucket and finds, per group and quantile, the
bucket holding the target rank. Pass 2 counts exact values inside those buckets
only. Both passes are partially aggregated, so a hot group never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, group: str, value: str, percents: dict[str, int],
                 bucket_width: int) -> DataFrame:
    """(group, n, <name> ...) where <name> is the smallest value L with at least
    ``percent``% of the group's values <= L. ``value`` must be integral."""
    b = df.select(group, F.col(value).cast("bigint").alias("_v")).where(F.col("_v").isNotNull())
    b = b.withColumn("_b", F.floor(F.col("_v") / bucket_width))
    per_bucket = b.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_bucket.withColumn("_cum", F.sum("_c").over(upto)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    targets = None
    for name, pct in percents.items():
        k = F.floor((F.col("_n") * pct + 99) / 100)  # ceil(n * pct / 100) in integers
        t = cum.where((F.col("_cum") >= k) & (F.col("_cum") - F.col("_c") < k)).select(
            group, "_b", "_n", F.lit(name).alias("_q"), (k - (F.col("_cum") - F.col("_c"))).alias("_rank")
        )
        targets = t if targets is None else targets.unionByName(t)
    # At most one row per group and quantile: small by construction.
    targets = F.broadcast(targets)
    inside = b.join(targets, [group, "_b"], "inner").groupBy(group, "_q", "_rank", "_n", "_v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    upto_v = Window.partitionBy(group, "_q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("_c").over(upto_v))
    picked = inside.where((F.col("_cum") >= F.col("_rank")) & (F.col("_cum") - F.col("_c") < F.col("_rank")))
    return picked.groupBy(group).agg(
        F.first("_n").alias("n"),
        *[F.max(F.when(F.col("_q") == name, F.col("_v"))).alias(name) for name in percents],
    )
