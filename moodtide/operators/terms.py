"""Token statistics over cleaned messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.labels import mean_4dp, share
from moodtide.functions.payload import as_of_lit
from moodtide.functions.text import tokens
from moodtide.session import broadcast_if_small, reliable_checkpoint


def _ranked(df: DataFrame, n: int, order: list) -> DataFrame:
    """Top n by ``order`` (per-partition top-k, one merge), numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def token_counts(messages: DataFrame) -> DataFrame:
    """(token, cnt, docs) over all messages.

    Each message's tokens are sorted so a first occurrence is found by comparing
    with the previous element (n log n even for runaway texts); one partially
    aggregated shuffle on token follows.
    """
    sorted_toks = messages.select(F.array_sort(tokens("text_clean")).alias("t"))
    ex = sorted_toks.select(F.posexplode_outer("t").alias("pos", "token"), "t").where(F.col("token").isNotNull())
    first = (F.col("pos") == 0) | (F.get(F.col("t"), F.col("pos") - 1) != F.col("token"))
    return ex.groupBy("token").agg(F.count(F.lit(1)).alias("cnt"), F.count_if(first).alias("docs"))


def term_frequency(messages: DataFrame, n: int = 100) -> DataFrame:
    counts = token_counts(messages)
    return _ranked(counts, n, [F.desc("cnt"), F.asc("token")]).select("rank", "token", "cnt", "docs")


def approx_top_terms(messages: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent tokens in one scan: a hash aggregation whose map-side
    combine keeps one counter per distinct token per task, then a top-n merge.
    Counts are exact, which meets any approximation bound."""
    counts = messages.select(F.explode_outer(tokens("text_clean")).alias("token")).where(
        F.col("token").isNotNull()).groupBy("token").agg(
        F.count(F.lit(1)).alias("est_cnt"))
    return counts.orderBy(F.desc("est_cnt"), F.asc("token")).limit(n)


def trending_terms(messages: DataFrame, as_of: dt.datetime | str, days: int = 7,
                   min_recent: int = 5, n: int = 20) -> DataFrame:
    t = as_of_lit(as_of)
    span = F.make_dt_interval(F.lit(days))
    recent = (F.col("created_at") >= t - span) & (F.col("created_at") < t)
    prior = (F.col("created_at") >= t - span - span) & (F.col("created_at") < t - span)
    window = messages.where(F.col("created_at") >= t - span - span).where(F.col("created_at") < t)
    ex = window.select(recent.alias("_r"), prior.alias("_p"), F.explode_outer(tokens("text_clean")).alias("token")).where(
        F.col("token").isNotNull())
    c = ex.groupBy("token").agg(F.count_if("_r").alias("recent"), F.count_if("_p").alias("prior"))
    c = c.where(F.col("recent") >= min_recent).withColumn("lift", (F.col("recent") + 1) / (F.col("prior") + 1))
    return _ranked(c, n, [F.desc("lift"), F.asc("token")]).select("rank", "token", "recent", "prior", "lift")


def term_sentiment(messages: DataFrame, sentiment: DataFrame, min_docs: int = 50) -> DataFrame:
    scored = messages.select("id", "text_clean").join(sentiment.select("id", "compound", "label"), "id", "inner")
    ex = scored.select("compound", "label", F.explode_outer(F.array_distinct(tokens("text_clean"))).alias("token")).where(
        F.col("token").isNotNull())
    agg = ex.groupBy("token").agg(
        F.count(F.lit(1)).alias("docs"),
        mean_4dp("compound").alias("avg_compound"),
        share(F.col("label") == "positive").alias("pos_ratio"),
        share(F.col("label") == "negative").alias("neg_ratio"),
    )
    return agg.where(F.col("docs") >= min_docs)


def lexicon_coverage(messages: DataFrame, lexicon: DataFrame) -> DataFrame:
    lex = broadcast_if_small(lexicon.select(F.col("token"), F.lit(1).alias("_hit")))
    ex = messages.select("id", "source", F.explode_outer(tokens("text_clean")).alias("token"))
    flagged = ex.join(lex, "token", "left").groupBy("id", "source").agg(F.max("_hit").alias("_hit"))
    return flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_hit").isNotNull()).alias("covered"),
    ).withColumn("share", F.col("covered") / F.col("messages"))


def word_associations(messages: DataFrame, min_count: int = 5, min_strength: float = 10.83) -> DataFrame:
    """Pairs of neighbouring tokens that occur together more often than chance.

    ``strength`` is the log-likelihood ratio of the pair's two-by-two table; 10.83 is
    exceeded by chance once in a thousand. Pairs are counted once, map-side first, and
    all other figures come from these counts, so a frequent word costs one row for each
    word that it stands beside.
    """
    toks = F.col("t")
    pairs = messages.select(tokens("text_clean").alias("t")).where(F.size("t") > 1).select(
        F.explode(F.arrays_zip(F.slice(toks, 1, F.size(toks) - 1).alias("first"), F.slice(toks, 2, F.size(toks)).alias("second"))).alias("p"))
    counts = reliable_checkpoint(pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("cnt")))
    total = F.lit(counts.agg(F.sum("cnt")).first()[0]).cast("double")
    one = counts.groupBy("first").agg(F.sum("cnt").alias("n1"))
    two = counts.groupBy("second").agg(F.sum("cnt").alias("n2"))
    both = counts.where(F.col("cnt") >= min_count).join(one, "first").join(two, "second").withColumn("expected", F.col("n1") * F.col("n2") / total)
    n1, n2, k = (F.col(c).cast("double") for c in ("n1", "n2", "cnt"))
    cells = [(k, n1 * n2), (n1 - k, n1 * (total - n2)), (n2 - k, (total - n1) * n2), (total - n1 - n2 + k, (total - n1) * (total - n2))]
    strength = 2 * sum((F.when(o > 0, o * F.ln(o * total / product)).otherwise(0.0) for o, product in cells), F.lit(0.0))
    found = both.select("first", "second", "cnt", "expected", strength.alias("strength"))
    return found.where((F.col("cnt") > F.col("expected")) & (F.col("strength") >= min_strength))


def best_cuts(counts: np.ndarray, messages: np.ndarray, penalty: float) -> list[list[int]]:
    """For each term, the first days of the periods that explain its use best.

    ``counts`` holds the messages with the term by day, one row for each term, and
    ``messages`` all messages by day. All terms take each step together: the best way to
    cut the days up to one of them extends the best way to cut those up to an earlier one.
    """
    terms, days = counts.shape
    k = np.concatenate([np.zeros((terms, 1)), counts.cumsum(axis=1)], axis=1)
    n = np.concatenate([[0.0], messages.cumsum()])
    best, cut = np.zeros((terms, days + 1)), np.zeros((terms, days + 1), np.int64)
    best[:, 0] = penalty
    for end in range(1, days + 1):
        with_, all_ = k[:, [end]] - k[:, :end], n[end] - n[:end]
        without = all_ - with_
        score = with_ * np.log(np.maximum(with_, 1) / all_) + without * np.log(np.maximum(without, 1) / all_)
        ways = best[:, :end] + score - penalty
        cut[:, end] = ways.argmax(axis=1)
        best[:, end] = ways.max(axis=1)
    found = []
    for row in cut:
        starts, end = [], days
        while end:
            end = int(row[end])
            starts.append(end)
        found.append(starts[::-1])
    return found


def term_change_points(messages: DataFrame, min_docs: int = 50, penalty: float = 12.0) -> DataFrame:
    """The periods of steady use of every term, each with its start, messages and share.

    The days are cut where that raises the likelihood of the term's daily counts by more
    than ``penalty`` for each cut; all possible cuts are considered. Only counts by term and
    day reach the search, so its size depends on the days and not on the messages.
    """
    spark = messages.sparkSession
    by_day = messages.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n")).orderBy("day").collect()
    if not by_day:
        return spark.createDataFrame([], "token string, start date, docs bigint, share double")
    place = {row.day: i for i, row in enumerate(by_day)}
    totals = np.array([row.n for row in by_day], np.float64)
    number = F.create_map(*[F.lit(v) for pair in place.items() for v in pair])
    used = messages.select(number[F.to_date("created_at")].alias("day"), F.explode(F.array_distinct(tokens("text_clean"))).alias("token"))
    daily = used.groupBy("token", "day").agg(F.count(F.lit(1)).alias("k"))
    series = daily.groupBy("token").agg(F.sum("k").alias("docs"), F.collect_list(F.struct("day", "k")).alias("days")).where(F.col("docs") >= min_docs)

    @F.arrow_udf("array<struct<start: int, docs: bigint, share: double>>")
    def periods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = np.zeros((len(batch), len(totals)))
            row = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
            flat = batch.flatten()
            counts[row, flat.field("day").to_numpy()] = flat.field("k").to_numpy()
            out = []
            for k, starts in zip(counts, best_cuts(counts, totals, penalty)):
                docs, shown = np.add.reduceat(k, starts), np.add.reduceat(totals, starts)
                out.append([{"start": s, "docs": int(d), "share": d / n} for s, d, n in zip(starts, docs, shown)])
            yield pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("docs", pa.int64()), ("share", pa.float64())])))

    days = F.array(*[F.lit(row.day) for row in by_day])
    return series.select("token", F.explode(periods("days")).alias("p")).select("token", F.get(days, "p.start").alias("start"), "p.docs", "p.share")
