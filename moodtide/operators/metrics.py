"""Rollups of scored messages: daily, hourly, weekly, per source, per author, reports.

Means of the 4-decimal score are computed as exact integer sums divided once, so
they do not depend on partitioning or summation order. Windows without a
partition key only ever run over one row per day or per label.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.labels import mean_4dp, sentiment_label, share, volume_caption
from moodtide.functions.payload import as_of_lit


def join_scores(messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Messages with their stored score; unscored messages and orphan scores drop out."""
    return messages.select("id", "created_at", "source", "author").join(
        sentiment.select("id", "compound", "label"), "id", "inner"
    )


def _rollup(scored: DataFrame, *keys: Column) -> DataFrame:
    return scored.groupBy(*keys).agg(
        mean_4dp("compound").alias("avg_compound"),
        share(F.col("label") == "positive").alias("pos_ratio"),
        F.count(F.lit(1)).alias("volume"),
    )


def daily_metrics(scored: DataFrame) -> DataFrame:
    """Per UTC day: mean score, share labelled positive, and row count."""
    return _rollup(scored, F.to_date("created_at").alias("day"))


def hourly_metrics(scored: DataFrame) -> DataFrame:
    return _rollup(scored, F.date_trunc("hour", "created_at").alias("hour"))


def weekly_metrics(scored: DataFrame) -> DataFrame:
    """Weeks start on Monday."""
    return _rollup(scored, F.to_date(F.date_trunc("week", "created_at")).alias("week"))


def weekday_hour_sentiment(scored: DataFrame) -> DataFrame:
    keys = [((F.dayofweek("created_at") + 5) % 7 + 1).alias("weekday"), F.hour("created_at").alias("hour")]
    return _rollup(scored, *keys).select("weekday", "hour", "volume", "avg_compound", "pos_ratio")


def source_comparison(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.to_date("created_at").alias("day"), "source").agg(
        mean_4dp("compound").alias("avg_compound"),
        share(F.col("label") == "positive").alias("pos_ratio"),
        share(F.col("label") == "negative").alias("neg_ratio"),
        F.count(F.lit(1)).alias("volume"),
    )


def source_sentiment_gap(scored: DataFrame, search_source: str = "hn", feed_source: str = "rss",
                         z: float = 1.96) -> DataFrame:
    """Per day, mean sentiment of search posts minus that of feed posts, with a Welch t-test.

    One aggregation on the day (combined map-side, so a hot day costs no more than
    others) carries count, exact mean and sample variance of each source. ``t`` is
    NULL when a side has fewer than two scores or both variances are zero;
    ``significant`` is |t| >= z (1.96: two-sided 5% under the normal approximation).
    """
    src = F.col("source")
    search_x = F.when(src == search_source, F.col("compound"))
    feed_x = F.when(src == feed_source, F.col("compound"))
    per_day = scored.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(search_x).alias("n_search"), mean_4dp(search_x).alias("avg_search"),
        F.var_samp(search_x).alias("_vs"),
        F.count(feed_x).alias("n_feed"), mean_4dp(feed_x).alias("avg_feed"),
        F.var_samp(feed_x).alias("_vf"),
    )
    se = F.sqrt(F.col("_vs") / F.col("n_search") + F.col("_vf") / F.col("n_feed"))
    gap = F.col("avg_search") - F.col("avg_feed")
    t = F.when((F.col("n_search") >= 2) & (F.col("n_feed") >= 2) & (se > 0), gap / se)
    return per_day.select(
        "day", "n_search", "avg_search", "n_feed", "avg_feed", gap.alias("gap"), t.alias("t"),
        F.coalesce(F.abs(t) >= z, F.lit(False)).alias("significant"),
    )


def overall_sentiment(scored: DataFrame) -> DataFrame:
    """Always one row, also for an empty input."""
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        mean_4dp("compound").alias("avg_compound"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"),
        F.count_if(F.col("label") == "neutral").alias("neutral"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
    )


def _author_scores(messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    m = messages.where(F.col("author").isNotNull()).select("id", "author")
    s = sentiment.select("id", "compound", "label", F.lit(True).alias("_scored"))
    return m.join(s, "id", "left")


def author_sentiment(messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per author: messages, scored, mean score and positive share of the scored ones.

    A prolific author is a hot key; the aggregation combines map-side first.
    """
    j = _author_scores(messages, sentiment)
    scored = F.count_if(F.col("_scored").isNotNull())
    return j.groupBy("author").agg(
        F.count(F.lit(1)).alias("messages"),
        scored.alias("scored"),
        mean_4dp("compound").alias("avg_compound"),
        F.try_divide(F.count_if(F.col("label") == "positive"), F.when(scored > 0, scored)).alias("pos_ratio"),
    )


def top_authors(messages: DataFrame, sentiment: DataFrame, n: int = 20) -> DataFrame:
    """The n authors with the most messages (ties by author), ranked from 1."""
    j = _author_scores(messages, sentiment)
    per = j.groupBy("author").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_scored").isNotNull()).alias("scored"),
        mean_4dp("compound").alias("avg_compound"),
    )
    top = per.orderBy(F.desc("messages"), F.asc("author")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("author"))).cast("int")
    return top.select(rank.alias("rank"), "author", "messages", "scored", "avg_compound")


def _day_number(day: Column) -> Column:
    return F.unix_date(day)


def rolling_label_share(scored: DataFrame, days: int = 7) -> DataFrame:
    """Label mix over each day and the days-1 calendar days before it."""
    per_day = scored.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == "positive").alias("pos"),
        F.count_if(F.col("label") == "negative").alias("neg"),
        F.count_if(F.col("label") == "neutral").alias("neu"),
    )
    w = Window.orderBy(_day_number(F.col("day"))).rangeBetween(-(days - 1), 0)
    n = F.sum("n").over(w)
    return per_day.select(
        "day", n.alias("n"),
        (F.sum("pos").over(w) / n).alias("pos_share"),
        (F.sum("neg").over(w) / n).alias("neg_share"),
        (F.sum("neu").over(w) / n).alias("neu_share"),
    )


def volume_spikes(scored: DataFrame, days: int = 7, factor: float = 2.0) -> DataFrame:
    """Days whose volume is at least ``factor`` times the mean of the ``days`` calendar days before."""
    per_day = scored.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("volume"))
    dn = _day_number(F.col("day"))
    w = Window.orderBy(dn).rangeBetween(-days, -1)
    first = F.min(dn).over(Window.partitionBy())
    base = per_day.select(
        "day", "volume",
        (F.coalesce(F.sum("volume").over(w), F.lit(0)) / days).alias("baseline"),
        (dn - days >= first).alias("_full"),
    )
    return base.where(F.col("_full") & (F.col("baseline") > 0) & (F.col("volume") >= factor * F.col("baseline"))).select(
        "day", "volume", "baseline", (F.col("volume") / F.col("baseline")).alias("ratio")
    )


def moving_average(df: DataFrame, value: str = "avg_compound", order: str = "day", n: int = 7,
                   min_periods: int = 2, partition: list[str] | None = None) -> Column:
    """Mean of the last n rows' non-NULL values, NULL with fewer than ``min_periods`` of them."""
    w = Window.partitionBy(*(partition or [])).orderBy(order).rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(w) >= min_periods, F.avg(value).over(w))


def ma7_by_source(scored: DataFrame) -> DataFrame:
    comp = source_comparison(scored)
    return comp.select("day", "source", "avg_compound",
                       moving_average(comp, partition=["source"]).alias("ma7"))


def report_trend(daily: DataFrame) -> DataFrame:
    """Trend chart data: stored days oldest first, 7-row moving average, volume caption."""
    pos = F.row_number().over(Window.orderBy("day"))
    return daily.select(
        pos.cast("bigint").alias("pos"), F.col("day").cast("timestamp").alias("day"),
        "avg_compound", "volume",
        moving_average(daily).alias("ma7"),
        volume_caption("volume").alias("caption"),
    )


def report_overview(messages: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row: the run's time, all messages, and the newest message time (as_of when empty)."""
    return messages.agg(
        as_of_lit(as_of).alias("now_utc"),
        F.count(F.lit(1)).alias("total_msgs"),
        F.coalesce(F.max("created_at"), as_of_lit(as_of)).alias("last_msg_ts"),
    )


def filter_recent(df: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Rows at or after as_of - days; no upper bound, so future rows count."""
    return df.where(F.col("created_at") >= as_of_lit(as_of) - F.make_dt_interval(F.lit(days)))


def sort_labels(distribution: DataFrame) -> DataFrame:
    """Label counts largest first; ties broken by label, a NULL label last."""
    return distribution.orderBy(F.desc("cnt"), F.asc_nulls_last("label"))


def report_label_mix(scored: DataFrame, as_of: dt.datetime | str, days: int = 7) -> DataFrame:
    """Label counts and shares over the recent window, largest first (pos from 1)."""
    dist = filter_recent(scored, as_of, days).groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))
    order = Window.orderBy(F.desc("cnt"), F.asc_nulls_last("label"))
    return dist.select(
        F.row_number().over(order).cast("bigint").alias("pos"), "label", "cnt",
        (F.col("cnt") / F.sum("cnt").over(Window.partitionBy())).alias("share"),
    )


def label_consistency(sentiment: DataFrame) -> DataFrame:
    """Stored rows whose label differs from the one their score implies (NULL-safe)."""
    expected = sentiment_label("compound")
    return sentiment.select("id", "compound", "label", expected.alias("expected_label")).where(
        ~F.col("label").eqNullSafe(F.col("expected_label"))
    )


def merge_days(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh days replace stored ones; stored days without a fresh row stay as they are."""
    values = F.struct("avg_compound", "pos_ratio", "volume")
    both = stored.select("day", values.alias("_old")).join(fresh.select("day", values.alias("_new")), "day", "full")
    return both.select("day", F.coalesce("_new", "_old").alias("_row")).select("day", "_row.*")


def day_totals(scored: DataFrame) -> DataFrame:
    """Per UTC day, the whole numbers behind the daily metrics; totals of disjoint rows add up."""
    return scored.groupBy(F.to_date("created_at").alias("day")).agg(*_totals())


def _totals() -> list[Column]:
    return [
        F.coalesce(F.sum(F.round(F.col("compound") * 10000).cast("bigint")), F.lit(0)).alias("compound_10k"),
        F.count("compound").alias("n_compound"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count(F.lit(1)).alias("volume"),
    ]


def add_totals(stored: DataFrame, added: DataFrame) -> DataFrame:
    numbers = ["compound_10k", "n_compound", "positive", "volume"]
    return stored.unionByName(added).groupBy("day").agg(*[F.sum(c).alias(c) for c in numbers])


def totals_to_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    """Daily metrics, equal to ``daily_metrics`` over the rows that the totals count."""
    mean = F.when(F.col("n_compound") > 0, F.col("compound_10k") / (F.col("n_compound") * 10000))
    return totals.select(*(keys or ["day"]), mean.alias("avg_compound"), (F.col("positive") / F.col("volume")).alias("pos_ratio"), "volume")


def metric_revisions(messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Each day's metrics as they were known at the end of every date on which scores for it were stored."""
    scored = messages.select("id", "created_at").join(sentiment.select("id", "compound", "label", "scored_at"), "id")
    numbers = ["compound_10k", "n_compound", "positive", "volume"]
    added = scored.groupBy(F.to_date("created_at").alias("day"), F.to_date("scored_at").alias("known_on")).agg(*_totals())
    so_far = Window.partitionBy("day").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = added.select("day", "known_on", *[F.sum(c).over(so_far).alias(c) for c in numbers])
    return totals_to_metrics(totals, "day", "known_on")


def reconcile_rollup(stored: DataFrame, fresh: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Per day in either table: both volumes and ok / stale / missing / orphan."""
    s = stored.select("day", F.col("volume").alias("stored_volume"),
                      F.col("avg_compound").alias("s_avg"), F.col("pos_ratio").alias("s_pos"), F.lit(1).alias("_s"))
    f = fresh.select("day", F.col("volume").alias("fresh_volume"),
                     F.col("avg_compound").alias("f_avg"), F.col("pos_ratio").alias("f_pos"), F.lit(1).alias("_f"))
    j = s.join(f, "day", "full")

    def differs(a: str, b: str) -> Column:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        return F.when(both, F.abs(F.col(a) - F.col(b)) > tol).otherwise(F.col(a).isNull() != F.col(b).isNull())

    stale = ~F.col("stored_volume").eqNullSafe(F.col("fresh_volume")) | differs("s_avg", "f_avg") | differs("s_pos", "f_pos")
    status = (
        F.when(F.col("_s").isNull(), "missing")
        .when(F.col("_f").isNull(), "orphan")
        .when(stale, "stale")
        .otherwise("ok")
    )
    return j.select("day", "stored_volume", "fresh_volume", status.alias("status"))
