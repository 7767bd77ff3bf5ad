"""Analytics over the raw layer: authors, tags, links, lengths, delays, backlog, threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions import payload
from moodtide.functions.labels import mean_4dp, share
from moodtide.functions.text import hashtags, link_host
from moodtide.operators.quantiles import nearest_rank
from moodtide.sources.tables import distinct_events

MICROS_PER_HOUR = 3_600_000_000


def approx_distinct_authors(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL authors per UTC day (HyperLogLog++).

    Replayed copies carry the same author, so the sketch needs no dedup shuffle.
    """
    return raw.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("author", rsd).alias("authors")
    )


def author_activity(raw: DataFrame) -> DataFrame:
    ev = distinct_events(raw.where(F.col("author").isNotNull()), "author", "source", "created_at")
    return ev.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("source") == "hn").alias("hn_posts"),
        F.count_if(F.col("source") == "rss").alias("rss_posts"),
        F.min("created_at").alias("first_post"),
        F.max("created_at").alias("last_post"),
        F.count_distinct(F.to_date("created_at")).alias("active_days"),
    )


def hashtag_counts(raw: DataFrame) -> DataFrame:
    """Per UTC day and tag, raw events using the tag. Only (id, day, tag) rows are shuffled."""
    tags = raw.select("id", F.to_date("created_at").alias("day"), F.explode_outer(hashtags("text")).alias("tag")).where(
        F.col("tag").isNotNull())
    return tags.dropDuplicates(["id", "tag"]).groupBy("day", "tag").agg(F.count(F.lit(1)).alias("events"))


def link_domains(raw: DataFrame, sentiment: DataFrame) -> DataFrame:
    link = F.when(F.col("source") == "hn", F.get_json_object("meta", "$.url")).when(
        F.col("source") == "rss", F.get_json_object("meta", "$.link"))
    ev = raw.select("id", "source", link_host(link).alias("host")).where(F.col("host").isNotNull())
    ev = ev.dropDuplicates(["id"]).join(sentiment.select("id", "compound"), "id", "left")
    return ev.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("source") == "hn").alias("hn_events"),
        F.count_if(F.col("source") == "rss").alias("rss_events"),
        mean_4dp("compound").alias("avg_compound"),
    )


def text_length_profile(raw: DataFrame) -> DataFrame:
    ev = distinct_events(raw.select("id", "source", F.length("text").alias("len")), "source", "len").drop("id")
    stats = ev.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"), F.avg("len").alias("mean_len"),
        F.max("len").cast("bigint").alias("max_len"), F.count_if(F.col("len") > 10_000).alias("over_10k"),
    )
    q = nearest_rank(ev, "source", "len", {"p50_len": 50, "p99_len": 99}, bucket_width=64)
    return stats.join(q.drop("n"), "source", "left").select(
        "source", "events", "mean_len", "p50_len", "p99_len", "max_len", "over_10k"
    )


def _lag_micros() -> F.Column:
    return F.unix_micros("ingested_at") - F.unix_micros("created_at")


def late_arrivals(raw: DataFrame, late_hours: int = 48) -> DataFrame:
    ev = distinct_events(raw, "created_at", "ingested_at")
    return ev.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_lag_micros() > late_hours * MICROS_PER_HOUR).alias("late"),
        (F.max(_lag_micros()) / MICROS_PER_HOUR).alias("max_lag_hours"),
    )


def ingest_lag_quantiles(raw: DataFrame) -> DataFrame:
    ev = distinct_events(raw, "source", "created_at", "ingested_at").select(
        "source", (F.unix_seconds("ingested_at") - F.unix_seconds("created_at")).alias("lag")
    )
    q = nearest_rank(ev, "source", "lag", {"p50_seconds": 50, "p95_seconds": 95}, bucket_width=3600)
    return q.select("source", F.col("n").alias("events"), "p50_seconds", "p95_seconds")


def backlog_by_day(raw: DataFrame, messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    ev = raw.groupBy("id").agg(F.min("ingested_at").alias("ingested_at"))
    j = ev.join(messages.select("id", F.lit(1).alias("_m")), "id", "left").join(
        sentiment.select("id", F.lit(1).alias("_s")), "id", "left")
    return j.groupBy(F.to_date("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_m").isNotNull()).alias("cleaned"),
        F.count_if(F.col("_m").isNull()).alias("pending"),
        F.count_if(F.col("_m").isNotNull() & F.col("_s").isNotNull()).alias("scored"),
    )


def thread_sentiment(raw: DataFrame, scored: DataFrame) -> DataFrame:
    """Scored search posts grouped by story; a hot story is combined map-side first."""
    story = F.get_json_object("meta", "$.story_id").cast("bigint")
    threads = raw.where(F.col("source") == "hn").select("id", story.alias("story_id")).where(
        F.col("story_id").isNotNull()).dropDuplicates(["id"])
    j = scored.select("id", "compound", "label").join(threads, "id", "inner")
    return j.groupBy("story_id").agg(
        F.count(F.lit(1)).alias("scored"),
        mean_4dp("compound").alias("avg_compound"),
        share(F.col("label") == "positive").alias("pos_ratio"),
    )


def author_bursts(events: DataFrame, gap_minutes: int = 30, min_posts: int = 3) -> DataFrame:
    """Runs of an author's posts at most ``gap_minutes`` apart, with at least ``min_posts`` posts.

    ``events`` holds one row per event (author, created_at). Runs are found inside
    (author, hour) buckets, so even an author with a third of all rows is spread
    over many tasks; only the first and last run of each bucket can touch a
    neighbouring bucket, and only those are stitched per author.
    """
    gap = gap_minutes * 60_000_000
    e = events.where(F.col("author").isNotNull()).select(
        "author", F.col("created_at").alias("ts"), F.date_trunc("hour", "created_at").alias("_bucket"))
    w = Window.partitionBy("author", "_bucket").orderBy("ts")
    new_run = F.coalesce(F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w)) > gap, F.lit(True))
    e = e.withColumn("_run", F.sum(new_run.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = e.groupBy("author", "_bucket", "_run").agg(
        F.min("ts").alias("start"), F.max("ts").alias("finish"), F.count(F.lit(1)).alias("posts"))
    runs = runs.withColumn("_last", F.max("_run").over(Window.partitionBy("author", "_bucket")))
    edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_last"))
    interior = runs.where(~edge).select("author", "start", "finish", "posts")
    edges = runs.where(edge)
    return interior.unionByName(join_runs(edges, gap_minutes)).where(F.col("posts") >= min_posts)


def join_runs(runs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Join an author's runs (start, finish, posts) that overlap or lie at most ``gap_minutes`` apart."""
    by_start = Window.partitionBy("author").orderBy("start")
    before = by_start.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.unix_micros("start") - F.unix_micros(F.max("finish").over(before)) > gap_minutes * 60_000_000
    marked = runs.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
    marked = marked.withColumn("_burst", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("author", "_burst").agg(
        F.min("start").alias("start"), F.max("finish").alias("finish"), F.sum("posts").alias("posts")).drop("_burst")


def feed_latency(entries: DataFrame) -> DataFrame:
    """Per feed, how long its dated entries took to land: seconds from an entry's stated
    time (published, else updated) to the first fetch of that feed that carried it.

    Two aggregations, both combined map-side: first landing per (feed, entry id), then
    per feed. Entries with no parseable time are left out; a negative latency means
    the stated time is later than the fetch.
    """
    stated = F.coalesce(payload.parse_feed_time(F.col("published")), payload.parse_feed_time(F.col("updated")))
    dated = entries.select(
        "feed_id", payload.entry_id("link", "title", "published", "updated").alias("id"),
        "fetched_at", stated.alias("stated"),
    ).where(F.col("stated").isNotNull())
    first = dated.groupBy("feed_id", "id").agg(F.min("fetched_at").alias("first_fetch"), F.min("stated").alias("stated"))
    lat = F.col("first_fetch").cast("long") - F.col("stated").cast("long")
    return first.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg(lat).alias("avg_latency_s"),
        F.min(lat).alias("min_latency_s"),
        F.max(lat).alias("max_latency_s"),
        F.count_if(lat < 0).alias("stated_after_fetch"),
    )
