"""Streaming stages over a LayerStore."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.operators.activity import author_bursts, join_runs
from moodtide.operators.layers import absent_from
from moodtide.plans import stages
from moodtide.plans.store import LayerStore
from moodtide.session import reliable_checkpoint


def file_stream(spark: SparkSession, folder: str, ddl: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files as they land in ``folder`` (optionally only names matching ``glob``)."""
    r = spark.readStream.schema(ddl)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def landed_payloads(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Search pages and feed documents as one stream of payloads."""
    p = pages.select(F.lit("search_pages").alias("source_table"), F.col("page_id").alias("payload_id"),
                     F.lit(None).cast("bigint").alias("feed_id"), "fetched_at", "request", "status", "body")
    f = fetches.select(F.lit("feed_fetches").alias("source_table"), F.col("fetch_id").alias("payload_id"),
                       "feed_id", "fetched_at", F.lit(None).cast("string").alias("request"), "status", "body")
    return p.unionByName(f)


def split_payloads(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    pages = batch.where(F.col("source_table") == "search_pages").select(
        F.col("payload_id").alias("page_id"), "fetched_at", "request", "status", "body")
    fetches = batch.where(F.col("source_table") == "feed_fetches").select(
        F.col("payload_id").alias("fetch_id"), "feed_id", "fetched_at", "status", "body")
    return pages, fetches


#: Small files that may gather beyond what a layer needs, and beyond as many again, before it is rewritten.
SPARE_FILES = 64


def _run(store: LayerStore, stream: DataFrame, fn, checkpoint: str, available_now: bool = True, layers: tuple[str, ...] = ()):
    """Run ``fn`` on every micro-batch; afterwards merge the small files of ``layers``, once there are many, and drop replaced tables.

    A rewrite waits until half of a layer's files are to spare, so a growing layer is rewritten ever more seldom.
    """
    def batch(df: DataFrame, epoch: int) -> None:
        fn(df, epoch)
        for layer in layers:
            store.compact(layer, spare=store.files_needed(layer) + SPARE_FILES)
            store.remove_superseded(layer, keep=1)

    w = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_ingest_events(store: LayerStore, payloads: DataFrame, as_of: dt.datetime | str, checkpoint: str,
                         available_now: bool = True):
    """Ingest each micro-batch of landed payloads into the raw layer, once per id."""
    def batch(df: DataFrame, epoch: int) -> None:
        pages, fetches = split_payloads(df)
        stages.ingest_events(store, pages, fetches, as_of)
    return _run(store, payloads, batch, checkpoint, available_now, ("raw_events", "quarantine"))


def stream_clean_messages(store: LayerStore, raw: DataFrame, profiles: DataFrame, checkpoint: str,
                          available_now: bool = True):
    """Clean raw events as they are appended; ids already cleaned or rejected are skipped."""
    def batch(df: DataFrame, epoch: int) -> None:
        stages.clean_messages(store, profiles, candidates=df)
    return _run(store, raw, batch, checkpoint, available_now, ("messages", "rejected"))


def stream_score_messages(store: LayerStore, messages: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                          as_of: dt.datetime | str, checkpoint: str, available_now: bool = True):
    """Score messages as they are appended; ids with a stored row are skipped."""
    def batch(df: DataFrame, epoch: int) -> None:
        stages.score_messages(store, lexicon, modifiers, as_of, candidates=df)
    return _run(store, messages, batch, checkpoint, available_now, ("sentiment",))


def _note_seen(store: LayerStore, posts: DataFrame, epoch: int) -> DataFrame:
    """Note a batch's posts in ``seen_events``; returns those that no earlier batch had.

    Posts are noted with their batch, so a batch that is replayed after a stop gets the same posts again.
    """
    rows = posts.select("id", "author", "created_at").dropDuplicates(["id"]).withColumn("batch", F.lit(epoch).cast("bigint"))
    store.append("seen_events", absent_from(rows, store.read("seen_events")))
    return store.read("seen_events").where(F.col("batch") == epoch)


def stream_daily_volume(store: LayerStore, raw: DataFrame, checkpoint: str, available_now: bool = True):
    """Running distinct raw events per day of posting, kept in the ``day_counts`` layer.

    The days of a batch are counted anew from the posts noted so far, so a replay ends with the same counts.
    """
    def batch(df: DataFrame, epoch: int) -> None:
        day = F.to_date("created_at").alias("day")
        days = F.broadcast(reliable_checkpoint(_note_seen(store, df, epoch).select(day).distinct()))  # a day has one row
        fresh = store.read("seen_events").select(day).join(days, "day", "left_semi").groupBy("day").agg(F.count(F.lit(1)).alias("events"))
        store.replace("day_counts", absent_from(store.read("day_counts"), days, "day").unionByName(fresh).coalesce(1))
    return _run(store, raw, batch, checkpoint, available_now, ("seen_events", "day_counts"))


def stream_author_bursts(store: LayerStore, raw: DataFrame, checkpoint: str, gap_minutes: int = 30,
                         min_posts: int = 3, available_now: bool = True):
    """Posting bursts per author, kept current from the runs of posts found so far.

    A batch's posts form runs of their own, which are joined with the stored runs of
    the same authors. Stored posts are not read again, and an author has at most one
    run for each gap's length of time, however much they post. Runs bear the last batch
    that they hold, so a replayed batch is not added twice. A stream that starts over with
    a new checkpoint needs a new store.
    """
    def batch(df: DataFrame, epoch: int) -> None:
        new = _note_seen(store, df.where(F.col("author").isNotNull()), epoch)
        runs = store.read("runs")
        if runs.where(F.col("batch") == epoch).isEmpty():
            joined = join_runs(runs.drop("batch").unionByName(author_bursts(new, gap_minutes, min_posts=1)), gap_minutes)
            runs = store.replace("runs", joined.withColumn("batch", F.lit(epoch).cast("bigint")))
        store.replace("bursts", runs.where(F.col("posts") >= min_posts))
    return _run(store, raw, batch, checkpoint, available_now, ("seen_events", "runs", "bursts"))


def stream_all_stages(store: LayerStore, payloads: DataFrame, profiles: DataFrame, lexicon: DataFrame,
                      modifiers: DataFrame, as_of: dt.datetime | str, checkpoint: str,
                      available_now: bool = True):
    """All stages per micro-batch, each on the rows that the one before it added.

    On start the backlog already in the layers is drained (pending events cleaned,
    pending messages scored, every day recomputed), so the stream ends with the
    same tables as one batch run over the same input, also after a stop within a batch.
    """
    stages.clean_messages(store, profiles)
    stages.score_messages(store, lexicon, modifiers, as_of)
    stages.start_totals(store)

    def batch(df: DataFrame, epoch: int) -> None:
        pages, fetches = split_payloads(df)
        raw = stages.ingest_events(store, pages, fetches, as_of)
        messages = stages.clean_messages(store, profiles, candidates=raw)
        stages.score_messages(store, lexicon, modifiers, as_of, candidates=messages)
        stages.add_to_days(store, messages)
    return _run(store, payloads, batch, checkpoint, available_now,
                ("raw_events", "quarantine", "messages", "rejected", "sentiment", "day_totals", "daily_metrics"))
