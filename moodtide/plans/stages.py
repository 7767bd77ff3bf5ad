"""The four stages (ingest, clean, score, roll up) as Spark jobs over a LayerStore.

Every stage is idempotent: it selects its work with an anti-join against what is
stored, so a re-run, or a restart after a stop at any point, adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.payload import as_of_lit
from moodtide.functions.text import normalize_text
from moodtide.operators import layers as L
from moodtide.operators import metrics as M
from moodtide.operators.language import detect_language
from moodtide.operators.sentiment import score_and_label
from moodtide.plans.store import LayerStore
from moodtide.session import BROADCAST_MAX_ROWS
from moodtide.sources import feeds, search

# A micro-batch at or below this many rows has its keys broadcast when it is
# checked against the stored layers.
SMALL_BATCH_ROWS = min(BROADCAST_MAX_ROWS, 1_000_000)


def is_small(df: DataFrame) -> bool:
    return df.count() <= SMALL_BATCH_ROWS


# -- ingest -------------------------------------------------------------------
def landed_events(pages: DataFrame, fetches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Topic- and time-filtered search events plus all feed events, with landing order."""
    hits = search.filter_lookback(search.filter_topic(search.scan_search_hits(pages)))
    hn = search.hits_to_events(hits).select(
        "*", F.lit(0).alias("_src"), F.col("page_id").alias("_payload")).drop("page_id")
    entries = feeds.entries_to_events(feeds.scan_feed_entries(fetches), as_of)
    rss = entries.select("*", F.lit(1).alias("_src"), F.col("fetch_id").alias("_payload")).drop("fetch_id")
    return hn.unionByName(rss)


def union_sources(pages: DataFrame, fetches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Bag union of both sources as raw-event rows, before any dedup."""
    return landed_events(pages, fetches, as_of).select(
        "id", "source", "created_at", "author", "text", "lang", "meta")


def quarantine(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every landed payload that yields no rows, with the first matching reason."""
    p = pages.select(F.lit("search_pages").alias("source_table"), F.col("page_id").alias("payload_id"),
                     search.body_problem(F.col("status"), F.col("body")).alias("reason"))
    f = fetches.select(F.lit("feed_fetches").alias("source_table"), F.col("fetch_id").alias("payload_id"),
                       feeds.document_problem(F.col("status"), F.col("body")).alias("reason"))
    return p.unionByName(f).where(F.col("reason").isNotNull())


def new_raw_events(raw: DataFrame, pages: DataFrame, fetches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows to append: unseen ids, the earliest landed row per id winning, checked."""
    ordered = landed_events(pages, fetches, as_of)
    ordered = ordered.select(
        *[c for c in ordered.columns if c not in ("id", "source", "created_at", "text")],
        *[F.when(F.col(c).isNull(), F.raise_error(F.lit(f"raw_events.{c} is NULL"))).otherwise(F.col(c)).alias(c)
          for c in ("id", "source", "created_at", "text")],
    )
    fresh = L.insert_if_absent(raw, ordered.drop("lang"), "id", ["fetched_at", "_src", "_payload", "pos"])
    return fresh.select("id", "source", "created_at", "author", "text",
                        F.lit(None).cast("string").alias("lang"), "meta", as_of_lit(as_of).alias("ingested_at"))


def ingest_events(store: LayerStore, pages: DataFrame, fetches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Append new raw events and record unusable payloads beside them; returns the new rows.

    Ids that were erased stay out.
    """
    fresh = L.absent_from(new_raw_events(store.read("raw_events"), pages, fetches, as_of), store.read("erased"))
    bad = quarantine(pages, fetches).join(
        store.read("quarantine").select("source_table", "payload_id"), ["source_table", "payload_id"], "left_anti")
    store.append("quarantine", bad)
    return store.append("raw_events", fresh)


# -- clean --------------------------------------------------------------------
def normalize_pending(store: LayerStore, pending: DataFrame) -> DataFrame:
    """Pending events with their normalised text, written once: detection and the layers read it again."""
    path = store.scratch("normalised")
    pending.select("id", "created_at", "author", "source", normalize_text("text").alias("text_clean")).write.parquet(path)
    return store.spark.read.parquet(path)


def classify(norm: DataFrame, languages: DataFrame) -> DataFrame:
    """Give each event with a normalised text its language and a reason for rejecting it, or none.

    Callers that drop ``text_clean`` from the result keep it out of the join.
    """
    empty = norm.withColumn("_empty", F.col("text_clean") == "")
    reason = F.when(F.col("_empty"), "empty").when(F.col("lang") != "en", "language")
    return empty.join(languages, "id", "left").withColumn("reason", reason).drop("_empty")


def rejected_events(pending: DataFrame, profiles: DataFrame) -> DataFrame:
    """The pending events that cleaning refuses: id, created_at, lang and reason."""
    norm = pending.select("id", "created_at", normalize_text("text").alias("text_clean"))
    found = classify(norm, detect_language(norm, profiles))
    return found.where(F.col("reason").isNotNull()).select("id", "created_at", "lang", "reason")


def clean_messages(store: LayerStore, profiles: DataFrame, candidates: DataFrame | None = None,
                   batch: int | None = None) -> DataFrame:
    """Clean every pending raw event (or only ``candidates``); returns the new messages.

    English and undetected texts are appended to messages, the rest to rejected,
    and rejected ids are not pending any more. ``batch`` caps one run at the
    lowest ids; by default there is no cap.
    """
    raw = store.read("raw_events") if candidates is None else candidates
    small = candidates is not None and is_small(candidates)
    pending = L.pending_events(raw, store.read("messages"), store.read("rejected"), small=small)
    if batch is not None:
        pending = L.take_batch(pending, batch)
    norm = normalize_pending(store, pending)
    languages = store.scratch("languages")
    detect_language(norm, profiles).write.parquet(languages)
    staged = classify(norm, store.spark.read.parquet(languages))
    store.append("rejected", staged.where(F.col("reason").isNotNull()))
    return store.append("messages", staged.where(F.col("reason").isNull()))


# -- score --------------------------------------------------------------------
def score_pending(pending: DataFrame, lexicon: DataFrame, modifiers: DataFrame, as_of) -> DataFrame:
    return score_and_label(pending, lexicon, modifiers).withColumn("scored_at", as_of_lit(as_of))


def score_messages(store: LayerStore, lexicon: DataFrame, modifiers: DataFrame, as_of: dt.datetime | str,
                   candidates: DataFrame | None = None, batch: int | None = None) -> DataFrame:
    """Score every message without a sentiment row; returns the new sentiment rows.

    Pending ids have no stored row, so the upsert by id reduces to an append and
    stored rows (scored_at included) are never touched.
    """
    msgs = store.read("messages") if candidates is None else candidates
    small = candidates is not None and is_small(candidates)
    pending = L.pending_messages(msgs, store.read("sentiment"), small=small)
    if batch is not None:
        pending = L.take_batch(pending, batch)
    return store.append("sentiment", score_pending(pending, lexicon, modifiers, as_of))


# -- roll up ------------------------------------------------------------------
def fresh_daily(store: LayerStore) -> DataFrame:
    return M.daily_metrics(M.join_scores(store.read("messages"), store.read("sentiment")))


def store_days(store: LayerStore, fresh: DataFrame) -> DataFrame:
    """Put fresh days into the stored rollup; the rows of other days are carried over as they are.

    The rollup has one row for each day, so it is one small file.
    """
    return store.replace("daily_metrics", M.merge_days(store.read("daily_metrics"), fresh).coalesce(1))


def refresh_daily_metrics(store: LayerStore) -> DataFrame:
    """Recompute all days and merge them into the stored rollup."""
    return store_days(store, fresh_daily(store))


def backfill_days(store: LayerStore, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Recompute and change only the days in [first, last]."""
    begin, end = F.lit(first).cast("date"), F.date_add(F.lit(last).cast("date"), 1)
    messages = store.read("messages").where((F.col("created_at") >= begin) & (F.col("created_at") < end))
    return store_days(store, M.daily_metrics(M.join_scores(messages, store.read("sentiment"))))


def start_totals(store: LayerStore) -> DataFrame:
    """Recompute all days, keeping the totals behind them for ``add_to_days``."""
    totals = store.replace("day_totals", M.day_totals(M.join_scores(store.read("messages"), store.read("sentiment"))).coalesce(1))
    return store_days(store, M.totals_to_metrics(totals))


def add_to_days(store: LayerStore, messages: DataFrame) -> None:
    """Add newly stored messages and their scores to the totals of their days, and store those days anew."""
    added = M.day_totals(M.join_scores(messages, store.read("sentiment")))
    totals = M.add_totals(store.read("day_totals"), added)
    days = [r.day for r in messages.select(F.to_date("created_at").alias("day")).distinct().collect()]
    touched = store.replace("day_totals", totals.coalesce(1)).where(F.col("day").isin(days))
    store_days(store, M.totals_to_metrics(touched))


# -- whole runs ---------------------------------------------------------------
def run_all_stages(store: LayerStore, pages: DataFrame, fetches: DataFrame, profiles: DataFrame,
                   lexicon: DataFrame, modifiers: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Ingest, clean, score, roll up; an exception in one stage stops the run."""
    ingest_events(store, pages, fetches, as_of)
    clean_messages(store, profiles)
    score_messages(store, lexicon, modifiers, as_of)
    return refresh_daily_metrics(store)


def rebuild_all_layers(store: LayerStore, profiles: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                       as_of: dt.datetime | str) -> DataFrame:
    """Rebuild messages, rejected, sentiment and daily metrics from the raw layer alone.

    The new layers are built in a store of their own and take the old ones' places only
    after every write has succeeded.
    """
    side = LayerStore(store.spark, store.scratch("rebuild"), {"raw_events": store.paths("raw_events")})
    clean_messages(side, profiles)
    score_messages(side, lexicon, modifiers, as_of)
    refresh_daily_metrics(side)
    store.take_over(side, ["messages", "rejected", "sentiment", "daily_metrics"])
    return store.read("daily_metrics")
