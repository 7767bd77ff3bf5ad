"""Upkeep of the stored layers: fewer files, posts erased, posts edited."""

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
from moodtide.plans import stages
from moodtide.plans.store import LayerStore
from moodtide.session import reliable_checkpoint
from moodtide.sources import feeds, search


def compact_layers(store: LayerStore, layers: tuple[str, ...]) -> DataFrame:
    """Rewrite each layer into few files; returns its rows and its files before and after.

    Readers see a layer's old files until the new ones are complete. Replaced files that
    this store wrote are removed; those of earlier runs are left to ``superseded``.
    """
    done = []
    for layer in layers:
        before = len(store.files(layer))
        store.compact(layer)
        store.remove_superseded(layer)
        done.append((layer, store.read(layer).count(), before, len(store.files(layer))))
    return store.spark.createDataFrame(done, "layer string, rows bigint, files_before bigint, files_after bigint")


def recompute_days(store: LayerStore, days: DataFrame, messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Store the metrics of ``days`` anew from the given rows; a day without any is removed, and all others stay."""
    days = F.broadcast(days)  # a day has one row
    left = messages.withColumn("day", F.to_date("created_at")).join(days, "day", "left_semi")
    fresh = M.daily_metrics(M.join_scores(left, sentiment))
    kept = store.read("daily_metrics").join(days, "day", "left_anti")
    return store.replace("daily_metrics", kept.unionByName(fresh).coalesce(1))


def scored_days(messages: DataFrame, sentiment: DataFrame, ids: DataFrame) -> DataFrame:
    """The days of messages with a score among ``ids``, one row each."""
    held = messages.join(ids, "id", "left_semi").join(sentiment.select("id"), "id", "left_semi")
    return reliable_checkpoint(held.select(F.to_date("created_at").alias("day")).distinct())


def erase_authors(store: LayerStore, authors: list[str]) -> DataFrame:
    """Erase all posts of the given authors from every layer and correct the daily metrics, which are returned.

    The ids are noted first, in the layer ``erased``, and later ingests pass them over. All
    other steps follow from that list, so an erasure that stopped half-way is finished
    by the next run, and one that was finished changes nothing.
    """
    raw, messages, sentiment = (store.read(layer) for layer in ("raw_events", "messages", "sentiment"))
    theirs = [df.where(F.col("author").isin(authors)).select("id") for df in (raw, messages)]
    store.append("erased", L.absent_from(theirs[0].union(theirs[1]).distinct(), store.read("erased")))
    erased = store.read("erased")
    days = scored_days(messages, sentiment, erased)
    daily = store.read("daily_metrics")
    if not days.isEmpty():
        daily = recompute_days(store, days, L.absent_from(messages, erased), sentiment)
    for layer, rows in (("raw_events", raw), ("messages", messages), ("sentiment", sentiment)):
        if not rows.join(erased, "id", "left_semi").isEmpty():
            store.replace(layer, L.absent_from(rows, erased))
    return daily


def edited_texts(raw: DataFrame, pages: DataFrame, fetches: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """(id, text) of every stored post whose last landed text after it was stored is another one."""
    hits = search.hits_to_events(search.scan_search_hits(pages)).withColumnRenamed("page_id", "payload")
    entries = feeds.entries_to_events(feeds.scan_feed_entries(fetches), as_of).withColumnRenamed("fetch_id", "payload")
    landed = hits.select("id", "text", "fetched_at", "payload", "pos").unionByName(entries.select("id", "text", "fetched_at", "payload", "pos"))
    stored = raw.select("id", "ingested_at", F.col("text").alias("_old")).dropDuplicates(["id"])
    later = landed.join(stored, "id").where(F.col("fetched_at") > F.col("ingested_at"))
    last = later.groupBy("id").agg(F.max_by(F.struct("text", "_old"), F.struct("fetched_at", "payload", "pos")).alias("last"))
    return last.where(F.col("last.text") != F.col("last._old")).select("id", "last.text")


def apply_edits(store: LayerStore, pages: DataFrame, fetches: DataFrame, profiles: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                as_of: dt.datetime | str) -> DataFrame:
    """Carry later edits of posts through every layer; returns each edited post with its new text and score.

    The text changes in the raw layer last: a run that stopped before that finds the same
    edits again, and after it there are none left. Messages and scores of texts that
    cleaning would refuse are removed. Replaced scores keep the time they were first stored.
    """
    raw, messages, sentiment = (store.read(layer) for layer in ("raw_events", "messages", "sentiment"))
    edits = edited_texts(raw, pages, fetches, as_of).withColumn("text_clean", normalize_text("text"))
    path = store.scratch("edits")
    edits.write.parquet(path)
    edits = store.spark.read.parquet(path)
    judged = stages.classify(edits.select("id", "text_clean"), detect_language(edits.select("id", "text_clean"), profiles))
    kept = reliable_checkpoint(judged.where(F.col("reason").isNull()).select("id", "text_clean", "lang"))
    scores = reliable_checkpoint(score_and_label(kept.select("id", "text_clean"), lexicon, modifiers))
    done = edits.select("id", "text").join(kept.select("id", "text_clean"), "id", "left").join(scores, "id", "left").select(
        "id", "text", "text_clean", "compound", "label")
    if edits.isEmpty():
        return done

    ids = edits.select("id")
    about = raw.select("id", "created_at", "author", "source").dropDuplicates(["id"])
    new_messages = L.absent_from(messages, ids).unionByName(kept.join(about, "id").select(messages.columns))
    stamps = sentiment.select("id", "scored_at")
    new_scores = scores.join(stamps, "id", "left").withColumn("scored_at", F.coalesce("scored_at", as_of_lit(as_of)))
    days = scored_days(messages, sentiment, ids).union(kept.join(about, "id").select(F.to_date("created_at"))).distinct()
    new_sentiment = L.absent_from(sentiment, ids).unionByName(new_scores.select(sentiment.columns))
    recompute_days(store, reliable_checkpoint(days), new_messages, new_sentiment)  # first, as the days follow from the old rows
    store.replace("sentiment", new_sentiment)
    store.replace("messages", new_messages)
    rejected = judged.where(F.col("reason").isNotNull()).select("id", "reason")
    store.replace("rejected", L.absent_from(store.read("rejected"), ids).unionByName(rejected))
    changed = raw.join(edits.select("id", F.col("text").alias("_new")), "id", "left").withColumn("text", F.coalesce("_new", "text"))
    store.replace("raw_events", changed.select(raw.columns))
    return done
