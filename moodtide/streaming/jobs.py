"""Streaming jobs over a folder of stored tables: each takes (spark, tables_dir).

The stored tables (``<name>.parquet`` in the folder, one file or a folder of part files)
are read as file streams; new part files are picked up by later triggers. Each job runs until
everything present has been processed and returns the resulting table.
"""

from __future__ import annotations

from moodtide import schemas
from moodtide.operators.layers import absent_from
from moodtide.plans.jobs import SNAPSHOT_AS_OF, _profiles, _t, open_store
from moodtide.sources.tables import table_path
from moodtide.streaming import stages as S


def _stream(spark, d, name, ddl):
    # as a pattern, the path may be a file or a folder; a plain path to a stream has to be a folder
    return S.file_stream(spark, table_path(d, name).removesuffix("t") + "[t]", ddl)


def _payloads(spark, d):
    return S.landed_payloads(_stream(spark, d, "search_pages", schemas.SEARCH_PAGES),
                             _stream(spark, d, "feed_fetches", schemas.FEED_FETCHES))


def stream_ingest_events(spark, d, as_of=SNAPSHOT_AS_OF):
    store = open_store(spark, d, "stream-ingest", ("raw_events",))
    S.stream_ingest_events(store, _payloads(spark, d), as_of, f"{store.root}/_streams/ingest")
    return store.read("raw_events").dropDuplicates(["id"])


def stream_clean_messages(spark, d):
    store = open_store(spark, d, "stream-clean", ("messages",))
    S.stream_clean_messages(store, _stream(spark, d, "raw_events", schemas.RAW_EVENTS), _profiles(spark, d),
                            f"{store.root}/_streams/clean")
    return absent_from(store.read("messages"), _t(spark, d, "messages"))


def stream_score_messages(spark, d, as_of=SNAPSHOT_AS_OF):
    store = open_store(spark, d, "stream-score", ("sentiment",))
    S.stream_score_messages(store, _stream(spark, d, "messages", schemas.MESSAGES), _t(spark, d, "lexicon"),
                            _t(spark, d, "modifiers"), as_of, f"{store.root}/_streams/score")
    return absent_from(store.read("sentiment"), _t(spark, d, "sentiment"))


def stream_daily_volume(spark, d):
    store = open_store(spark, d, "stream-volume", ())
    S.stream_daily_volume(store, _stream(spark, d, "raw_events", schemas.RAW_EVENTS), f"{store.root}/_streams/volume")
    return store.read("day_counts")


def author_bursts(spark, d):
    store = open_store(spark, d, "stream-bursts", ())
    S.stream_author_bursts(store, _stream(spark, d, "raw_events", schemas.RAW_EVENTS), f"{store.root}/_streams/bursts")
    return store.read("bursts")


def stream_all_stages(spark, d, as_of=SNAPSHOT_AS_OF):
    store = open_store(spark, d, "stream-all", ("raw_events", "messages", "sentiment", "daily_metrics"))
    S.stream_all_stages(store, _payloads(spark, d), _profiles(spark, d), _t(spark, d, "lexicon"),
                        _t(spark, d, "modifiers"), as_of, f"{store.root}/_streams/all")
    return store.read("daily_metrics")
