"""Jobs over a folder of stored tables: each takes (spark, tables_dir) and returns a DataFrame.

A job reads the landed payloads, the layers and the model tables from
``<tables_dir>/<name>.parquet``. Stage jobs never modify that folder: they open a
store in the session's shared folder that starts from those tables, write their layers
there, and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions import labels, payload
from moodtide.functions import text as textfn
from moodtide.functions.text import normalize_text as normalize_text_fn
from moodtide.operators import activity, duplicates, layers as L, metrics as M, terms, threads
from moodtide.operators import language as lang_ops
from moodtide.operators.sentiment import score_and_label, sentiment_score as score_texts
from moodtide.plans import stages, upkeep
from moodtide.plans.store import LayerStore
from moodtide.session import ensure_utc, new_work_path, reliable_checkpoint
from moodtide.sources import feeds, jdbc, search
from moodtide.sources.tables import read_table, table_path, table_version

# Reference time of a run over the stored snapshot: posts run to the end of
# February 2024, so the run happens at the start of March.
SNAPSHOT_AS_OF = dt.datetime(2024, 3, 1)
# The stored messages end a few days earlier, so reports on recent days look back from here.
REPORT_AS_OF = dt.datetime(2024, 2, 20)


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, d, name)


def open_store(spark: SparkSession, d: str, name: str, layers: tuple[str, ...]) -> LayerStore:
    """A fresh store that starts from the given stored layers, without copying them."""
    ensure_utc(spark)
    return LayerStore(spark, new_work_path(spark, name), {l: [table_path(d, l)] for l in layers})


_PROFILE_CACHE: dict[tuple, DataFrame] = {}


def _profiles(spark: SparkSession, d: str) -> DataFrame:
    """Language profiles learned from the labelled samples.

    The model is materialised in the shared checkpoint folder and reused by later
    jobs of the same application for as long as the sample table is unchanged.
    """
    key = (spark.sparkContext.applicationId, table_version(table_path(d, "lang_samples")))
    if key not in _PROFILE_CACHE:
        _PROFILE_CACHE[key] = reliable_checkpoint(lang_ops.language_profiles(_t(spark, d, "lang_samples")))
    return _PROFILE_CACHE[key]


def _scored(spark, d) -> DataFrame:
    return M.join_scores(_t(spark, d, "messages"), _t(spark, d, "sentiment"))


# -- landed payloads -----------------------------------------------------------
def scan_search_hits(spark, d):
    hits = search.scan_search_hits(_t(spark, d, "search_pages"))
    return hits.drop("fetched_at")


def scan_feed_entries(spark, d):
    return feeds.scan_feed_entries(_t(spark, d, "feed_fetches")).drop("feed_id", "fetched_at")


def filter_topic(spark, d):
    hits = search.filter_topic(search.scan_search_hits(_t(spark, d, "search_pages")))
    return hits.select("page_id", "pos", "objectID")


def filter_lookback(spark, d):
    hits = search.filter_lookback(search.scan_search_hits(_t(spark, d, "search_pages")))
    return hits.select("page_id", "pos", "objectID", "created_at_i")


def hits_to_events(spark, d):
    ev = search.hits_to_events(search.scan_search_hits(_t(spark, d, "search_pages")))
    return ev.drop("fetched_at")


def entries_to_events(spark, d, as_of=SNAPSHOT_AS_OF):
    ev = feeds.entries_to_events(feeds.scan_feed_entries(_t(spark, d, "feed_fetches")), as_of)
    return ev.drop("fetched_at")


def union_sources(spark, d, as_of=SNAPSHOT_AS_OF):
    return stages.union_sources(_t(spark, d, "search_pages"), _t(spark, d, "feed_fetches"), as_of)


def quarantine_bad_payloads(spark, d, as_of=SNAPSHOT_AS_OF):
    """Ingest, writing the list of unusable payloads beside the raw layer; return that list."""
    store = open_store(spark, d, "quarantine", ("raw_events",))
    stages.ingest_events(store, _t(spark, d, "search_pages"), _t(spark, d, "feed_fetches"), as_of)
    return store.read("quarantine")


def search_health(spark, d):
    pages = _t(spark, d, "search_pages")
    problem = search.body_problem(F.col("status"), F.col("body"))
    hits = F.from_json("body", "hits array<string>").getField("hits")
    per = pages.select(
        F.date_trunc("hour", "fetched_at").alias("hour"), "status", problem.alias("problem"),
        F.when(problem.isNull(), F.size(hits)).alias("n_hits"),
    )
    return per.groupBy("hour").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if((F.col("status") != 200) & (F.col("status") != 429)).alias("failed"),
        F.count_if((F.col("status") == 200) & F.col("problem").isNotNull()).alias("bad_body"),
        F.coalesce(F.sum("n_hits"), F.lit(0)).cast("bigint").alias("hits"),
    )


def feed_latency(spark, d):
    """Per feed, seconds from each dated entry's stated time to the fetch that first landed it."""
    return activity.feed_latency(feeds.scan_feed_entries(_t(spark, d, "feed_fetches")))


def feed_health(spark, d):
    sources = _t(spark, d, "feed_sources")
    fetches = _t(spark, d, "feed_fetches")
    body = F.col("body")
    malformed = (F.col("status") == 200) & (body.isNull() | (body == "") | feeds.is_malformed(body))
    per_fetch = fetches.select("fetch_id", "feed_id", "fetched_at", "status", malformed.alias("malformed"))
    n = feeds.count_entries(fetches).select("fetch_id", "n_entries")
    per_feed = per_fetch.join(n, "fetch_id", "left").groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.count_if("malformed").alias("malformed"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.max("fetched_at").alias("latest_fetch"),
    )
    j = sources.select("feed_id", "url").join(per_feed, "feed_id", "left")
    return j.select("feed_id", "url", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ("fetches", "failed", "malformed", "entries")], "latest_fetch")


def landed_duplicates(spark, d):
    return duplicates.landed_duplicates(search.scan_search_hits(_t(spark, d, "search_pages")), _t(spark, d, "raw_events"))


# -- stage jobs ------------------------------------------------------------------
def ingest_events(spark, d, as_of=SNAPSHOT_AS_OF):
    store = open_store(spark, d, "ingest", ("raw_events",))
    return stages.ingest_events(store, _t(spark, d, "search_pages"), _t(spark, d, "feed_fetches"), as_of)


def insert_if_absent(spark, d, as_of=SNAPSHOT_AS_OF):
    """The whole raw layer after merging the landed rows: one row per id."""
    store = open_store(spark, d, "insert", ("raw_events",))
    fresh = stages.new_raw_events(store.read("raw_events"), _t(spark, d, "search_pages"), _t(spark, d, "feed_fetches"), as_of)
    store.append("raw_events", fresh)
    return L.dedupe_raw_events(store.read("raw_events"))


def conform_layer(spark, d, as_of=SNAPSHOT_AS_OF):
    raw = L.conform_layer(_t(spark, d, "raw_events"), "raw_events", as_of)
    return L.unique_by_key(raw, "raw_events")


def dedupe_raw_events(spark, d):
    """Replace the raw layer by one with a single row for each id."""
    store = open_store(spark, d, "dedupe", ("raw_events",))
    return store.replace("raw_events", L.dedupe_raw_events(store.read("raw_events")))


def pending_events(spark, d):
    return L.pending_events(_t(spark, d, "raw_events"), _t(spark, d, "messages"))


def pending_messages(spark, d):
    return L.pending_messages(_t(spark, d, "messages"), _t(spark, d, "sentiment"))


def take_batch(spark, d, n: int = 1000):
    return L.take_batch(pending_events(spark, d), n)


def normalize_text(spark, d):
    return pending_events(spark, d).select("id", normalize_text_fn("text").alias("text_clean"))


def detect_language(spark, d):
    """Language of each pending event's normalised text (empty texts skipped)."""
    pend = pending_events(spark, d).select("id", normalize_text_fn("text").alias("text_clean"))
    return lang_ops.detect_language(pend, _profiles(spark, d))


def reject_events(spark, d):
    return stages.rejected_events(pending_events(spark, d), _profiles(spark, d)).select("id", "reason")


def rejected_by_reason(spark, d):
    """Per day of posting, how many pending raw events cleaning refuses, by reason and detected language."""
    found = stages.rejected_events(pending_events(spark, d), _profiles(spark, d))
    return found.groupBy(F.to_date("created_at").alias("day"), "reason", "lang").agg(F.count(F.lit(1)).alias("events"))


def clean_messages(spark, d):
    store = open_store(spark, d, "clean", ("raw_events", "messages"))
    return stages.clean_messages(store, _profiles(spark, d))


def score_messages(spark, d, as_of=SNAPSHOT_AS_OF):
    store = open_store(spark, d, "score", ("messages", "sentiment"))
    return stages.score_messages(store, _t(spark, d, "lexicon"), _t(spark, d, "modifiers"), as_of)


def upsert_by_key(spark, d, as_of=SNAPSHOT_AS_OF):
    """Upsert fresh scores of all messages into the stored sentiment table by id."""
    fresh = stages.score_pending(_t(spark, d, "messages").select("id", "text_clean"),
                                 _t(spark, d, "lexicon"), _t(spark, d, "modifiers"), as_of)
    return L.upsert_by_key(_t(spark, d, "sentiment"), fresh, "id", ["compound", "label"])


def refresh_daily_metrics(spark, d):
    store = open_store(spark, d, "refresh", ("messages", "sentiment", "daily_metrics"))
    return stages.refresh_daily_metrics(store)


def backfill_days(spark, d, first="2024-02-01", last="2024-02-14"):
    store = open_store(spark, d, "backfill", ("messages", "sentiment", "daily_metrics"))
    return stages.backfill_days(store, first, last)


ALL_LAYERS = ("raw_events", "messages", "sentiment", "daily_metrics")


def run_all_stages(spark, d, as_of=SNAPSHOT_AS_OF):
    store = open_store(spark, d, "run", ALL_LAYERS)
    return stages.run_all_stages(store, _t(spark, d, "search_pages"), _t(spark, d, "feed_fetches"),
                                 _profiles(spark, d), _t(spark, d, "lexicon"), _t(spark, d, "modifiers"), as_of)


def resume_after_stop(spark, d, as_of=SNAPSHOT_AS_OF):
    """A run stopped after cleaning, then started again from the beginning."""
    store = open_store(spark, d, "resume", ALL_LAYERS)
    pages, fetches = _t(spark, d, "search_pages"), _t(spark, d, "feed_fetches")
    profiles = _profiles(spark, d)
    stages.ingest_events(store, pages, fetches, as_of)
    stages.clean_messages(store, profiles)
    again = LayerStore(spark, store.root, store.base)  # as a new process would open it
    return stages.run_all_stages(again, pages, fetches, profiles, _t(spark, d, "lexicon"),
                                 _t(spark, d, "modifiers"), as_of)


def rebuild_all_layers(spark, d, as_of=SNAPSHOT_AS_OF):
    store = open_store(spark, d, "rebuild", ("raw_events",))
    return stages.rebuild_all_layers(store, _profiles(spark, d), _t(spark, d, "lexicon"), _t(spark, d, "modifiers"), as_of)


def erase_authors(spark, d, authors=("voltwire_bot",)):
    """Erase the posts of some authors from every layer; returns the corrected daily metrics."""
    return upkeep.erase_authors(open_store(spark, d, "erase", ALL_LAYERS), list(authors))


def apply_edits(spark, d, as_of=SNAPSHOT_AS_OF):
    """Carry edits that landed after a post was stored through every layer; returns the edited posts."""
    return upkeep.apply_edits(open_store(spark, d, "edits", ALL_LAYERS), _t(spark, d, "search_pages"), _t(spark, d, "feed_fetches"),
                              _profiles(spark, d), _t(spark, d, "lexicon"), _t(spark, d, "modifiers"), as_of)


def query_layers(spark, d, sql: str | None = None):
    """Run SQL over the stored layers, registered as views under their names."""
    for name in ALL_LAYERS:
        _t(spark, d, name).createOrReplaceTempView(name)
    sql = sql or (
        "SELECT m.source, s.label, count(*) AS cnt FROM messages m JOIN sentiment s ON m.id = s.id "
        "GROUP BY m.source, s.label"
    )
    return spark.sql(sql)


def jdbc_layer(spark, d, url: str | None = None, table: str | None = None):
    """Append the stored daily rollup to a JDBC table and read it back in parallel ranges.

    Without a URL an in-process, in-memory Derby database is used.
    """
    import uuid
    table = table or f"daily_metrics_{uuid.uuid4().hex[:8]}"
    url = url or "jdbc:derby:memory:moodtide;create=true"
    daily = _t(spark, d, "daily_metrics")
    jdbc.append_layer_jdbc(daily, url, table)
    back = jdbc.read_layer_jdbc(spark, url, table, partition_column="volume", lower=0, upper=100_000, num_partitions=4)
    return back.select(F.col("DAY").alias("day"), F.col("AVG_COMPOUND").alias("avg_compound"),
                       F.col("POS_RATIO").alias("pos_ratio"), F.col("VOLUME").cast("bigint").alias("volume"))


# -- language and scoring ----------------------------------------------------------
def language_profiles(spark, d):
    return lang_ops.language_profiles(_t(spark, d, "lang_samples"))


def language_accuracy(spark, d):
    samples = _t(spark, d, "lang_samples")
    train = samples.where(F.col("sample_id") % 2 == 0)
    test = lang_ops.sample_labels(samples.where(F.col("sample_id") % 2 == 1)).select(
        F.col("sample_id").cast("string").alias("id"), F.col("lang").alias("label"),
        normalize_text_fn("text").alias("text_clean"))
    profiles = reliable_checkpoint(lang_ops.language_profiles(train))
    pred = test.select("id", "label").join(lang_ops.detect_language(test, profiles), "id", "left")
    return pred.groupBy(F.col("label").alias("lang")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("lang") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("samples"))


def _detectable(events: DataFrame) -> DataFrame:
    """Per event id, the start of its normalised text that detection reads; copies go after the cut."""
    start = F.substring(normalize_text_fn("text"), 1, lang_ops.MAX_DETECT_CHARS)
    return events.select("id", start.alias("text_clean")).dropDuplicates(["id"])


def language_mix(spark, d):
    events = _t(spark, d, "raw_events")
    days = events.select("id", F.to_date("created_at").alias("day")).dropDuplicates(["id"])
    found = lang_ops.detect_language(_detectable(events), _profiles(spark, d))
    return days.join(found, "id", "left").groupBy("day", "lang").agg(F.count(F.lit(1)).alias("cnt"))


def sentiment_score(spark, d):
    return score_texts(_t(spark, d, "messages"), _t(spark, d, "lexicon"), _t(spark, d, "modifiers"))


def label_transitions(spark, d):
    both = _t(spark, d, "messages").select("id", "text_clean").join(
        _t(spark, d, "sentiment").select("id", F.col("label").alias("old_label")), "id", "inner")
    fresh = score_and_label(both, _t(spark, d, "lexicon"), _t(spark, d, "modifiers"))
    j = both.select("id", "old_label").join(fresh.select("id", F.col("label").alias("new_label")), "id")
    return j.groupBy("old_label", "new_label").agg(F.count(F.lit(1)).alias("cnt"))


def lexicon_coverage(spark, d):
    return terms.lexicon_coverage(_t(spark, d, "messages"), _t(spark, d, "lexicon"))


# -- metrics and reports -----------------------------------------------------------
def join_scores(spark, d):
    return _scored(spark, d).select("id", "created_at", "source", "author", "compound", "label")


def daily_metrics(spark, d):
    return M.daily_metrics(_scored(spark, d))


def hourly_metrics(spark, d):
    return M.hourly_metrics(_scored(spark, d))


def weekly_metrics(spark, d):
    return M.weekly_metrics(_scored(spark, d))


def weekday_hour_sentiment(spark, d):
    return M.weekday_hour_sentiment(_scored(spark, d))


def source_comparison(spark, d):
    return M.source_comparison(_scored(spark, d))


def source_sentiment_gap(spark, d):
    """Per day, search minus feed mean sentiment, with a significance flag."""
    return M.source_sentiment_gap(_scored(spark, d))


def ma7_by_source(spark, d):
    return M.ma7_by_source(_scored(spark, d))


def overall_sentiment(spark, d):
    return M.overall_sentiment(_scored(spark, d))


def rolling_label_share(spark, d):
    return M.rolling_label_share(_scored(spark, d))


def volume_spikes(spark, d):
    return M.volume_spikes(_scored(spark, d))


def author_sentiment(spark, d):
    return M.author_sentiment(_t(spark, d, "messages"), _t(spark, d, "sentiment"))


def top_authors(spark, d):
    return M.top_authors(_t(spark, d, "messages"), _t(spark, d, "sentiment"))


def report_trend(spark, d):
    return M.report_trend(_t(spark, d, "daily_metrics"))


def report_overview(spark, d, as_of=SNAPSHOT_AS_OF):
    return M.report_overview(_t(spark, d, "messages"), as_of)


def report_label_mix(spark, d, as_of=REPORT_AS_OF):
    return M.report_label_mix(_scored(spark, d), as_of)


def label_consistency(spark, d):
    return M.label_consistency(_t(spark, d, "sentiment"))


def reconcile_rollup(spark, d):
    return M.reconcile_rollup(_t(spark, d, "daily_metrics"), M.daily_metrics(_scored(spark, d)))


def approx_compound_quantiles(spark, d, accuracy: int = 10_000):
    s = _scored(spark, d).where(F.col("compound").isNotNull())
    q = F.percentile_approx("compound", [0.5, 0.9], accuracy)
    return s.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# -- raw-layer analytics -----------------------------------------------------------
def approx_distinct_authors(spark, d):
    return activity.approx_distinct_authors(_t(spark, d, "raw_events"))


def author_activity(spark, d):
    return activity.author_activity(_t(spark, d, "raw_events"))


def hashtag_counts(spark, d):
    return activity.hashtag_counts(_t(spark, d, "raw_events"))


def link_domains(spark, d):
    return activity.link_domains(_t(spark, d, "raw_events"), _t(spark, d, "sentiment"))


def text_length_profile(spark, d):
    return activity.text_length_profile(_t(spark, d, "raw_events"))


def late_arrivals(spark, d):
    return activity.late_arrivals(_t(spark, d, "raw_events"))


def ingest_lag_quantiles(spark, d):
    return activity.ingest_lag_quantiles(_t(spark, d, "raw_events"))


def backlog_by_day(spark, d):
    return activity.backlog_by_day(_t(spark, d, "raw_events"), _t(spark, d, "messages"), _t(spark, d, "sentiment"))


def orphan_rows(spark, d):
    return L.orphan_rows(_t(spark, d, "raw_events"), _t(spark, d, "messages"), _t(spark, d, "sentiment"))


def thread_sentiment(spark, d):
    return activity.thread_sentiment(_t(spark, d, "raw_events"), _scored(spark, d))


def comment_depth(spark, d):
    return threads.comment_depth(_t(spark, d, "raw_events"))


def author_bursts_batch(spark, d):
    ev = _t(spark, d, "raw_events").select("id", "author", "created_at").dropDuplicates(["id"])
    return activity.author_bursts(ev)


# -- terms and duplicates ----------------------------------------------------------
def term_frequency(spark, d):
    return terms.term_frequency(_t(spark, d, "messages"))


def approx_top_terms(spark, d):
    return terms.approx_top_terms(_t(spark, d, "messages"))


def trending_terms(spark, d, as_of=REPORT_AS_OF):
    return terms.trending_terms(_t(spark, d, "messages"), as_of)


def term_sentiment(spark, d):
    return terms.term_sentiment(_t(spark, d, "messages"), _t(spark, d, "sentiment"))


def duplicate_texts(spark, d):
    return duplicates.duplicate_texts(_t(spark, d, "messages"))


def near_duplicate_posts(spark, d):
    return duplicates.near_duplicate_posts(_t(spark, d, "messages"))


def label_distribution(spark, d, as_of=REPORT_AS_OF):
    """Label counts of scored messages over the last seven days (a label with no rows is absent)."""
    recent = M.filter_recent(_scored(spark, d), as_of)
    return recent.groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))


def moving_average(spark, d):
    """Daily metrics of the current layers with their 7-row moving average."""
    daily = M.daily_metrics(_scored(spark, d))
    return daily.select("day", "avg_compound", M.moving_average(daily).alias("ma7"))


def daily_series(spark, d):
    """Trend and volume chart data of the stored rollup: oldest first, day at midnight."""
    return M.report_trend(_t(spark, d, "daily_metrics")).select("pos", "day", "avg_compound", "volume")


# -- filters and orderings of the stages, over whole stored tables ----------------
def drop_empty_text(spark, d):
    """Every raw event's normalised text, rows whose text normalises to nothing dropped."""
    norm = _t(spark, d, "raw_events").select("id", normalize_text_fn("text").alias("text_clean"))
    return textfn.drop_empty_text(norm, "text_clean")


def filter_language(spark, d, keep: str = "en"):
    """Distinct raw events whose normalised text is in ``keep`` or has no detectable language."""
    detected = lang_ops.detect_language(_detectable(_t(spark, d, "raw_events")), _profiles(spark, d))
    return detected.where(F.col("lang").isNull() | (F.col("lang") == keep))


def filter_recent(spark, d, as_of=None, days: int = 7):
    """Scored messages of the last ``days`` days up to ``as_of`` (default: the newest message)."""
    messages = _t(spark, d, "messages")
    if as_of is None:
        as_of = messages.agg(F.max("created_at")).first()[0] or SNAPSHOT_AS_OF
    scored = M.join_scores(messages, _t(spark, d, "sentiment"))
    return M.filter_recent(scored, as_of, days).select("id", "created_at", "compound", "label")


def sort_labels(spark, d):
    """Label counts over all scored messages, largest first."""
    dist = _scored(spark, d).groupBy("label").agg(F.count(F.lit(1)).alias("cnt"))
    return M.sort_labels(dist)


# -- column functions, applied over whole stored tables ---------------------------
def _hits(spark, d) -> DataFrame:
    return search.scan_search_hits(_t(spark, d, "search_pages"))


def _entries(spark, d) -> DataFrame:
    return feeds.scan_feed_entries(_t(spark, d, "feed_fetches"))


def pick_text(spark, d):
    """Each landed hit's text: the title when non-empty, else the comment, stripped."""
    return _hits(spark, d).select("page_id", "pos", payload.pick_text("title", "comment_text").alias("text"))


def hit_id(spark, d):
    return _hits(spark, d).select("page_id", "pos", payload.hit_id("objectID").alias("id"))


def epoch_to_timestamp(spark, d):
    return _hits(spark, d).select(
        "page_id", "pos", "created_at_i", payload.epoch_to_timestamp("created_at_i").alias("created_at"))


def pack_meta(spark, d):
    """Each landed hit's source-specific fields as one JSON object."""
    meta = payload.pack_meta(url=F.col("url"), points=F.col("points"), parent_id=F.col("parent_id"),
                             story_id=F.col("story_id"), story_title=F.col("story_title"))
    return _hits(spark, d).select("page_id", "pos", meta.alias("meta"))


def join_title_summary(spark, d):
    """Each feed entry's text: stripped title and summary joined with '. '."""
    return _entries(spark, d).select("fetch_id", "pos", payload.join_title_summary("title", "summary").alias("text"))


def entry_timestamp(spark, d, as_of=SNAPSHOT_AS_OF):
    return _entries(spark, d).select(
        "fetch_id", "pos", payload.entry_timestamp("published", "updated", as_of).alias("created_at"))


def entry_id(spark, d):
    return _entries(spark, d).select(
        "fetch_id", "pos", payload.entry_id("link", "title", "published", "updated").alias("id"))


def strip_urls(spark, d):
    return _t(spark, d, "raw_events").select("id", textfn.strip_urls("text").alias("text"))


def strip_tags(spark, d):
    return _t(spark, d, "raw_events").select("id", textfn.strip_tags("text").alias("text"))


def fold_case(spark, d):
    return _t(spark, d, "raw_events").select("id", textfn.fold_case("text").alias("text"))


def collapse_whitespace(spark, d):
    return _t(spark, d, "raw_events").select("id", textfn.collapse_whitespace("text").alias("text"))


def sentiment_label(spark, d):
    """Each stored score with the label its value gives."""
    return _t(spark, d, "sentiment").select("id", "compound", labels.sentiment_label("compound").alias("label"))


def volume_caption(spark, d):
    return _t(spark, d, "daily_metrics").select("day", "volume", labels.volume_caption("volume").alias("caption"))
