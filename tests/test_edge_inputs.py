"""Feeds, times, scores and streams on inputs that are easy to get wrong."""

import datetime as dt

import pytest

from moodtide.functions import payload
from moodtide.operators.sentiment import sentiment_score
from moodtide.plans import jobs
from moodtide.sources import feeds
from moodtide.streaming import jobs as streams


def test_opposite_words_cancel_to_zero(spark):
    lexicon = spark.createDataFrame([("up", 0.1), ("fine", 0.2), ("down", -0.3), (":-d", 2.0), ("<3", 1.0)], "token string, valence double")
    modifiers = spark.createDataFrame([("very", "booster")], "token string, kind string")
    texts = {"a": "up fine down !!!!", "b": "so :-d", "c": "(:-d", "d": "<3 !", "e": "x<3"}
    got = dict(map(tuple, sentiment_score(spark.createDataFrame(list(texts.items()), "id string, text_clean string"), lexicon, modifiers).collect()))
    assert got["a"] == 0 and got["c"] == got["e"] == 0
    assert got["b"] == pytest.approx(0.4588) and got["d"] == pytest.approx(round(1.292 / (1.292**2 + 15) ** 0.5, 4))


def test_feed_times(spark):
    at = dt.datetime(2024, 1, 1, 10, 0)
    texts = {"Mon, 01 Jan 2024 10:00 GMT": at, "1 Jan 24 10:00:00 GMT": at, "2024-01-01T10:00Z": at, "2024-01-01T12:00+02:00": at,
             "Mon, 01 Jan 2024 05:00:00 EST": at, "20240101T100000Z": at, "20240101T1200+0200": at,
             "20240101": dt.datetime(2024, 1, 1), "12:30": None, "10": None, "soon": None, "1 Jan 70 00:00 GMT": dt.datetime(1970, 1, 1)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select("t", payload.parse_feed_time("t").cast("string").alias("at")).collect()
    assert {r.t: r["at"] for r in got} == {t: v and str(v) for t, v in texts.items()}


def test_rss_that_mentions_atom_keeps_its_items(spark):
    rss = "<?xml version='1.0'?><!-- a --><rss><channel><item><title>t</title><description><![CDATA[--> ?> <feed> tags]]></description></item></channel></rss>"
    atom = "<?xml version='1.0'?>\n<feed xmlns='http://www.w3.org/2005/Atom'><entry><title>u</title></entry></feed>"
    bodies = [rss, atom, "\ufeff" + atom, "\ufeff" + rss]
    rows = spark.createDataFrame([(n, 1, None, 200, b) for n, b in enumerate(bodies, 1)], "fetch_id bigint, feed_id bigint, fetched_at timestamp, status int, body string")
    assert sorted((r.fetch_id, r.title) for r in feeds.scan_feed_entries(rows).collect()) == [(1, "t"), (2, "u"), (3, "u"), (4, "t")]


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The stored tables again, each as a folder of part files."""
    to = tmp_path_factory.mktemp("folders")
    for name in ["raw_events", "messages", "sentiment", "daily_metrics", "search_pages", "feed_fetches", "feed_sources", "lexicon", "modifiers", "lang_samples"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{to}/{name}.parquet")
    return str(to)


@pytest.mark.parametrize("name", ["stream_ingest_events", "stream_clean_messages", "stream_score_messages", "stream_daily_volume",
                                  "author_bursts", "stream_all_stages"])
def test_streams_read_files_and_folders_alike(spark, sf0001, folders, name):
    job = getattr(streams, name)
    one, parts = (sorted(map(str, job(spark, d).collect())) for d in (sf0001, folders))
    assert one == parts
    assert one or name == "author_bursts"  # the smallest tables hold no burst


def test_streamed_ingest_equals_the_batch(spark, sf0001):
    stored = {r.id for r in jobs._t(spark, sf0001, "raw_events").select("id").collect()}
    streamed = {r.id for r in streams.stream_ingest_events(spark, sf0001).select("id").collect()}
    assert streamed == stored | {r.id for r in jobs.ingest_events(spark, sf0001).select("id").collect()}
