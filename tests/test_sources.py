import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtide.functions import payload
from moodtide.plans import stages
from moodtide.sources import feeds, search

AS_OF = "2024-01-31 00:00:00"


def _pages(spark, bodies):
    rows = [(i, dt.datetime(2024, 1, 2), "req", st, b) for i, (st, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, fetched_at timestamp, request string, status int, body string")


def test_hits_scan_and_mapping(spark):
    good = ('{"hits": [{"objectID": "1", "created_at_i": 1704067200, "title": " EV news ", "_tags": ["story"]},'
            '{"objectID": "2", "created_at_i": 1704067200, "title": "", "comment_text": "nice \\u26a1"},'
            '{"objectID": "3", "created_at_i": 1704067200, "title": " ", "comment_text": "nice"}]}')
    pages = _pages(spark, [(200, good), (200, '{"nbHits": 0}'), (200, '{"hits": [{"objectID": "9"'), (429, "{}"),
                           (200, ""), (200, None), (200, '{"hits": []}')])
    hits = search.scan_search_hits(pages)
    assert hits.count() == 3
    ev = {r["id"]: r for r in search.hits_to_events(hits).collect()}
    assert set(ev) == {"hn_1", "hn_2"}  # a blank title beats the comment and strips to nothing
    assert ev["hn_1"]["text"] == "EV news"
    assert ev["hn_1"]["created_at"] == dt.datetime(2024, 1, 1)
    assert ev["hn_1"]["meta"] == '{"url":null,"points":null,"parent_id":null,"story_id":null,"story_title":null}'
    assert ev["hn_2"]["text"] == "nice ⚡"
    reasons = {r["payload_id"]: r["reason"] for r in stages.quarantine(pages, pages.limit(0).select(
        F.col("page_id").alias("fetch_id"), F.lit(1).cast("bigint").alias("feed_id"), "fetched_at", "status", "body")).collect()}
    assert reasons == {1: "no_hits", 2: "unparseable", 3: "http_status", 4: "empty", 5: "empty"}


def test_topic_and_lookback(spark):
    fetched = dt.datetime(2024, 1, 2)
    cutoff = int(fetched.replace(tzinfo=dt.timezone.utc).timestamp()) - 86400
    body = ('{"hits": ['
            f'{{"objectID": "1", "created_at_i": {cutoff}, "title": "Electric vehicles", "_tags": ["story"]}},'
            f'{{"objectID": "2", "created_at_i": {cutoff + 1}, "comment_text": "an ELECTRICAL vehicle", "_tags": ["comment"]}},'
            f'{{"objectID": "3", "created_at_i": {cutoff + 1}, "title": "electric", "_tags": ["story"]}},'
            f'{{"objectID": "4", "title": "electric vehicle", "_tags": ["story"]}},'
            f'{{"objectID": "5", "created_at_i": {cutoff + 99999}, "title": "electric vehicle", "_tags": ["poll"]}}]}}')
    hits = search.scan_search_hits(_pages(spark, [(200, body)]))
    topic = {r["objectID"] for r in search.filter_topic(hits).collect()}
    assert topic == {"1", "2", "4"}
    recent = {r["objectID"] for r in search.filter_lookback(hits).collect()}
    assert recent == {"2", "3", "5"}


FEED_CASES = [
    ("A", "B", "https://example.com/a", "Mon, 01 Jan 2024 00:00:00 GMT", None, "A. B", "rss_adc399601c8539c65bb615969606c3b6"),
    ("Recall", None, None, None, "2024-01-02T00:00:00Z", "Recall.", "rss_534bb1f5268b3e731eef6a268be67941"),
    (None, "B", "https://example.com/b", "Mon, 01 Jan 2024 10:00:00 +0200", None, ". B", "rss_dbda471cc6c92dd627acd89c6cc11222"),
    (None, None, None, "2024-01-01T00:00:00Z", None, ".", "rss_da46986133e32acabd9810872be33d22"),
    ("U", None, "https://example.com/u", None, None, "U.", "rss_f77de6f0f87214b87622c9b6683a84d5"),
]


def test_feed_entry_ids_and_text(spark):
    df = spark.createDataFrame([c[:5] for c in FEED_CASES],
                               "title string, summary string, link string, published string, updated string")
    rows = df.select(payload.join_title_summary("title", "summary").alias("text"),
                     payload.entry_id("link", "title", "published", "updated").alias("id"),
                     payload.entry_timestamp("published", "updated", AS_OF).alias("ts")).collect()
    for row, case in zip(rows, FEED_CASES):
        assert (row["text"], row["id"]) == (case[5], case[6])
    assert rows[4]["ts"] == dt.datetime(2024, 1, 31)


def test_rss_and_atom_documents(spark):
    rss = ('<?xml version="1.0"?><rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/"><channel><title>F</title>'
           '<item><title>T1</title><description><![CDATA[<p>S &amp; more</p>]]></description><link>https://e.com/1</link>'
           '<dc:creator>ann</dc:creator><pubDate>Mon, 01 Jan 2024 00:00:00 EST</pubDate></item>'
           '<item><title>T2 &amp; co</title><author>bob@x (bob)</author></item></channel></rss>')
    atom = ('<?xml version="1.0"?><feed xmlns="http://www.w3.org/2005/Atom"><title>A</title>'
            '<entry><title>E1</title><content>C1</content><link rel="replies" href="https://e.com/r"/>'
            '<link href="https://e.com/e1"/><author><name>cy</name></author><updated>2024-01-02T03:04:05.678+01:00</updated></entry>'
            '</feed>')
    broken = '<?xml version="1.0"?><rss version="2.0"><channel><title>A & B</title><item><title>x</title></item></channel></rss>'
    fetches = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 2), 200, rss), (2, 2, dt.datetime(2024, 1, 2), 200, atom),
         (3, 3, dt.datetime(2024, 1, 2), 200, broken), (4, 3, dt.datetime(2024, 1, 2), 503, "<html/>")],
        "fetch_id bigint, feed_id bigint, fetched_at timestamp, status int, body string")
    e = {(r["fetch_id"], r["pos"]): r for r in feeds.scan_feed_entries(fetches).collect()}
    assert set(e) == {(1, 0), (1, 1), (2, 0)}
    assert e[(1, 0)]["summary"] == "<p>S &amp; more</p>" and e[(1, 0)]["author"] == "ann"
    assert e[(1, 1)]["title"] == "T2 & co" and e[(1, 1)]["author"] == "bob@x (bob)"
    assert e[(2, 0)]["link"] == "https://e.com/e1" and e[(2, 0)]["summary"] == "C1" and e[(2, 0)]["author"] == "cy"
    ev = {(r["fetch_id"], r["pos"]): r for r in feeds.entries_to_events(feeds.scan_feed_entries(fetches), AS_OF).collect()}
    assert ev[(1, 0)]["created_at"] == dt.datetime(2024, 1, 1, 5)
    assert ev[(2, 0)]["created_at"] == dt.datetime(2024, 1, 2, 2, 4, 5)
    assert ev[(1, 1)]["created_at"] == dt.datetime(2024, 1, 31)
    reasons = {r["fetch_id"]: r["reason"] for r in fetches.select(
        "fetch_id", feeds.document_problem(F.col("status"), F.col("body")).alias("reason")).collect()}
    assert reasons == {1: None, 2: None, 3: "unparseable", 4: "http_status"}
