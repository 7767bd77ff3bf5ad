"""Feed entries and their raw-event rows against a plain-Python parse of the same documents."""

import datetime as dt
import email.utils
import hashlib
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from moodtide.plans import jobs

ATOM = "{http://www.w3.org/2005/Atom}"
DC = "{http://purl.org/dc/elements/1.1/}"
AS_OF = dt.datetime(2024, 3, 1)


def _text(el):
    if el is None:
        return None
    return "".join(el.itertext()).strip()


def python_entries(folder):
    out = {}
    table = pq.read_table(f"{folder}/feed_fetches.parquet").to_pylist()
    for row in table:
        if row["status"] != 200 or not row["body"]:
            continue
        try:
            root = ET.fromstring(row["body"].encode())
        except ET.ParseError:
            continue
        if root.tag == f"{ATOM}feed":
            for pos, e in enumerate(root.findall(f"{ATOM}entry")):
                link = None
                for l in e.findall(f"{ATOM}link"):
                    if l.get("rel") in (None, "alternate"):
                        link = l.get("href")
                        break
                summary = e.find(f"{ATOM}summary")
                if summary is None:
                    summary = e.find(f"{ATOM}content")
                author = e.find(f"{ATOM}author/{ATOM}name")
                out[(row["fetch_id"], pos)] = (_text(e.find(f"{ATOM}title")), _text(summary), link, _text(author),
                                               _text(e.find(f"{ATOM}published")), _text(e.find(f"{ATOM}updated")))
        else:
            for pos, i in enumerate(root.findall("channel/item")):
                author = i.find("author")
                if author is None:
                    author = i.find(f"{DC}creator")
                out[(row["fetch_id"], pos)] = (_text(i.find("title")), _text(i.find("description")), _text(i.find("link")),
                                               _text(author), _text(i.find("pubDate")), _text(i.find(f"{DC}date")))
    return out


def parse_time(s):
    if not s:
        return None
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        try:
            t = email.utils.parsedate_to_datetime(s)
        except (TypeError, ValueError):
            return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def python_event(e):
    title, summary, link, _, published, updated = e
    ts = parse_time(published) or parse_time(updated)
    key = link if link else (title or "").strip()
    suffix = f"{int(ts.replace(tzinfo=dt.timezone.utc).timestamp())}.0" if ts else ""
    text = f"{(title or '').strip()}. {(summary or '').strip()}".strip()
    return "rss_" + hashlib.md5((key + suffix).encode()).hexdigest(), ts or AS_OF, text


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_entries_and_events_match_python(spark, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    want = python_entries(d)
    got = {(r["fetch_id"], r["pos"]): tuple(None if v is None else v.strip() for v in
                                            (r["title"], r["summary"], r["link"], r["author"], r["published"], r["updated"]))
           for r in jobs.scan_feed_entries(spark, d).collect()}
    assert got == want
    events = {(r["fetch_id"], r["pos"]): (r["id"], r["created_at"], r["text"]) for r in jobs.entries_to_events(spark, d).collect()}
    assert events == {k: python_event(v) for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_column_functions_match_python(spark, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    want = {k: python_event(v) for k, v in python_entries(d).items()}
    ids = {(r["fetch_id"], r["pos"]): r["id"] for r in jobs.entry_id(spark, d).collect()}
    times = {(r["fetch_id"], r["pos"]): r["created_at"] for r in jobs.entry_timestamp(spark, d).collect()}
    texts = {(r["fetch_id"], r["pos"]): r["text"] for r in jobs.join_title_summary(spark, d).collect()}
    assert ids == {k: v[0] for k, v in want.items()}
    assert times == {k: v[1] for k, v in want.items()}
    assert texts == {k: v[2] for k, v in want.items()}


def _well_formed(body):
    try:
        ET.fromstring(body.encode())
        return True
    except ET.ParseError:
        return False


def python_search_problem(status, body):
    import json
    if status != 200:
        return "http_status"
    if not body:
        return "empty"
    try:
        doc = json.loads(body)
    except ValueError:
        return "unparseable"
    if not (isinstance(doc, dict) and isinstance(doc.get("hits"), list)):
        return "no_hits"
    return None


def python_feed_problem(status, body):
    if status != 200:
        return "http_status"
    if not body:
        return "empty"
    return None if _well_formed(body) else "unparseable"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_health_matches_python(spark, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    entries = {}
    for fetch_id, _ in python_entries(d):
        entries[fetch_id] = entries.get(fetch_id, 0) + 1
    want = {}
    for s in pq.read_table(f"{d}/feed_sources.parquet").to_pylist():
        want[s["feed_id"]] = [s["url"], 0, 0, 0, 0, None]
    for f in pq.read_table(f"{d}/feed_fetches.parquet").to_pylist():
        if f["feed_id"] not in want:
            continue
        w = want[f["feed_id"]]
        w[1] += 1
        w[2] += f["status"] is not None and f["status"] != 200
        w[3] += f["status"] == 200 and not (f["body"] and _well_formed(f["body"]))
        w[4] += entries.get(f["fetch_id"], 0)
        w[5] = f["fetched_at"] if w[5] is None or (f["fetched_at"] and f["fetched_at"] > w[5]) else w[5]
    got = {r["feed_id"]: [r["url"], r["fetches"], r["failed"], r["malformed"], r["entries"], r["latest_fetch"]]
           for r in jobs.feed_health(spark, d).collect()}
    naive = [None if v[5] is None else v[5].replace(tzinfo=None) for v in want.values()]
    assert got == {k: [v[0], v[1], int(v[2]), int(v[3]), v[4], t] for (k, v), t in zip(want.items(), naive)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_python(spark, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    want = set()
    for p in pq.read_table(f"{d}/search_pages.parquet").to_pylist():
        reason = python_search_problem(p["status"], p["body"])
        if reason:
            want.add(("search_pages", p["page_id"], reason))
    for f in pq.read_table(f"{d}/feed_fetches.parquet").to_pylist():
        reason = python_feed_problem(f["status"], f["body"])
        if reason:
            want.add(("feed_fetches", f["fetch_id"], reason))
    rows = jobs.quarantine_bad_payloads(spark, d).collect()
    assert len(rows) == len(want)
    assert {(r["source_table"], r["payload_id"], r["reason"]) for r in rows} == want


def test_search_problem_on_odd_bodies(spark):
    from pyspark.sql import functions as F
    from moodtide.sources import search
    # Made-up page bodies covering each reason, including JSON that is not an object.
    cases = [(200, '{"hits": []}'), (200, '{"hits": [{"objectID": "1"}]}'), (200, '{"nbHits": 3}'),
             (200, '{"hits": {"a": 1}}'), (200, "[1, 2]"), (200, "17"), (200, "{not json"), (200, ""),
             (200, None), (500, '{"hits": []}'), (404, None)]
    df = spark.createDataFrame(cases, "status int, body string")
    got = [r[0] for r in df.select(search.body_problem(F.col("status"), F.col("body"))).collect()]
    assert got == [python_search_problem(s, b) for s, b in cases]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_latency_matches_python(spark, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    fetches = {f["fetch_id"]: (f["feed_id"], f["fetched_at"].replace(tzinfo=None))
               for f in pq.read_table(f"{d}/feed_fetches.parquet").to_pylist()}
    first = {}
    for (fetch_id, _), e in python_entries(d).items():
        stated = parse_time(e[4]) or parse_time(e[5])
        if stated is None:
            continue
        feed_id, fetched_at = fetches[fetch_id]
        key = (feed_id, python_event(e)[0])
        first[key] = (min(first[key][0], fetched_at) if key in first else fetched_at, stated)
    per = {}
    for (feed_id, _), (f, s) in first.items():
        per.setdefault(feed_id, []).append(int((f - s).total_seconds()))
    assert per, "some entries should carry a time"
    got = {r["feed_id"]: r for r in jobs.feed_latency(spark, d).collect()}
    assert set(got) == set(per)
    for feed_id, lats in per.items():
        r = got[feed_id]
        assert (r["entries"], r["min_latency_s"], r["max_latency_s"], r["stated_after_fetch"]) == \
            (len(lats), min(lats), max(lats), sum(x < 0 for x in lats))
        assert r["avg_latency_s"] == pytest.approx(sum(lats) / len(lats))
