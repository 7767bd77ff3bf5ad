import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtide.operators import layers as L
from moodtide.operators import metrics as M

D = dt.datetime


def test_insert_if_absent_first_write_wins(spark):
    target = spark.createDataFrame([("a", "old")], "id string, v string")
    rows = spark.createDataFrame([("a", "new", 1), ("b", "1", 1), ("b", "2", 2)], "id string, v string, n int")
    new = L.insert_if_absent(target, rows, "id", ["n"])
    assert sorted(tuple(r) for r in new.collect()) == [("b", "1")]


def test_upsert_keeps_stamp_and_lets_null_win(spark):
    target = spark.createDataFrame([("a", 0.1, "positive", D(2024, 1, 1)), ("c", 0.5, "positive", D(2024, 1, 1))],
                                   "id string, compound double, label string, scored_at timestamp")
    rows = spark.createDataFrame([("a", -0.3, "negative", D(2024, 2, 1)), ("b", None, None, D(2024, 2, 1))],
                                 "id string, compound double, label string, scored_at timestamp")
    out = {r["id"]: tuple(r) for r in L.upsert_by_key(target, rows, "id", ["compound", "label"]).collect()}
    assert out["a"] == ("a", -0.3, "negative", D(2024, 1, 1))
    assert out["b"] == ("b", None, None, D(2024, 2, 1))
    assert out["c"] == ("c", 0.5, "positive", D(2024, 1, 1))


def test_conform_layer_raises_on_null_required(spark):
    raw = spark.createDataFrame([("x", None, D(2024, 1, 1), "t")], "id string, source string, created_at timestamp, text string")
    with pytest.raises(Exception, match="raw_events.source is NULL"):
        L.conform_layer(raw, "raw_events", "2024-03-01 00:00:00").collect()


def test_unique_by_key_names_conflicting_id(spark):
    raw = spark.createDataFrame([("x", "a"), ("x", "b"), ("y", "c"), ("y", "c")], "id string, text string")
    with pytest.raises(Exception, match="conflicting rows for key x"):
        L.unique_by_key(raw, "raw_events").collect()


def _scored(spark, rows):
    return spark.createDataFrame(rows, "id string, created_at timestamp, source string, author string, compound double, label string")


def test_daily_metrics_nulls_and_volume(spark):
    s = _scored(spark, [("1", D(2024, 1, 5, 1), "hn", None, 0.5, "positive"), ("2", D(2024, 1, 5, 2), "hn", None, -0.2, "negative"),
                        ("3", D(2024, 1, 5, 3), "hn", None, 0.0, "neutral"), ("4", D(2024, 1, 5, 4), "hn", None, None, None)])
    r = M.daily_metrics(s).collect()
    assert [(x["day"], x["avg_compound"], x["pos_ratio"], x["volume"]) for x in r] == [(dt.date(2024, 1, 5), 0.1, 0.25, 4)]


def test_report_overview_empty_and_full(spark):
    empty = spark.createDataFrame([], "id string, created_at timestamp")
    assert tuple(M.report_overview(empty, "2024-01-31 00:00:00").first()) == (D(2024, 1, 31), 0, D(2024, 1, 31))
    full = spark.createDataFrame([("a", D(2024, 3, 5))], "id string, created_at timestamp")
    assert M.report_overview(full, "2024-01-31 00:00:00").first()["last_msg_ts"] == D(2024, 3, 5)


def test_recent_window_bounds(spark):
    s = _scored(spark, [("1", D(2024, 1, 24), "hn", None, 0.1, "positive"), ("2", D(2024, 1, 23, 23, 59, 59), "hn", None, 0.1, "positive"),
                        ("3", D(2024, 5, 1), "hn", None, -0.1, "negative")])
    mix = {r["label"]: r["cnt"] for r in M.report_label_mix(s, "2024-01-31 00:00:00").collect()}
    assert mix == {"positive": 1, "negative": 1}


def test_moving_average_over_rows_not_days(spark):
    days = [1, 2, 3, 10, 11, 12, 13, 30]
    vals = [0.1, 0.3, None, -0.1, 0.5, 0.2, 0.2, 0.7]
    daily = spark.createDataFrame([(dt.date(2024, 1, d), v, 1) for d, v in zip(days, vals)],
                                  "day date, avg_compound double, volume bigint")
    got = [r["ma7"] for r in M.report_trend(daily).orderBy("pos").collect()]
    want = [None, 0.2, 0.2, 0.1, 0.2, 0.2, 0.2, 0.3]
    assert got == [None if w is None else pytest.approx(w, abs=1e-12) for w in want]


def test_volume_spikes_count_missing_days_as_zero(spark):
    rows = [(str(i), D(2024, 1, 1 + i), "hn", None, 0.1, "positive") for i in range(7)]
    rows += [(f"x{i}", D(2024, 1, 10), "hn", None, 0.1, "positive") for i in range(3)]
    out = M.volume_spikes(_scored(spark, rows)).collect()
    # Jan 10: the 7 days before hold 5 rows (Jan 3-7) -> baseline 5/7; 3 >= 2 * 5/7.
    assert [(r["day"], r["volume"]) for r in out] == [(dt.date(2024, 1, 10), 3)]
    assert out[0]["baseline"] == pytest.approx(5 / 7)


def test_merge_days_never_deletes(spark):
    stored = spark.createDataFrame([(dt.date(2023, 12, 1), 0.1, 0.5, 2), (dt.date(2024, 1, 1), 0.0, 0.0, 1)], "day date, avg_compound double, pos_ratio double, volume bigint")
    fresh = spark.createDataFrame([(dt.date(2024, 1, 1), 0.3, 1.0, 5)], "day date, avg_compound double, pos_ratio double, volume bigint")
    out = sorted(tuple(r) for r in M.merge_days(stored, fresh).collect())
    assert out == [(dt.date(2023, 12, 1), 0.1, 0.5, 2), (dt.date(2024, 1, 1), 0.3, 1.0, 5)]


def test_source_sentiment_gap_edge_days(spark):
    import math
    import statistics
    from moodtide.operators import metrics as M
    D = dt.datetime
    rows = [
        # two scores per side, so the test runs
        ("a", D(2024, 2, 1, 1), "hn", 0.5), ("b", D(2024, 2, 1, 2), "hn", 0.7),
        ("c", D(2024, 2, 1, 3), "rss", -0.2), ("d", D(2024, 2, 1, 23, 59), "rss", 0.0),
        # one side only
        ("e", D(2024, 2, 2, 5), "hn", 0.3), ("f", D(2024, 2, 2, 6), "hn", 0.1),
        # a single feed score: no variance on that side
        ("g", D(2024, 2, 3), "hn", 0.2), ("h", D(2024, 2, 3, 1), "hn", 0.4), ("i", D(2024, 2, 3, 2), "rss", 0.9),
        # equal scores on both sides: zero variance, no t
        ("j", D(2024, 2, 4), "hn", 0.1), ("k", D(2024, 2, 4), "hn", 0.1),
        ("l", D(2024, 2, 4), "rss", 0.1), ("m", D(2024, 2, 4), "rss", 0.1),
        # another source and a NULL score are ignored by both sides
        ("n", D(2024, 2, 1, 4), "other", 0.9), ("o", D(2024, 2, 1, 5), "hn", None),
    ]
    scored = spark.createDataFrame(rows, "id string, created_at timestamp, source string, compound double")
    got = {r["day"]: r for r in M.source_sentiment_gap(scored).collect()}

    def side(day, src):
        return [c for _, t, s, c in rows if t.date() == day and s == src and c is not None]

    assert set(got) == {dt.date(2024, 2, d) for d in (1, 2, 3, 4)}
    for day, r in got.items():
        s, f = side(day, "hn"), side(day, "rss")
        assert (r["n_search"], r["n_feed"]) == (len(s), len(f))
        ms = statistics.fmean(s) if s else None
        mf = statistics.fmean(f) if f else None
        assert r["avg_search"] == pytest.approx(ms) if s else r["avg_search"] is None
        assert r["avg_feed"] == pytest.approx(mf) if f else r["avg_feed"] is None
        t = None
        if len(s) >= 2 and len(f) >= 2:
            se = math.sqrt(statistics.variance(s) / len(s) + statistics.variance(f) / len(f))
            t = (ms - mf) / se if se > 0 else None
        assert (r["t"] is None) == (t is None)
        if t is not None:
            assert r["t"] == pytest.approx(t)
        assert r["significant"] == (t is not None and abs(t) >= 1.96)
