"""The store of layers and its upkeep: compaction, erased authors, edited posts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.plans import jobs, stages, upkeep
from moodtide.plans.store import LayerStore

REJECTED = "id string, reason string"


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_compaction_keeps_every_row(spark, tmp_path):
    base = str(tmp_path / "base")
    spark.createDataFrame([("base", "empty")], REJECTED).write.parquet(base)
    store = LayerStore(spark, str(tmp_path / "store"), {"rejected": [base]})
    for k in range(5):
        added = store.append("rejected", spark.createDataFrame([(f"e{k}", "empty"), ("same", "empty")], REJECTED).coalesce(1))
        assert sorted(r.id for r in added.collect()) == [f"e{k}", "same"]
    rows = _sorted(store.read("rejected"))
    open_reader = store.read("rejected")
    done = upkeep.compact_layers(store, ("rejected",)).collect()
    assert [tuple(r) for r in done] == [("rejected", 11, len(open_reader.inputFiles()), 1)] and done[0].files_before > 5
    assert _sorted(store.read("rejected")) == rows and store.superseded("rejected") == []
    assert [tuple(r)[1:] for r in upkeep.compact_layers(store, ("rejected",)).collect()] == [(11, 1, 1)]
    store.append("rejected", spark.createDataFrame([("later", "empty")], REJECTED))
    assert _sorted(LayerStore(spark, store.root, store.base).read("rejected")) == sorted([*rows, ("later", "empty")])
    assert spark.read.parquet(base).count() == 1


def test_unfinished_rewrite_is_not_read(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.append("rejected", spark.createDataFrame([("a", "empty")], REJECTED))
    half = store.replace("rejected", spark.createDataFrame([("b", "empty")], REJECTED))
    assert half.count() == 1
    (tmp_path / "rejected" / "1" / "_SUCCESS").unlink()  # as if Spark had stopped just before the end
    assert _sorted(store.read("rejected")) == [("a", "empty")]
    store.replace("rejected", spark.createDataFrame([("c", "empty")], REJECTED))
    assert _sorted(store.read("rejected")) == [("c", "empty")]


def test_erased_authors_stay_erased(spark, sf0001):
    store = jobs.open_store(spark, sf0001, "test-erase", jobs.ALL_LAYERS)
    raw, messages, sentiment = (store.read(layer) for layer in ("raw_events", "messages", "sentiment"))
    bot = "voltwire_bot"
    ids = {r.id for df in (raw, messages) for r in df.where(F.col("author") == bot).select("id").collect()}
    scored = {r.id for r in sentiment.select("id").collect()}
    touched = {r.created_at.date() for r in messages.collect() if r.id in ids & scored}
    stored = {r.day: r for r in store.read("daily_metrics").collect()}
    found = {r.day: r for r in upkeep.erase_authors(store, [bot]).collect()}

    left = {r.day: r for r in stages.fresh_daily(store).collect()}
    assert touched and found == {d: r for d, r in stored.items() if d not in touched} | {d: r for d, r in left.items() if d in touched}
    for layer, before in (("raw_events", raw), ("messages", messages), ("sentiment", sentiment)):
        assert _sorted(store.read(layer)) == [r for r in _sorted(before) if r[0] not in ids]

    layers = {layer: _sorted(store.read(layer)) for layer in jobs.ALL_LAYERS}
    upkeep.erase_authors(store, [bot, "no such author"])
    assert {layer: _sorted(store.read(layer)) for layer in layers} == layers

    stages.ingest_events(store, jobs._t(spark, sf0001, "search_pages"), jobs._t(spark, sf0001, "feed_fetches"), jobs.SNAPSHOT_AS_OF)
    assert not ids & {r.id for r in store.read("raw_events").select("id").collect()}


@pytest.mark.parametrize("writes", range(1, 5))
def test_erasure_goes_on_after_a_stop(spark, sf0001, monkeypatch, writes):
    whole = jobs.open_store(spark, sf0001, "test-erase-whole", jobs.ALL_LAYERS)
    upkeep.erase_authors(whole, ["voltwire_bot"])
    store = jobs.open_store(spark, sf0001, "test-erase-stop", jobs.ALL_LAYERS)
    write, left = LayerStore._write, [writes]

    def stop(self, *args):
        left[0] -= 1
        if left[0] < 0:
            raise KeyboardInterrupt
        return write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LayerStore, "_write", stop)
        upkeep.erase_authors(store, ["voltwire_bot"])
    upkeep.erase_authors(store, ["voltwire_bot"])
    for layer in jobs.ALL_LAYERS:
        assert _sorted(store.read(layer)) == _sorted(whole.read(layer))


def test_edits_reach_every_layer(spark, tmp_path):
    """Made-up posts: one edited, one edited and back again, one edited into another language, one into nothing."""
    at = dt.datetime(2024, 1, 5)
    hour = dt.timedelta(hours=1)
    old = {"1": "a good car for the road", "2": "the same old story about cars", "3": "we like the new car", "4": "this is one more car"}
    raw = [(f"hn_{k}", "hn", at, "ann", t, None, "{}", at) for k, t in old.items()]
    landed = [("1", "a bad car for the road", 2), ("1", "too early", -2), ("2", "another story", 1), ("2", old["2"], 3),
              ("3", "der wagen ist nicht gut und die strasse ist lang", 1), ("4", "#gone", 1), ("9", "not stored", 1)]
    pages = [(n, at + h * hour, "", 200, '{"hits":[{"objectID":"%s","created_at_i":1704412800,"comment_text":"%s"}]}' % (k, t)) for n, (k, t, h) in enumerate(landed)]
    tables = {
        "raw_events": (raw, schemas.RAW_EVENTS),
        "messages": ([(f"hn_{k}", at, "ann", old[k], "en", "hn") for k in "123"], schemas.MESSAGES),
        "sentiment": ([(f"hn_{k}", 0.5, "positive", at) for k in "123"], schemas.SENTIMENT),
        "daily_metrics": ([(at.date(), 0.5, 1.0, 3), (dt.date(2023, 12, 1), 0.1, 0.2, 7)], schemas.DAILY_METRICS),
        "search_pages": (pages, schemas.SEARCH_PAGES),
        "feed_fetches": ([], schemas.FEED_FETCHES),
        "lexicon": ([("good", 2.0), ("bad", -2.0)], schemas.LEXICON),
        "modifiers": ([("very", "booster")], schemas.MODIFIERS),
        "lang_samples": ([(1, "en", "the car is good and the road is long we like this one a bad story"), (2, "de", "der wagen ist nicht gut und die strasse ist lang")],
                         "sample_id bigint, lang string, text string"),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{tmp_path}/{name}.parquet")
    d = str(tmp_path)
    store = jobs.open_store(spark, d, "test-edits", jobs.ALL_LAYERS)
    args = (jobs._t(spark, d, "search_pages"), jobs._t(spark, d, "feed_fetches"), jobs._profiles(spark, d), jobs._t(spark, d, "lexicon"), jobs._t(spark, d, "modifiers"))
    found = {r.id: r for r in upkeep.apply_edits(store, *args, jobs.SNAPSHOT_AS_OF).collect()}
    assert set(found) == {"hn_1", "hn_3", "hn_4"}
    assert (found["hn_1"].text_clean, found["hn_1"].label) == ("a bad car for the road", "negative")
    assert found["hn_3"].text_clean is found["hn_3"].compound is found["hn_4"].text_clean is None

    assert {r.id: r.text for r in store.read("raw_events").collect()} == {
        "hn_1": "a bad car for the road", "hn_2": old["2"], "hn_3": landed[4][1], "hn_4": "#gone"}
    assert {r.id: r.text_clean for r in store.read("messages").collect()} == {"hn_1": "a bad car for the road", "hn_2": old["2"]}
    assert {r.id: (r.label, r.scored_at) for r in store.read("sentiment").collect()} == {"hn_1": ("negative", at), "hn_2": ("positive", at)}
    assert {r.id: r.reason for r in store.read("rejected").collect()} == {"hn_3": "language", "hn_4": "empty"}
    days = {r.day: r for r in store.read("daily_metrics").collect()}
    assert (days[at.date()].volume, days[at.date()].pos_ratio) == (2, 0.5) and days[dt.date(2023, 12, 1)].volume == 7
    assert upkeep.apply_edits(store, *args, jobs.SNAPSHOT_AS_OF).count() == 0
