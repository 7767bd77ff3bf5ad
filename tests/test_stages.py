"""Stage jobs over a store: idempotent re-runs, restarts, rebuilds."""

import pytest
from pyspark.sql import functions as F

from moodtide.plans import jobs, stages
from moodtide.plans.store import LayerStore


def _rows(df, key="id"):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_full_run_twice_changes_nothing(spark, sf0001):
    store = jobs.open_store(spark, sf0001, "test-run", jobs.ALL_LAYERS)
    args = (jobs._t(spark, sf0001, "search_pages"), jobs._t(spark, sf0001, "feed_fetches"), jobs._profiles(spark, sf0001),
            jobs._t(spark, sf0001, "lexicon"), jobs._t(spark, sf0001, "modifiers"), jobs.SNAPSHOT_AS_OF)
    first = _rows(stages.run_all_stages(store, *args), "day")
    sizes = {l: store.read(l).count() for l in ("raw_events", "messages", "rejected", "sentiment", "quarantine")}
    second = _rows(stages.run_all_stages(store, *args), "day")
    assert first == second
    assert sizes == {l: store.read(l).count() for l in sizes}
    # Keys stay unique and every pending event is either a message or rejected.
    assert store.read("messages").select("id").distinct().count() == store.read("messages").count()
    raw_ids = store.read("raw_events").select("id").distinct()
    left = raw_ids.join(store.read("messages").select("id"), "id", "left_anti").join(store.read("rejected").select("id"), "id", "left_anti")
    assert left.count() == 0
    # The rollup's volume over recomputed days equals the scored messages.
    scored = store.read("messages").join(store.read("sentiment"), "id").count()
    fresh = stages.fresh_daily(store).agg(F.sum("volume")).first()[0]
    assert fresh == scored


LAYERS = {"raw_events": "id", "messages": "id", "rejected": "id", "sentiment": "id", "daily_metrics": "day"}


@pytest.fixture(scope="module")
def one_run(spark, sf0001):
    store = jobs.open_store(spark, sf0001, "test-one", jobs.ALL_LAYERS)
    stages.run_all_stages(store, *_inputs(spark, sf0001))
    return {layer: _rows(store.read(layer), key) for layer, key in LAYERS.items()}


def _inputs(spark, d):
    return (jobs._t(spark, d, "search_pages"), jobs._t(spark, d, "feed_fetches"), jobs._profiles(spark, d),
            jobs._t(spark, d, "lexicon"), jobs._t(spark, d, "modifiers"), jobs.SNAPSHOT_AS_OF)


@pytest.mark.parametrize("writes", range(6))
def test_restart_after_any_stop_gives_the_tables_of_one_run(spark, sf0001, one_run, monkeypatch, writes):
    """A run writes six tables; it is stopped before each of them in turn."""
    store = jobs.open_store(spark, sf0001, "test-stop", jobs.ALL_LAYERS)
    write, left = LayerStore._write, [writes]

    def stop(self, *args):
        if left[0] == 0:
            raise KeyboardInterrupt
        left[0] -= 1
        return write(self, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LayerStore, "_write", stop)
        stages.run_all_stages(store, *_inputs(spark, sf0001))
    again = LayerStore(spark, store.root, store.base)
    stages.run_all_stages(again, *_inputs(spark, sf0001))
    assert {layer: _rows(again.read(layer), key) for layer, key in LAYERS.items()} == one_run


def test_backfill_changes_only_its_days(spark, sf0001):
    store = jobs.open_store(spark, sf0001, "test-backfill", ("messages", "sentiment", "daily_metrics"))
    stored = {r.day: r for r in store.read("daily_metrics").collect()}
    fresh = {r.day: r for r in stages.fresh_daily(store).collect()}
    stages.backfill_days(store, "2024-02-01", "2024-02-03")
    inside = {day for day in fresh if str(day) in ("2024-02-01", "2024-02-02", "2024-02-03")}
    assert inside and {r.day: r for r in store.read("daily_metrics").collect()} == stored | {day: fresh[day] for day in inside}


def test_full_refresh_writes_one_file(spark, sf0001):
    store = jobs.open_store(spark, sf0001, "test-refresh", ("messages", "sentiment", "daily_metrics"))
    stages.refresh_daily_metrics(store)
    assert len(store.files("daily_metrics")) == 1


def test_rejected_counts_sum_to_the_rejected_events(spark, sf0001):
    total = jobs.rejected_by_reason(spark, sf0001).agg(F.sum("events")).first()[0]
    assert total == jobs.reject_events(spark, sf0001).count() > 0


def test_clean_batches_give_same_layers(spark, sf0001):
    profiles = jobs._profiles(spark, sf0001)
    whole = jobs.open_store(spark, sf0001, "test-whole", ("raw_events", "messages"))
    stages.clean_messages(whole, profiles)
    split = jobs.open_store(spark, sf0001, "test-split", ("raw_events", "messages"))
    for _ in range(20):
        if stages.clean_messages(split, profiles, batch=100).count() == 0 and \
                jobs.pending_events(spark, sf0001).count() == 0:
            break
    while stages.L.pending_events(split.read("raw_events"), split.read("messages"), split.read("rejected")).limit(1).count():
        stages.clean_messages(split, profiles, batch=100)
    assert _rows(whole.read("messages")) == _rows(split.read("messages"))
    assert _rows(whole.read("rejected")) == _rows(split.read("rejected"))


def test_rebuild_from_raw_alone(spark, sf0001):
    daily = jobs.rebuild_all_layers(spark, sf0001)
    rows = daily.collect()
    assert rows and all(r["avg_compound"] is not None for r in rows)
    assert len({r["day"] for r in rows}) == len(rows)


def test_sql_over_the_stored_layers(spark, sf0001):
    got = {(r.source, r.label): r.cnt for r in jobs.query_layers(spark, sf0001).collect()}
    scored = jobs.join_scores(spark, sf0001).groupBy("source", "label").count().collect()
    assert got == {(r["source"], r["label"]): r["count"] for r in scored}
    one = jobs.query_layers(spark, sf0001, "SELECT count(DISTINCT id) AS n FROM raw_events").first().n
    assert one == jobs.dedupe_raw_events(spark, sf0001).count()


def test_approximate_quantiles_are_close_in_rank(spark, sf0001):
    by_day = {}
    scored = jobs.join_scores(spark, sf0001).where("compound is not null")
    for r in scored.select(F.to_date("created_at").alias("day"), "compound").collect():
        by_day.setdefault(r.day, []).append(r.compound)
    got = jobs.approx_compound_quantiles(spark, sf0001).collect()
    assert {r.day: r.n for r in got} == {d: len(v) for d, v in by_day.items()}
    for r in got:
        values = by_day[r.day]
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(v < value for v in values), sum(v <= value for v in values)
            assert below <= share * len(values) + 0.01 * len(values) and upto >= share * len(values) - 0.01 * len(values)
