"""Operators without SQL, checked against brute-force Python on small built rows."""

import datetime as dt
import itertools
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodtide.operators import activity, duplicates, language, terms, threads
from moodtide.operators.quantiles import nearest_rank
from moodtide.session import shared_dir

D = dt.datetime


def brute_bursts(events, gap=30 * 60, min_posts=3):
    out = []
    by = {}
    for a, t in events:
        if a is not None:
            by.setdefault(a, []).append(t)
    for a, ts in by.items():
        ts.sort()
        run = [ts[0]]
        for t in ts[1:]:
            if (t - run[-1]).total_seconds() > gap:
                if len(run) >= min_posts:
                    out.append((a, run[0], run[-1], len(run)))
                run = [t]
            else:
                run.append(t)
        if len(run) >= min_posts:
            out.append((a, run[0], run[-1], len(run)))
    return sorted(out)


def test_author_bursts_match_brute_force_across_hour_edges(spark):
    rng = random.Random(7)
    events = []
    base = D(2024, 1, 1)
    for a in ["hot", "b", "c", None]:
        t = base
        for _ in range(300 if a == "hot" else 40):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 59, 61, 120]), seconds=rng.choice([0, 0, 1]))
            events.append((a, t))
    events.append(("b", events[-1][1]))  # two posts at the same instant
    df = spark.createDataFrame(events, "author string, created_at timestamp")
    got = sorted(tuple(r) for r in activity.author_bursts(df).collect())
    assert got == brute_bursts(events)


def test_nearest_rank_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [("a", rng.randint(-50, 10_000)) for _ in range(997)] + [("b", v) for v in [5, 5, 5, 7]] + [("c", 42)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r["g"]: (r["n"], r["p50"], r["p95"]) for r in nearest_rank(df, "g", "v", {"p50": 50, "p95": 95}, 100).collect()}
    for g in "abc":
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        want = tuple(vals[math.ceil(n * p / 100) - 1] for p in (50, 95))
        assert got[g] == (n, *want)


def test_near_duplicates_cover_close_pairs_and_report_exact_jaccard(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(12)]
    msgs = []
    for i, b in enumerate(base):
        msgs.append((f"m{i:02d}a", b))
        msgs.append((f"m{i:02d}b", b + " extra"))            # near copy
        msgs.append((f"m{i:02d}c", b))                        # exact copy
    msgs.append(("short", "too short text"))
    df = spark.createDataFrame(msgs, "id string, text_clean string")

    def sh(t):
        w = t.split(" ")
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    want = {}
    for (a, ta), (b, tb) in itertools.combinations(msgs, 2):
        if len(ta.split(" ")) < 5 or len(tb.split(" ")) < 5:
            continue
        j = len(sh(ta) & sh(tb)) / len(sh(ta) | sh(tb))
        want[tuple(sorted((a, b)))] = j
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in duplicates.near_duplicate_posts(df).collect()}
    for pair, j in want.items():
        if j >= 0.9:
            assert pair in got
    for pair, s in got.items():
        assert s >= 0.5 and s == pytest.approx(want[pair])


def test_every_close_pair_among_variants_of_one_template(spark):
    """Made-up posts that fill in one template: they share most words, and only some are close enough."""
    rng = random.Random(3)
    frame = [f"t{i}" for i in range(40)]
    texts = set()
    while len(texts) < 150:
        words = list(frame)
        for _ in range(rng.choice([1, 1, 2, 4])):
            words[rng.choice([0, 1, 20, 38, 39])] = f"v{rng.randrange(4)}"
        texts.add(" ".join(words[: rng.choice([38, 40])]))
    msgs = [(f"m{i:03d}", t) for i, t in enumerate(sorted(texts))]
    sets = {i: {tuple(t.split(" ")[k:k + 3]) for k in range(len(t.split(" ")) - 2)} for i, t in msgs}
    want = {(a, b) for a, b in itertools.combinations(sorted(sets), 2)
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.9}
    got = duplicates.near_duplicate_posts(spark.createDataFrame(msgs, "id string, text_clean string")).collect()
    assert 0 < len(want) < len(msgs) * (len(msgs) - 1) / 2
    assert {(r.id_a, r.id_b) for r in got} == want and len(got) == len(want)


def test_texts_without_copies_are_not_stored_again(spark):
    """Only texts that may have a near copy are compared; the shared folder gets no shingles of the others."""
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(200)) for _ in range(400)]
    texts.append(texts[0] + " extra")
    msgs = spark.createDataFrame([(f"m{k:03d}", t) for k, t in enumerate(texts)], "id string, text_clean string")

    def stored():
        return sum(f.stat().st_size for f in Path(shared_dir(spark)).rglob("*") if f.is_file())

    before = stored()
    assert [(r.id_a, r.id_b) for r in duplicates.near_duplicate_posts(msgs).collect()] == [("m000", "m400")]
    assert stored() - before < sum(map(len, texts)) / 10


def test_comment_depth_with_cycles(spark):
    def ev(i, parent):
        return (f"hn_{i}", "hn", f'{{"parent_id": {parent if parent is not None else "null"}}}')
    rows = [ev(1, None), ev(2, 1), ev(3, 2), ev(4, 3), ev(5, 99), ev(6, 6), ev(7, 8), ev(8, 7), ev(9, 7), ev(2, 1)]
    df = spark.createDataFrame(rows, "id string, source string, meta string")
    got = {r["id"]: (r["depth"], r["root_id"]) for r in threads.comment_depth(df).collect()}
    assert got == {"hn_1": (0, "hn_1"), "hn_2": (1, "hn_1"), "hn_3": (2, "hn_1"), "hn_4": (3, "hn_1"),
                   "hn_5": (0, "hn_5"), "hn_6": (None, None), "hn_7": (None, None), "hn_8": (None, None),
                   "hn_9": (None, None)}


def test_language_profiles_formula(spark):
    samples = spark.createDataFrame([(1, " EN ", "ab"), (2, "fr", "ba"), (3, None, "zz"), (4, "en", "!!")],
                                    "sample_id bigint, lang string, text string")
    prof = {(r["lang"], r["gram"]): r["weight"] for r in language.language_profiles(samples).collect()}
    # en grams: ' ab', 'ab '; fr grams: ' ba', 'ba '; V = 4, T = 2 for both.
    assert len(prof) == 8
    assert prof[("en", " ab")] == round(math.log(2 / 6) * 1e6)
    assert prof[("en", " ba")] == round(math.log(1 / 6) * 1e6)


def test_language_detection_is_accurate_on_held_out_samples(spark, sf001):
    from moodtide.plans import jobs
    rows = jobs.language_accuracy(spark, sf001).collect()
    samples = sum(r["samples"] for r in rows)
    correct = sum(r["correct"] for r in rows)
    assert samples > 0 and correct / samples >= 0.97


def test_top_terms_agree_with_exact_counts(spark):
    # Made-up texts for the test.
    texts = ["ev ev ev charge", "ev charge range", "range!", "<3 ok ok", "ev"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text_clean string")
    top = {r["token"]: r["est_cnt"] for r in terms.approx_top_terms(df, 3).collect()}
    assert top == {"ev": 5, "charge": 2, "ok": 2}
    tf = {r["token"]: (r["cnt"], r["docs"]) for r in terms.term_frequency(df, 10).collect()}
    assert tf["ev"] == (5, 3) and tf["range"] == (2, 2) and "<3" not in tf


def test_approx_distinct_authors_close_to_exact(spark, sf001):
    from moodtide.plans import jobs
    raw = jobs._t(spark, sf001, "raw_events")
    exact = {r["day"]: r["n"] for r in raw.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_distinct("author").alias("n")).collect()}
    for r in jobs.approx_distinct_authors(spark, sf001).collect():
        assert abs(r["authors"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]
