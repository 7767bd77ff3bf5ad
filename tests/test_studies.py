"""Studies without SQL: against direct solutions, all possible cuts and the laws that their results obey."""

import datetime as dt
import itertools
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from moodtide.operators import influence, learned, stories, terms, topics
from moodtide.plans import studies
from moodtide.session import shared_dir

D = dt.datetime


def test_influence_equals_a_direct_solution(spark):
    """Some authors never reply, some only to themselves, and a reply may land twice."""
    draw = np.random.default_rng(3)
    names = ["ann", "Ann", "bo", "cy", "di", "ed", "flo", None]
    posts = [(k, names[draw.integers(8)], int(draw.integers(k)) if k and draw.random() < 0.8 else None) for k in range(160)]
    posts = [(k, a, None if a in ("flo", "ed") else p) for k, a, p in posts]
    rows = [(f"hn_{k}", "hn", a, '{"parent_id":%s}' % ("null" if p is None else p)) for k, a, p in posts]
    table = spark.createDataFrame(rows + rows[:20], "id string, source string, author string, meta string")
    found = {r.author: r for r in influence.author_influence(table).collect()}

    author = {k: a for k, a, _ in posts}
    replies = [(a, author[p]) for _, a, p in posts if p is not None and a and author[p] and a != author[p]]
    people = sorted({x for r in replies for x in r})
    n = len(people)
    step = np.zeros((n, n))
    for a, b in replies:
        step[people.index(b), people.index(a)] += 1
    received = step.sum(axis=1)
    written = step.sum(axis=0)
    step = np.where(written > 0, step / np.maximum(written, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    assert sorted(found) == people and (written == 0).any()
    assert [found[p].replies_received for p in people] == received.tolist()
    assert [found[p].influence for p in people] == pytest.approx(want.tolist(), rel=1e-4)


def test_influence_without_replies(spark):
    table = spark.createDataFrame([("hn_1", "hn", "ann", '{"parent_id":null}')], "id string, source string, author string, meta string")
    assert influence.author_influence(table).count() == 0


def test_copies_of_copies_are_one_story(spark):
    """Each text differs from the next by one word, and the ends are no copies of each other."""
    words = [f"w{k}" for k in range(80)]
    chain = []
    for step in range(4):
        chain.append(" ".join(words))
        words[10 + 20 * step] = f"new{step}"
    texts = [*chain, chain[0], "too short", "too short", "one two three four five", "one two three four six"]
    at = [D(2024, 1, 3), D(2024, 1, 2), D(2024, 1, 1, 5), D(2024, 1, 1, 5), *[D(2024, 1, 2)] * 5]
    messages = spark.createDataFrame([(f"m{k}", at[k], t) for k, t in enumerate(texts)], "id string, created_at timestamp, text_clean string")
    scores = [(f"m{k}", None if k == 8 else k / 10, "positive" if k % 2 == 0 else None) for k in range(len(texts))]
    sentiment = spark.createDataFrame([*scores, ("orphan", 1.0, "positive")], "id string, compound double, label string")
    found = {r.day.day: tuple(r)[1:] for r in stories.story_sentiment(messages, sentiment).collect()}
    assert found == {1: (1, 5, 0.2, 1.0), 2: (4, 4, pytest.approx(0.6), 0.5)}  # m2 leads its story: the earliest, then the smallest id


def test_only_scored_posts_link_stories_and_texts_are_not_stored_again(spark):
    words = [f"w{k}" for k in range(80)]
    chain = []
    for step in range(3):
        chain.append(" ".join(words))
        words[10 + 20 * step] = f"new{step}"
    texts = [*chain, *(" ".join(f"x{k}y{j}" for j in range(200)) for k in range(400))]
    messages = spark.createDataFrame([(f"m{k}", D(2024, 1, 1), t) for k, t in enumerate(texts)], "id string, created_at timestamp, text_clean string")

    def found(unscored):
        scores = [(f"m{k}", 0.5, "positive") for k in range(len(texts)) if k != unscored]
        return tuple(stories.story_sentiment(messages, spark.createDataFrame(scores, "id string, compound double, label string")).first())[1:3]

    def stored():
        return sum(f.stat().st_size for f in Path(shared_dir(spark)).rglob("*") if f.is_file())

    before = stored()
    assert found(None) == (401, 403)
    assert stored() - before < sum(map(len, texts)) / 4
    assert found(1) == (402, 402)  # the middle of the chain is missing, and its ends are no copies


def test_classifier_never_sees_what_it_labels(spark, sf001, tmp_path):
    """It beats the commonest label, saves its model, and a changed label leaves its own prediction alone."""
    messages, sentiment = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("messages", "sentiment"))
    labelled = learned.labelled_messages(messages, sentiment)
    found = {r.id: r for r in learned.learned_sentiment(labelled, str(tmp_path / "one")).collect()}
    stored = {r.id: r.stored for r in labelled.collect()}
    known = [i for i, label in stored.items() if label]
    assert set(found) == set(stored) and {i for i in found if found[i].held_out} == set(known)
    commonest = max([stored[i] for i in known].count(label) for label in learned.LABELS)
    assert sum(found[i].label == stored[i] for i in known) >= commonest + 0.15 * len(known)
    report = spark.read.parquet(str(tmp_path / "one" / "accuracy")).collect()
    assert sum(r.right for r in report) == sum(found[i].label == stored[i] for i in known)

    model = PipelineModel.load(str(tmp_path / "one" / "model"))
    later = learned.predict_sentiment(learned.with_words(labelled.where("stored is null")), model)
    assert {r.id: r.label for r in later.collect()} == {i: r.label for i, r in found.items() if not r.held_out}

    one = known[0]
    other = next(label for label in learned.LABELS if label != stored[one])
    changed = labelled.withColumn("stored", F.when(F.col("id") == one, other).otherwise(F.col("stored")))
    again = learned.learned_sentiment(changed, str(tmp_path / "two")).where(F.col("id") == one).first()
    assert again.label == found[one].label


def test_classifier_with_nothing_to_learn(spark, tmp_path):
    rows = spark.createDataFrame([("a", "good car", None)], "id string, text_clean string, stored string")
    assert [tuple(r) for r in learned.learned_sentiment(rows, str(tmp_path)).collect()] == [("a", None, False)]


def test_review_sample_weights(spark):
    rows = [(f"m{k}", "same text", "positive" if k < 50 else "negative" if k < 53 else None) for k in range(60)]
    table = spark.createDataFrame(rows, "id string, text_clean string, stored string")
    drawn = sorted(map(tuple, learned.review_sample(table, per_label=20).collect()))
    assert drawn == sorted(map(tuple, learned.review_sample(table.repartition(7), per_label=20).collect()))
    assert len(drawn) == 23 and sum(r[3] for r in drawn) == pytest.approx(53)
    assert {r[2]: r[3] for r in drawn} == {"positive": 2.5, "negative": 1.0}


def test_topics_gather_messages_around_their_centres(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/messages.parquet").select("id", "text_clean")
    odd = spark.createDataFrame([("none", "! ?"), ("none too", "")], "id string, text_clean string")
    messages = messages.unionByName(odd)
    found = topics.message_topics(messages)
    topic = {r.id: r.topic for r in found.collect()}
    assert topic["none"] is None and topic["none too"] is None

    rows = [(r.id, r.text_clean, r.t) for r in messages.select("id", "text_clean", terms.tokens("text_clean").alias("t")).collect()]
    words = {w: k for k, w in enumerate(sorted({w for *_, t in rows for w in t}))}
    counts = np.zeros((len(rows), len(words)))
    for k, (*_, t) in enumerate(rows):
        np.add.at(counts[k], [words[w] for w in t], 1)
    x = counts * np.log(len(rows) / (counts > 0).sum(axis=0))
    some = np.flatnonzero(np.linalg.norm(x, axis=1) > 0)
    x = x[some] / np.linalg.norm(x[some], axis=1, keepdims=True)
    group = np.array([topic[rows[k][0]] for k in some])
    assert len(some) > 1000 and sorted(set(group)) == list(range(10))
    centres = np.array([x[group == g].mean(axis=0) for g in range(10)])
    near = x @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    own = near[np.arange(len(group)), group]
    whole = x.mean(axis=0) / np.linalg.norm(x.mean(axis=0))
    assert (own >= near.max(axis=1) - 1e-9).mean() >= 0.95
    assert own.mean() >= 1.1 * (x @ whole).mean()
    by_text = {}
    assert all(by_text.setdefault(text, topic[i]) == topic[i] for i, text, _ in rows)
    typical = topics.typical_tokens(messages, found, n=3).collect()
    assert len(typical) == 30 and {r["rank"] for r in typical} == {1, 2, 3}


def test_cuts_are_the_best_of_all(spark):
    draw = np.random.default_rng(8)
    shown = draw.integers(30, 60, 8).astype(float)
    counts = np.stack([np.minimum(shown, draw.poisson(shown * share)) for share in
                       (np.full(8, 0.3), np.repeat([0.1, 0.6], 4), np.array([0.1, 0.1, 0.9, 0.9, 0.1, 0.1, 0.1, 0.1]), np.zeros(8), np.ones(8))]).astype(float)

    def total(k: np.ndarray, starts: tuple) -> float:
        out = 0.0
        for a, b in itertools.pairwise([*starts, 8]):
            part, n = k[a:b].sum(), shown[a:b].sum()
            out += sum(v * math.log(v / n) for v in (part, n - part) if v)
        return out - 12 * (len(starts) - 1)

    for k, cuts in zip(counts, terms.best_cuts(counts, shown, 12)):
        ways = [(0, *more) for size in range(8) for more in itertools.combinations(range(1, 8), size)]
        assert total(k, tuple(cuts)) == pytest.approx(max(total(k, w) for w in ways))
    assert [len(c) for c in terms.best_cuts(counts, shown, 12)] == [1, 2, 3, 1, 1]


def test_planted_shift_is_found(spark):
    rows = []
    for day, n in itertools.product(range(20), range(40)):
        text = "steady" + (" recall" if n < (4 if day < 12 else 25) else "")
        rows.append((D(2024, 1, 1) + dt.timedelta(days=day), text))
    found = terms.term_change_points(spark.createDataFrame(rows, "created_at timestamp, text_clean string")).collect()
    assert sorted(map(tuple, found)) == [
        ("recall", dt.date(2024, 1, 1), 48, 0.1), ("recall", dt.date(2024, 1, 13), 200, 0.625), ("steady", dt.date(2024, 1, 1), 800, 1.0)]


def test_term_periods_cover_all_messages_with_the_term(spark, sf001):
    found = studies.term_change_points(spark, sf001).groupBy("token").agg(F.sum("docs").alias("docs"), F.min("start").alias("start"))
    used = terms.token_counts(spark.read.parquet(f"{sf001}/messages.parquet")).where("docs >= 50")
    assert {r.token: r.docs for r in found.collect()} == {r.token: r.docs for r in used.collect()}
