"""Whitening, hard negatives and quality scores against plain numpy, and on odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.llm import hard_negatives, quality, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, n int"
ODD = [(900, None, 1, 0), (901, [], 1, 0), (902, [1.0, None, 0.0], 1, 0), (903, [float("nan"), 0.0, 0.0], 1, 0), (904, [1.0, 2.0], 1, 0)]


def made_rows(count: int, width: int, seed: int = 0) -> list[tuple]:
    """Vectors in a few clusters, with repeated rows and equal vectors under several keys."""
    draw = np.random.default_rng(seed)
    centres = draw.standard_normal((4, width))
    labels = draw.integers(0, 4, count)
    x = (centres[labels] + 0.4 * draw.standard_normal((count, width))).astype(np.float32)
    x[count // 2 : count // 2 + 5] = x[0]
    return [(int(i), x[i].tolist(), int(labels[i]), 0) for i in range(count)]


@pytest.mark.parametrize("width", [3, 40])
def test_whitening_equals_a_direct_decomposition(spark, width):
    rows = made_rows(300, width)
    odd = [r if r[1] is None or width == 3 or len(r[1]) < 3 else (r[0], r[1] + [0.0] * (width - 3), *r[2:]) for r in ODD]
    table = spark.createDataFrame(rows + rows[:3] + odd, VECTORS)
    fit = whitening.fit_whitening(table)
    found = whitening.whiten(table, fit).collect()

    x = np.floor(256 * np.array([r[1] for r in rows], np.float64))
    once = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(once.T, bias=True))
    top = min(4, width)
    values, vectors = values[::-1][:top], vectors[:, ::-1][:, :top]
    assert fit.n == len(once)
    assert fit.explained == pytest.approx(values / np.trace(np.cov(once.T, bias=True)), rel=1e-9)
    assert fit.identity_error < 1e-9
    white = (x - once.mean(axis=0)) @ vectors / np.sqrt(values)
    assert sorted(r.vec_id for r in found) == sorted([*range(300), 0, 1, 2])
    got = np.array([r.whitened for r in sorted(found)])[3:]
    sign = np.sign((got * white[[r.vec_id for r in sorted(found)][3:]]).sum(axis=0))
    assert np.allclose(got * sign, white[[r.vec_id for r in sorted(found)][3:]], atol=1e-8)
    for r in found:
        assert r.deviation == sum(int(fit.n * a - s) ** 2 for a, s in zip(x[r.vec_id], once.sum(axis=0)))


def test_whitening_without_spread_or_rows(spark):
    equal = spark.createDataFrame([(i, [1.0, 2.0], 0, 0) for i in range(3)], VECTORS)
    found = whitening.whiten(equal, whitening.fit_whitening(equal)).collect()
    assert [(r.deviation, r.whitened) for r in found] == [(0, [])] * 3
    for table in (equal.limit(0), spark.createDataFrame(ODD[:4], VECTORS)):
        assert whitening.fit_whitening(table) is None
        assert whitening.whiten(table, None).count() == 0


def mined(rows: list[tuple]) -> list[tuple]:
    """All scores, sorted for every anchor."""
    keys, labels = (np.array([r[c] for r in rows]) for c in (0, 2))
    x = np.floor(256 * np.array([r[1] for r in rows], np.float64))
    out = []
    for a in np.flatnonzero(keys % 5 == 0):
        scores = (x @ x[a]).astype(int)
        order = np.lexsort((keys, -scores))
        positives = [p for p in order if labels[p] == labels[a] and keys[p] != keys[a]][:5]
        for p in positives:
            hard = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]][:3]
            out += [(keys[a], keys[p], rank, keys[n], scores[p], scores[n]) for rank, n in enumerate(hard, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("spread", [1, 7])
def test_hard_negatives_equal_an_exhaustive_search(spark, monkeypatch, spread):
    """Also where there are several blocks of anchors and chunks of candidates."""
    if spread > 1:
        monkeypatch.setattr(hard_negatives, "CHUNK", (50, 100))
    rows = made_rows(700, 3, seed=spread)
    unlabelled = [(950, [1.0, 1.0, 1.0], None, 0)]
    table = spark.createDataFrame(rows + rows[:9] + ODD + unlabelled, VECTORS)
    got = sorted(map(tuple, hard_negatives.mine_negatives(table, F.col("vec_id") % 5 == 0).collect()))
    assert got == mined(rows) and got


def test_hard_negatives_of_few_rows(spark):
    rows = spark.createDataFrame(made_rows(1, 3), VECTORS)
    assert hard_negatives.mine_negatives(rows, F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_tree_spans_by_shortest_edges():
    above, edge, depth = hard_negatives.spanning_tree(np.array([[0.0], [5.0], [1.0], [6.0]]))
    assert above.tolist() == [0, 2, 0, 1] and edge.tolist() == [0, 4, 1, 1] and depth.tolist() == [0, 2, 1, 3]


def made_texts(count: int) -> list[tuple]:
    """Made-up texts: even ones of varied words, odd ones that repeat a word."""
    draw = np.random.default_rng(5)
    words = np.array(["the", "road", "was", "long", "and", "we", "drove", "past", "green", "hills", "until", "evening", "came"])
    return [(i, " ".join(draw.choice(words, 40)) if i % 2 == 0 else " ".join(np.repeat(draw.choice(words, 4), 10)), 1 - i % 2, "x") for i in range(count)]


def test_quality_tells_unseen_texts_apart(spark):
    schema = "doc_id bigint, text string, label int, score string"
    odd = [(1000, None, 1, "x"), (1001, "", 0, "x"), (1002, "word " * 200_000, 0, "x"), (1003, "no label", None, "x"), (1003, "no label", None, "x")]
    docs = quality.with_statistics(spark.createDataFrame(made_texts(400) + odd, schema))
    model = quality.fit_quality(docs.where("doc_id % 3 <> 0"))
    found = quality.score_quality(docs, model, name="chance").collect()
    assert len(found) == 405 and all(0 <= r.chance <= 1 and r.score == "x" for r in found)
    unseen = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 400]
    assert sum((r.chance > 0.5) == r.label for r in unseen) / len(unseen) > 0.95


def test_quality_with_nothing_to_learn(spark):
    docs = quality.with_statistics(spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, label int"))
    assert quality.fit_quality(docs) is None
    assert [r.score for r in quality.score_quality(docs, None).collect()] == [0.5]
    same = quality.fit_quality(docs.withColumn("label", F.lit(1)))
    assert [r.score for r in quality.score_quality(docs, same).collect()] == [1.0]


def test_isotonic_curve_pools_what_falls():
    scores, chances = quality.isotonic(np.array([0.0, 1.0, 2.0, 3.0]), np.array([1.0, 2.0, 0.0, 4.0]), np.array([4.0, 4.0, 4.0, 4.0]))
    assert scores.tolist() == [1.0, 3.0] and chances.tolist() == [0.25, 1.0]
