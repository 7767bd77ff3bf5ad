import pytest
from pyspark.sql import functions as F

from moodtide.functions.labels import sentiment_label
from moodtide.operators.sentiment import sentiment_score

CASES = [
    ("good", 0.4588), ("very good", 0.5095), ("not good", -0.3570), ("not very good", -0.4013),
    ("slightly bad", -0.4033), ("good but bad", -0.4588), ("good!!", 0.5550), ("good!!!!!", 0.6331),
    ("bad??", -0.5204), ("battery update!!", 0.0), ("", 0.0), ("isn't good", -0.3570),
    ("good good", 0.7184),
]


@pytest.fixture(scope="module")
def model(spark):
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    modifiers = spark.createDataFrame(
        [("very", "booster"), ("slightly", "dampener"), ("not", "negator")], "token string, kind string")
    return lexicon, modifiers


def test_worked_scores(spark, model):
    df = spark.createDataFrame([(str(i), t) for i, (t, _) in enumerate(CASES)], "id string, text_clean string")
    got = {r["id"]: r["compound"] for r in sentiment_score(df, *model).collect()}
    assert len(got) == len(CASES)
    for i, (text, want) in enumerate(CASES):
        assert got[str(i)] == pytest.approx(want, abs=1e-9), text


def test_lexicon_word_before_modifier_is_skipped(spark, model):
    # For 'bad', the lexicon word 'good' one place back is skipped, but 'not' two
    # places back still negates: -2 * 2 * -0.74 ... sums to -1.48 + 1.48 = 0.
    df = spark.createDataFrame([("a", "not good bad"), ("b", "good very bad")], "id string, text_clean string")
    got = {r["id"]: r["compound"] for r in sentiment_score(df, *model).collect()}
    assert got["a"] == 0.0
    # 'very' boosts 'bad' away from zero: 2 + (-2.293) = -0.293.
    assert got["b"] == pytest.approx(round(-0.293 / (0.293 ** 2 + 15) ** 0.5, 4), abs=1e-9)


def test_labels(spark):
    df = spark.createDataFrame([(0.05,), (-0.05,), (0.0499,), (0.0,), (-0.0499,), (None,)], "c double")
    assert [r[0] for r in df.select(sentiment_label("c")).collect()] == [
        "positive", "negative", "neutral", "neutral", "neutral", None]


def test_scores_stay_in_range_and_one_row_per_id(spark, model):
    texts = ["good " * 200 + "!!!!!!", "bad " * 300 + "????", "not " * 50 + "good", "but but good bad"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text_clean string")
    rows = sentiment_score(df, *model).collect()
    assert len(rows) == len(texts)
    assert all(-1 <= r["compound"] <= 1 for r in rows)
