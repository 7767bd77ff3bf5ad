import pytest
from pyspark.sql import functions as F

from moodtide.functions.text import hashtags, link_host, normalize_text, tokens, trigrams

NBSP = " "

NORMALISE = [
    (None, ""),
    ("  Great   EV!\thttps://x.co/a?b=1 \n", "great ev!"),
    ("@bob loves #EV cars", "loves cars"),
    ("https://x.co @a #b", ""),
    ("HTTP://X.CO ok", "http://x.co ok"),
    ("see httpd and http now", "see and http now"),
    ("mail a@b.com", "mail a.com"),
    ("don&#x27;t <p>Buy</p>", "don&;t <p>buy</p>"),
    (f"#électrique{NBSP}Été", "été"),
    ("C# @ home", "c# @ home"),
    (".", "."),
    ("ΣΑΣ İ", "σας i̇"),
]


@pytest.mark.parametrize("text,expected", NORMALISE)
def test_normalize_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(normalize_text("t")).first()[0] == expected


def test_normalising_twice_is_not_idempotent(spark):
    df = spark.createDataFrame([("HTTP://X.CO ok",)], "t string")
    once = normalize_text("t")
    assert df.select(normalize_text(once)).first()[0] == "ok"


def test_tokens_strip_edges_keep_emoticons(spark):
    df = spark.createDataFrame([("«été» :) a <3 don't ..hi.. x.y",)], "t string")
    assert df.select(tokens("t")).first()[0] == ["été", ":)", "don't", "hi", "x.y"]


def test_trigrams_pad_and_skip_letterless(spark):
    df = spark.createDataFrame([("Ab 1c",), ("123 !",)], "t string")
    got = [r[0] for r in df.select(trigrams("t")).collect()]
    assert got[0] == [" ab", "ab ", "b c", " c "]
    assert got[1] is None


def test_hashtags_skip_entities_and_fold_case(spark):
    df = spark.createDataFrame([("#EV and #ev, don&#x27;t x#no #Σας",)], "t string")
    assert sorted(df.select(hashtags("t")).first()[0]) == ["ev", "σας"]


def test_link_host(spark):
    df = spark.createDataFrame([("https://WWW.Example.com:8080/a",), ("no-scheme.com/x",), ("http:///x",)], "u string")
    assert [r[0] for r in df.select(link_host("u")).collect()] == ["example.com", None, None]
