import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.llm import assignments, cross_parsing, decontamination, mixing, pieces, rendezvous

EN = "the cat sat on the mat and then the dog ran over the hill to see what was there "
DE = "der hund lief über den berg und sah die katze auf der matte sitzen weil es regnete "


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_shards_move_rows_only_to_the_new_shard(spark):
    rows = [(k, "é" * (k % 7), "x") for k in range(3000)] + [(5, "a", "x"), (None, None, None)]
    got = rendezvous.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, shard string"), shards=8).collect()
    assert len(got) == len(rows)
    assert all(r.grown_shard in (r.shard, 8) for r in got)
    assert 200 < sum(r.grown_shard == 8 for r in got) < 470
    for shard, n in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(n)) and 280 < n < 470
    whole = spark.range(6000).select(rendezvous.shard_of(F.col("id"), [1.0, 3.0, 0.0]).alias("s")).groupBy("s").count().collect()
    assert {r.s for r in whole} == {0, 1} and 2.6 < dict(map(tuple, whole))[1] / dict(map(tuple, whole))[0] < 3.4


def test_passages_match_brute_force(spark):
    item = " ".join(f"q{k}" for k in range(14))
    items = [("7", item, 1), ("10", item.upper(), 1), ("3", "short one", 1), ("4", None, 1), (None, "no name here", 1), ("5", "...", 1)]
    texts = [f"x {item} y", " ".join(item.split()[2:13]), " ".join(item.split()[:9]), "a SHORT, one! short", "no name here", None, "", "q0 " * 40,
             "z " * 500 + item + " z" * 500]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, hits string")
    bench = spark.createDataFrame(items, "item_id string, text string, extra int")

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    windows = {}
    for name, text, _ in items:
        w = words(text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(name)
    for size in (decontamination.BYTES_PER_PASS, 60):
        got = {r.doc_id: r for r in decontamination.find_passages(docs, bench, bytes_per_pass=size).collect()}
        for k, text in enumerate(texts):
            w, hit, named = words(text), set(), set()
            for window, names in windows.items():
                for at in range(len(w) - len(window) + 1):
                    if tuple(w[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        named |= names
            assert (got[k].n_words, got[k].n_hit, got[k].items) == (len(w), len(hit), sorted(named - {None}))


def test_pieces_equal_the_library_and_decode_exactly(spark, model):
    from sentencepiece import SentencePieceProcessor

    texts = ["", " ", "the cat", " a  b ", "x" * 500, " " * 70 + "y", "tab\tand\nline", "日本 𝕏 é", "=-" * 90, "internationalization" * 30, EN + DE]
    rows = spark.createDataFrame([(t, 1) for t in [*texts, None, "a ▁ b"]], "text string, ids int")
    got = pieces.decode(pieces.encode(rows, model), model).collect()
    assert [r.ids for r in got][: len(texts)] == SentencePieceProcessor(model_proto=model).encode(texts)
    assert [r.decoded for r in got] == [*texts, "", "a ▁ b"]
    checked = pieces.encode_and_check(rows, model).collect()
    assert [r.ids for r in checked] == [r.ids for r in got] and all(r.round_trip for r in checked)


def test_search_hands_out_ids_before_the_text_ends(model):
    search = pieces.Pieces(model)
    early = search.search("ab" * 5000)
    next(early)
    assert early.gi_frame.f_locals["done"] < 500


def test_languages_are_told_apart(spark):
    rows = [(k, (EN if k % 2 else DE) * (1 + k % 3), "en" if k % 2 else "de") for k in range(20)]
    samples = cross_parsing.labelled_sample(spark.createDataFrame([*rows, (99, None, "en"), (98, "x", None)], "doc_id int, text string, lang string"))
    texts = ["the dog sat there", "die katze lief über den hund", None, "", "123 !?", "the dog " * 9000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, score string")
    got = cross_parsing.identify(docs, samples).collect()
    assert [r.lang_pred for r in got] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in cross_parsing.identify(docs, {}).collect()} == {"und"}


def test_rows_without_or_with_a_repeated_id_do_not_fill_the_sample(spark):
    rows = [(None, f"nameless{k} " * 60, "en") for k in range(300)] + [(k, f"named{k} " * 60, "en") for k in range(600)]
    rows += [(None, DE, "de")] * 500 + [(1, EN, "fr")] * 500
    samples = cross_parsing.labelled_sample(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    drawn = samples["en"].split("\n")
    assert 0.15 < sum(t.startswith("nameless") for t in drawn) / len(drawn) < 0.55
    assert (samples["de"], samples["fr"]) == (DE, EN)


def test_likelihood_baseline_is_exact_and_the_model_learns(spark):
    train = [EN * (k % 4 + 1) for k in range(60)] + [None, "", "Only ONCE"]
    rows = spark.createDataFrame([(t, 1) for t in train], "text string, score int")
    learned = mixing.learn(rows)
    texts = [EN, "the unseen zebra", None, "", "only once", "xq zv jk ww " * 7, "the cat " * 200_000]
    got = mixing.score(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "k int, text string, score int"), learned).orderBy("k").collect()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for t in train for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    for r, words in zip(got, tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert got[0].bits_per_byte < 1 < 4 < got[5].bits_per_byte
    empty = mixing.score(rows.limit(2), mixing.learn(rows.limit(0))).collect()
    assert all(math.isfinite(r.score) and r.n_known == 0 for r in empty)


def test_weights_are_learned_from_all_texts_each_part_with_the_counts_of_the_others(spark):
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "tur") for b in ("na", "ster", "v", "dol")]
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(words, 12 + k % 9)) for k in range(900)]
    learned = mixing.learn(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)).mixer
    packed = [t.encode() for t in texts]
    data = mixing.joined(packed)[0]
    mixer = mixing.Mixer(mixing.Code.of(np.bincount(data, minlength=256)))
    first, told = mixer.weights, 0
    for _, part in mixing.chunks(packed, len(data) // mixing.LEAST_PARTS):
        others = packed.copy()
        for text in part:
            others.remove(text)
        keys, counts = mixing.count_symbols(mixing.joined(others + part)[0], mixer.code.symbol)
        own = mixing.count_symbols(mixing.joined(part)[0], mixer.code.symbol)
        left, rest = mixing.Seen(keys, counts).without(*own), mixing.count_symbols(mixing.joined(others)[0], mixer.code.symbol)
        assert np.array_equal(left.keys, rest[0]) and np.array_equal(left.counts, rest[1])
        told = told + mixer.fit(part, mixing.Seen(keys, counts))
    mixer.settle(told)
    assert np.abs(learned.weights - mixer.weights).max() < 0.001 < np.abs(first - mixer.weights).max()


def test_counts_of_frequent_contexts_are_kept():
    text = b"ab " * 50_000
    data = mixing.joined([text])[0]
    code = mixing.Code.of(np.bincount(data, minlength=256))
    keys, counts = mixing.count_symbols(data, code.symbol)
    assert counts.max() > 1 << 15 and counts.sum() == len(mixing.ORDERS) * (len(text) + 1)


def test_every_context_keeps_counts_of_its_own():
    text = np.random.default_rng(3).integers(97, 123, 600_000, np.uint8).tobytes()
    data = mixing.joined([text])[0]
    apart = {text[k : k + 12] for k in range(len(text) - 11)}
    longest = list(mixing.contexts(data))[mixing.ORDERS.index(12)]
    assert len(np.unique(longest[12:])) == len(apart) > 1 << 19


def test_secrets_by_pattern_and_by_name(spark):
    # all credentials here are made up for the test
    code = 'part = "Zx81kQ"\ndb_pwd_token = part + "9Lm2#vT7q!"\ncolour = "Zx81kQ9Lm2vT7q"\n'
    texts = ["PassWord: 'hunter22x' é", "token=abc", "AKIA" + "Q7" * 8, "AKIAQ7", "0123456789abcdef01234567", None, "", code]
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, secrets int")
    found = [[tuple(s) for s in r.secrets] for r in assignments.find_secrets(rows).collect()]
    assert found[0] == [("assign", 0, 20)] and found[2] == [("access", 0, 20)] and found[4] == [("hex", 0, 24)]
    assert [found[k] for k in (1, 3, 5, 6)] == [[]] * 4
    assert [code[a:b] for kind, a, b in found[7] if kind == "literal"] == ["Zx81kQ", "9Lm2#vT7q!"]
    masked = [r.text for r in assignments.mask_secrets(rows).collect()]
    assert masked[2] == "[secret]" and masked[5] is None and masked[1] == "token=abc"


def test_assignments_are_read_wherever_they_stand():
    # all credentials here are made up for the test
    one, two = "Zx81kQ9Lm2vT7q", "pR5#wN3!yB8&dF6"
    texts = {
        f'{{"user": "ann", "db_pwd": "{one}", "signingKey": "{two}"}}': [one, two],
        f"a = 1\r\ndb_pwd = '{one}'\r\nsigning_key={one}\r\n": [one, one],
        f'db_pwd = "{one}"  // of the old host\nsigningKey: {one} # same': [one, one],
        f'connect(host="h", db_pwd="{one}", port=1); signingKey = "{two}" if x else None': [one, two],
        f'part = "{one}"; other = 2; db_pwd = part + suffix': [one],
        f'Set config["db_pwd"] = "{one}" and go on, or call x?a=1&signingKey={one}&b=2.': [one, one],
        f'url = "h?db_pwd={one}" + another_long_name': [one],
        "connect(db_pwd=settings.oldHostPwd, port=1); signingKey = loadSigningKey(path)": [],
    }
    for text, secrets in texts.items():
        assert [text[a:b] for kind, a, b in assignments.find_spans(text) if kind == "literal"] == secrets, text
