"""Operators and the digest columns of their jobs against plain versions written out here, and on hostile texts."""

import hashlib
import re
import time
import zlib

import numpy as np
import pytest

from moodtide.llm import assignments, cross_parsing, jobs, mixing, warc


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A few documents and benchmark items; the credentials in them are made up for the test."""
    to = tmp_path_factory.mktemp("tables")
    passage = "one two three four five six seven eight nine ten"
    texts = [f"So {passage.upper()}, eleven", f"{passage[:-4]} and then ten", "short item here", None, "", "password = hunter22 and AKIA" + "Q7" * 9,
             "token: abcdef12 " + "0123456789abcdef" * 2, "Token='abcdef12' secret=abc", passage + " " + passage]
    docs = [(k, t, "en", "made") for k, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string").write.parquet(f"{to}/documents.parquet")
    items = [(7, passage), (10, f"zero {passage}"), (9, "short item"), (8, None), (6, "")]
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{to}/benchmark.parquet")
    return str(to), dict(enumerate(texts)), dict(items)


def test_benchmark_overlap_columns(spark, tables):
    folder, texts, items = tables

    def words(text):
        return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())

    for r in jobs.benchmark_overlap(spark, folder).collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for item, text in items.items():
            w = words(text)
            size = min(10, len(w))
            for a in range(len(w) - size + 1 if w else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == w[a : a + size]:
                        hit |= set(range(b, b + size))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(own), len(hit), len(found), digest, bool(hit))


def test_secret_columns(spark, tables):
    folder, texts, _ = tables
    assign = r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    seen = set()
    for r in jobs.document_secrets(spark, folder).collect():
        text = texts[r.doc_id] or ""
        base = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
        base += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        base += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(base)]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(b[1] == k for b in base) for k in range(3))
        assert [s for s in r.spans.split(",") if s and not s.startswith("literal")] == listed
        seen |= {b[2] for b in base}
    assert seen == {"assign", "access", "hex"}


def test_shards_recomputed(spark, tables):
    folder, texts, _ = tables
    found = jobs.document_shards(spark, folder).collect()
    assert len(found) == len(texts)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 40) and 0 <= r.shard < 40
    for shard in {r.shard for r in found}:
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


def test_phrases_equal_a_greedy_parse():
    samples = {"en": "the road was long and the night was cold", "de": "die strasse war lang und die nacht war kalt"}
    parser = cross_parsing.CrossParser(samples)
    texts = ["the nacht was long", "q", "kalt und cold, xyz die", "t" * 40]
    held = {k: "".join(map(chr, parser.squeeze(cross_parsing.code_points(t)))) for k, t in samples.items()}

    def phrases(text: str, sample: str) -> int:
        count = at = 0
        while at < len(text):
            size = 1
            while at + size < len(text) and text[at : at + size + 1] in sample and text[at] in sample:
                size += 1
            at, count = at + size, count + 1
        return count

    symbols = [parser.squeeze(cross_parsing.code_points(t)) for t in texts]
    want = [[phrases("".join(map(chr, s)), held[lang]) for lang in parser.languages] for s in symbols]
    assert parser.phrases(symbols).tolist() == want


def test_a_very_long_word_is_one_token(spark):
    long = "x" * (mixing.BYTES_AT_ONCE + 10)
    rows = spark.createDataFrame([(0, f"a {long} b"), (1, long), (2, "a b")], "k int, text string")
    got = {r.k: (r.n_tokens, r.n_known) for r in mixing.score(rows, mixing.learn(rows)).collect()}
    assert got == {0: (4, 4), 1: (2, 2), 2: (3, 3)}


@pytest.mark.parametrize("change", [
    ("charset=utf-8", "charset=undefined"), ("charset=utf-8", "charset=idna"), ("charset=utf-8", "charset=hex"), ("WARC-Record-ID", "warc-record-id"),
    ("WARC-Type", "Warc-type"), ("Content-Length: ", "content-length: 000")])
def test_unusual_headers_still_give_records(change):
    body = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n<p>é</p>".replace(*change).encode()
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {len(body)}\r\n\r\n".replace(*change)
    about, text = warc.derive_record(head.encode() + body)
    assert (about["type"], text["type"]) == ("metadata", "conversion") and "é".encode() in text["record"]


def test_absurd_lengths_are_refused():
    head = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {}\r\n\r\n"
    assert [warc.derive_record(head.format(n).encode())[0]["error"] for n in ("9" * 5000, "-1", "", "1e3")] == ["wrong length"] * 4


def test_anchors_as_browsers_read_them():
    page = """<a title="a > b" HREF = '/one'>x</a><a data-href=no href=/two>y</a><abbr href=no><a>z</a><a title=it's href="/three">it's</a><a href="/open"""
    assert list(warc.links(page)) == ["/one", "/two", "/three", "/open"]
    assert warc.plain_text("<p title='a<b'>if a < b</p><title>no</title>1<br>2") == "if a < b\n1\n2"


HOSTILE = ["<a ", "<title ", '<a href="', "<p title='", "<!--", "<script>", 'my_token = my_token + "aB3$kf9Qz"\n', "a--b.", "token=abcdefg1 ", "x_token=a&", "secret: $"]


@pytest.mark.parametrize("part", HOSTILE)
def test_time_grows_with_the_text(part):
    """Half a megabyte of each would take minutes if any stretch were read again and again."""
    text = part * (500_000 // len(part))
    start = time.process_time()
    warc.plain_text(text)
    list(warc.links(text))
    assignments.find_spans(text + " token = 1")
    assert time.process_time() - start < 20


def test_a_joined_constant_is_judged_whole():
    # made up for the test: no part alone is long enough to be told as random
    text = "\n".join(['key_part = "aB3$"', *['key_part = key_part + "%s"' % s for s in ("kf9Q", "zP5#", "wN8!")], "passphrase = key_part"])
    assert [text[a:b] for kind, a, b in assignments.find_spans(text)] == ["aB3$", "kf9Q", "zP5#", "wN8!"]
    name = "x" * 300 + "_token"
    assert [s[0] for s in assignments.find_spans(f'{name}_value = "Zx81kQ9Lm2vT7q"')] == ["literal"]
    assert np.isfinite(assignments.Value.literal("a", 0, 1).weight())
