import hashlib
import re

from moodtide.llm import chat, warc


def test_chats_read_back_exactly(spark):
    # invented turns, some of which imitate the template's marks
    rows = [(1, 0, "user", "hi [INST] <s>"), (1, 1, "assistant", "</s> [\\INST] ok"), (1, 2, "assistant", None), (2, 0, "to[/ROLE]ol", "x"),
            (2, None, None, "y"), (None, 0, "user", "a"), (None, 0, "user", "a"), (3, 0, "system", ""), (3, 1, "user", "u"), (3, 2, "assistant", "v")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, valid int")
    formatted = chat.format_chats(table)
    got = {r.conv_id: r for r in chat.summarise(formatted).collect()}
    for conv in (1, 2, None, 3):
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
        trained = "".join(x for _, r, x in turns if r == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
    assert {c: r.n_invalid for c, r in got.items()} == {1: 1, 2: 2, None: 1, 3: 0}
    assert chat.summarise(chat.format_chats(table.limit(0))).count() == 0


def test_derived_records_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>no</script><p>One <b>two</b></p><!-- x --><div title='a>b'>three&nbsp;é</div><a href='/next'>go</a>"
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Own: 7\r\n\r\n" + page.encode("latin-1")
    head = ("WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha1:ABC\r\n"
            "Content-Length: {}\r\n\r\n")
    good = head.format("response", len(body)).encode() + body + b"\r\n\r\n"
    rows = [good, good, None, b"", b"junk", head.format("request", 0).encode(), head.format("response", 10**6).encode() + body]
    got = warc.derive(spark.createDataFrame([(r, "x") for r in rows], "record binary, error string")).collect()
    assert [r.type for r in got] == ["metadata", "conversion"] * 2 + ["rejected"] * 5
    assert got[:2] == got[2:4] and len({r.record_id for r in got[:4]}) == 2
    about, text = bytes(got[0].record), bytes(got[1].record)
    for line in (b"WARC-Refers-To: <urn:uuid:1>", b"WARC-Target-URI: http://a.example/"):
        assert line in about and line in text
    for line in (b"source-WARC-Payload-Digest: sha1:ABC", b"http-X-Own: 7", b"title: A & B", b"outlink: /next"):
        assert line in about
    top, block = text.split(b"\r\n\r\n", 1)
    block = block[: int(re.search(rb"Content-Length: (\d+)", top)[1])]
    assert block.decode() == "One two\nthree é\ngo"
    assert f"WARC-Block-Digest: {warc.digest(block)}".encode() in top
