"""Derived WARC records: metadata and plain text for archived responses.

Every response record gives a ``metadata`` record (source headers, digests, title and
links) and a ``conversion`` record (the page as plain text). Both refer to the response by
its identifier and bear digests of their own.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

DERIVED = "type string, record_id string, refers_to string, target_uri string, record binary, error string"
#: Headers of the response that its derived records keep.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID", "WARC-Concurrent-To", "WARC-Identified-Payload-Type")
_READ = {name.lower(): name for name in (*KEPT, "WARC-Type", "WARC-Record-ID", "Content-Length")}

# Tags as browsers read them: quotes count only behind an equals sign, and what is never closed lasts to the end. So
# every tag that starts is a match, and no text is read twice.
_INSIDE = r"""(?:=\s*+"[^"]*+(?:"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+"""
_CLOSE = r"(?:>|\Z)"
_UNSEEN = re.compile(
    r"(?is)<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|title)\b" + _INSIDE + _CLOSE + r".*?(?:</\1\s*>|\Z)")
_BLOCK = re.compile(
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tr|ul)\b"
    + _INSIDE + _CLOSE)
_TAG = re.compile(r"<[a-zA-Z/!?]" + _INSIDE + _CLOSE)
_TITLE = re.compile(r"(?is)<title\b" + _INSIDE + _CLOSE + r"(.*?)(?:</title\s*>|\Z)")
_ANCHOR = re.compile(r"(?i)<a\b(" + _INSIDE + ")" + _CLOSE)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)(?:"|\Z)|'([^']*+)(?:'|\Z)|(\S++)))?""")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def links(page: str) -> Iterator[str]:
    """Where the page's anchors lead, as written."""
    for anchor in _ANCHOR.finditer(page):
        for name, *value in _ATTRIBUTE.findall(anchor[1]):
            if name.lower() == "href":
                yield "".join(value)
                break


def headers(data: bytes) -> dict[str, str]:
    """Named fields, first value of each; a line that starts with white space continues the one before."""
    found: dict[str, str] = {}
    for line in re.sub(rb"\r?\n[ \t]+", b" ", data).splitlines():
        name, colon, value = line.partition(b":")
        if colon:
            found.setdefault(name.decode("latin-1").strip(), value.decode("utf-8", "replace").strip())
    return found


def body_of(message: dict[str, str], data: bytes) -> bytes:
    """An HTTP body without chunks and compression; what cannot be undone stays as it is."""
    low = {k.lower(): v.lower() for k, v in message.items()}
    if "chunked" in low.get("transfer-encoding", ""):
        parts, at = [], 0
        while m := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r?\n").match(data, at):
            size = int(m[1], 16)
            parts.append(data[m.end() : m.end() + size])
            at = m.end() + size + 2
            if not size:
                break
        data = b"".join(parts) if parts else data
    try:
        if low.get("content-encoding") == "gzip":
            return gzip.decompress(data)
        if low.get("content-encoding") == "deflate":
            return zlib.decompress(data)
    except (OSError, EOFError, zlib.error):
        pass
    return data


def plain_text(page: str) -> str:
    """The visible text of a page, a line for each block, without empty lines."""
    page = _TAG.sub("", _BLOCK.sub("\n", _UNSEEN.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).split("\n"))
    return "\n".join(line for line in lines if line)


def record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> dict:
    """A derived record as it stands in an archive. Its identifier depends on the response's, so a rerun gives the same."""
    refers = source["WARC-Record-ID"]
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + refers)}>"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": name, "WARC-Refers-To": refers, **{k: source[k] for k in KEPT if k in source},
        "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return {"type": kind, "record_id": name, "refers_to": refers, "target_uri": source.get("WARC-Target-URI"),
            "record": head.encode() + block + b"\r\n\r\n", "error": None}


def derive_record(data: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response, or a row that says why there are none."""

    def refused(why: str) -> list[dict]:
        return [{"type": "rejected", "record_id": None, "refers_to": source.get("WARC-Record-ID"),
                 "target_uri": source.get("WARC-Target-URI"), "record": None, "error": why}]

    source: dict[str, str] = {}
    head, gap, rest = (data or b"").partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/") or not gap:
        return refused("no WARC record")
    source = {}
    for name, value in headers(head).items():  # names count in any case
        source.setdefault(_READ.get(name.lower(), name), value)
    if source.get("WARC-Type") != "response":
        return refused("not a response")
    length = source.get("Content-Length", "")
    if "WARC-Record-ID" not in source or not re.fullmatch(r"0*[0-9]{1,18}", length) or len(rest) < int(length[-18:]):
        return refused("no identifier" if "WARC-Record-ID" not in source else "wrong length")
    block = rest[: int(length[-18:])]
    top, _, payload = block.partition(b"\r\n\r\n")
    message = headers(top)
    names = {k.lower(): v for k, v in message.items()}
    charset = re.search(r"(?i)charset=[\"']?([\w.-]+)", names.get("content-type", ""))
    page = body_of(message, payload)
    try:
        text = page.decode(charset[1] if charset else "utf-8", "replace")
    except (LookupError, UnicodeError):  # no such encoding, or none that can read a page
        text = page.decode("utf-8", "replace")
    title = _TITLE.search(text)
    fields = [("status", top.splitlines()[0].decode("latin-1") if top else "")]
    fields += [(f"source-{k}", v) for k, v in source.items() if k.lower().endswith("-digest")]
    fields += [("computed-payload-digest", digest(payload))]
    fields += [(f"http-{k}", v) for k, v in message.items()]
    fields += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    fields += [("outlink", " ".join(html.unescape(link).split())) for link in links(text)]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields).encode("utf-8", "replace")
    return [record("metadata", source, "application/warc-fields", about),
            record("conversion", source, "text/plain; charset=utf-8", plain_text(text).encode("utf-8", "replace"))]


def derive(responses: DataFrame, column: str = "record") -> DataFrame:
    """The derived records of every response record (binary ``column``).

    Two rows per response: ``type`` ('metadata' or 'conversion'), the new ``record_id``,
    ``refers_to`` (the response's), ``target_uri`` and ``record``, the bytes to store.
    Null, broken and other records give one row of type 'rejected' with an ``error``.
    Repeated responses give repeated records with the same identifiers.
    """
    schema = pa.schema([("type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()),
                        ("target_uri", pa.string()), ("record", pa.binary()), ("error", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [x for r in batch["record"][at : at + 256] for x in derive_record(r.as_py())]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.selectExpr(f"cast(`{column}` as binary) as record").mapInArrow(run, DERIVED)
