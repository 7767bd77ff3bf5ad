"""Secret scanning with assignment-aware lexing.

Three fixed patterns find credentials by their looks. Beyond them, names and the
literals assigned to them are read anywhere in source code, configuration or prose;
constants are followed from name to name, also through ``+``; and a literal that ends
up under a sensitive name (``db_password``, ``authToken``) is scored by that name and
by how random the literal is.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "literal")
#: Score from which a literal under a sensitive name counts as a secret.
THRESHOLD = 1.0

_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# How strongly a part of a name says that its value is secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.8, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.8, "credentials": 0.8, "privatekey": 1.0, "accesskey": 0.9, "signingkey": 0.9, "encryptionkey": 0.9,
    "auth": 0.5, "bearer": 0.7,
}
# Values that stand for a secret without being one.
_PLACEHOLDER = re.compile(r"(?i)^(x+|\*+|\.+|<.*>|\$\{.*\}|%.*%|(your|my|change|insert|enter|example|dummy|sample|none|null|true|false|undefined|todo).*)$")

#: Characters at a value's start that tell a placeholder.
_HEAD = 16

_HINT = re.compile(r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth|bearer)")
# A name and the operator that assigns to it, wherever they stand: "name": / name = / x["name"] = / name: str =
# Words that are no such name match too, without the group, so that none is read twice.
_TARGET = re.compile(
    r"""(?<![A-Za-z0-9_$])(?P<quote>["']?)(?P<name>[A-Za-z_][A-Za-z0-9_.-]*+)(?P=quote)\]?"""
    r"""(?:[ \t]*+:[ \t]*+[A-Za-z_]{1,32}+(?=[ \t]*=))?[ \t]*+(?::=|=>|=(?!=)|:(?!:))"""
    r"""|[A-Za-z_][A-Za-z0-9_.-]*+|[0-9$][A-Za-z0-9_$]*+""")
_QUOTED = re.compile(r"""[ \t]*+(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')""")
_NAME = re.compile(r"""\$?\{?(?P<name>[A-Za-z_][A-Za-z0-9_.]*+)\}?(?![A-Za-z0-9+/=_-])""")
# An unquoted value; in a query string it ends before the next parameter.
_BARE = re.compile(r"""(?:[^\s"'#;,&]|&(?![A-Za-z_][A-Za-z0-9_.-]*+=))++""")
_BLANKS = re.compile(r"[ \t]*+")
_LINE_ENDS = re.compile(r"[ \t\r]*+(?:\n|\Z|\#|//)")

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the three fixed patterns find, leftmost first within each kind."""
    out: list[Span] = []
    low = text.lower()
    if any(w in low for w in _WORDS):
        out += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        out += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return out + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def name_weight(name: str) -> float:
    """How sensitive an assignment's target is, by the words in its name."""
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+", name)
    low = [w.lower() for w in words]
    pairs = [a + b for a, b in zip(low, low[1:])]
    return max((_SENSITIVE.get(w, 0.0) for w in [*low, *pairs]), default=0.0)


class Value:
    """What a name stands for: literals, alone or joined, by the figures that tell how random they are.

    A joined value refers to its parts, so a long chain of them costs no more than its literals.
    """

    __slots__ = ("parts", "size", "counts", "head", "last", "told")

    def __init__(self, parts: list[Value | Span], size: int, counts: Counter, head: str, last: str):
        self.parts, self.size, self.counts, self.head, self.last, self.told = parts, size, counts, head, last, False

    @classmethod
    def literal(cls, text: str, start: int, end: int) -> Value:
        value = text[start:end]
        return cls([("literal", start, end)], end - start, Counter(value), value[:_HEAD], value[-1:])

    @classmethod
    def joined(cls, values: list[Value]) -> Value:
        if len(values) == 1:
            return values[0]
        head = ""
        for v in values:
            if len(head) < _HEAD:
                head = (head + v.head)[:_HEAD]
        last = next((v.last for v in reversed(values) if v.last), "")
        return cls(list(values), sum(v.size for v in values), sum((v.counts for v in values), Counter()), head, last)

    def weight(self) -> float:
        """From 0 (a placeholder or plain word) towards 1.5 (long and random)."""
        # a placeholder is told by its start, its end and whether anything else is in it
        shown = self.head if self.size <= _HEAD else self.head + ("" if len(self.counts) == 1 else "-") + self.last
        if self.size < 6 or any(c.isspace() for c in self.counts) or _PLACEHOLDER.match(shown):
            return 0.0
        shares = [k / self.size for k in self.counts.values()]
        bits = -sum(p * math.log2(p) for p in shares if p)
        letters = "".join(self.counts)
        classes = sum(bool(re.search(p, letters)) for p in (r"[a-z]", r"[A-Z]", r"\d", r"[^A-Za-z0-9]"))
        return min(1.5, bits / 4 + 0.25 * (classes - 1))

    def tell(self) -> Iterator[Span]:
        """The spans of all literals that were not told before."""
        todo = [self]
        while todo:
            value = todo.pop()
            if value.told:
                continue
            value.told = True
            for part in value.parts:
                if isinstance(part, Value):
                    todo.append(part)
                else:
                    yield part


def assigned_literals(text: str) -> Iterator[tuple[str, Value]]:
    """Each assignment's name and value, wherever it stands.

    A name on the right-hand side stands for what it was last assigned. A quoted literal
    ends at its closing quote, whatever follows. An unquoted word that could be a name
    counts as a literal at the end of a line, as configuration files have them, or if it
    has a digit; elsewhere it refers to something unknown.
    """
    known: dict[str, Value] = {}
    bare_start = bare_end = 0  # the unquoted stretch read last, which may hold several assignments
    for target in _TARGET.finditer(text):
        if target["name"] is None:
            continue
        at, values = target.end(), []
        while True:
            at = _BLANKS.match(text, at).end()
            if part := _QUOTED.match(text, at):
                values.append(Value.literal(text, *part.span(part.lastgroup)))
                at = part.end()
            elif (part := _NAME.match(text, at)) and part["name"] in known:
                values.append(known[part["name"]])
                at = part.end()
            else:
                if not bare_start <= at < bare_end:
                    bare = _BARE.match(text, at)
                    bare_start, bare_end = at, bare.end() if bare else at
                end = bare_end
                if part and text[part.end() : part.end() + 1] in ("(", "["):
                    break  # a call or an element
                if text[at : at + 1] not in ("$", "{", "<", "(", "["):
                    while end > at and text[end - 1] in ")]}":
                        end -= 1
                word = part and part.end() >= end
                if not values and end - at >= 6 and (
                        not word or _LINE_ENDS.match(text, bare_end) or any(c.isdigit() for c in part["name"])):
                    values.append(Value.literal(text, at, end))
                    break
                if not word:
                    break
                at = part.end()
            at = _BLANKS.match(text, at).end()
            if text[at : at + 1] != "+":
                break
            at += 1
        if values:
            known[target["name"]] = Value.joined(values)
            yield target["name"], known[target["name"]]
        else:
            known.pop(target["name"], None)


def literal_spans(text: str) -> list[Span]:
    """Literals that reach a sensitive name and look random enough."""
    if not _HINT.search(text) or not ("=" in text or ":" in text):
        return []
    found: set[Span] = set()
    for name, value in assigned_literals(text):
        weight = name_weight(name)
        if weight and weight * value.weight() >= THRESHOLD:
            found.update(value.tell())
    return list(found)


def find_spans(text: str | None) -> list[Span]:
    """All findings of a text: (kind, start, end) in code points, by start, then kind.

    A literal that lies inside a pattern's finding is not reported again.
    """
    if not text:
        return []
    base = pattern_spans(text)
    # the furthest end of all findings that start no later tells whether one of them covers a literal
    starts = sorted((a, b) for _, a, b in base)
    furthest = list(accumulate((b for _, b in starts), max))
    more = []
    for s in literal_spans(text):
        before = bisect_right(starts, (s[1], math.inf))
        if not before or furthest[before - 1] < s[2]:
            more.append(s)
    return sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(text: Column) -> Column:
    """The findings of each text as an array of (kind, start, end); empty for null."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py())] for t in texts], _SPANS_ARROW)

    return spans(text)


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """Add the findings of every whole text as column ``to`` (replacing one of that name).

    Null and empty texts have none. Repeated rows are scanned like any other.
    """
    return docs.withColumn(to, scan(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace each stretch covered by findings with ``mask``; other text stays as it is.

    Null texts stay null. No other column changes.
    """

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for t in texts:
                t = t.as_py()
                parts, at = [], 0
                for _, a, b in find_spans(t):
                    if a >= at:
                        parts += [t[at:a], mask]
                    at = max(at, b)
                out.append("".join([*parts, t[at:]]) if at else t)
            yield pa.array(out, pa.string())

    return docs.withColumn(text, masked(F.col(text)))
