"""Chat formatting: conversations as text segments with loss flags.

A declarative template gives the marks around each role's turns, says whose text is
trained on, and lists which role may follow which. A finite-state machine checks the
order while the turns stream by. Marks that occur inside a text are escaped, so the
formatted conversation can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How conversations are written.

    ``marks``: the opening and closing mark of each role. Other roles are written as
    ``other[0] + role + other[1] + text + other[2]``. ``trained``: roles whose text bears
    the loss. ``follows``: for each state (the last role, or '' at the start) the roles
    that may come next.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
        "assistant": frozenset({"user", "tool"}), "tool": frozenset({"assistant"})})

    def controls(self) -> list[str]:
        """All marks, the longest first."""
        marks = sorted({m for pair in self.marks.values() for m in pair} | set(self.other), key=lambda m: (-len(m), m))
        if any(len(m) < 2 or m[1] == "\\" for m in marks):
            raise ValueError("a mark needs two characters or more, and no backslash as its second")
        if any(a.endswith(b[:k]) for a in marks for b in marks for k in range(1, len(b)) if (a, k) != (b, len(b))):
            raise ValueError("no mark may begin with what another ends in")
        return marks


class Writer:
    """Writes and reads single turns by a template."""

    def __init__(self, template: Template):
        self.template = template
        marks = template.controls()
        inner = "|".join(f"(?<={re.escape(m[0])})(\\\\*)(?={re.escape(m[1:])})" for m in marks)
        self._inside = re.compile(inner)
        self._split = re.compile("(" + "|".join(map(re.escape, marks)) + ")")
        self._role = {pair: role for role, pair in template.marks.items()}

    def escape(self, text: str) -> str:
        """One more backslash behind the first character of everything that looks like a mark."""
        return self._inside.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._inside.sub(lambda m: m[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as (text, bears loss) segments."""
        loss, body = role in self.template.trained, self.escape(text)
        if role in self.template.marks:
            start, end = self.template.marks[role]
            return [(start, False), (body, loss), (end, False)]
        a, b, c = self.template.other
        return [(a + self.escape(role) + b, False), (body, loss), (c, False)]

    def read(self, turn: str) -> tuple[str, str]:
        """The role and text of a written turn."""
        parts = self._split.split(turn)
        if parts[1] == self.template.other[0]:
            return self.unescape(parts[2]), self.unescape(parts[4])
        return self._role[parts[1], parts[3]], self.unescape(parts[2])


FORMATTED = "conv_id {key}, turn bigint, role string, valid boolean, segments array<struct<text:string,loss:boolean>>"


def format_chats(rows: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn, in order within each conversation: its segments, and whether the role may come there.

    Rows need ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Null
    texts and roles count as empty, null turns come first, and rows with a null
    ``conv_id`` are one conversation. Repeated turns all stay, ordered by role and text. A
    turn out of order is still written; the machine goes on from it. A conversation's
    turns pass through one task as a stream and are never held together.
    """
    key = dict(rows.dtypes)["conv_id"]
    order = ["conv_id", "turn", "role", "text"]
    blank = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *blank)
    schema = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, conversation, state = Writer(template), (), ""
        for batch in batches:
            valid, segments = [], []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text"))):
                if conversation != (conv,):
                    conversation, state = (conv,), ""
                valid.append(role in template.follows.get(state, ()))
                state = role
                segments.append([{"text": t, "loss": x} for t, x in writer.segments(role, text)])
            yield pa.record_batch([batch["conv_id"], batch["turn"], batch["role"], pa.array(valid, pa.bool_()), pa.array(segments, schema)],
                                  ["conv_id", "turn", "role", "valid", "segments"])

    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, FORMATTED.format(key=key))


def summarise(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, what reading the output of :func:`format_chats` back gives, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn; ``loss_sha256``
    and ``loss_chars`` the text that bears the loss; ``formatted_chars`` everything
    written; ``n_invalid`` counts turns out of order. Digests grow turn by turn.
    """
    key = dict(formatted.dtypes)["conv_id"]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_invalid"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, now, kind = Writer(template), None, None

        def row(now: list) -> pa.RecordBatch:
            values = [now[0], now[1], now[2].hexdigest(), now[3], now[4].hexdigest(), now[5], now[6]]
            return pa.record_batch([pa.array([values[0]], kind), *[[v] for v in values[1:]]], names)

        for batch in batches:
            kind = batch["conv_id"].type
            for conv, valid, segments in zip(*(batch[c].to_pylist() for c in ("conv_id", "valid", "segments"))):
                if now is None or now[0] != conv:
                    if now:
                        yield row(now)
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                written = "".join(s["text"] for s in segments)
                role, text = writer.read(written)
                trained = "".join(writer.unescape(s["text"]) for s in segments if s["loss"])
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                now[3] += len(trained)
                now[4].update(trained.encode())
                now[5] += len(written)
                now[6] += not valid
        if now:
            yield row(now)

    return formatted.mapInArrow(
        run, f"conv_id {key}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, n_invalid bigint")
