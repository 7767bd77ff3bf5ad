"""SentencePiece encoding and decoding with a streaming Viterbi search.

Every boundary between characters keeps the one path of pieces that the model would
produce for the text up to there: a piece may follow another only where the model,
given the two alone, would split them the same way. Backpointers are kept for a window
of the longest piece's length; as soon as the paths of all boundaries in the window run
through one boundary, the ids before it are final and are handed out. The ids equal
those of the SentencePiece library for byte-pair models with byte fallback.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words whose ids a task remembers since it last dropped some, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 100_000, 48
#: Pairs of pieces of which a task remembers whether they fit.
PAIRS = 300_000
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Where a text can be cut without cutting any piece: before blanks, which belong to the word after them, and
    between a letter or digit and a mark, but for the letters that some piece has before a mark."""
    pairs = {pair for piece in pieces for pair in zip(piece, piece[1:])}
    if any(b == SPACE != a for a, b in pairs):
        raise ValueError("the model has pieces with a blank behind another character, so words cannot be encoded one by one")
    kept = re.escape("".join(sorted({a for a, b in pairs if a.isalnum() and not b.isalnum()})))
    marks = re.escape("".join(chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()))
    return re.compile(f"{SPACE}*[^\\W_{kept}]+(?=[{marks}])|{SPACE}*[^{SPACE}]+|{SPACE}+")


class Pieces:
    """A model's pieces, read from the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        reader = SentencePieceProcessor(model_proto=model)
        self.size = reader.get_piece_size()
        self.piece = [reader.id_to_piece(i) for i in range(self.size)]
        self.length = list(map(len, self.piece))
        self.byte: list[int] = [0] * 256
        self.plain = [""] * self.size  # what each id says; bytes beyond ASCII as lone surrogates
        self.rank: dict[str, float] = {}
        self.finder = ahocorasick.Automaton()
        for i, piece in enumerate(self.piece):
            if reader.is_byte(i):
                value = int(_BYTE.fullmatch(piece)[1], 16)
                self.byte[value] = i
                self.plain[i] = bytes([value]).decode("utf-8", "surrogateescape")
            elif not (reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)):
                self.rank[piece] = -reader.get_score(i)
                self.plain[i] = piece.replace(SPACE, " ")
                self.finder.add_word(piece, i)
        if 0 in self.byte:
            raise ValueError("the model has no byte fallback, so it cannot encode every text")
        self.finder.make_automaton()
        self.longest = max(map(len, self.rank))
        self.word = word_pattern(self.rank)
        # words looked up lately, and those looked up before them; the latter are dropped when the former are many
        self.known: dict[str, list[int]] = {}
        self.before: dict[str, list[int]] = {}
        self.fit: dict[int, bool] = {}

    def fits(self, before: int, piece: int) -> bool:
        """Whether the model leaves these two pieces as they are when they meet.

        It joins the best-ranked neighbours first, the leftmost among equals; the pieces
        stand if no such step crosses the boundary between them.
        """
        parts, border, rank = [*self.piece[before], *self.piece[piece]], self.length[before], self.rank
        joined = [rank.get(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best, at = None, -1
            for k, r in enumerate(joined):
                if r is not None and (best is None or r < best):
                    best, at = r, k
            if at < 0:
                return len(parts) == 2
            if at == border - 1:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            border -= at < border
            if at:
                joined[at - 1] = rank.get(parts[at - 1] + parts[at])
            if at < len(joined):
                joined[at] = rank.get(parts[at] + parts[at + 1])

    def search(self, text: str) -> Iterator[int]:
        """The ids of a text without bytes for unknown characters (-1 each), handed out as soon as they are certain."""
        certain, done = -1, 0  # the last id handed out and where it ended
        last = [-1]  # the id that ends at each boundary from there on; -1 for an unknown character
        length, fit, size = self.length, self.fit, self.size
        for at, piece in self.finder.iter(text):  # all pieces that end behind a character, the longest first
            end = at + 1 - done
            if end < len(last):
                continue  # this boundary has its path
            while end > len(last):
                last.append(-1)
            start = end - length[piece]
            if start < 0:
                continue
            before = last[start] if start else certain
            if before >= 0:
                fits = fit.get(before * size + piece)
                if fits is None:
                    fits = self._note(before, piece)
                if not fits:
                    continue
            last.append(piece)
            if end >= 8 * self.longest:
                ids, kept = self._settle(last)
                if ids:
                    yield from ids
                    certain, done, last = ids[-1], done + kept, [-1, *last[kept + 1 :]]
        while done + len(last) <= len(text):
            last.append(-1)
        yield from self._path(last, len(last) - 1)

    def _path(self, last: list[int], at: int) -> list[int]:
        """The ids on the way to a boundary."""
        ids = []
        while at > 0:
            ids.append(last[at])
            at -= self.length[last[at]] if last[at] >= 0 else 1
        return ids[::-1]

    def _settle(self, last: list[int]) -> tuple[list[int], int]:
        """The ids up to the boundary that the paths of the whole window share, and that boundary."""
        open_ends = set(range(len(last) - self.longest, len(last)))
        while len(open_ends) > 1:  # the furthest path steps back until all have met
            at = max(open_ends)
            open_ends.remove(at)
            open_ends.add(max(0, at - (self.length[last[at]] if last[at] >= 0 else 1)))
        at = open_ends.pop()
        return self._path(last, at), at

    def short_ids(self, text: str) -> list[int]:
        """The same search for a text that fits the window, so nothing has to be settled on the way."""
        last = [-1] * (len(text) + 1)
        length, fit, size = self.length, self.fit, self.size
        for end, piece in self.finder.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length[piece]
            if start:
                before = last[start]
                if before >= 0:
                    fits = fit.get(before * size + piece)
                    if fits is None:
                        fits = self._note(before, piece)
                    if not fits:
                        continue
            last[end] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= length[piece]
            else:
                at -= 1
                ids += [self.byte[b] for b in reversed(text[at].encode("utf-8", "surrogatepass"))]
        ids.reverse()
        return ids

    def _note(self, before: int, piece: int) -> bool:
        if len(self.fit) >= PAIRS:
            self.fit.clear()
        fits = self.fit[before * self.size + piece] = self.fits(before, piece)
        return fits

    def ids(self, text: str) -> list[int]:
        if len(text) <= 8 * self.longest:
            return self.short_ids(text)
        out: list[int] = []
        at = 0
        for i in self.search(text):
            if i < 0:  # a character without a piece goes byte by byte
                out += [self.byte[b] for b in text[at].encode("utf-8", "surrogatepass")]
                at += 1
            else:
                out.append(i)
                at += self.length[i]
        return out

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text. A character that looks like the model's mark for blanks is encoded by its bytes."""
        if not text:
            return []
        out: list[int] = []
        parts = text.split(SPACE)
        for k, part in enumerate(parts):
            if k:
                out += [self.byte[b] for b in SPACE.encode()]
            for word in self.word.findall((SPACE if k == 0 else "") + part.replace(" ", SPACE)):
                found = self.known.get(word)
                if found is None:
                    found = self._look_up(word)
                out += found
        return out

    def _look_up(self, word: str) -> list[int]:
        found = self.before.get(word) or self.ids(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self.known) >= REMEMBERED:
                self.before, self.known = self.known, {}
            self.known[word] = found
        return found

    def decode(self, ids: list[int] | None) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters, control pieces nothing."""
        said = self.plain
        text = "".join([said[i] for i in ids or []])
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def encode(docs: DataFrame, model: bytes, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the ids of every whole text as ``to`` (an array; empty for null and empty texts)."""
    shared = docs.sparkSession.sparkContext.broadcast((model,))

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(*shared.value)  # goes with the task, and so does what it remembers
        for texts in batches:
            ids, ends = array("i"), [0]
            for t in texts:
                ids.extend(pieces.encode(t.as_py()))
                ends.append(len(ids))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))

    return docs.withColumn(to, run(F.col(text)))


def encode_and_check(docs: DataFrame, model: bytes, text: str = "text", to: str = "ids", same: str = "round_trip") -> DataFrame:
    """Add the ids of every whole text as ``to``, and as ``same`` whether they decode to that text again.

    A null text counts as empty. Both happen in one process, which needs less memory than ``decode`` after ``encode``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model,))

    @F.arrow_udf("struct<ids:array<int>,same:boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(*shared.value)
        for texts in batches:
            ids, ends, right = array("i"), [0], []
            for t in texts:
                said = t.as_py() or ""
                found = pieces.encode(said)
                ids.extend(found)
                ends.append(len(ids))
                right.append(pieces.decode(found) == said)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()))
            yield pa.StructArray.from_arrays([lists, pa.array(right, pa.bool_())], ["ids", "same"])

    found = docs.withColumn("_coded", run.asNondeterministic()(F.col(text)))  # or it would run once for each column made of it
    return found.withColumns({to: F.col("_coded.ids"), same: F.col("_coded.same")}).drop("_coded")


def decode(rows: DataFrame, model: bytes, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the text of every array of ids as ``to``; null and empty arrays give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast((model,))

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(*shared.value)  # goes with the task, and so does what it remembers
        for arrays in batches:
            yield pa.array([pieces.decode(a.values.to_numpy().tolist() if a.is_valid else None) for a in arrays], pa.string())

    return rows.withColumn(to, run(F.col(ids)))
