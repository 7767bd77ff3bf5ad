"""Language-model scoring by online logistic context mixing.

A text is read as lower-cased words with single blanks between them and one end mark.
Each byte is a path of yes/no decisions in a Huffman tree. For every decision several
predictors, each of which knows another context of preceding bytes, give the
odds they learned from the corpus. The odds are combined with weights that a gate (how
sure the word so far is) selects, and the weights are refined after every decision
by what actually came. The score is the probability of all decisions together.

What is learned: how often each byte follows each context, in a table that grows with the
training texts and is joined to the contexts of the texts to score, and the gate's
starting weights, from all training texts. Each part of these is predicted by the others
alone, so that the weights are not fitted to texts the predictors know.
"""

from __future__ import annotations

import functools
import heapq
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.session import reliable_checkpoint

#: Preceding bytes that each predictor knows; 0 stands for the word so far, whatever its length.
ORDERS = (2, 4, 12, 0)
_LONGEST = 12
#: Bytes with a place in the tree; the rarest others share an escape.
SYMBOLS = 128
#: Bytes of training text for each block of the table of counts; a task holds one block at a time.
BLOCK_BYTES = 1 << 22
#: Parts that all training texts are dealt into at least, to learn the gate's weights from each with the others' counts.
LEAST_PARTS = 16
#: Bytes after which the weights start again, so that long texts are worked on in parallel.
PIECE = 1024
#: Bits of a context's hash together with a symbol.
KEY_BITS = 52
#: Bytes of text worked on at a time, and those whose decisions are.
BYTES_AT_ONCE, STEPS_AT_ONCE = 1 << 19, 1 << 14
#: Contexts whose odds are worked out at a time.
LINES_AT_ONCE = 1 << 11
RATE = np.float32(0.02)
GATES = 6
END = 0x0A

_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if 0x09 <= b <= 0x0D else b for b in range(256))
_PAD = bytes([END]) * _LONGEST
_SCALE = np.float32(1 / 14)  # odds are kept as whole 14ths of a natural logarithm


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each after an empty context and before its end mark; where each one starts."""
    data = np.frombuffer(b"".join(x for t in texts for x in (_PAD, t, b"\n")), np.uint8)
    sizes = np.fromiter((len(t) + len(_PAD) + 1 for t in texts), np.int64, len(texts))
    return data, np.cumsum(sizes) - sizes + len(_PAD)


def chunks(texts: list[bytes], size: int = BYTES_AT_ONCE, whole: bool = False) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts in lists of about ``size`` bytes, each with the texts' numbers.

    A longer text comes in parts of whole words, each like a text of its own. A word
    that is longer is cut too, unless words have to stay ``whole``.
    """
    of, held, total = [], [], 0
    for k, text in enumerate(texts):
        at = 0
        while True:
            end = len(text)
            if end - at > size:
                end = text.rfind(b" ", at + 1, at + size)
                if end < 0:
                    end = text.find(b" ", at + size) if whole else at + size
                    end = len(text) if end < 0 else end
            of.append(k)
            held.append(text[at:end])
            total += end - at + len(_PAD) + 1
            if total >= size:
                yield of, held
                of, held, total = [], [], 0
            if end == len(text):
                break
            at = end + (text[end] == 0x20)
    if held:
        yield of, held


def contexts(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each predictor, a hash of the context before every byte that has a longest order before it.

    The lowest seven bits are left free for a symbol; the others tell contexts, and predictors, apart.
    """
    n, top = len(data), _LONGEST
    mixed = np.zeros(n - top, np.uint64)
    for order in range(1, top + 1):
        mixed = (mixed + data[top - order : n - order] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if order in ORDERS:
            yield _spread(mixed, order)
    yield _spread(word_hashes(data)[top:], 0)


def _spread(hashes: np.ndarray, order: int) -> np.ndarray:
    hashes = hashes + np.uint64(order * 0xD1B54A32D192ED)
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return (hashes ^ (hashes >> np.uint64(31))) >> np.uint64(64 - KEY_BITS) & ~np.uint64(SYMBOLS - 1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Before every byte, a 64-bit hash of the bytes since the last blank or end mark.

    That is a running sum of bytes, each times a power for its place, less what came
    before the word.
    """
    power, inverse = _powers(1 << len(data).bit_length())
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(power[: len(data)] * (data + np.uint64(1)))[:-1]])
    begins = np.zeros(len(data) + 1, np.int32)
    breaks = np.flatnonzero((data == 0x20) | (data == END)) + 1
    begins[breaks] = breaks
    begins = np.maximum.accumulate(begins)[:-1]
    return (total - total[begins]) * inverse[begins]


def word_keys(data: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The hash of every word of joined texts, in order."""
    last = starts + np.fromiter(map(len, texts), np.int64, len(texts))
    ends = data == 0x20
    ends[last[last > starts]] = True
    return word_hashes(data)[ends]


@functools.lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number, and of its inverse, modulo 2**64."""
    odd = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.full(n, x, np.uint64)) for x in (odd, pow(odd, -1, 1 << 64)))


@dataclass
class Code:
    """A Huffman tree over bytes: each byte's path as steps of a node and a bit."""

    symbol: np.ndarray  # of each byte; the last symbol is the escape
    length: np.ndarray  # decisions of each symbol
    start: np.ndarray  # of its path in the two below
    node: np.ndarray
    sign: np.ndarray  # of each step: the unit of odds for a 1, its negative for a 0
    escaped: int  # bytes behind the escape, all equally likely

    @classmethod
    def of(cls, counts: np.ndarray) -> Code:
        """From how often each byte occurs; bytes that never occur have a place too."""
        order = np.argsort(-counts, kind="stable")
        symbol = np.full(256, SYMBOLS - 1)
        symbol[order[: SYMBOLS - 1]] = np.arange(SYMBOLS - 1)
        weight = np.bincount(symbol, counts + 0.5, SYMBOLS)
        heap = [(w, s, s) for s, w in enumerate(weight)]
        heapq.heapify(heap)
        children, made = {}, SYMBOLS
        while len(heap) > 1:
            (a, _, x), (b, _, y) = heapq.heappop(heap), heapq.heappop(heap)
            children[made] = (x, y)
            heapq.heappush(heap, (a + b, made, made))
            made += 1
        paths: dict[int, list] = {}
        todo = [(made - 1, [])]
        while todo:
            at, path = todo.pop()
            if at < SYMBOLS:
                paths[at] = path
            else:  # the root is node 0 and frequent nodes come first, close together in memory
                for bit, child in enumerate(children[at]):
                    todo.append((child, [*path, (made - 1 - at, bit)]))
        length = np.array([len(paths[s]) for s in range(SYMBOLS)])
        steps = np.array([x for s in range(SYMBOLS) for x in paths[s]])
        return cls(symbol, length, np.cumsum(length) - length, steps[:, 0].astype(np.int32), np.where(steps[:, 1], _SCALE, -_SCALE), 256 - SYMBOLS + 1)

    def odds(self, seen: Seen, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The learned odds of a 1 at every node of the tree, 0 where nothing is known, and where those of each byte's context begin.

        Contexts that one symbol has followed equally often share their odds.
        """
        own, back = np.unique(context, return_inverse=True)
        at, sizes = seen.find(own)
        entries = seen.counts[at] << np.uint64(7) | seen.keys[at] & np.uint64(SYMBOLS - 1)
        alone, several = sizes == 1, sizes > 1
        alike, kind = np.unique(entries[np.repeat(alone, sizes)], return_inverse=True)
        line = np.zeros(len(own), np.int64)  # line 0: nothing is known
        line[alone] = 1 + kind
        line[several] = 1 + len(alike) + np.arange(several.sum())
        lines = np.concatenate([1 + np.arange(len(alike)), np.repeat(line[several], sizes[several])])
        entries = np.concatenate([alike, entries[np.repeat(several, sizes)]])
        symbols, counts = (entries & np.uint64(SYMBOLS - 1)).astype(np.int64), (entries >> np.uint64(7)).astype(np.float64)
        odds = np.zeros((1 + len(alike) + several.sum()) * SYMBOLS, np.int8)
        for top in range(0, len(odds), LINES_AT_ONCE * SYMBOLS):
            first, last = np.searchsorted(lines, [top // SYMBOLS, top // SYMBOLS + LINES_AT_ONCE])
            symbol = symbols[first:last]
            taken = self.length[symbol]
            path = np.arange(taken.sum()) + np.repeat(self.start[symbol] - np.cumsum(taken) + taken, taken)
            cell = np.repeat(lines[first:last] * SYMBOLS - top, taken) + self.node[path]
            n = np.repeat(counts[first:last], taken)
            both, one = np.bincount(cell, n), np.bincount(cell, n * (self.sign[path] > 0))
            known = np.flatnonzero(both)
            both, one = both[known], one[known]
            odds[top + known] = np.clip(np.rint(np.log((one + 0.05) / (both - one + 0.05)) / _SCALE), -127, 127)
        return odds, line[back] * SYMBOLS

    def inputs(self, known: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray, now: slice) -> tuple[np.ndarray, np.ndarray]:
        """For each predictor the odds of what came at every decision of some bytes (``own``: all bytes' symbols), and where each byte's begin."""
        own, steps = own[now], self.length[own[now]]
        cuts = np.concatenate([[0], np.cumsum(steps)])
        path = np.arange(cuts[-1]) + np.repeat(self.start[own] - cuts[:-1], steps)
        node, sign = self.node[path], self.sign[path]
        inputs = np.empty((len(known), cuts[-1]), np.float32)
        for x, (odds, begin) in zip(inputs, known):
            np.multiply(odds.take(np.repeat(begin[now], steps) + node), sign, out=x)
        return inputs, cuts


@dataclass
class Seen:
    """How often symbols followed contexts: sorted keys (a context's hash with the symbol in its lowest bits) and counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, parts: list[tuple[np.ndarray, np.ndarray]]) -> Seen:
        """The sum of several tables."""
        if not parts:
            return cls(np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return cls(keys[first], np.add.reduceat(counts, first))

    def find(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all entries of sorted contexts, and how many each context has."""
        low = np.searchsorted(self.keys, contexts)
        sizes = np.searchsorted(self.keys, contexts | np.uint64(SYMBOLS - 1), "right") - low
        return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes), sizes

    def without(self, keys: np.ndarray, counts: np.ndarray) -> Seen:
        """What is left without the counts of a part of the texts."""
        left = self.counts.copy()
        left[np.searchsorted(self.keys, keys)] -= counts
        return Seen(self.keys[left > 0], left[left > 0])


def _is_text(data: np.ndarray) -> np.ndarray:
    """Which bytes after the first context are text or an end mark, not the empty context between texts."""
    own = data[_LONGEST:]
    scored = np.ones(len(own), bool)
    scored[1:] = (own[1:] != END) | (own[:-1] != END)
    return scored


def count_symbols(data: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts, as ``Seen`` has them, of what follows every context in joined texts."""
    scored = _is_text(data)
    now = symbols[data[_LONGEST:][scored]].astype(np.uint64)
    keys, counts = np.unique(np.concatenate([c[scored] | now for c in contexts(data)]), return_counts=True)
    return keys, counts.astype(np.uint64)


def _gates(inputs: np.ndarray) -> np.ndarray:
    """Which weights each decision takes: by how sure the word so far is."""
    return np.minimum(np.abs(inputs[-1]), GATES - 1).astype(np.int8)


class Mixer:
    """Scores texts with what was seen after their contexts and starting weights."""

    def __init__(self, code: Code):
        self.code = code
        self.weights = np.full((GATES, len(ORDERS)), 1.2 / len(ORDERS), np.float32)

    def fit(self, texts: list[bytes], seen: Seen) -> np.ndarray:
        """For each gate, how much texts tell of its best weights, and these weights times that.

        ``seen`` has the counts of all training texts, from which these texts' own are taken.
        The sum over all parts of a corpus gives the weights that suit the whole.
        """
        data = joined(texts)[0]
        seen, scored = seen.without(*count_symbols(data, self.code.symbol)), _is_text(data)
        inputs, _ = self.code.inputs([self.code.odds(seen, c[scored]) for c in contexts(data)], self.code.symbol[data[_LONGEST:][scored]], slice(None))
        gate = _gates(inputs)
        inputs = np.take(inputs, np.argsort(gate, kind="stable"), axis=1)
        ends = np.cumsum(np.bincount(gate, minlength=GATES))
        out = np.zeros((GATES, len(ORDERS), len(ORDERS) + 1))
        for first, last, weights, told in zip([0, *ends], ends, self.weights, out):
            x, best = inputs[:, first:last], weights.astype(np.float64)
            for _ in range(4):  # Newton's method for a logistic regression, held near the first weights where little is told
                missed = 1 / (1 + np.exp(best.astype(np.float32) @ x))
                told[:, :-1] = (x * (missed * (1 - missed))) @ x.T
                best += np.linalg.solve(told[:, :-1] + np.eye(len(x)), x @ missed - (best - weights))
            told[:, -1] = told[:, :-1] @ best
        return out

    def settle(self, told: np.ndarray) -> None:
        """Take the weights that suit all texts, from the sum of what ``fit`` gives."""
        near = np.eye(len(ORDERS))
        self.weights = np.stack([np.linalg.solve(t[:, :-1] + near, t[:, -1] + w) for t, w in zip(told, self.weights)]).round(4).astype(np.float32)

    def score(self, texts: list[bytes], seen: Seen) -> np.ndarray:
        """The natural logarithm of each text's probability, with what was seen after the texts' contexts."""
        code = self.code
        data, starts = joined(texts)
        size = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        # pieces of texts are lanes that advance together, a byte at a time, the longest first
        pieces = -(-size // PIECE)
        text = np.repeat(np.arange(len(texts)), pieces)
        skipped = PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        length = np.minimum(size[text] - skipped, PIECE)
        order = np.argsort(-length, kind="stable")
        begin, text, length = (starts[text] + skipped)[order], text[order], length[order]
        widths = len(order) - np.searchsorted(length[::-1], np.arange(length[0]), "right")
        rows = np.cumsum(widths)
        lane = np.arange(rows[-1]) - np.repeat(rows - widths, widths)
        at = begin[lane] + np.repeat(np.arange(len(widths)), widths)
        own = code.symbol[data[at]]
        steps = code.length[own]
        known_by = [code.odds(seen, c[at - _LONGEST]) for c in contexts(data)]
        change = np.zeros((len(ORDERS), len(order)), np.float32)
        each = np.empty(len(at))
        done = 0
        while done < len(widths):  # as many bytes of every lane as the processor's cache has room for
            until = max(done + 1, int(np.searchsorted(rows, rows[done] - widths[done] + STEPS_AT_ONCE, "right")))
            now = slice(rows[done] - widths[done], rows[until - 1])
            inputs, cuts = code.inputs(known_by, own, now)
            gate = _gates(inputs)
            known = self.weights[:, 0].take(gate) * inputs[0]
            for x, w in zip(inputs[1:], self.weights.T[1:]):
                known += w.take(gate) * x
            chance = np.empty(cuts[-1], np.float32)
            b = 0
            for width in widths[done:until]:
                first, last = cuts[b], cuts[b + width]
                x, taken = inputs[:, first:last], steps[now][b : b + width]
                odds = known[first:last]
                for c, own_x in zip(change, x):
                    odds += np.repeat(c[:width], taken) * own_x
                missed = 1 / (1 + np.exp(odds))
                chance[first:last] = 1 - missed
                missed *= RATE
                for c, own_x in zip(change, x):
                    c[:width] += np.add.reduceat(own_x * missed, cuts[b : b + width] - first)
                b += width
            each[now] = np.add.reduceat(np.log(np.maximum(chance, np.float32(1e-7))), cuts[:-1])
            done = until
        each -= (own == SYMBOLS - 1) * np.log(code.escaped)
        return np.bincount(text[lane], each, len(texts))


@dataclass
class Model:
    """What was learned from a corpus."""

    mixer: Mixer
    counts: DataFrame  # block, size, keys, counts: parts of the table of what follows each context
    bits: int  # highest bits of a key that name its block
    vocabulary: DataFrame  # word (its hash), n
    texts: int
    words: int
    distinct: int

    @property
    def tokens(self) -> int:
        """Words and one end mark for each text."""
        return self.words + self.texts


def _canonical(texts: pa.Array) -> list[bytes]:
    return [b" ".join(words_of(t.as_py())) for t in texts]


def learn(docs: DataFrame, text: str = "text") -> Model:
    """Learn from all texts (null: empty). No text at all gives a model without knowledge, which still scores."""
    total = docs.count()
    texts = docs.select(F.col(text).alias("text"))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words by their hash; bytes by their value, marked as such."""
        letters = np.zeros(256, np.int64)
        for batch in batches:
            for _, part in chunks(_canonical(batch["text"]), whole=True):
                data, starts = joined(part)
                keys, n = np.unique(word_keys(data, starts, part), return_counts=True)
                letters += np.bincount(data, minlength=256)
                yield pa.record_batch([np.ones(len(keys), bool), keys.view(np.int64), n], ["is_word", "word", "n"])
        yield pa.record_batch([np.zeros(256, bool), np.arange(256), letters], ["is_word", "word", "n"])

    counted = reliable_checkpoint(
        texts.mapInArrow(tally, "is_word boolean, word bigint, n bigint").groupBy("is_word", "word").agg(F.sum("n").alias("n")))
    letters = np.zeros(256, np.int64)
    for row in counted.where("not is_word").collect():
        letters[row.word] = row.n
    vocabulary = counted.where("is_word").select("word", "n")
    words, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    code = Code.of(letters)
    mixer, bits = Mixer(code), max(0, (int(letters.sum()) - 1) // BLOCK_BYTES).bit_length()
    counts = _count_contexts(texts, code, bits)

    def fit(of: list[int], part: list[bytes], seen: Seen) -> pa.RecordBatch:
        told = mixer.fit(part, seen).ravel()
        return pa.record_batch([np.arange(len(told)), told], ["place", "told"])

    parts = _split(texts.withColumn("_row", F.lit(0).cast("bigint")), min(BYTES_AT_ONCE, max(PIECE, int(letters.sum()) // LEAST_PARTS)))
    told = np.zeros((GATES, len(ORDERS), len(ORDERS) + 1))
    for row in _with_counts(parts, counts, bits, fit, "place bigint, told double").groupBy("place").agg(F.sum("told").alias("told")).collect():
        told.flat[row.place] = row.told
    mixer.settle(told)
    return Model(mixer, counts, bits, vocabulary, total, words, distinct)


def _split(rows: DataFrame, size: int = BYTES_AT_ONCE) -> DataFrame:
    """Texts (``_row``, ``text``) in chunks: the rows they are of, and the texts themselves, packed with a line for each."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            names = batch["_row"].to_numpy()
            for of, part in chunks(_canonical(batch["text"]), size):
                lines = b"\n".join(part)
                yield pa.record_batch([[number], pa.array([names[of]], pa.list_(pa.int64())), [len(lines)], [pa.compress(lines, "zstd", asbytes=True)]],
                                      ["chunk", "of", "size", "texts"])
                number += 1

    return reliable_checkpoint(rows.select("_row", "text").mapInArrow(split, "chunk bigint, of array<bigint>, size bigint, texts binary"))


def _lines(row: dict) -> list[bytes]:
    """The texts of a chunk."""
    return pa.decompress(row["texts"], row["size"], "zstd", asbytes=True).split(b"\n")


def _squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers, packed; bytes of the same place stand together, as most of the high ones are zero."""
    return pa.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _restore(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * size, "zstd", asbytes=True), np.uint8).reshape(8, size).T.copy().view(np.uint64).ravel()


def _pack(keys: np.ndarray, counts: np.ndarray | None = None) -> dict:
    gaps = np.diff(keys, prepend=np.uint64(0))
    return {"size": len(keys), "keys": _squeeze(gaps), "counts": None if counts is None else _squeeze(counts)}


def _unpack(row: dict) -> tuple[np.ndarray, np.ndarray | None]:
    keys = np.cumsum(_restore(row["keys"], row["size"]), dtype=np.uint64)
    return keys, None if row["counts"] is None else _restore(row["counts"], row["size"])


def _blocks(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The blocks that sorted keys fall in, and where."""
    block = (keys >> np.uint64(KEY_BITS - bits)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]])) if len(keys) else []
    for a, b in zip(first, [*first[1:], len(keys)]):
        yield int(block[a]), slice(a, b)


def _count_contexts(texts: DataFrame, code: Code, bits: int) -> DataFrame:
    """What follows every context in all texts, in parts that belong to blocks of keys."""
    schema = pa.schema([("block", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in chunks(_canonical(batch["text"]), 2 * BYTES_AT_ONCE):
                keys, n = count_symbols(joined(part)[0], code.symbol)
                for block, at in _blocks(keys, bits):
                    yield pa.RecordBatch.from_pylist([{"block": block, **_pack(keys[at], n[at])}], schema)

    return reliable_checkpoint(texts.mapInArrow(count, "block bigint, size bigint, keys binary, counts binary"))


def _look_up(parts: DataFrame, counts: DataFrame, bits: int) -> DataFrame:
    """For each chunk of texts, what the table of counts holds on its contexts (chunk, size, keys, counts).

    Each block's counts come first and are summed; then the chunks that ask for it pass by.
    """
    asks = pa.schema([("block", pa.int64()), ("chunk", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    answers = pa.schema([asks.field(k) for k in range(1, 5)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = joined(_lines(row))[0]
                scored = _is_text(data)
                keys = np.sort(np.concatenate([c[scored] for c in contexts(data)]))  # np.unique alone hashes, at five times the time
                keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
                for block, at in _blocks(keys, bits):
                    yield pa.RecordBatch.from_pylist([{"block": block, "chunk": row["chunk"], **_pack(keys[at])}], asks)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, seen = None, [], None
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["block"] != block:
                    block, held, seen = row["block"], [], None
                if row["chunk"] is None:
                    held.append(_unpack(row))
                    continue
                if seen is None:
                    seen, held = Seen.merged(held), []
                at, _ = seen.find(_unpack(row)[0])
                if len(at):
                    yield pa.RecordBatch.from_pylist([{"chunk": row["chunk"], **_pack(seen.keys[at], seen.counts[at])}], answers)

    both = counts.select("block", F.lit(None).cast("bigint").alias("chunk"), "size", "keys", "counts").unionByName(
        parts.mapInArrow(ask, "block bigint, chunk bigint, size bigint, keys binary, counts binary"))
    return both.repartition("block").sortWithinPartitions("block", F.col("chunk").asc_nulls_first()).mapInArrow(
        answer, "chunk bigint, size bigint, keys binary, counts binary")


def _with_counts(parts: DataFrame, counts: DataFrame, bits: int, work: Callable[[list[int], list[bytes], Seen], pa.RecordBatch], schema: str) -> DataFrame:
    """The results of ``work`` on every chunk: the rows its texts are of, the texts and what the table of counts holds on their contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held = None, []
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                if row["chunk"] != chunk:
                    chunk, held = row["chunk"], []
                if row["texts"] is None:
                    held.append(_unpack(row))
                    continue
                yield work(row["of"], _lines(row), Seen.merged(held))
                held = []

    both = _look_up(parts, counts, bits).unionByName(parts, allowMissingColumns=True)
    return both.repartition("chunk").sortWithinPartitions("chunk", F.col("texts").isNotNull()).mapInArrow(run, schema)


def _likelihood(rows: DataFrame, model: Model) -> DataFrame:
    """The natural logarithm of the probability of each text (``_row``, ``text``) by context mixing."""
    mixer = model.mixer

    def score(of: list[int], texts: list[bytes], seen: Seen) -> pa.RecordBatch:
        return pa.record_batch([pa.array(of, pa.int64()), mixer.score(texts, seen)], ["_row", "natural"])

    return _with_counts(_split(rows), model.counts, model.bits, score, "_row bigint, natural double").groupBy("_row").agg(F.sum("natural").alias("_natural"))


#: Places for words whose counts every task holds. Of words with the same place the most frequent stays;
#: the others are looked up with a join.
PLACES = 1 << 20


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add each text's log10 probability and its unigram baseline.

    New columns, which replace input columns of the same names: ``n_tokens`` (words and
    the end mark), ``n_known`` (those that the corpus has), ``base_score`` (log10
    probability by word counts plus one), ``score`` (by context mixing) and
    ``bits_per_byte`` (of the lower-cased text with single blanks and an end mark).
    Null and empty texts have just the end mark. Repeated rows score alike.
    """
    place = F.col("word").bitwiseAND(F.lit(PLACES - 1))
    common = model.vocabulary.groupBy(place.alias("place")).agg(F.max(F.struct("n", "word")).alias("top")).select("top.word", "top.n").toArrow()
    keys, counts = np.zeros(PLACES, np.int64), np.zeros(PLACES, np.int64)
    at = common["word"].to_numpy() & (PLACES - 1)
    keys[at], counts[at] = common["word"].to_numpy(), common["n"].to_numpy()
    arrays: list[pickle.PickleBuffer] = []
    plain = pickle.dumps((keys, counts), 5, buffer_callback=arrays.append)
    packed = [(pa.compress(a.raw(), "zstd", asbytes=True), a.raw().nbytes) for a in arrays]  # mostly zeros
    shared = docs.sparkSession.sparkContext.broadcast((plain, packed))
    ends, known_end = float(np.log10(model.texts + 1)), int(model.texts > 0)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        plain, packed = shared.value
        # the arrays use the unpacked memory as it is
        keys, counts = pickle.loads(plain, buffers=[pa.decompress(a, size, "zstd") for a, size in packed])
        for column in batches:
            texts = _canonical(column)
            base, known, n = (np.zeros(len(texts)) for _ in range(3))
            others: list[list] = [[] for _ in texts]
            for of, part in chunks(texts, whole=True):
                data, starts = joined(part)
                words = word_keys(data, starts, part).view(np.int64)
                sizes = np.fromiter((p.count(b" ") + 1 if p else 0 for p in part), np.int64, len(part))
                owner = np.repeat(np.array(of), sizes)
                spot = words & (PLACES - 1)
                seen = np.where(keys[spot] == words, counts[spot], 0)
                base += np.bincount(owner, np.log10(np.maximum(seen, 1) + (seen > 0)), len(texts))
                known += np.bincount(owner, seen > 0, len(texts))
                n += np.bincount(owner, minlength=len(texts))
                rare = (seen == 0) & (counts[spot] > 0)
                for k, word in zip(owner[rare].tolist(), words[rare].tolist()):
                    others[k].append(word)
            size = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
            yield pa.StructArray.from_arrays(
                [pa.array(x) for x in ((n + 1).astype(np.int64), (known + known_end).astype(np.int64), base + ends, size)]
                + [pa.array(others, pa.list_(pa.int64()))], ["n_tokens", "n_known", "base_score", "size", "others"])

    kind = "struct<n_tokens:bigint,n_known:bigint,base_score:double,size:bigint,others:array<bigint>>"
    rows = reliable_checkpoint(docs.withColumn("_row", F.monotonically_increasing_id()))
    held = reliable_checkpoint(rows.withColumn("_found", F.arrow_udf(run, kind)(F.col(text))).drop(text))
    mixed = _likelihood(rows.select("_row", F.col(text).alias("text")), model)
    rare = (held.select("_row", F.explode("_found.others").alias("word")).join(model.vocabulary, "word")
            .groupBy("_row").agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_extra")))
    whole = F.log10(F.lit(float(model.tokens + model.distinct + known_end + 1)))
    return held.join(rare, "_row", "left").join(mixed, "_row", "left").withColumns({
        "n_tokens": F.col("_found.n_tokens"),
        "n_known": F.col("_found.n_known") + F.coalesce("_more", F.lit(0)),
        "base_score": F.col("_found.base_score") + F.coalesce("_extra", F.lit(0.0)) - F.col("_found.n_tokens") * whole,
        "score": F.col("_natural") / math.log(10),
        "bits_per_byte": -F.col("_natural") / math.log(2) / F.col("_found.size"),
    }).drop("_found", "_row", "_more", "_extra", "_natural")
