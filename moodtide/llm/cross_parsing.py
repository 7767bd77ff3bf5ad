"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built over labelled text. A text is parsed
against it greedily: each phrase is the longest stretch that occurs somewhere in the
language's text. Few long phrases mean low cross-entropy, so the language that needs
the fewest phrases per letter, scaled by the cost of pointing into its text, wins.

Long texts are parsed whole, in pieces of ``PIECE`` characters that start a new phrase
each, so thousands of pieces advance together in one array operation per character.
"""

from __future__ import annotations

import functools
import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most characters of labelled text learned from, per language. The sample is bounded by this.
SAMPLE_CHARS = 60_000
#: Most labelled documents drawn per language.
SAMPLE_DOCS = 100
#: Documents ranked for each one that a sample may hold; some to spare, as their number is estimated.
SPARE_DRAWS = 4
#: Most languages (label values) learned.
MAX_LANGUAGES = 200
#: Characters parsed in one go; a phrase never crosses the end of a piece.
PIECE = 512
#: Characters worked on at a time in one task.
CHARS_AT_ONCE = 1 << 21

UNDETERMINED = "und"
GAP, OTHER, END = 0, 1, 2  # a run of non-letters, a letter in no sample, the end of a piece


@functools.cache
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter's code point, or 0 if it is no letter."""
    fold = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in range(sys.maxunicode + 1):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            fold[c] = ord(low) if len(low) == 1 else c
    return fold


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return steps


class CrossParser:
    """Automata of all languages in one table, stepped together.

    An entry holds the next state's row offset times 4, plus the phrases that end
    with this character.
    """

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        fold = _letters()
        folded = {lang: fold[code_points(samples[lang])] for lang in self.languages}
        seen = np.unique(np.concatenate([*folded.values(), np.zeros(1, np.uint32)]))
        alphabet = seen[seen > 0]
        self.symbol = np.where(fold > 0, OTHER, GAP).astype(np.uint16)
        rank = {int(c): i + 3 for i, c in enumerate(alphabet)}
        known = np.isin(fold, alphabet)
        self.symbol[known] = [rank[int(c)] for c in fold[known]]
        self.width = len(alphabet) + 3
        # every language gets the same amount of text where there is enough
        texts = {lang: self.squeeze(code_points(samples[lang])) for lang in self.languages}
        # an automaton has at most two states per character
        kind = np.int32 if 8 * self.width * sum(map(len, texts.values())) + 8 < 2**31 else np.int64
        tables, self.start, self.cost, at = [], [], [], 0
        for lang in self.languages:
            text = texts[lang]
            steps = suffix_automaton(text.tolist())
            own = np.empty((len(steps), self.width), kind)
            root = np.full(self.width, at * 4 + 1, kind)  # a symbol the language lacks is a phrase
            for c, to in steps[0].items():
                root[c] = (at + to * self.width) * 4
            own[0] = root
            # elsewhere a missing step ends the phrase, and the symbol starts the next one
            own[1:] = root + 1
            for s, out in enumerate(steps):
                for c, to in out.items():
                    own[s, c] = (at + to * self.width) * 4
                own[s, END] = (at + s * self.width) * 4
            tables.append(own.ravel())
            self.start.append(at)
            self.cost.append(math.log2(len(text) + 2))
            at += own.size
        self.table = np.concatenate(tables) if tables else np.zeros(0, kind)

    def squeeze(self, points: np.ndarray) -> np.ndarray:
        """Symbols of a text with each run of non-letters made one gap."""
        s = self.symbol[points]
        keep = np.ones(len(s), bool)
        keep[1:] = (s[1:] != GAP) | (s[:-1] != GAP)
        return s[keep]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text of symbols needs in each language (texts x languages)."""
        sizes = np.array([len(t) for t in texts])
        pieces = -(-sizes // PIECE)
        grid = np.full((int(pieces.sum()), PIECE), END, np.uint16)
        first = np.concatenate([[0], np.cumsum(pieces)])
        flat = grid.ravel()
        for t, at in zip(texts, first):
            flat[at * PIECE : at * PIECE + len(t)] = t
        columns = np.ascontiguousarray(grid.T)
        start = np.array(self.start, self.table.dtype)[:, None]
        state = np.repeat(start, len(grid), axis=1)
        count = np.zeros(state.shape, np.int32)
        for column in columns:
            entry = self.table[state + column]
            count += entry & 3
            state = entry >> 2
        count += state != start  # the phrase still open at the end
        total = np.concatenate([np.zeros((len(start), 1), np.int64), np.cumsum(count, axis=1)], axis=1)
        return (total[:, first[1:]] - total[:, first[:-1]]).T

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and confidence of each text."""
        langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        waiting: list[tuple[int, np.ndarray]] = []
        held = 0

        def settle() -> None:
            counts = self.phrases([s for _, s in waiting]) * np.array(self.cost)
            for (row, s), need in zip(waiting, counts):
                order = np.argsort(need, kind="stable")
                langs[row] = self.languages[order[0]]
                second = need[order[1]] if len(order) > 1 else self.cost[0] * len(s)
                scores[row] = float(min(1.0, max(0.0, 1 - need[order[0]] / max(second, 1e-9))))
            waiting.clear()

        for row, text in enumerate(texts):
            symbols = self.squeeze(code_points(text)) if text else np.zeros(0, np.uint16)
            if not self.languages or not (symbols != GAP).any():
                continue
            waiting.append((row, symbols))
            held += len(symbols) + PIECE
            if held >= CHARS_AT_ONCE:
                settle()
                held = 0
        if waiting:
            settle()
        return langs, scores


def labelled_sample(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    chars: int = SAMPLE_CHARS, rows: int = SAMPLE_DOCS) -> dict[str, str]:
    """Up to ``chars`` characters of labelled text per language, from at most ``rows`` documents each.

    Documents are drawn by a hash of their key and text, so the draw is repeatable, and
    rows that share a key, or have none, are drawn one by one. Copies count once. Only
    the text that is used leaves Spark.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.xxhash64(F.col(key).cast("string"), F.col(text)).alias("draw"), F.substring(F.col(text), 1, chars).alias("text"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    # draws are spread evenly, so those under a language's bound are enough, and no task gets all rows of a language
    bounds = [(r.lang, min(int((SPARE_DRAWS * rows / max(r.n, 1) - 0.5) * 2**64), 2**63 - 1)) for r in sizes]
    bound = docs.sparkSession.createDataFrame(bounds, "lang string, bound bigint")
    labelled = labelled.join(F.broadcast(bound), "lang").where(F.col("draw") <= F.col("bound")).drop("bound")
    in_order = Window.partitionBy("lang").orderBy("draw")
    first = labelled.groupBy("lang", "draw").agg(F.max(F.length("text")).alias("size")).withColumn(
        "place", F.row_number().over(in_order)).where(F.col("place") <= rows)
    before = F.coalesce(F.sum(F.col("size") + 1).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = first.withColumn("before", before).where(F.col("before") < chars).select("lang", "draw")
    drawn = labelled.join(F.broadcast(chosen), ["lang", "draw"]).groupBy("lang", "draw").agg(F.first("text").alias("text"))
    parts: dict[str, list[str]] = defaultdict(list)
    left: dict[str, int] = defaultdict(lambda: chars)
    for r in sorted(drawn.collect(), key=lambda r: r.draw):
        if left[r.lang] > 0:
            parts[r.lang].append(r.text[: left[r.lang]])
            left[r.lang] -= len(r.text) + 1
    shortest = min((sum(map(len, p)) for p in parts.values()), default=0)
    # equal amounts of text, unless a language has hardly any
    bound = max(shortest, chars // 4)
    return {k: "\n".join(p)[:bound] for k, p in parts.items()}


def _predict_column(text: Column, shared) -> Column:
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = CrossParser(shared.value)
        for texts in batches:
            langs, scores = parser.predict(texts.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(text)  # or a filter on the result would have it computed twice


def identify(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1: how far ahead the winner is) to every document.

    The prediction uses the text alone. Null texts and texts without letters are
    'und' with score 0, as is everything when there are no samples. Equal phrase
    costs go to the alphabetically first language. Input columns named like the new
    ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)
    return docs.withColumn("_said", _predict_column(F.col(text), shared)).withColumns(
        {"lang_pred": F.col("_said.lang"), "score": F.col("_said.score")}).drop("_said")
