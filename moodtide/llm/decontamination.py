"""Benchmark decontamination by Wu-Manber search over words.

Test items are cut into windows of consecutive words. A search looks at the last
``BLOCK`` words of a position only: a shift table says how far the position can
move on without missing a window, and where the shift is 0 a bucket of the windows
that end in that block is compared word by word. Text that shares no word block with
a test item is therefore crossed in strides of almost a window.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.session import new_work_path

#: Words looked at in each position.
BLOCK = 3
#: UTF-8 bytes of test items searched for in one pass; a larger benchmark takes more passes. The tables of a pass take
#: about 120 times as much in every task.
BYTES_PER_PASS = 6 << 20
#: Words of a text held at a time.
WORDS_AT_ONCE = 1 << 20

# A-Z to lower case; digits, letters and all bytes of non-ASCII characters are word bytes, the rest separate words.
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)

FOUND = "struct<n_words:bigint,hits:array<struct<first:bigint,last:bigint>>,items:array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class WindowSearch:
    """Search tables for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple, set[str]]):
        self.length, self.block = length, min(BLOCK, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.bucket: dict[tuple, list[tuple]] = defaultdict(list)
        self.windows = windows
        for w in windows:
            for end in range(self.block, length + 1):
                b = w[end - self.block : end]
                self.shift[b] = min(self.shift.get(b, self.far), length - end)
            self.bucket[w[length - self.block :]].append(w)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, tuple]]:
        """(first word, window) of every occurrence, in order."""
        n, size, block, far, shift = len(words), self.length, self.block, self.far, self.shift
        end = size
        while end <= n:
            tail = tuple(words[end - block : end])
            step = shift.get(tail, far)
            if step:
                end += step
                continue
            here = tuple(words[end - size : end])
            for w in self.bucket[tail]:
                if w == here:
                    yield end - size, w
            end += 1


def build_search(items: list[tuple[str, str]], window: int) -> list[WindowSearch]:
    """Search tables for (item id, text) pairs: one per window length that occurs."""
    by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[at : at + size])].add(item)
    return [WindowSearch(size, dict(found)) for size, found in sorted(by_length.items())]


def merge(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching word ranges (first, last) joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def search_text(text: str | None, tables: list[WindowSearch]) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, merged ranges of hit words and ids of the items found."""
    words = words_of(text)
    ranges: list[tuple[int, int]] = []
    items: set[str] = set()
    for t in tables:
        last = -1
        for start in range(0, max(1, len(words) - t.length + 1), WORDS_AT_ONCE):
            part = words if len(words) <= WORDS_AT_ONCE else words[start : start + WORDS_AT_ONCE + t.length - 1]
            for at, w in t.occurrences(part):
                first = start + at
                if ranges and last >= 0 and first <= last + 1:
                    ranges[-1] = (ranges[-1][0], first + t.length - 1)
                else:
                    ranges.append((first, first + t.length - 1))
                last = first + t.length - 1
                items |= t.windows[w]
    return len(words), merge(ranges), items


def _search_column(text: Column, shared) -> Column:
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = build_search(*shared.value)
        for texts in batches:
            rows = []
            for t in texts:
                n, ranges, items = search_text(t.as_py(), tables)
                rows.append({"n_words": n, "hits": [{"first": a, "last": b} for a, b in ranges], "items": sorted(items)})
            yield pa.array(rows, _FOUND_ARROW)

    return search(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item: str = "item_id", item_text: str = "text", bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """Add what each document shares with the benchmark's items.

    New columns (they replace input columns of the same names): ``n_words``,
    ``n_hit`` (words inside any occurrence of an item's window), ``hits`` (merged
    ranges of word positions), ``items`` (ids with an occurring
    window, sorted) and ``contaminated``.

    An item of fewer words than a window is one window; one without words matches
    nothing. Null texts have no words; null item ids are not reported but their
    words count as hit. Repeated items and documents change nothing but their own
    rows. Each pass ships at most about ``bytes_per_pass`` of items to the tasks.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(item_text), F.lit(""))
    items = benchmark.select(F.col(item).cast("string").alias("item"), body.alias("body"))
    total = items.agg(F.sum(F.octet_length("body") + 16)).first()[0] or 0
    passes = max(1, math.ceil(total / bytes_per_pass))
    if passes > 1:
        # each pass is a job of its own, as tasks would otherwise hold the tables of all
        path = new_work_path(spark, "texts")
        docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
        docs = spark.read.parquet(path)
    parts = []
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == k)
        shared = spark.sparkContext.broadcast(([(r.item, r.body) for r in part.collect()], window))
        search = _search_column(F.col(text), shared)
        if passes == 1:
            docs = docs.withColumn("_found", search)
        else:
            path = new_work_path(spark, "passages")
            docs.select("_row", search.alias("f")).write.parquet(path)
            parts.append(spark.read.parquet(path))
    if passes > 1:
        lists = [F.flatten(F.collect_list(f"f.{c}")).alias(c) for c in ("hits", "items")]
        found = reduce(DataFrame.unionByName, parts).groupBy("_row").agg(F.max("f.n_words").alias("n_words"), *lists)
        docs = docs.join(found.select("_row", F.struct("n_words", "hits", "items").alias("_found")), "_row").drop("_row")
    ranges = F.array_sort("_found.hits")
    if passes > 1:  # join ranges that different passes found
        ranges = F.aggregate(
            ranges,
            F.array().cast("array<struct<first:bigint,last:bigint>>"),
            lambda done, r: F.when(
                (F.size(done) > 0) & (r["first"] <= F.element_at(done, -1)["last"] + 1),
                F.concat(
                    F.slice(done, 1, F.size(done) - 1),
                    F.array(F.struct(F.element_at(done, -1)["first"].alias("first"),
                                     F.greatest(r["last"], F.element_at(done, -1)["last"]).alias("last"))),
                ),
            ).otherwise(F.concat(done, F.array(r))),
        )
    found = F.array_sort(F.array_distinct("_found.items"))
    docs = docs.withColumns({"n_words": F.col("_found.n_words"), "hits": ranges,
                             "items": F.filter(found, lambda x: x.isNotNull())}).drop("_found")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)
    return docs.withColumn("n_hit", hit).withColumn("contaminated", F.col("n_hit") > 0)
