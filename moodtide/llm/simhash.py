"""Near-duplicate documents by SimHash, with an exact tiled comparison.

Each document gets a 64-bit fingerprint of its word shingles. Distinct fingerprints
are sorted by their number of set bits and cut into tiles. Two fingerprints within the
radius have bit counts within the radius, so tile pairs whose bit counts lie further
apart are skipped; all others are compared in full, by exclusive-or and bit counts.
No pair within the radius is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import link, roots, smallest_member
from moodtide.session import reliable_checkpoint

SEED = 42
#: Fingerprints in a tile.
TILE = 4096
#: Rows of one tile compared at a time with the whole other tile.
STRIP = 64
#: Shingles whose bits are summed at a time.
HASHES_AT_ONCE = 1 << 16

# A-Z to lower case and all white space to blanks; other bytes stay.
_FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if 0x09 <= b <= 0x0D else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at : at + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.arrow_udf("bigint")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return prints(text)


_WORDS = 4  # 16-bit words of a fingerprint, whose own bit counts bound a tile more tightly


def _tiles(prints: DataFrame, radius: int) -> DataFrame:
    """Distinct fingerprints (column ``node``) packed into tiles, sorted by bit counts."""
    counts = [F.bit_count(F.shiftrightunsigned("node", 16 * k).bitwiseAND(F.lit(0xFFFF))).alias(f"w{k}") for k in range(_WORDS)]
    order = ["bits", *[f"w{k}" for k in range(_WORDS)], "node"]
    rows = prints.select("node", F.bit_count("node").alias("bits"), *counts)
    arrow = pa.schema([("tile", pa.int64()), ("lo", pa.list_(pa.int32())), ("hi", pa.list_(pa.int32())), ("prints", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def tile(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            number += 1
            spans = [(c.min(), c.max()) for c in (rows[n].to_numpy() for n in order[:-1])]
            return pa.record_batch([[number - 1], [[int(a) for a, _ in spans]], [[int(b) for _, b in spans]],
                                    [rows["node"].to_numpy().tobytes()]], schema=arrow)

        for b in batches:
            held.append(b)
            while sum(x.num_rows for x in held) >= TILE:
                rows = pa.Table.from_batches(held)
                yield tile(rows[:TILE])
                held = rows[TILE:].to_batches()
        if sum(x.num_rows for x in held):
            yield tile(pa.Table.from_batches(held))

    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pack, "tile bigint, lo array<int>, hi array<int>, prints binary")


def compare(a: np.ndarray, b: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` bits in two tiles (or in one, if b is None).

    Returns a spanning forest as (fingerprint, root), so large groups give few rows.
    """
    both = a if b is None else np.concatenate([a, b])
    other, shift = (a, 0) if b is None else (b, len(a))
    parent = np.arange(len(both))
    for at in range(0, len(a), STRIP):
        start = at if b is None else 0
        far = np.bitwise_count(a[at : at + STRIP, None] ^ other[None, start:])
        i, j = np.nonzero(far <= radius)
        link(parent, i + at, j + start + shift)
    top = roots(parent, np.arange(len(both)))
    moved = np.flatnonzero(top != np.arange(len(both)))
    return both[moved], both[top[moved]]


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``node``) that connect all within ``radius`` bits."""
    tiles = reliable_checkpoint(_tiles(prints, radius))
    # several lanes per bit count spread the comparisons over more tasks than there are bit counts
    lanes = max(1, math.isqrt(tiles.count()) // 2)
    left = tiles.select(
        "*", F.explode(F.sequence(F.col("lo")[0], F.col("hi")[0] + F.lit(radius))).alias("bits"),
    ).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    right = tiles.select(
        F.col("lo")[0].alias("bits"), F.pmod("tile", F.lit(lanes)).cast("int").alias("lane"), F.col("tile").alias("tile2"),
        F.col("lo").alias("lo2"), F.col("hi").alias("hi2"), F.col("prints").alias("prints2"))
    gap = sum(F.greatest(F.col("lo2")[k] - F.col("hi")[k], F.col("lo")[k] - F.col("hi2")[k], F.lit(0)) for k in range(1, _WORDS + 1))
    pairs = left.join(right.hint("merge"), ["bits", "lane"]).where((F.col("tile") <= F.col("tile2")) & (gap <= radius)).select(
        "prints", F.when(F.col("tile") != F.col("tile2"), F.col("prints2")).alias("prints2"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, two in zip(batch["prints"], batch["prints2"]):
                a = np.frombuffer(one.as_buffer(), np.uint64)
                b = np.frombuffer(two.as_buffer(), np.uint64) if two.is_valid else None
                x, y = compare(a, b, radius)
                yield pa.record_batch([x.view(np.int64), y.view(np.int64)], ["a", "b"])

    return pairs.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest key reachable by links. Null, empty and blank
    texts have fingerprint 0, which links like any other. Repeated rows keep a row
    each. Rows with a null key belong to groups but never name one; a group without
    any key has a null ``component_id``. Other columns are left out, so their names
    cannot clash; an empty table gives an empty result.
    """
    found = reliable_checkpoint(docs.select(F.col(key).alias("key"), fingerprints(F.col(text), shingle).alias("node")))
    nodes = reliable_checkpoint(found.groupBy("node").agg(F.min("key").alias("low")))
    groups = smallest_member(nodes, near_links(nodes.select("node"), radius))
    return found.join(groups, "node").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
