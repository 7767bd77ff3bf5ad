"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Scores are inner products. Anchors are taken in blocks, each with a minimum spanning tree
over its anchors. The root's scores with all candidates are computed; a child's score can
differ from its parent's by at most the length of the edge times the candidate's norm. Only
candidates whose bounds overlap the wanted range are scored again, all others keep their
bounds, from which those of the next anchors follow.

Candidates stay in chunks, and the few anchors go to each chunk, one block at a time, so a
task holds a chunk and a block, however many rows and anchors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.vectors import matrix, whole_entries
from moodtide.session import new_work_path, reliable_checkpoint

#: Anchors in a block, which share a tree.
BLOCK = 128
#: Fewest and most candidates in a chunk, as long as there are about as many chunks as SPREAD.
CHUNK = (4096, 65536)
SPREAD = 64
#: From this share of open pairs on, a matrix product is cheaper than single scores.
DENSE = 0.02


@dataclass
class Chunk:
    number: int
    key: np.ndarray
    label: np.ndarray
    x: np.ndarray
    norm: np.ndarray


def spanning_tree(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, edge length and depth of each row in a minimum spanning tree; row 0 is the root."""
    n = len(x)
    above, edge, depth = np.zeros(n, np.int32), np.zeros(n), np.zeros(n, np.int32)
    near, via = np.linalg.norm(x - x[0], axis=1), np.zeros(n, np.int32)
    near[0] = np.inf
    for _ in range(n - 1):
        i = int(near.argmin())
        above[i], edge[i], depth[i] = via[i], near[i], depth[via[i]] + 1
        near[i] = np.inf
        far = np.linalg.norm(x - x[i], axis=1)
        closer = (far < near) & np.isfinite(near)
        near[closer], via[closer] = far[closer], i
    return above, edge, depth


def exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The smallest float type that holds all inner products of two sets of whole vectors, given their norms."""
    return np.float32 if a.max(initial=0) * b.max(initial=0) < 1 << 24 else np.float64


def bounded_scores(block: dict, chunk: Chunk, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor of a block, the positions and exact scores of the candidates that it wants.

    ``wanted`` marks those that may be wanted, given an anchor and all candidates' bounds.
    """
    x, above, edge, depth = (block[c] for c in ("x", "above", "edge", "depth"))
    kind = exact_type(np.linalg.norm(x, axis=1), chunk.norm)
    anchors, others = x.astype(kind), chunk.x.astype(kind)
    low, high = np.empty((2, len(x), len(others)))
    for level in range(depth.max() + 1):
        rows = np.flatnonzero(depth == level)
        if level:
            reach = np.outer(edge[rows], chunk.norm) * (1 + 1e-9) + 1e-6
            low[rows], high[rows] = low[above[rows]] - reach, high[above[rows]] + reach
            open_ = np.stack([wanted(i, low[i], high[i]) for i in rows])
        if level == 0 or open_.mean() > DENSE:
            low[rows] = high[rows] = anchors[rows] @ others.T
        else:
            i, j = np.nonzero(open_)
            low[rows[i], j] = high[rows[i], j] = np.einsum("ij,ij->i", anchors[rows[i]], others[j])
        for i in rows:
            found = np.flatnonzero(wanted(i, low[i], high[i]))
            yield i, found, low[i, found].astype(np.int64)


def highest(found: np.ndarray, scores: np.ndarray, keys: np.ndarray, n: int) -> np.ndarray:
    """Positions in ``found`` of the n highest scores, ties by smaller key."""
    return np.lexsort((keys[found], -scores))[:n]


def reach_of(low: np.ndarray, n: int) -> float:
    """At least n of the scores with these lower bounds reach this value."""
    return np.partition(low, -n)[-n] if len(low) >= n else -np.inf


def best_positives(block: dict, chunk: Chunk, n: int) -> Iterator[tuple]:
    """(anchor, key, score) of the n best other rows of the anchor's label in a chunk."""
    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        can = (chunk.label == block["label"][i]) & (chunk.key != block["key"][i])
        return can & (high >= reach_of(low[can], n))

    for i, found, scores in bounded_scores(block, chunk, wanted):
        top = highest(found, scores, chunk.key, n)
        yield from ((block["node"][i], None, k, s) for k, s in zip(chunk.key[found[top]], scores[top]))


def best_negatives(block: dict, chunk: Chunk, n: int, window: tuple[int, int]) -> Iterator[tuple]:
    """(anchor, positive score, key, score) of the n best rows of other labels in each positive's window."""
    def ends(p: int) -> tuple[int, int]:
        return -(-p * window[0] // 100), p * window[1] // 100

    def wanted(i: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        can = chunk.label != block["label"][i]
        some = np.zeros(len(can), bool)
        for p in block["positives"][i]:
            least, most = ends(p)
            inside = can & (low >= least) & (high <= most)
            some |= can & (high >= max(least, reach_of(low[inside], n))) & (low <= most)
        return some

    for i, found, scores in bounded_scores(block, chunk, wanted):
        for p in block["positives"][i]:
            least, most = ends(p)
            fit = np.flatnonzero((scores >= least) & (scores <= most))
            top = fit[highest(found[fit], scores[fit], chunk.key, n)]
            yield from ((block["node"][i], p, k, s) for k, s in zip(chunk.key[found[top]], scores[top]))


def runs(batches: Iterator[pa.RecordBatch], *by: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal values, from batches that are sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[c].to_numpy() for c in by]
        cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            here = tuple(c[start] for c in columns)
            if held and here != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = here
    if held:
        yield pa.Table.from_batches(held)


def rank_first(found: DataFrame, n: int, *by: str) -> DataFrame:
    """The n rows with the highest score of each group, ties by smaller key, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _plant_trees(anchors: DataFrame, count: int) -> DataFrame:
    """Anchors in blocks of like ones, each with its place in the block's spanning tree."""
    side = F.array_join(F.transform(F.slice("x", 1, 16), lambda v: F.when(v > 0, "1").otherwise("0")), "")
    kinds = "node bigint, key bigint, label bigint, x array<bigint>"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def block(rows: pa.Table) -> pa.RecordBatch:
            nonlocal number
            number += 1
            above, edge, depth = spanning_tree(matrix(rows["x"].combine_chunks()).astype(np.float64))
            kept = rows.combine_chunks().to_batches()[0]
            n = len(above)
            return pa.record_batch([*kept.columns, np.full(n, number), np.arange(n, dtype=np.int32), above, edge, depth],
                                   [*kept.schema.names, "block", "place", "above", "edge", "depth"])

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= BLOCK:
                rows = pa.Table.from_batches(held)
                yield block(rows[:BLOCK])
                held = rows[BLOCK:].to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    tasks = max(1, count // (8 * BLOCK))
    sorted_ = anchors.withColumn("side", side).repartitionByRange(tasks, "label", "side", "node").sortWithinPartitions("label", "side", "node")
    return sorted_.select("node", "key", "label", "x").mapInArrow(pack, f"{kinds}, block bigint, place int, above int, edge double, depth int")


def _search(candidates: DataFrame, anchors: DataFrame, chunks: int, find: Callable[[dict, Chunk], Iterator[tuple]]) -> DataFrame:
    """What ``find`` returns for every block of anchors and every chunk of candidates."""
    left = candidates.withColumn("chunk", F.pmod("node", F.lit(chunks)).cast("int")).withColumn("block", F.lit(-1).cast("bigint"))
    right = anchors.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    rows = left.unionByName(right, allowMissingColumns=True)
    dealt = rows.repartition(chunks, "chunk").sortWithinPartitions("chunk", "block", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = None
        for rows in runs(batches, "chunk", "block"):
            number, block = rows["chunk"][0].as_py(), rows["block"][0].as_py()
            x = matrix(rows["x"].combine_chunks())
            if block < 0:
                chunk = Chunk(number, rows["key"].to_numpy(), rows["label"].to_numpy(), x, np.linalg.norm(x.astype(np.float64), axis=1))
            elif chunk is not None and chunk.number == number:
                about = {c: rows[c].to_numpy() for c in ("node", "key", "label", "above", "edge", "depth")}
                found = list(find(about | {"x": x, "positives": rows["positives"].to_pylist()}, chunk))
                if found:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["node", "positive_score", "key", "score"])

    return dealt.mapInArrow(run, "node bigint, positive_score bigint, key bigint, score bigint")


def mine_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for the rows that ``anchor`` marks, with their scores.

    A vector's entries times ``scale`` are rounded down to whole numbers, and a score is the
    inner product of two such vectors, exact up to 2**53. An anchor's ``positives`` are the
    other rows of its label with the highest scores. For each of them, the result lists the
    ``negatives`` highest rows of other labels whose score is within ``window``, in per cent of
    the positive's. Ties go to the smaller key, which has to be a whole number.

    Rows with a null key or label, or with a vector that is null, empty or holds null or
    non-finite entries take no part, and neither do vectors of another length than most.
    Rows that repeat key, label and vector count once. Other columns are left out. Anchors
    without positives or negatives have no rows in the result; an empty table gives none.
    """
    spark = rows.sparkSession
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).cast("bigint").alias("key"), F.xxhash64(label).alias("label"), whole_entries(F.col(vector), scale).alias("x"),
        F.coalesce(anchor, F.lit(False)).alias("anchor")).where("x is not null")
    usable = usable.withColumn("node", F.xxhash64("key", "label", "x")).withColumn("width", F.size("x"))
    path = new_work_path(spark, "candidates")
    usable.dropDuplicates(["node"]).write.parquet(path)
    held = spark.read.parquet(path)
    most = held.groupBy("width").agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors")).orderBy(F.desc("n"), "width").first()
    if most is None or not most.anchors:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    held = held.where(F.col("width") == most.width)
    candidates = held.select("node", "key", "label", "x")
    chunks = max(-(-most.n // CHUNK[1]), min(SPREAD, -(-most.n // CHUNK[0])))
    trees = reliable_checkpoint(_plant_trees(held.where("anchor"), most.anchors))

    none = F.lit(None).cast("array<bigint>")
    near = _search(candidates, trees.withColumn("positives", none), chunks, lambda block, chunk: best_positives(block, chunk, positives))
    near = reliable_checkpoint(rank_first(near, positives, "node").select("node", F.col("key").alias("positive_id"), F.col("score").alias("positive_score")))
    windows = near.groupBy("node").agg(F.collect_set("positive_score").alias("positives"))  # as many as positives, at most
    hard = _search(candidates, trees.join(windows, "node"), chunks, lambda block, chunk: best_negatives(block, chunk, negatives, window))
    hard = rank_first(hard, negatives, "node", "positive_score")
    return near.join(hard, ["node", "positive_score"]).join(trees.select("node", F.col("key").alias("anchor_id")), "node").select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
