"""Near-duplicate embeddings through a pivot-permutation index.

A bounded set of pivots is drawn from the vectors. Every vector is described by its
nearest pivots in order, and entered in the inverted list of each of them. Vectors that
share enough pivots are candidates, and their cosine is computed exactly.

A pair is looked at in every list that it shares but counted only in the first, so
counts of links need no list of pairs. Long lists are cut into tiles; a task holds two.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm.components import link, roots, smallest_member
from moodtide.session import reliable_checkpoint

#: Most pivots; with 1,000 dimensions they take 64 MB.
MAX_PIVOTS = 8192
#: Pivots closer than this are one: among near copies their order would say nothing.
PIVOT_COSINE = 0.8
#: Vectors in a tile of an inverted list.
TILE = 2048
#: Rows of a tile compared at a time.
STRIP = 256


def draw_pivots(vectors: DataFrame, most: int) -> np.ndarray:
    """Unit vectors to describe the others by: a draw by hash of up to ``most``, without near copies."""
    drawn = vectors.orderBy(F.xxhash64("node")).limit(most).select("vector").collect()
    width = Counter(len(row.vector) for row in drawn).most_common(1)
    kept: list[np.ndarray] = []
    for row in drawn:
        if len(row.vector) != width[0][0]:
            continue
        v = unit(np.array([row.vector], np.float64))[0]
        if not kept or (np.array(kept) @ v).max() < PIVOT_COSINE:
            kept.append(v)
    return np.array(kept)


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, listed: int) -> np.ndarray:
    """The numbers of each unit vector's nearest pivots, nearest first."""
    likeness = vectors @ pivots.T
    listed = min(listed, len(pivots))
    top = np.argpartition(-likeness, listed - 1, axis=1)[:, :listed]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(likeness, top, axis=1), axis=1, kind="stable"), axis=1)


def compare(a: dict, b: dict | None, pivot: int, shared: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links found between two tiles of a pivot's list, or within one if b is None.

    ``a`` and ``b`` hold ``vector``, ``order`` (pivot numbers) and ``copies``. Returns, for
    the rows of a and then b, how many vectors they link with and the root of their group.
    """
    other = b or a
    n, shift = len(a["vector"]), 0 if b is None else len(a["vector"])
    total = n + (len(b["vector"]) if b else 0)
    parent, links = np.arange(total), np.zeros(total, np.int64)
    for at in range(0, n, STRIP):
        close = a["vector"][at : at + STRIP] @ other["vector"].T >= cosine
        if b is None:
            close &= np.arange(n) > np.arange(at, min(n, at + STRIP))[:, None]
        i, j = np.nonzero(close)
        for cut in range(0, len(i), 1 << 16):
            x, y = i[cut : cut + (1 << 16)] + at, j[cut : cut + (1 << 16)]
            one, two = a["order"][x], other["order"][y]
            common = (one[:, :, None] == two[:, None, :]).any(axis=2)
            first = np.where(common, one, np.iinfo(np.int32).max).min(axis=1)
            counted = (common.sum(axis=1) >= shared) & (first == pivot)
            x, y = x[counted], y[counted]
            np.add.at(links, x, other["copies"][y])
            np.add.at(links, y + shift, a["copies"][x])
            link(parent, x, y + shift)
    return links, roots(parent, np.arange(total))


def near_duplicates(rows: DataFrame, cosine: float = 0.95, listed: int = 12, shared: int = 2,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors whose cosine is at least ``cosine`` link, if they share ``shared`` of their
    ``listed`` nearest pivots (or all pivots, if there are fewer); no pair below the cosine ever links. ``component_id`` is
    the smallest key reachable by links, and ``kept`` marks the row that bears it.

    Null or zero vectors and vectors with null or non-finite components link with
    nothing, and so do rows with a null key. Equal vectors are compared once and counted
    each. Vectors of another length than most are compared only with equal vectors.
    Other columns are left out; an empty table gives an empty result.
    """
    spark = rows.sparkSession
    values = F.col(vector).cast("array<double>")
    usable = (F.col(key).isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(values, lambda x: x != 0))
    held = rows.select(F.col(key).alias("key"), F.when(usable, F.transform(values, lambda x: x + 0.0)).alias("vector"))
    held = reliable_checkpoint(held.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))))
    vectors = reliable_checkpoint(held.where("node is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("key").alias("low")))
    pivots = draw_pivots(vectors, min(MAX_PIVOTS, max(64, 2 * math.isqrt(vectors.count()))))
    if len(pivots):
        # vectors that all lie close together leave fewer pivots than a link would need
        found = _compare_lists(spark, vectors, pivots, cosine, listed, min(shared, len(pivots)))
    else:
        found = spark.createDataFrame([], "node bigint, links bigint, root bigint")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = smallest_member(vectors.select("node", "low"), found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    about = vectors.select("node", "copies").join(counts, "node", "left").join(groups, "node")
    component = F.coalesce("component_id", "key")
    return held.join(about, "node", "left").select(
        F.col("key").alias(key),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept"))


def _compare_lists(spark, vectors: DataFrame, pivots: np.ndarray, cosine: float, listed: int, shared: int) -> DataFrame:
    """(node, links, root) of what is found in each pair of tiles of each pivot's list."""
    table = spark.sparkContext.broadcast(pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = table.value.shape[1]
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch["vector"]), width))
            if not batch.num_rows:
                continue
            points = unit(batch["vector"].flatten().to_numpy().reshape(-1, width))
            order = nearest_pivots(points, table.value, listed).astype(np.int32)
            yield pa.record_batch([batch["node"], batch["copies"], pa.array([v.tobytes() for v in points], pa.binary()),
                                   pa.array(order.tolist(), pa.list_(pa.int32()))], ["node", "copies", "point", "near"])

    index = reliable_checkpoint(vectors.select("node", "copies", "vector").mapInArrow(
        describe, "node bigint, copies bigint, point binary, near array<int>"))
    entries = index.withColumn("pivot", F.explode("near"))
    # one row for each pivot says how many tiles its list takes
    tiles = entries.groupBy("pivot").agg(F.ceil(F.count("*") / F.lit(TILE)).cast("int").alias("tiles"))
    entries = entries.join(F.broadcast(tiles), "pivot").withColumn("tile", F.pmod(F.xxhash64("node", "pivot"), "tiles").cast("int"))
    met = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("met")
    entries = entries.select("node", "copies", "point", "near", "pivot", "tile", met).select(
        "node", "copies", "point", "near", "pivot", "tile", F.least("tile", "met").alias("one"), F.greatest("tile", "met").alias("two"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        one, two, pivot = (rows[c][0].as_py() for c in ("one", "two", "pivot"))
        sides = []
        for tile in dict.fromkeys((one, two)):
            side = rows.filter(pa.compute.equal(rows["tile"], tile))
            points = np.frombuffer(b"".join(side["point"].to_pylist()), np.float64)
            sides.append({"node": side["node"].to_numpy(), "copies": side["copies"].to_numpy(),
                          "order": np.array(side["near"].to_pylist(), np.int32).reshape(side.num_rows, -1),
                          "vector": points.reshape(side.num_rows, -1) if side.num_rows else np.zeros((0, 1))})
        if min(len(s["node"]) for s in sides) == 0:
            return
        links, root = compare(sides[0], sides[1] if len(sides) > 1 else None, pivot, shared, cosine)
        nodes = np.concatenate([s["node"] for s in sides])
        some = np.flatnonzero(links)
        yield pa.record_batch([nodes[some], links[some], nodes[root[some]]], ["node", "links", "root"])

    return reliable_checkpoint(entries.groupBy("pivot", "one", "two").applyInArrow(run, "node bigint, links bigint, root bigint"))
