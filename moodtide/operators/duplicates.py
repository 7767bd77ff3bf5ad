"""Exact and near-duplicate texts, and search hits landed more than once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.session import broadcast_if_small, reliable_checkpoint


def duplicate_texts(messages: DataFrame) -> DataFrame:
    """Cleaned texts stored under two or more ids (sources is bounded by the source list)."""
    g = messages.groupBy("text_clean").agg(
        F.count(F.lit(1)).alias("n_ids"), F.min("id").alias("first_id"),
        F.size(F.collect_set("source")).cast("bigint").alias("sources"),
    )
    return g.where(F.col("n_ids") >= 2)


def shingles(text) -> F.Column:
    """Distinct 3-word sequences of a space-separated text.

    The word list is zipped with itself shifted by one and two, so each shingle
    is built from its own element and the text is split a fixed number of times.
    """
    words = F.split(text, " ")
    n = F.size(words)
    zipped = F.arrays_zip(words.alias("a"), F.slice(words, 2, n).alias("b"), F.slice(words, 3, n).alias("c"))
    triples = F.filter(zipped, lambda z: z.getField("c").isNotNull())
    return F.array_distinct(F.transform(
        triples, lambda z: F.concat_ws(" ", z.getField("a"), z.getField("b"), z.getField("c"))))


def near_copies(docs: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """All pairs (da < db) of different texts (doc, text_clean) whose shingle sets have Jaccard >= min_similarity.

    Rows may repeat. Only texts that share a signature are compared, and only their shingles
    are shuffled; of all others just the signatures are, about one for every four shingles.
    What is stored between steps is only the pairs to compare.
    """
    each = docs.withColumn("key", F.xxhash64("doc"))
    words = F.transform(F.split("text_clean", " "), lambda w: F.xxhash64(w))
    signed = each.dropDuplicates(["doc"]).select("key", F.explode(_signatures(min_similarity)(words)).alias("signature"))
    left, right = (signed.withColumnRenamed("key", k) for k in ("ka", "kb"))
    close = reliable_checkpoint(left.join(right, "signature").where("ka < kb").select("ka", "kb").distinct())
    named = broadcast_if_small(close.select(F.explode(F.array("ka", "kb")).alias("key")).distinct(), 1_000_000)
    d = each.join(named, "key", "left_semi").dropDuplicates(["doc"]).select("key", "doc", shingles(F.col("text_clean")).alias("sh"))
    pairs = close.join(d.withColumnsRenamed({"key": "ka", "doc": "x", "sh": "sa"}), "ka").join(
        d.withColumnsRenamed({"key": "kb", "doc": "y", "sh": "sb"}), "kb")
    jac = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    return pairs.select(F.least("x", "y").alias("da"), F.greatest("x", "y").alias("db"), jac.alias("similarity")).where(
        F.col("similarity") >= min_similarity)


def near_duplicate_posts(messages: DataFrame, min_words: int = 5, min_similarity: float = 0.9) -> DataFrame:
    """All pairs (id_a < id_b) of messages whose shingle sets have Jaccard >= min_similarity.

    Identical texts are collapsed to one document; ids stay in a separate (doc, id)
    table and are attached by joins at the end, so no group of ids is ever gathered
    into one row. Ids sharing one text are pairs with similarity 1, which the result
    lists in full.
    """
    words = F.size(F.split("text_clean", " "))
    kept = messages.where(words >= min_words).select("id", F.md5("text_clean").alias("doc"), "text_clean")
    ids = kept.select("doc", "id")
    pairs = near_copies(kept.select("doc", "text_clean"), min_similarity)
    cross = pairs.join(ids.withColumnsRenamed({"doc": "da", "id": "x"}), "da").join(
        ids.withColumnsRenamed({"doc": "db", "id": "y"}), "db").select("x", "y", "similarity")
    same = ids.alias("a").join(ids.alias("b"), "doc").where(F.col("a.id") < F.col("b.id")).select(
        F.col("a.id").alias("x"), F.col("b.id").alias("y"), F.lit(1.0).alias("similarity"))
    both = cross.unionByName(same)
    return both.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "similarity"
    ).where(F.col("id_a") != F.col("id_b"))


def _signatures(min_similarity: float) -> Callable[[Column], Column]:
    """Signatures of texts, given as hashes of their words; texts with similar enough sets of shingles share at least one.

    Such sets differ in at most k shingles, a number that follows from their sizes. When all
    shingles are dealt into k + 1 parts, one part is the same in both sets, so every part gives
    a signature. k is that of a class of sizes; similar sets are in the same or in neighbouring
    classes, so each set is dealt for its own class and for the next. An empty part says
    little: it is combined with every part of a second deal.
    """
    wider = 1.001 / min_similarity  # a little slack, so that rounding never costs a pair
    differ = 2 * (1 - min_similarity) / (1 + min_similarity)

    def mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return x ^ (x >> np.uint64(29))

    def sign(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in columns:
            words = sets.flatten().to_numpy().view(np.uint64)
            owner = np.repeat(np.arange(len(sets)), sets.value_lengths().fill_null(0).to_numpy())
            hashes = mix(mix(mix(words[:-2]) + words[1:-1]) + words[2:])
            whole = owner[:-2] == owner[2:]
            hashes, owner = hashes[whole], owner[:-2][whole]
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
            hashes, owner = hashes[new], owner[new]
            sizes = np.bincount(owner, minlength=len(sets))
            of, found = [], []
            for step in (0, 1):
                level = np.floor(np.log(np.maximum(sizes, 1)) / np.log(wider)) + step
                parts = (differ * wider ** (level + 1) + 1e-6).astype(np.int64) + 1
                begin = np.cumsum(parts) - parts
                part_of = np.repeat(np.arange(len(sets)), parts)
                number = (np.arange(len(part_of)) - begin[part_of]).astype(np.uint64)
                deals = []
                for salt in (1, 2):
                    place = begin[owner] + (mix(hashes + np.uint64(salt)) % parts[owner].astype(np.uint64)).astype(np.int64)
                    total = np.zeros(len(part_of), np.uint64)
                    np.add.at(total, place, mix(hashes))
                    deals.append((mix(mix(total + number) + level[part_of].astype(np.uint64)), np.bincount(place, minlength=len(part_of))))
                (first, held), (second, _) = deals
                small = (held == 0) & (parts[part_of] > 1)
                of.append(part_of[~small])
                found.append(first[~small])
                times = parts[part_of[small]]
                again = np.arange(times.sum()) + np.repeat(begin[part_of[small]] - np.cumsum(times) + times, times)
                of.append(part_of[again])
                found.append(mix(np.repeat(first[small], times) + second[again]))
            of, found = np.concatenate(of), np.concatenate(found)
            ends = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(sets)))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[np.argsort(of, kind="stable")].view(np.int64)))

    return F.arrow_udf(sign, "array<bigint>")


def landed_duplicates(hits: DataFrame, raw: DataFrame) -> DataFrame:
    """objectIDs on two or more hits: copies, distinct (title, comment, points) variants, stored."""
    v = hits.groupBy("objectID", "title", "comment_text", "points").agg(F.count(F.lit(1)).alias("_c"))
    per = v.groupBy("objectID").agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("variants"))
    per = per.where(F.col("copies") >= 2).withColumn("_id", F.concat(F.lit("hn_"), "objectID"))
    stored = raw.select(F.col("id").alias("_id")).distinct().withColumn("stored", F.lit(True))
    return per.join(stored, "_id", "left").select(
        "objectID", "copies", "variants", F.coalesce("stored", F.lit(False)).alias("stored"))
