"""The operators applied to the stored tables of a folder.

Each job takes (spark, tables_dir) and returns one row per input record, with digests
where the operator's full output would be long, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import assignments, cross_parsing, decontamination, mixing, pieces, pivots, quality, rendezvous, simhash, whitening
from moodtide.session import reliable_checkpoint
from moodtide.sources.tables import read_table


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row falls in one of ``folds`` equal parts by its key; rows without a key fall in none."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)) == fold, F.lit(False))


def tokenizer_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model file's bytes; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many others lie within a cosine of 0.95, and its group."""
    return pivots.near_duplicates(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as token ids, and whether they decode to its text again."""
    docs, model = read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_model()
    return pieces.encode_and_check(docs, model).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of six sevenths of them, next to a unigram baseline."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", in_fold("doc_id", 7, 2).alias("held_out"))
    model = mixing.learn(docs.where("not held_out"))
    return mixing.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards that stay put when a shard is added."""
    return rendezvous.assign_shards(read_table(spark, tables_dir, "documents"), shards=40)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats ten-word passages of benchmark items."""
    found = decontamination.find_passages(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"),
        read_table(spark, tables_dir, "benchmark"),
    )
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its SimHash of three-word shingles and its group within three bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", in_fold("doc_id", 4, 2).alias("held_out"))
    samples = cross_parsing.labelled_sample(docs.where("not held_out"))
    return cross_parsing.identify(docs.drop("lang"), samples).select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the secrets found: counts by pattern and where all of them lie."""
    found = assignments.find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "literal")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, scaled to unit variance."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    fit = whitening.fit_whitening(rows, components=4)
    found = whitening.whiten(rows, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, fit.explained.tolist() if fit else []))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
                        F.get(explained.cast("array<double>"), "at").alias("explained"), F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality, learned from the labels of three quarters of them."""
    docs = quality.with_statistics(read_table(spark, tables_dir, "documents").select("doc_id", "text", in_fold("doc_id", 4, 2).alias("held_out")))
    docs = reliable_checkpoint(docs.drop("text"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs.where("not held_out").join(labels, "doc_id"))
    return quality.score_quality(docs, model).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
