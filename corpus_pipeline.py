"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables_dir), with ``docs`` as the stage before left it,
and returns a DataFrame. ``run`` writes every stage's result to the shared folder before
the next one starts, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.llm import assignments, cross_parsing, decontamination, jobs, pieces, simhash
from moodtide.session import new_work_path
from moodtide.sources.tables import read_table


def _held(docs: DataFrame) -> DataFrame:
    """Documents as their text and one column with all else, so that no column that an operator adds can replace theirs."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("_doc"), "text")


def _released(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that ``_held`` put away, some of them changed."""
    return found.select(*[changed.get(c, F.col("text") if c == "text" else F.col("_doc")[c]).alias(c) for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language (null, empty or without letters) and fill in missing labels.

    Without any labelled document nothing can be told, so all documents stay.
    """
    samples = cross_parsing.labelled_sample(docs)
    if not samples:
        return docs
    found = cross_parsing.identify(_held(docs), samples).where(F.col("lang_pred") != cross_parsing.UNDETERMINED)
    return _released(found, docs.columns, lang=F.coalesce("_doc.lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Rows are told apart by a key of their own, so it does not matter whether ids repeat
    or are missing. A row without an id stays only if no row of its group has one.
    """
    path = new_work_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)  # a number is only stable once stored
    rows = spark.read.parquet(path)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(key.alias("_key"), "text"), key="_key")
    return rows.join(groups.select("component_id._row").distinct(), "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a ten-word passage of a benchmark item."""
    found = decontamination.find_passages(_held(docs), read_table(spark, tables_dir, "benchmark"))
    return _released(found.where("not contaminated"), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write a placeholder over every secret; the documents stay."""
    masked = assignments.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, checked by decoding them."""
    found = pieces.encode_and_check(docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer_model())
    return found.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last stage's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
