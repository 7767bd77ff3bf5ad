"""Character-trigram naive Bayes language profiles and detection.

Profiles: per label and trigram, weight = ln((count + 1) / (T + V)) in integer
millionths, for every label x trigram of the vocabulary (unseen ones included).
Detection: sum of the weights of a text's known trigrams per language, arg-max,
ties to the smaller language code, NULL when no trigram is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.labels import round_half_away
from moodtide.functions.text import trigrams
from moodtide.session import bounded_values, broadcast_if_small

MAX_DETECT_CHARS = 1000


def sample_labels(samples: DataFrame) -> DataFrame:
    """Labelled samples with the label trimmed and lower-cased; unlabelled rows dropped."""
    label = F.lower(F.trim(F.col("lang")))
    return samples.withColumn("lang", label).where(F.col("lang").isNotNull() & (F.col("lang") != ""))


def language_profiles(samples: DataFrame) -> DataFrame:
    """(lang, gram, weight) learned from labelled samples (columns lang, text)."""
    labelled = sample_labels(samples)
    counts = (
        labelled.select("lang", F.explode_outer(trigrams("text")).alias("gram")).where(F.col("gram").isNotNull())
        .groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("cnt"))
    )
    # Labels with at least one gram are those with a sample containing a letter; reading
    # them from the samples avoids running the trigram aggregation just to plan the pivot.
    langs = bounded_values(labelled.where(F.col("text").rlike(r"\p{L}")), "lang")
    # One row per gram with a count column per language: the vocabulary x label grid
    # is produced by one aggregation and an unpivot, without a cross join.
    wide = counts.groupBy("gram").agg(
        *[F.coalesce(F.sum(F.when(F.col("lang") == l, F.col("cnt"))), F.lit(0)).alias(f"c{i}")
          for i, l in enumerate(langs)]
    )
    long = wide.unpivot("gram", [f"c{i}" for i in range(len(langs))], "slot", "cnt")
    slot_lang = F.element_at(F.array(*[F.lit(l) for l in langs]), F.substring("slot", 2, 9).cast("int") + 1)
    long = long.select(slot_lang.alias("lang"), "gram", "cnt")
    totals = counts.groupBy("lang").agg(F.sum("cnt").alias("total"))
    vocab = counts.select(F.count_distinct("gram")).scalar()
    weight = F.ln((F.col("cnt") + 1) / (F.col("total") + vocab)) * 1e6
    return (
        long.join(F.broadcast(totals), "lang")
        .select("lang", "gram", round_half_away(weight, 0).cast("bigint").alias("weight"))
    )


def detect_language(df: DataFrame, profiles: DataFrame, text_col: str = "text_clean", id_col: str = "id") -> DataFrame:
    """(id, lang) per row of ``df`` with a text; lang is NULL when no trigram is known.

    Rows with an empty text are skipped. Only ids and numbers are aggregated, so the
    trigrams are summed in hash tables and no text travels with them; join the result
    back on the id where other columns are needed.
    """
    langs = bounded_values(profiles, "lang")
    if not langs:  # nothing was learned
        return df.where(F.length(text_col) > 0).select(id_col, F.lit(None).cast("string").alias("lang"))
    wide = profiles.groupBy("gram").agg(
        *[F.max(F.when(F.col("lang") == l, F.col("weight"))).alias(f"w{i}") for i, l in enumerate(langs)]
    )
    wide = broadcast_if_small(wide)
    texts = df.select(F.col(id_col).alias("_id"), F.substring(F.col(text_col), 1, MAX_DETECT_CHARS).alias("_t")).where(
        F.length("_t") > 0)
    # A text without trigrams keeps its row with a NULL gram, and the outer join keeps unknown grams.
    grams = texts.select("_id", F.explode_outer(trigrams("_t")).alias("gram"))
    scores = grams.join(wide, "gram", "left").groupBy("_id").agg(
        *[F.sum(f"w{i}").alias(f"s{i}") for i in range(len(langs))])
    best = F.greatest(*[
        F.struct(F.col(f"s{i}").alias("score"), F.lit(-i).alias("rank"), F.lit(l).alias("lang"))
        for i, l in enumerate(langs)
    ]) if len(langs) > 1 else F.struct(F.lit(langs[0]).alias("lang"))
    any_known = F.coalesce(*[F.col(f"s{i}") for i in range(len(langs))]).isNotNull()
    return scores.select(F.col("_id").alias(id_col), F.when(any_known, best.getField("lang")).alias("lang"))
