"""Lexicon-and-rules sentiment scoring (after Hutto and Gilbert's VADER, ICWSM 2014).

The lexicon and the modifier words are DataFrames, joined to the exploded tokens
with size-checked broadcasts. Scoring is one map-side pipeline followed by a
single aggregation on the message id, partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.labels import round_half_away, sentiment_label
from moodtide.functions.text import ALNUM, count_char, tokens
from moodtide.session import bounded_values, broadcast_if_small

# Rule constants of the scoring method.
BOOST = 0.293            # booster / dampener step
DISTANCE_FACTORS = (1.0, 0.95, 0.9)   # for modifiers 1, 2 and 3 tokens back
NEGATION = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
BANG_STEP, BANG_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
EXACT = "decimal(28,12)"  # holds every product of the constants and a valence of up to five decimals
ALPHA = 15.0             # normalisation constant of s / sqrt(s^2 + alpha)


def _context_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """token -> kind, where lexicon words are 'lexicon' and other modifiers keep their kind."""
    lex = lexicon.select(F.col("token"), F.lit("lexicon").alias("kind"))
    mods = modifiers.select("token", "kind").join(lexicon.select("token"), "token", "left_anti")
    return lex.unionByName(mods)


def _apply_context(v: Column, prev: Column, kind: Column, factor: float) -> Column:
    """One look-back step: boost or dampen by distance, then negate; lexicon words are skipped."""
    scalar = F.when(kind == "booster", BOOST * factor).when(kind == "dampener", -BOOST * factor).otherwise(0.0)
    boosted = v + F.signum(v) * scalar
    negated = F.when((kind == "negator") | prev.contains("n't"), boosted * NEGATION).otherwise(boosted)
    skip = prev.isNull() | (F.coalesce(kind, F.lit("")) == "lexicon")
    return F.when(skip, v).otherwise(negated)


def sentiment_score(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    text_col: str = "text_clean", id_col: str = "id") -> DataFrame:
    """Compound score in [-1, 1] per row of ``df``: columns (id, compound).

    A text with no lexicon token scores 0 and keeps its row. Valences are summed as
    decimals, so opposite words cancel to exactly 0 in any order.
    """
    # lexicon entries such as ':-d' that stripping a token's ends would change
    edged = lexicon.where(F.col("token").rlike(f"[{ALNUM}]") & F.col("token").rlike(f"^[^{ALNUM}]|[^{ALNUM}]$"))
    keep = bounded_values(edged, "token")
    toks = df.select(
        F.col(id_col).alias("_id"),
        tokens(F.col(text_col), keep).alias("_toks"),
        count_char(F.col(text_col), "!").alias("_bangs"),
        count_char(F.col(text_col), "?").alias("_qmarks"),
    ).withColumn("_but", F.array_position("_toks", "but"))

    lex = broadcast_if_small(lexicon.select(F.col("token").alias("_tok"), F.col("valence").alias("_v")))
    ctx = broadcast_if_small(_context_table(lexicon, modifiers))

    ex = toks.select("_id", "_but", "_toks", F.posexplode_outer("_toks").alias("_pos", "_tok"))
    ex = ex.select(
        "_id", "_but", "_pos", "_tok",
        *[F.get(F.col("_toks"), F.col("_pos") - d).alias(f"_p{d}") for d in (1, 2, 3)],
    )
    hits = ex.join(lex, "_tok", "inner")
    for d in (1, 2, 3):
        c = ctx.select(F.col("token").alias(f"_p{d}"), F.col("kind").alias(f"_k{d}"))
        hits = hits.join(c, f"_p{d}", "left")

    v = F.col("_v")
    for d, factor in zip((1, 2, 3), DISTANCE_FACTORS):
        v = _apply_context(v, F.col(f"_p{d}"), F.col(f"_k{d}"), factor)
    but0 = F.col("_but") - 1
    weight = (
        F.when(F.col("_but") == 0, 1.0)
        .when(F.col("_pos") < but0, BEFORE_BUT)
        .when(F.col("_pos") > but0, AFTER_BUT)
        .otherwise(1.0)
    )
    parts = hits.select("_id", (v * weight).cast(EXACT).alias("_part"),
                        F.lit(None).cast("bigint").alias("_bangs"), F.lit(None).cast("bigint").alias("_qmarks"))
    base = toks.select("_id", F.lit(0).cast(EXACT).alias("_part"), "_bangs", "_qmarks")

    summed = parts.unionByName(base).groupBy("_id").agg(
        F.sum("_part").alias("_s"), F.max("_bangs").alias("_bangs"), F.max("_qmarks").alias("_qmarks")
    )
    q = F.col("_qmarks")
    emphasis = F.least(F.col("_bangs"), F.lit(BANG_MAX)) * BANG_STEP + (
        F.when(q > 3, QUESTION_MANY).when(q > 1, q * QUESTION_STEP).otherwise(0.0)
    )
    s = F.col("_s").cast("double")
    s2 = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)
    compound = round_half_away(s2 / F.sqrt(s2 * s2 + ALPHA), 4)
    return summed.select(F.col("_id").alias(id_col), compound.alias("compound"))


def score_and_label(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    text_col: str = "text_clean", id_col: str = "id") -> DataFrame:
    """(id, compound, label) for each row of ``df``."""
    scored = sentiment_score(df, lexicon, modifiers, text_col, id_col)
    return scored.withColumn("label", sentiment_label("compound"))
