"""Labels, rounding and exact means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE_AT = 0.05


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(compound, threshold: float = POSITIVE_AT) -> Column:
    """'positive' at or above the threshold, 'negative' at or below its negative, else 'neutral'."""
    c = _col(compound)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c >= threshold, "positive")
        .when(c <= -threshold, "negative")
        .otherwise("neutral")
    )


def round_half_away(c, digits: int = 4) -> Column:
    """Round half away from zero; the same formula gives the same double in any engine."""
    scale = 10.0**digits
    x = _col(c)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale


def mean_4dp(c) -> Column:
    """Mean of a 4-decimal score, summed as exact integers and divided once."""
    x = _col(c)
    return F.sum(F.round(x * 10000).cast("bigint")) / (F.count(x) * 10000)


def share(cond: Column, total: Column | None = None) -> Column:
    """Rows meeting ``cond`` over all rows (or over ``total``); NULL when there are none."""
    denom = F.count(F.lit(1)) if total is None else total
    return F.try_divide(F.count_if(cond), denom)


def volume_caption(volume) -> Column:
    """'N=<count>', with NULL shown as 0."""
    return F.concat(F.lit("N="), F.coalesce(_col(volume), F.lit(0)).cast("bigint").cast("string"))
