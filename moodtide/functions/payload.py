"""Column helpers that map landed search hits and feed entries to raw events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtide.functions.text import strip_ws

# RFC 822 zone names and their fixed UTC offsets.
ZONE_OFFSETS = {
    "GMT": "+0000", "UT": "+0000", "Z": "+0000",
    "EST": "-0500", "EDT": "-0400",
    "CST": "-0600", "CDT": "-0500",
    "MST": "-0700", "MDT": "-0600",
    "PST": "-0800", "PDT": "-0700",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_lit(as_of: dt.datetime | str) -> Column:
    """A run's reference time as a timestamp literal (UTC)."""
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


def pick_text(title, comment_text) -> Column:
    """First non-empty of title and comment, then stripped (a blank title still wins)."""
    t = _col(title)
    chosen = F.when(t.isNotNull() & (t != ""), t).otherwise(F.coalesce(_col(comment_text), F.lit("")))
    return strip_ws(chosen)


def join_title_summary(title, summary) -> Column:
    """Stripped title + '. ' + stripped summary, stripped again; NULL counts as empty."""
    t = strip_ws(F.coalesce(_col(title), F.lit("")))
    s = strip_ws(F.coalesce(_col(summary), F.lit("")))
    return strip_ws(F.concat(t, F.lit(". "), s))


def epoch_to_timestamp(seconds) -> Column:
    return F.timestamp_seconds(_col(seconds))


def parse_feed_time(c) -> Column:
    """RFC 822 or ISO 8601 text to a UTC timestamp cut to whole seconds; NULL if unparseable.

    Seconds may be missing. Two-digit years are 1950 to 2049. A time without a date is
    unparseable, so no result depends on the day of the run.
    """
    s = strip_ws(_col(c))
    s = F.regexp_replace(s, r"^(\d{4})(\d\d)(\d\d)(?=$|T)", "$1-$2-$3")  # compact ISO 8601 gets its separators
    s = F.regexp_replace(s, r"^(\d{4}-\d\d-\d\dT\d\d)(\d\d)(\d\d)?(?=$|[Z.,+-])", "$1:$2:$3")
    s = F.regexp_replace(s, r"^(\d{4}-\d\d-\d\dT\d\d:\d\d):(?=$|[Z+-])", "$1")
    iso = F.when(s.rlike(r"^\d{4}-\d"), F.try_to_timestamp(F.regexp_replace(s, r"^(\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d)(?=$|[Z +-])", "$1:00")))
    rfc = F.regexp_replace(s, r"^[A-Za-z]{3},\s*", "")
    rfc = F.regexp_replace(rfc, r"(\s\d{1,2}:\d\d)(?=\s|$)", "$1:00")
    for century, first in (("20", "[0-4]"), ("19", "[5-9]")):
        rfc = F.regexp_replace(rfc, rf"^(\d\d? [A-Za-z]{{3}}) ({first}\d) ", f"$1 {century}$2 ")
    for name, offset in ZONE_OFFSETS.items():
        rfc = F.regexp_replace(rfc, rf"\s+{name}$", f" {offset}")
    rfc_ts = F.try_to_timestamp(rfc, F.lit("d MMM yyyy HH:mm:ss Z"))
    return F.date_trunc("second", F.coalesce(iso, rfc_ts))


def entry_timestamp(published, updated, as_of) -> Column:
    """Published time, else updated time, else the run's reference time."""
    return F.coalesce(parse_feed_time(published), parse_feed_time(updated), as_of_lit(as_of))


def hit_id(object_id) -> Column:
    return F.concat(F.lit("hn_"), _col(object_id))


def entry_id(link, title, published, updated) -> Column:
    """'rss_' + MD5 of the link (else the stripped title) plus, when dated, '<epoch>.0'.

    An undated entry hashes its link or title alone, so re-runs give it the same id.
    """
    lk = _col(link)
    key = F.when(lk.isNotNull() & (lk != ""), lk).otherwise(strip_ws(F.coalesce(_col(title), F.lit(""))))
    ts = F.coalesce(parse_feed_time(published), parse_feed_time(updated))
    suffix = F.when(ts.isNotNull(), F.concat(F.unix_seconds(ts).cast("string"), F.lit(".0"))).otherwise("")
    return F.concat(F.lit("rss_"), F.md5(F.concat(key, suffix)))


def pack_meta(**cols: Column) -> Column:
    """Source-specific fields as a JSON object; a missing field is an explicit null."""
    return F.to_json(F.struct(*[_col(v).alias(k) for k, v in cols.items()]), {"ignoreNullFields": "false"})
