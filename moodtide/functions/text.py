"""Text normalising and tokenising as Column expressions (JVM-side, no UDFs).

Character classes are spelled out because Spark's ``\\s`` and ``\\w`` are ASCII-only
and ``trim`` removes spaces only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, the same set as Python's str.isspace: tab to carriage
# return, the four information separators, next line, and categories Zs, Zl, Zp.
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Word characters for tags and mentions: letters, digits and underscore.
WORD = r"\p{L}\p{N}_"
# Letters and digits, used when stripping punctuation from token ends.
ALNUM = r"\p{L}\p{N}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), f"^[{WS}]+|[{WS}]+$", "")


def strip_urls(c) -> Column:
    """Delete each case-sensitive 'http' and the non-space run after it; NULL becomes ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), f"http[^{WS}]+", "")


def strip_tags(c) -> Column:
    """Delete '@' or '#' and the run of word characters after it (mentions, hashtags)."""
    return F.regexp_replace(_col(c), f"[@#][{WORD}]+", "")


def fold_case(c) -> Column:
    """Unicode lower-casing."""
    return F.lower(_col(c))


def collapse_whitespace(c) -> Column:
    """Each run of Unicode white space becomes one space; the ends are trimmed."""
    return F.trim(F.regexp_replace(_col(c), f"[{WS}]+", " "))


def normalize_text(c) -> Column:
    """The cleaning stage's normaliser: URLs, then tags, then case, then spacing.

    The rules run once, in this order, so the result is not idempotent by design:
    an upper-case 'HTTP://X' survives the URL rule and is lower-cased afterwards.
    """
    return collapse_whitespace(fold_case(strip_tags(strip_urls(c))))


def drop_empty_text(df, col: str):
    """Keep rows whose text is non-empty."""
    return df.where(F.length(F.col(col)) > 0)


# Punctuation at a token's start that is followed by a letter or digit in the same
# token, and punctuation at a token's end that follows one (tokens are split on ' ').
TOKEN_EDGE = f"(?<=^| )[^{ALNUM} ]+(?=[^ ]*[{ALNUM}])|(?<=[{ALNUM}])[^{ALNUM} ]+(?= |$)"


def tokens(c, keep: Sequence[str] = ()) -> Column:
    """Split on spaces, strip non-alphanumerics from token ends, drop tokens under 2 chars.

    A token with no letter or digit (an emoticon such as ':)') keeps its punctuation, and
    so does one that equals an element of ``keep`` (such as ':-d').
    The stripping is one regex pass over the whole text, not one per token.
    """
    edge = TOKEN_EDGE
    if keep:
        kept = "|".join("".join(ch if ch.isalnum() else f"\\x{{{ord(ch):x}}}" for ch in k) for k in keep)
        start, end = TOKEN_EDGE.split("|(?<=[", 1)
        edge = f"(?<=^| )(?!(?:{kept})(?: |$)){start.removeprefix('(?<=^| )')}|(?<=[{end}(?<!(?:^| )(?:{kept}))"
    parts = F.split(F.regexp_replace(_col(c), edge, ""), " ")
    return F.filter(parts, lambda t: F.length(t) >= 2)


def count_char(c, ch: str) -> Column:
    """Occurrences of one character in a string."""
    col = _col(c)
    return F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))


def letter_text(c) -> Column:
    """Lower-cased text with every run of non-letters turned into one space, padded."""
    squeezed = F.trim(F.regexp_replace(F.lower(_col(c)), r"[^\p{L}]+", " "))
    return F.when(F.length(squeezed) > 0, F.concat(F.lit(" "), squeezed, F.lit(" ")))


def trigrams(c) -> Column:
    """Every 3-character substring of ``letter_text``; NULL for a text with no letters.

    One regex pass with a zero-width look-ahead yields the overlapping substrings,
    so the text is scanned once instead of once per position.
    """
    return F.regexp_extract_all(letter_text(c), F.lit("(?=(.{3}))"), F.lit(1))


def hashtags(c) -> Column:
    """Distinct lower-cased hashtags: '#' + word characters, not preceded by a word char or '&'."""
    found = F.regexp_extract_all(_col(c), F.lit(f"(?<![{WORD}&])#([{WORD}]+)"), F.lit(1))
    return F.array_distinct(F.transform(found, lambda t: F.lower(t)))


def link_host(link) -> Column:
    """Host of a URL: after the first '://' up to '/', '?', '#' or ':', lower-cased, no 'www.'."""
    host = F.lower(F.regexp_extract(_col(link), r"^.*?://([^/?#:]*)", 1))
    host = F.regexp_replace(host, r"^www\.", "")
    return F.when(_col(link).contains("://") & (F.length(host) > 0), host)
