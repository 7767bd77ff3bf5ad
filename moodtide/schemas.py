"""Schemas of the stored layers, the model tables and the landed payloads."""

from pyspark.sql.types import StructType

RAW_EVENTS = (
    "id string, source string, created_at timestamp, author string, text string, "
    "lang string, meta string, ingested_at timestamp"
)
MESSAGES = "id string, created_at timestamp, author string, text_clean string, lang string, source string"
SENTIMENT = "id string, compound double, label string, scored_at timestamp"
DAILY_METRICS = "day date, avg_compound double, pos_ratio double, volume bigint"
REJECTED = "id string, reason string"
QUARANTINE = "source_table string, payload_id bigint, reason string"
LEXICON = "token string, valence double"
MODIFIERS = "token string, kind string"
PROFILES = "lang string, gram string, weight bigint"

SEARCH_PAGES = "page_id bigint, fetched_at timestamp, request string, status int, body string"
FEED_FETCHES = "fetch_id bigint, feed_id bigint, fetched_at timestamp, status int, body string"
FEED_SOURCES = "feed_id bigint, url string, format string, title string, active boolean"

LAYERS = {
    "raw_events": RAW_EVENTS,
    "messages": MESSAGES,
    "sentiment": SENTIMENT,
    "daily_metrics": DAILY_METRICS,
    "rejected": REJECTED,
    "quarantine": QUARANTINE,
    "erased": "id string",
    "seen_events": "id string, author string, created_at timestamp, batch bigint",
    "day_counts": "day date, events bigint",
    "runs": "author string, start timestamp, finish timestamp, posts bigint, batch bigint",
    "bursts": "author string, start timestamp, finish timestamp, posts bigint",
    "day_totals": "day date, compound_10k bigint, n_compound bigint, positive bigint, volume bigint",
}

# Keys and required columns of each layer (the NOT NULL constraints of the store).
KEYS = {
    "raw_events": ["id"],
    "messages": ["id"],
    "sentiment": ["id"],
    "daily_metrics": ["day"],
    "rejected": ["id"],
}
REQUIRED = {
    "raw_events": ["id", "source", "created_at", "text"],
    "messages": ["id", "created_at", "text_clean", "source"],
    "sentiment": ["id"],
    "daily_metrics": ["day"],
    "rejected": ["id", "reason"],
}

# One search hit as the search service returns it; only the fields the jobs read.
HIT = (
    "objectID string, created_at_i bigint, author string, title string, comment_text string, "
    "url string, points bigint, parent_id bigint, story_id bigint, story_title string, "
    "_tags array<string>"
)
SEARCH_RESPONSE = f"hits array<struct<{HIT}>>"

# RSS 2.0: rss/channel/item; Atom: feed/entry. Every field is optional text.
RSS_DOCUMENT = (
    "channel struct<item: array<struct<title: string, description: string, link: string, "
    "author: string, `dc:creator`: string, pubDate: string, `dc:date`: string>>>"
)
ATOM_DOCUMENT = (
    "entry array<struct<title: string, summary: string, content: string, "
    "link: array<struct<_rel: string, _href: string>>, author: struct<name: string>, "
    "published: string, updated: string>>"
)


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
