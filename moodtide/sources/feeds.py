"""Landed RSS 2.0 and Atom documents: well-formedness and one row per entry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions import payload


def is_malformed(body: Column) -> Column:
    """True when the body is not well-formed XML."""
    probe = F.from_xml(body, "_corrupt_record string", {"columnNameOfCorruptRecord": "_corrupt_record"})
    return probe.getField("_corrupt_record").isNotNull()


def is_atom(body: Column) -> Column:
    """Whether the root element is an Atom feed; what the text mentions does not count.

    A byte-order mark may stand before it.
    """
    return body.rlike(r"(?s)^\x{FEFF}?\s*(?:(?><\?.*?\?>|<!--.*?-->|<![^>]*>)\s*)*+<feed[\s>]")


def document_problem(status: Column, body: Column) -> Column:
    """Why a landed feed document yields no entries, or NULL for a usable one."""
    return (
        F.when(status != 200, "http_status")
        .when(body.isNull() | (body == ""), "empty")
        .when(is_malformed(body), "unparseable")
    )


def _entries(docs: DataFrame) -> DataFrame:
    rss = F.from_xml("body", schemas.RSS_DOCUMENT).getField("channel").getField("item")
    rss_rows = F.transform(
        rss,
        lambda i: F.struct(
            i["title"].alias("title"), i["description"].alias("summary"), i["link"].alias("link"),
            F.coalesce(i["author"], i.getField("dc:creator")).alias("author"),
            i["pubDate"].alias("published"), i.getField("dc:date").alias("updated"),
        ),
    )
    atom = F.from_xml("body", schemas.ATOM_DOCUMENT).getField("entry")
    atom_rows = F.transform(
        atom,
        lambda e: F.struct(
            e["title"].alias("title"), F.coalesce(e["summary"], e["content"]).alias("summary"),
            F.get(F.filter(e["link"], lambda l: l["_rel"].isNull() | (l["_rel"] == "alternate")), 0)["_href"].alias("link"),
            e["author"]["name"].alias("author"), e["published"].alias("published"), e["updated"].alias("updated"),
        ),
    )
    return docs.withColumn("entries", F.when(is_atom(F.col("body")), atom_rows).otherwise(rss_rows))


def scan_feed_entries(fetches: DataFrame) -> DataFrame:
    """One row per RSS item or Atom entry of every usable document."""
    docs = fetches.where(document_problem(F.col("status"), F.col("body")).isNull())
    ex = _entries(docs).select("fetch_id", "feed_id", "fetched_at", F.posexplode_outer("entries").alias("pos", "e"))
    ex = ex.where(F.col("pos").isNotNull())
    return ex.select(
        "fetch_id", "feed_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        *[F.col("e").getField(f).alias(f) for f in ["title", "summary", "link", "author", "published", "updated"]],
    )


def entries_to_events(entries: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Map feed entries to raw-event rows with a stable id and a parsed time."""
    return entries.select(
        "fetch_id", "fetched_at", "pos",
        payload.entry_id("link", "title", "published", "updated").alias("id"),
        F.lit("rss").alias("source"),
        payload.entry_timestamp("published", "updated", as_of).alias("created_at"),
        "author",
        payload.join_title_summary("title", "summary").alias("text"),
        F.lit(None).cast("string").alias("lang"),
        payload.pack_meta(link=F.col("link")).alias("meta"),
    )


def count_entries(fetches: DataFrame) -> DataFrame:
    """Per usable document, the number of entries it holds."""
    docs = fetches.where(document_problem(F.col("status"), F.col("body")).isNull())
    return _entries(docs).select("fetch_id", "feed_id", F.coalesce(F.size("entries"), F.lit(0)).alias("n_entries"))
