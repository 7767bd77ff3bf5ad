"""Landed search responses: validity, one row per hit, topic and lookback filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions import payload

HIT_FIELDS = [
    "objectID", "created_at_i", "author", "title", "comment_text", "url",
    "points", "parent_id", "story_id", "story_title",
]


def body_problem(status: Column, body: Column) -> Column:
    """Why a landed search page yields no hits, or NULL for a usable page."""
    parsed = F.try_parse_json(body)
    hits_type = F.schema_of_variant(F.try_variant_get(parsed, "$.hits", "variant"))
    return (
        F.when(status != 200, "http_status")
        .when(body.isNull() | (body == ""), "empty")
        .when(parsed.isNull(), "unparseable")
        .when(hits_type.isNull() | ~hits_type.startswith("ARRAY"), "no_hits")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Usable pages with their parsed ``hits`` array (declared schema, no inference)."""
    return (
        pages.where(F.col("status") == 200)
        .withColumn("problem", body_problem(F.col("status"), F.col("body")))
        .where(F.col("problem").isNull())
        .select("page_id", "fetched_at", F.from_json("body", schemas.SEARCH_RESPONSE).getField("hits").alias("hits"))
    )


def scan_search_hits(pages: DataFrame) -> DataFrame:
    """One row per element of ``hits``: page_id, fetched_at, pos and the declared fields."""
    parsed = parse_pages(pages).select("page_id", "fetched_at", F.posexplode_outer("hits").alias("pos", "hit"))
    parsed = parsed.where(F.col("pos").isNotNull())
    return parsed.select(
        "page_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        *[F.col("hit").getField(f).alias(f) for f in HIT_FIELDS],
        F.col("hit").getField("_tags").alias("tags"),
    )


def filter_topic(hits: DataFrame, terms=("electric", "vehicle"), tags=("story", "comment")) -> DataFrame:
    """Hits whose lower-cased title + ' ' + comment contains every term and carry one of the tags."""
    text = F.lower(F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("comment_text", F.lit(""))))
    cond = F.arrays_overlap(F.col("tags"), F.array(*[F.lit(t) for t in tags]))
    cond = F.coalesce(cond, F.lit(False))
    for t in terms:
        cond = cond & text.contains(t)
    return hits.where(cond)


def filter_lookback(hits: DataFrame, hours: int = 24) -> DataFrame:
    """Hits created strictly after the page's fetch time minus the lookback, in epoch seconds."""
    return hits.where(F.col("created_at_i") > F.unix_seconds("fetched_at") - hours * 3600)


def hits_to_events(hits: DataFrame) -> DataFrame:
    """Map hits with text to raw-event rows (no ingest time yet)."""
    ev = hits.select(
        "page_id", "fetched_at", "pos",
        payload.hit_id("objectID").alias("id"),
        F.lit("hn").alias("source"),
        payload.epoch_to_timestamp("created_at_i").alias("created_at"),
        "author",
        payload.pick_text("title", "comment_text").alias("text"),
        F.lit(None).cast("string").alias("lang"),
        payload.pack_meta(
            url=F.col("url"), points=F.col("points"), parent_id=F.col("parent_id"),
            story_id=F.col("story_id"), story_title=F.col("story_title"),
        ).alias("meta"),
    )
    return ev.where(F.length("text") > 0)
