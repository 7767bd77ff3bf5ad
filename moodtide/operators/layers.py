"""Keyed-layer operators: pending work, batch caps, validation, insert and upsert by key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions.payload import as_of_lit
from moodtide.sources.tables import distinct_events


def absent_from(rows: DataFrame, stored: DataFrame, key: str = "id", small: bool = False) -> DataFrame:
    """Rows whose key is not in ``stored``.

    With ``small`` (a micro-batch, size-checked by the caller) the stored table is
    probed with a broadcast of the batch's keys, so only its key column is scanned
    and nothing of it is shuffled; otherwise both sides shuffle on the key.
    """
    if not small:
        return rows.join(stored.select(key), key, "left_anti")
    keys = F.broadcast(rows.select(key).distinct())
    seen = stored.select(key).join(keys, key, "left_semi")
    return rows.join(F.broadcast(seen), key, "left_anti")


def pending_events(raw: DataFrame, messages: DataFrame, rejected: DataFrame | None = None,
                   small: bool = False) -> DataFrame:
    """Raw events not cleaned yet (nor rejected): id, text, source, created_at, author."""
    pend = absent_from(distinct_events(raw, "text", "source", "created_at", "author"), messages, small=small)
    if rejected is not None:
        pend = absent_from(pend, rejected, small=small)
    return pend.select("id", "text", "source", "created_at", "author")


def pending_messages(messages: DataFrame, sentiment: DataFrame, small: bool = False) -> DataFrame:
    """Messages with no sentiment row; a stored NULL score counts as scored."""
    return absent_from(messages.select("id", "text_clean"), sentiment, small=small)


def take_batch(pending: DataFrame, n: int = 1000, key: str = "id") -> DataFrame:
    """The n rows with the lowest keys (a top-k: per-partition top n, then one merge)."""
    return pending.orderBy(key).limit(n)


def conform_layer(df: DataFrame, layer: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Cast to the layer schema, default the stamp column, and fail on NULL required columns.

    The checks are ``raise_error`` expressions evaluated on the executors, so a
    violation stops the job that consumes the result.
    """
    target = schemas.struct_of(schemas.LAYERS[layer])
    cols: list[Column] = []
    for f in target.fields:
        c = F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if as_of is not None and f.name in ("ingested_at", "scored_at"):
            c = F.coalesce(c, as_of_lit(as_of))
        if f.name in schemas.REQUIRED.get(layer, []):
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{layer}.{f.name} is NULL"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def unique_by_key(df: DataFrame, layer: str) -> DataFrame:
    """One row per key; fails naming the id when two rows share a key but differ."""
    key = schemas.KEYS[layer]
    others = [c for c in df.columns if c not in key]
    row = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in others])
    g = df.withColumn("_row", row).groupBy(*key).agg(
        (F.min("_row") != F.max("_row")).alias("_v"),
        *[F.first(c).alias(c) for c in others],
    )
    keycol = F.col(key[0]).cast("string")
    checked = F.when(F.col("_v"), F.raise_error(F.concat(F.lit(f"{layer}: conflicting rows for key "), keycol)))
    return g.withColumn("_v", checked).where(F.col("_v").isNull()).select(*df.columns)


def first_write_wins(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key: the earliest by ``order`` (a partially aggregated min_by, no window)."""
    data = [c for c in rows.columns if c not in order]
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in data if c != key]), F.struct(*[F.col(c) for c in order])).alias("_r")
    )
    return picked.select(key, *[F.col("_r").getField(c).alias(c) for c in data if c != key])


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str = "id",
                     order: list[str] | None = None) -> DataFrame:
    """The new rows to append: unseen keys only, the first landed row per key winning."""
    if order:
        rows = first_write_wins(rows, key, order)
    else:
        rows = rows.dropDuplicates([key])
    return rows.join(target.select(key), key, "left_anti")


def upsert_by_key(target: DataFrame, rows: DataFrame, key: str, update_cols: list[str]) -> DataFrame:
    """Whole table after the upsert: matched keys take ``update_cols`` from rows (a new
    NULL wins), other columns stay; new keys are added; nothing is deleted."""
    t = target.select(*target.columns, F.lit(True).alias("_in_t"))
    r = rows.select(key, *[F.col(c).alias(f"_new_{c}") for c in rows.columns if c != key], F.lit(True).alias("_in_r"))
    j = t.join(r, key, "full")
    out = []
    for c in target.columns:
        if c == key:
            out.append(F.col(key))
        elif c in update_cols:
            out.append(F.when(F.col("_in_r").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif f"_new_{c}" in j.columns:
            out.append(F.when(F.col("_in_t").isNotNull(), F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def dedupe_raw_events(raw: DataFrame) -> DataFrame:
    """One row per id; differing copies resolved by earliest ingested_at, created_at, then text."""
    cols = raw.columns
    picked = raw.groupBy("id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols if c != "id"]),
                 F.struct("ingested_at", "created_at", "text")).alias("_r")
    )
    return picked.select("id", *[F.col("_r").getField(c).alias(c) for c in cols if c != "id"])


def orphan_rows(raw: DataFrame, messages: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Ids in a later layer with no row in the layer it derives from."""
    m = messages.select("id").join(raw.select("id"), "id", "left_anti").select(F.lit("messages").alias("layer"), "id")
    s = sentiment.select("id").join(messages.select("id"), "id", "left_anti").select(F.lit("sentiment").alias("layer"), "id")
    return m.unionByName(s).dropDuplicates(["layer", "id"])
