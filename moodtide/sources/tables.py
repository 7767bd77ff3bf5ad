"""Read the stored tables of a folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtide import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_version(path: str) -> tuple:
    """(path, size, modification time) of a stored table, to tell when it changed."""
    import pyarrow.fs as pafs

    fs, p = pafs.FileSystem.from_uri(path if "://" in path else "file://" + path)
    info = fs.get_file_info(p)
    if info.type == pafs.FileType.Directory:
        files = fs.get_file_info(pafs.FileSelector(p, recursive=True))
        return (path, sum(f.size or 0 for f in files), max((f.mtime_ns or 0) for f in files) if files else 0)
    return (path, info.size, info.mtime_ns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table; layer tables are read with their declared schema."""
    reader = spark.read
    ddl = schemas.LAYERS.get(name) or {
        "search_pages": schemas.SEARCH_PAGES,
        "feed_fetches": schemas.FEED_FETCHES,
        "feed_sources": schemas.FEED_SOURCES,
        "lexicon": schemas.LEXICON,
        "modifiers": schemas.MODIFIERS,
    }.get(name)
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(folder, name))


def distinct_events(raw: DataFrame, *cols: str) -> DataFrame:
    """One row per raw event id with the given columns.

    Copies of an id are replays of the same append and are identical, so any copy
    serves; only the listed columns travel through the shuffle on ``id``.
    """
    keep = ["id", *[c for c in cols if c != "id"]]
    return raw.select(*keep).dropDuplicates(["id"])
