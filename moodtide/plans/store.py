"""Layers as plain Parquet tables under one folder.

A layer is a folder of numbered tables, ``<root>/<layer>/<number>``, of which the newest
complete one counts. New rows are appended to it. A rewrite goes to the next number and
takes over once Spark has marked it complete, so a stop at any point leaves the last
complete table in place. A store may start from tables that others keep; these are read,
never written, until a rewrite replaces them.

One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from moodtide import schemas

#: Bytes that a data file should have.
FILE_BYTES = 128 << 20

class LayerStore:
    """Layers by name; ``base`` holds the paths of tables to start from."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._written: set[str] = set()

    # -- where a layer lies ---------------------------------------------------
    def _path(self, path: str):
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _numbers(self, layer: str) -> list[tuple[int, bool]]:
        """The numbers of a layer's tables and whether each is complete."""
        folder, fs = self._path(f"{self.root}/{layer}")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted((int(n), fs.exists(self._path(f"{self.root}/{layer}/{n}/_SUCCESS")[0])) for n in names if n.isdigit())

    def _newest(self, layer: str) -> int | None:
        return max((n for n, complete in self._numbers(layer) if complete), default=None)

    def paths(self, layer: str) -> list[str]:
        """The tables that a layer consists of: number 0 adds to the base, any later one replaces it."""
        newest = self._newest(layer)
        own = [] if newest is None else [f"{self.root}/{layer}/{newest}"]
        return ([] if newest else self.base.get(layer, [])) + own

    def files(self, layer: str) -> dict[str, int]:
        """The data files that a reader of a layer reads, with their sizes."""
        return {name: size for path in self.paths(layer) for name, size in self._files(path).items()}

    def _files(self, path: str) -> dict[str, int]:
        folder, fs = self._path(path)
        found = fs.listStatus(folder) if fs.exists(folder) else []
        return {s.getPath().toString(): s.getLen() for s in found if s.isFile() and s.getPath().getName()[0] not in "_."}

    # -- reading and writing --------------------------------------------------
    def _load(self, layer: str, paths: list[str]) -> DataFrame:
        ddl = schemas.LAYERS[layer]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else self.spark.createDataFrame([], schemas.struct_of(ddl))

    def read(self, layer: str) -> DataFrame:
        return self._load(layer, self.paths(layer))

    def _write(self, layer: str, number: int, df: DataFrame) -> str:
        path = f"{self.root}/{layer}/{number}"
        self._written.add(path)
        df.select(*schemas.struct_of(schemas.LAYERS[layer]).names).write.mode("append").parquet(path)
        return path

    def append(self, layer: str, df: DataFrame) -> DataFrame:
        """Add rows to a layer; returns them as written."""
        number = self._newest(layer) or 0
        before = self._files(f"{self.root}/{layer}/{number}")
        after = self._files(self._write(layer, number, df))
        return self._load(layer, [name for name in after if name not in before])

    def replace(self, layer: str, df: DataFrame) -> DataFrame:
        """Put a whole new table in a layer's place; ``df`` may read the old one. Returns the new one."""
        number = max((n for n, _ in self._numbers(layer)), default=0) + 1
        return self._load(layer, [self._write(layer, number, df)])

    def take_over(self, other: LayerStore, layers: list[str]) -> None:
        """Put another store's layers in place of this one's; the other store is used up."""
        for layer in layers:
            number = max((n for n, _ in self._numbers(layer)), default=0) + 1
            source, fs = self._path(other.paths(layer)[-1])
            folder, _ = self._path(f"{self.root}/{layer}")
            fs.mkdirs(folder)
            fs.rename(source, self._path(f"{self.root}/{layer}/{number}")[0])
            self._written.add(f"{self.root}/{layer}/{number}")

    def scratch(self, name: str) -> str:
        """A fresh folder for an intermediate table."""
        return f"{self.root}/_work/{name}-{uuid.uuid4().hex}"

    # -- upkeep ---------------------------------------------------------------
    def files_needed(self, layer: str) -> int:
        return max(1, -(-sum(self.files(layer).values()) // FILE_BYTES))

    def compact(self, layer: str, spare: int = 0) -> bool:
        """Rewrite a layer into as few files as its size needs, if that saves more than ``spare``; every row stays as it is."""
        needed = self.files_needed(layer)
        if len(self.files(layer)) <= needed + spare:
            return False
        self.replace(layer, self.read(layer).coalesce(needed))
        return True

    def superseded(self, layer: str) -> list[str]:
        """The tables that a newer one has replaced. Erased or changed rows stay in them until they are removed."""
        newest = self._newest(layer) or 0
        return [f"{self.root}/{layer}/{n}" for n, _ in self._numbers(layer) if n < newest]

    def remove_superseded(self, layer: str, keep: int = 0) -> None:
        """Delete replaced tables that this object wrote, but for the last ``keep``, which readers may still be using."""
        old = self.superseded(layer)
        for path in old[: len(old) - keep]:
            if path in self._written:
                folder, fs = self._path(path)
                fs.delete(folder, True)
                self._written.discard(path)
