"""A folder of Parquet tables where every write is a new, atomically committed snapshot.

Replacing a table in place is unsafe in Spark (a job cannot overwrite what it
reads) and a job stopped half-way would leave a broken table.  So each write
goes to a fresh folder ``<root>/<table>/v-<time>-<token>``; Spark's job
commit writes ``_SUCCESS`` last, and readers take the newest folder that has
it.  A stopped run leaves an uncommitted folder that nobody reads, and the
restarted run writes a new one, so a restart ends with the same tables.
Nothing is ever deleted; old snapshots stay readable until an operator
removes them.

A large table can be kept in parts, one for each value of a column such as the
month.  A write then replaces only the parts it names and leaves the files of all
others alone: new files go to ``<root>/<table>/<column>=<part>/version=<version>``
and count once a note in ``<root>/<table>/_versions`` lists them.  The column is a
partition column, so readers that want some parts only open no other files.

Append-only logs work the same way: each entry is a committed folder under
``<root>/<log>/``, and an entry is identified by a caller-chosen name so that
a replayed entry (for example a streaming micro-batch after a restart) can be
recognised and read once.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.session import shuffles_cleaned

SUCCESS_MARKER = "_SUCCESS"
# Keys are hexadecimal digests: they repeat nothing, so only a codec that packs their digits makes them smaller.
COMPRESSION = "zstd"


class Parts(NamedTuple):
    """What a table in parts holds now: the newest version and the version of every part, None for an empty one."""

    newest: str
    column: str
    schema: T.StructType
    versions: dict[str, str | None]


class TableStore:
    """Versioned tables under ``root``; missing tables fall back to ``base``.

    ``base`` is a folder of initial tables as ``<name>.parquet`` (for
    example the raw tables a daily export delivers).
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    # Hadoop file system access, so the store works on any cluster file system.
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _committed_children(self, folder: str) -> list[str]:
        fs, p = self._fs_path(folder)
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            if status.isDirectory():
                child = status.getPath()
                if fs.exists(child.suffix("/" + SUCCESS_MARKER)):
                    names.append(child.getName())
        return sorted(names)

    def snapshot_path(self, name: str) -> str | None:
        """Folder of the newest committed snapshot of ``name``, if any."""
        versions = [v for v in self._committed_children(f"{self.root}/{name}") if v.startswith("v-")]
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def version(self, name: str) -> str | None:
        """Name of the newest committed write of ``name``, if any; names sort by time."""
        path, parts = self.snapshot_path(name), self._parts(name)
        return max(filter(None, [path and path.rsplit("/", 1)[1], parts and parts.newest]), default=None)

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def read(
        self, name: str, schema: T.StructType | None = None, first: str | None = None, last: str | None = None
    ) -> DataFrame:
        """The table as last written; of a table in parts only those from ``first`` to ``last``, where given."""
        path, parts = self.snapshot_path(name), self._parts(name)
        if parts and (path is None or parts.newest > path.rsplit("/", 1)[1]):
            df = self._read_parts(name, parts, first, last)
        else:
            if path is None:
                if self.base is None:
                    raise FileNotFoundError(f"table {name} has no committed snapshot under {self.root}")
                path = f"{self.base}/{name}.parquet"
            df = self.spark.read.parquet(path)
        if schema is not None:
            df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
        return df

    def new_snapshot_path(self, name: str) -> str:
        """A fresh folder for the next snapshot of ``name``; newer names sort later."""
        return f"{self.root}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def write(self, name: str, df: DataFrame) -> str:
        """Commit ``df`` as the new snapshot of ``name`` and return its folder."""
        path = self.new_snapshot_path(name)
        with shuffles_cleaned(df.sparkSession):
            df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    # Tables in parts
    def write_parts(
        self, name: str, df: DataFrame, column: str, parts: Sequence[str] | None = None, together: bool = False
    ) -> str:
        """Commit ``df`` as the new content of ``parts``, or of the whole table, and return the version.

        ``column`` is a text column of ``df`` with the part of each row; readers
        don't see it.  All rows of ``df`` belong to ``parts``; one of these without
        rows is empty from now on.  ``together`` says that rows of a part already lie
        together, which spares a shuffle.
        """
        root, version = f"{self.root}/{name}", self.new_snapshot_path(name).rsplit("/", 1)[1]
        # Rows of a part lie together, in as many files as its size asks for.
        placed = (df if together else df.hint("rebalance", column)).withColumn("version", F.lit(version))
        with shuffles_cleaned(df.sparkSession):
            placed.write.mode("append").partitionBy(column, "version").parquet(root, compression=COMPRESSION)
        known = [c.partition("=")[2] for c in self._children(root) if c.startswith(f"{column}=")] if parts is None else parts
        fs, _ = self._fs_path(root)
        filled = {p: fs.exists(self._fs_path(f"{root}/{column}={p}/version={version}")[1]) for p in known}
        note = {"column": column, "whole": parts is None, "parts": filled, "schema": df.drop(column).schema.json()}
        _, draft = self._fs_path(f"{root}/_versions/draft-{version}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(note).encode()))
        out.close()
        fs.rename(draft, self._fs_path(f"{root}/_versions/{version}")[1])
        return version

    def part_versions(self, name: str) -> dict[str, str | None]:
        """The version of every part of a table, None for an empty one; no parts if it isn't kept in any."""
        parts = self._parts(name)
        return parts.versions if parts else {}

    def _parts(self, name: str) -> Parts | None:
        folder = f"{self.root}/{name}/_versions"
        fs, p = self._fs_path(folder)
        notes = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
        found = None
        for version in reversed([n for n in notes if n.startswith("v-")]):
            stream = fs.open(self._fs_path(f"{folder}/{version}")[1])
            note = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            found = found or Parts(version, note["column"], T.StructType.fromJson(json.loads(note["schema"])), {})
            for part, filled in note["parts"].items():
                found.versions.setdefault(part, version if filled else None)
            if note["whole"]:
                break
        return found

    def _read_parts(self, name: str, parts: Parts, first: str | None, last: str | None) -> DataFrame:
        root = f"{self.root}/{name}"
        paths = [f"{root}/{parts.column}={part}/version={v}" for part, v in sorted(parts.versions.items()) if v]
        if not paths:
            return self.spark.createDataFrame([], parts.schema)
        schema = T.StructType([*parts.schema.fields, T.StructField(parts.column, T.StringType()), T.StructField("version", T.StringType())])
        df = self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
        if first is not None:
            df = df.where(F.col(parts.column) >= first)
        if last is not None:
            df = df.where(F.col(parts.column) <= last)
        return df.select(*parts.schema.names)

    # Append-only logs
    def append(self, log: str, entry: str, df: DataFrame) -> str:
        """Commit ``df`` as one attempt of log entry ``entry``."""
        path = f"{self.root}/{log}/entry-{entry}/attempt-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        with shuffles_cleaned(df.sparkSession):
            df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    def entries(self, log: str) -> dict[str, str]:
        """Committed entries of a log: entry name -> folder of its first committed attempt."""
        out = {}
        for entry_dir in self._children(f"{self.root}/{log}"):
            if not entry_dir.startswith("entry-"):
                continue
            attempts = self._committed_children(f"{self.root}/{log}/{entry_dir}")
            if attempts:
                out[entry_dir[len("entry-"):]] = f"{self.root}/{log}/{entry_dir}/{attempts[0]}"
        return out

    def read_log(self, log: str, schema: T.StructType) -> DataFrame:
        """All committed entries of a log as one DataFrame (empty with ``schema`` if none)."""
        paths = sorted(self.entries(log).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df

    def _children(self, folder: str) -> list[str]:
        fs, p = self._fs_path(folder)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
