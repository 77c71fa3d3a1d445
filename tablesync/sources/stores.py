"""Versioned file tables: the targets that loads append to and that folds rewrite.

A table is a folder of numbered segments, each written by one Spark job::

    root/seg-000001-base/   a full version of the table
    root/seg-000002-add/    rows appended to the version before it

A segment counts only once Spark's committer has written its ``_SUCCESS`` marker, so a reader
never sees a half-written version, and a rewrite leaves the previous version readable until the
new one is complete. The live table is the newest committed ``base`` plus the ``add`` segments
after it. Before any base exists, an optional read-only ``seed`` (an existing table, such as a
landed snapshot) plays the part of the first version. A table that has neither reads as empty
with its declared schema. One writer per table is assumed.

Segments are plain Parquet (or any file format), so the same layout works on HDFS or object
storage; listing goes through Hadoop's FileSystem API.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEGMENT = re.compile(r"^seg-(\d{6,})-(base|add)$")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def _glob_parent_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders holding the files that match a glob pattern."""
    fs, jpath = _fs_and_path(spark, pattern)
    found = fs.globStatus(jpath)
    return [s.getPath().getParent().getName() for s in found] if found is not None else []


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a cursor, a report) straight through the file system, without a
    Spark job; the file is replaced if it exists."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file written by ``write_small_text``; None when it does not exist."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """A stored table read with its contract schema; empty with that schema when it does not exist."""
    if not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.format(fmt).schema(schema).load(path)


@dataclass
class VersionedTable:
    spark: SparkSession
    root: str
    schema: T.StructType | None = None
    seed: str | None = None
    fmt: str = "parquet"

    def _segments(self) -> list[tuple[int, str, str, bool]]:
        """(number, kind, path, committed) of every segment, from two listings of the root."""
        committed = set(_glob_parent_names(self.spark, f"{self.root}/seg-*/_SUCCESS"))
        out = []
        for name in list_dir_names(self.spark, self.root):
            m = _SEGMENT.match(name)
            if m:
                out.append((int(m.group(1)), m.group(2), f"{self.root}/{name}", name in committed))
        return sorted(out)

    def live_paths(self) -> list[str]:
        committed = [s for s in self._segments() if s[3]]
        bases = [i for i, s in enumerate(committed) if s[1] == "base"]
        if bases:
            return [s[2] for s in committed[bases[-1]:]]
        paths = [s[2] for s in committed]
        if self.seed and path_exists(self.spark, self.seed):
            paths = [self.seed, *paths]
        return paths

    def exists(self) -> bool:
        return bool(self.live_paths())

    def read(self, merge_schema: bool = False) -> DataFrame:
        """The live version; empty with the declared schema when the table does not exist yet."""
        paths = self.live_paths()
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"table {self.root} does not exist and has no schema")
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.format(self.fmt)
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        elif self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.load(paths)

    def _next_number(self) -> int:
        return 1 + max((s[0] for s in self._segments()), default=0)

    def _write(self, df: DataFrame, kind: str, number: int | None) -> str:
        n = self._next_number() if number is None else number
        path = f"{self.root}/seg-{n:06d}-{kind}"
        df.write.format(self.fmt).mode("overwrite").save(path)
        return path

    def append(self, df: DataFrame, number: int | None = None) -> str:
        """Add rows as a new segment. Re-running with the same ``number`` rewrites that segment,
        which makes replayed appends idempotent."""
        return self._write(df, "add", number)

    def replace(self, df: DataFrame, number: int | None = None) -> str:
        """Write a new full version; readers keep the old one until this one is committed."""
        return self._write(df, "base", number)

    def has_base(self, number: int) -> bool:
        """Whether the full version with this number is committed."""
        return any(n == number and kind == "base" and done for n, kind, _, done in self._segments())

    def drop_column(self, name: str) -> None:
        """Remove a column from every row: a new full version without it (files are immutable)."""
        self.replace(self.read().drop(name))
