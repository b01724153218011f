"""A warehouse of versioned Parquet tables with an append-only commit list.

Parquet tables have no MERGE, identity columns or transactions, so a load
never rewrites the folder it reads.  Each write of a table goes to a new
folder ``<root>/<table>/v=<n>``; the write becomes current only when an
empty marker file ``<root>/_commits/<table>.<n>`` is created after the
write's own job commit.  A load that stops half-way leaves an uncommitted
folder that the next attempt overwrites, and readers keep seeing the last
committed version.  Markers are created through the Hadoop FileSystem of
the path, so the same code works on HDFS, object stores and local disks.

Several tables can become current at once (:meth:`TableStore.together`).
Their markers ``<table>.<n>@<group>`` count only once ``@<group>`` exists,
and creating that one file commits them all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class _FileSystem:
    """The Hadoop FileSystem behind a path (listing and empty marker files)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def list_names(self, folder: str) -> list[str]:
        path = self._Path(folder)
        if not self._fs.exists(path):
            return []
        return [st.getPath().getName() for st in self._fs.listStatus(path)]

    def touch(self, file: str) -> None:
        self._fs.create(self._Path(file), True).close()

    def exists(self, file: str) -> bool:
        return bool(self._fs.exists(self._Path(file)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    return _FileSystem(spark, path).exists(path)


class TableStore:
    """Versioned tables under one root folder (on a shared file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions: dict[str, int] | None = None
        self._group: str | None = None
        self._fs = _FileSystem(spark, self.root)

    # -- commit list -------------------------------------------------------
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def versions(self) -> dict[str, int]:
        """Latest committed version of every table (listed once, then tracked)."""
        if self._versions is None:
            found: dict[str, int] = {}
            names = set(self._fs.list_names(self._commits_path()))
            for name in names:
                marker, _, group = name.partition("@")
                table, _, version = marker.rpartition(".")
                if table and version.isdigit() and (not group or f"@{group}" in names):
                    found[table] = max(found.get(table, 0), int(version))
            self._versions = found
        return self._versions

    def has(self, name: str) -> bool:
        return name in self.versions()

    def path(self, name: str, version: int | None = None) -> str:
        if version is None:
            version = self.versions()[name]
        return f"{self.root}/{name}/v={version}"

    # -- reads -------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The current version of a table; raises KeyError if it was never committed."""
        if name not in self.versions():
            raise KeyError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.has(name) else None

    # -- writes ------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version of ``name`` without making it current.

        Returns the version number; pass it to :meth:`commit` once the
        written rows pass their checks."""
        version = self.versions().get(name, 0) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, version))
        return version

    def commit(self, name: str, version: int) -> None:
        """Make a staged version current (inside ``together``, for this store only until the block ends)."""
        group = f"@{self._group}" if self._group else ""
        self._fs.touch(f"{self._commits_path()}/{name}.{version}{group}")
        self.versions()[name] = version

    @contextmanager
    def together(self) -> Iterator[None]:
        """Make all tables written in the block current at once when it ends.

        If it fails, every table stays as it was.  Reads of this store inside
        the block see the new versions, others see them after the block.  A
        block inside another one joins it."""
        if self._group:
            yield
            return
        before, self._group = dict(self.versions()), uuid.uuid4().hex[:12]
        try:
            yield
            self._fs.touch(f"{self._commits_path()}/@{self._group}")
        except BaseException:
            self._versions = before
            raise
        finally:
            self._group = None

    def staged(self, name: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(name, version))

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write and commit a new version; return the committed table as read back."""
        version = self.stage(name, df, partition_by)
        self.commit(name, version)
        return self.read(name)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> DataFrame:
        """Replace, in the current version, only the partitions present in ``df``.

        Files of other partitions are left untouched (dynamic partition
        overwrite)."""
        path = self.path(name)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))
        return self.spark.read.parquet(path)
