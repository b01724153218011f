"""Read the nine raw marketplace sources with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class Sources(Mapping):
    """The raw source tables of one extract, by table name.

    Tables are lazily scanned Parquet (or any DataFrames handed in), so
    column pruning and filters reach the scan.  ``origin`` identifies the
    extract; the warehouse uses it to tell loads of different extracts apart.
    """

    def __init__(self, frames: Mapping[str, DataFrame], origin: str):
        self._frames = dict(frames)
        self.origin = origin

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, origin: str, **frames: DataFrame) -> "Sources":
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(merged, origin)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table stored as ``<folder>/<name>.parquet``, read with its schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, folder: str,
                 tables: Iterable[str] = SOURCE_TABLES) -> Sources:
    """All (or the named) raw sources of an extract stored as Parquet in ``folder``."""
    folder = folder.rstrip("/")
    return Sources({t: read_table(spark, folder, t) for t in tables}, origin=folder)
