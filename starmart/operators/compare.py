"""Comparison of two states of a table by key, without joining them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a row that tells a NULL from every value and from a NULL elsewhere."""
    return F.xxhash64(*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns])


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    """One row: the table's name, rows_before, rows_after, added, changed, removed.

    ``keys`` identify rows in both states (a NULL part equals itself); a row
    with the same key has changed if any column differs.  Only keys and hashes
    are shuffled."""
    columns = after.columns
    sides = [df.select(*keys, row_hash(columns).alias("hash"), F.lit(side).alias("after")) for side, df in enumerate((before, after))]
    old, new = F.max(F.when(F.col("after") == 0, F.col("hash"))), F.max(F.when(F.col("after") == 1, F.col("hash")))
    matched = sides[0].unionByName(sides[1]).groupBy(*keys).agg(old.alias("old"), new.alias("new"))
    return matched.agg(
        F.lit(table_name).alias("table_name"), F.count("old").alias("rows_before"), F.count("new").alias("rows_after"),
        F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("old") != F.col("new")).alias("changed"),
        F.count_if(F.col("new").isNull()).alias("removed"))
