"""Top rows per group and top-k reports.

``top_one_per_group`` is ``row_number() = 1`` over a window partitioned by
the group key; Catalyst inserts a partial WindowGroupLimit before the
shuffle, so each task keeps only its local winners per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one_per_group(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each group in ``order_by`` order (which should break all ties)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def rank_within(df: DataFrame, keys: list[str], order_by: list[Column], name: str = "rank") -> DataFrame:
    """Standard competition rank (1 + rows strictly ahead) within each group."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w))


def top_k(df: DataFrame, k: int, order_by: list[Column], rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1..k in ``rank_col``.

    Planned as TakeOrderedAndProject: each task keeps its own k best rows."""
    top = df.orderBy(*order_by).limit(k)
    if rank_col is None:
        return top
    # At most k rows remain, so a global window over them is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
