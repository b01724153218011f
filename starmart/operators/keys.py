"""Surrogate keys that never change once given and do not depend on partitioning.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
depends on the partition layout, so neither can number a large dimension on
its own.  New rows are range-partitioned by their business key and sorted
within each partition; each row then has its position inside its partition,
and a table of per-partition row counts (one row per partition, so its size
is bounded by the partition count) turns positions into global offsets.  The
numbered rows are materialised first, because range bounds are sampled and a
recomputation could draw different ones.  The result equals
``row_number() over (order by <business key>)`` plus the current maximum key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

_ROW_ID = "_sk_row_id"
_PART = "_sk_part"
_OFFSET = "_sk_offset"


def max_key(df: DataFrame | None, key_col: str) -> int:
    """Largest key in ``df``, or 0 for an empty or missing table."""
    if df is None:
        return 0
    value = df.agg(F.max(key_col)).first()[0]
    return max(int(value), 0) if value is not None else 0


def assign_surrogate_keys(df: DataFrame, key_col: str, order_cols: list[str | Column],
                          start_after: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``start_after`` + 1, 2, ... in the order of ``order_cols``.

    ``order_cols`` must identify rows (the business key), so the numbering
    is deterministic.  Keys are ``bigint``."""
    spark = df.sparkSession
    shared_dir(spark)  # make sure a reliable checkpoint folder is set
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(partitions, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn(_ROW_ID, F.monotonically_increasing_id())
                .checkpoint(eager=True))
    return number_in_order(numbered, key_col, start_after)


def number_in_order(numbered: DataFrame, key_col: str, start_after: int = 0) -> DataFrame:
    """Replace ``_sk_row_id``, a materialised ``monotonically_increasing_id``, by
    ``key_col`` = ``start_after`` + 1, 2, ... in the same row order, without a shuffle of the rows."""
    # monotonically_increasing_id = partition index << 33 | position in partition
    with_part = numbered.withColumn(_PART, F.shiftright(F.col(_ROW_ID), 33))
    counts = with_part.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias(_OFFSET))
    position = F.col(_ROW_ID) - F.shiftleft(F.col(_PART), 33)
    return (with_part.join(F.broadcast(offsets), _PART)
            .withColumn(key_col, (F.lit(start_after) + F.col(_OFFSET) + position + 1).cast("bigint"))
            .drop(_ROW_ID, _PART, _OFFSET))
