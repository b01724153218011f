"""Heavy hitters in one pass with a mergeable Misra-Gries summary.

Each task streams its rows through a summary of at most ``k`` counters:
when a batch pushes the summary past ``k`` keys, the (k+1)-th largest
count is subtracted from every counter and non-positive ones are dropped.
Every counter then underestimates its key's count by at most n/(k+1) for
the task's n rows.  Summaries of all tasks are added per key (at most k
rows per task reach the shuffle), which keeps the total error below
N/(k+1) for the whole input of N rows (Agarwal et al., Mergeable
Summaries, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUMMARY = T.StructType([T.StructField("key", T.StringType()),
                         T.StructField("count", T.LongType()),
                         T.StructField("rows", T.LongType())])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            keys = batch["key"].dropna()
            rows += len(batch)
            counts = counts.add(keys.value_counts(), fill_value=0).astype("int64")
            counts = _prune(counts, k)
        out = pd.DataFrame({"key": counts.index.astype(object), "count": counts.values.astype("int64"),
                            "rows": 0})
        total = pd.DataFrame({"key": [None], "count": [0], "rows": [rows]})
        yield pd.concat([out, total], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, key: str, phi: float, epsilon: float) -> DataFrame:
    """Keys holding at least ``phi`` of all rows, with estimates within
    ``epsilon`` * N of their true counts; no key below (phi - epsilon) * N is
    reported.  (key, estimated_count)."""
    k = math.ceil(1 / epsilon)
    summaries = (df.select(F.col(key).cast("string").alias("key"))
                 .mapInPandas(_summarise(k), _SUMMARY))
    merged = summaries.groupBy("key").agg(F.sum("count").alias("estimate"),
                                          F.sum("rows").alias("rows")).checkpoint(eager=True)
    n = merged.where(F.col("key").isNull()).agg(F.sum("rows")).first()[0] or 0
    floor = (phi - epsilon) * n
    return (merged.where(F.col("key").isNotNull() & (F.col("estimate") >= F.lit(floor)))
            .select(F.col("key").alias(key), F.col("estimate").cast("bigint").alias("estimated_count")))
