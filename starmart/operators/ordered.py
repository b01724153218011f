"""Order statistics without a global sort in one task.

``value_ranks`` reduces a column to its distinct values with their
multiplicities and gives each value the number of rows strictly before it
in sort order.  The reduction is a partially aggregated ``groupBy``, so a
value held by a third of all rows costs one row.  Prefix sums over the
distinct values come from range partitioning with per-partition offsets,
like surrogate keys.  From these, exact competition
ranks, nearest-rank percentiles, top-share sums and Gini coefficients follow
without sorting all rows together.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def value_ranks(df: DataFrame, value: str, groups: list[str] | None = None,
                descending: bool = False) -> DataFrame:
    """Distinct (groups, value) with ``n`` rows each and ``before``, the rows of
    the same group strictly ahead of it in the requested order.

    NULL values are left out."""
    groups = groups or []
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("n"))
    return _distributed_prefix(counts, groups, value, descending)


def _distributed_prefix(counts: DataFrame, groups: list[str], value: str,
                        descending: bool) -> DataFrame:
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols: list[Column] = [F.col(g) for g in groups] + [
        F.col(value).desc() if descending else F.col(value).asc()]
    ranged = (counts.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    inside = Window.partitionBy("_pid", *groups).orderBy(*sort_cols[len(groups):]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    # rows of the same group held by earlier partitions: one row per (partition, group)
    per_part = ranged.groupBy("_pid", *groups).agg(F.sum("n").alias("_pn"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", *groups,
                              F.coalesce(F.sum("_pn").over(earlier), F.lit(0)).alias("_off"))
    on = F.col("l._pid") == F.col("r._pid")
    for g in groups:
        on = on & F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}"))
    return (local.alias("l").join(offsets.alias("r"), on)
            .select(*[F.col(f"l.{g}").alias(g) for g in groups], value, "n",
                    (F.col("_local") + F.col("_off")).cast("bigint").alias("before")))


def competition_rank(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Add ``name`` = 1 + rows with a strictly better value (ties share the lowest rank)."""
    ranks = value_ranks(df, value, descending=descending).select(
        value, (F.col("before") + 1).alias(name))
    return df.join(ranks, value, "left")


def nearest_rank_percentiles(df: DataFrame, value: str, groups: list[str],
                             quantiles: dict[str, float]) -> DataFrame:
    """Per group: ``items`` and, for each quantile q, the value at position
    ceil(q * items) in ascending order (nearest-rank definition)."""
    ranks = value_ranks(df, value, groups)
    if groups:
        with_total = ranks.withColumn("items", F.sum("n").over(Window.partitionBy(*groups)))
    else:
        total = ranks.agg(F.sum("n")).first()[0] or 0
        with_total = ranks.withColumn("items", F.lit(total).cast("bigint"))
    aggs = []
    for name, q in quantiles.items():
        # ceil(q * items) in exact integer arithmetic (0.9 * 10 is not 9 in floating point)
        frac = Fraction(str(q))
        target = F.expr(f"div(items * {frac.numerator} + {frac.denominator - 1}, {frac.denominator})")
        hit = (F.col("before") < target) & (F.col("before") + F.col("n") >= target)
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return with_total.groupBy(*groups).agg(F.first("items").cast("bigint").alias("items"), *aggs,
                                          F.max(value).alias(f"max_{value}"))
