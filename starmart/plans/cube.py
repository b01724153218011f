"""Stored sales totals by month, region and category, refreshed month by month.

The store holds one row per month, customer region and category: exact sums,
and a HyperLogLog sketch of the buyers, because distinct counts can't be added
up but sketches can.  Totals for any mix of the three come from these rows, so
no report reads sales again, and after a correction only the changed months are
computed from sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.load import Warehouse
from starmart.plans.marts import sales_view

CUBE_TABLE = "sales_totals"
DIMENSIONS = ["year_month", "customer_region", "product_category"]
#: Sketches with 2**14 registers are off by 0.8 % as a rule, and exact for small groups.
SKETCH_SIZE = 14


def _month_totals(wh: Warehouse, months: list[str | None] | None) -> DataFrame:
    """The stored rows of the given months (all if None), from sales rows."""
    sales = sales_view(wh, [*DIMENSIONS, "price", "is_first_item", "customer_unique_id"])
    if months is not None:
        sales = sales.where(_in_months(months))
    return sales.groupBy(*DIMENSIONS).agg(
        F.sum("price").cast("decimal(20,2)").alias("revenue"), F.count(F.lit(1)).alias("items"),
        F.sum("is_first_item").cast("bigint").alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers"))


def _in_months(months: list[str | None]) -> F.Column:
    known = [m for m in months if m is not None]
    inside = F.coalesce(F.col("year_month").isin(known), F.lit(False))
    return inside | F.col("year_month").isNull() if None in months else inside


def refresh_totals(wh: Warehouse, months: list[str | None] | None = None) -> DataFrame:
    """Compute the totals of the named months anew (None is the unknown month) and keep the others.

    Without ``months``, or before anything is stored, all are computed."""
    stored = wh.store.read_or_none(CUBE_TABLE)
    if stored is None or months is None:
        return wh.store.write(CUBE_TABLE, _month_totals(wh, None))
    return wh.store.write(CUBE_TABLE, stored.where(~_in_months(months)).unionByName(_month_totals(wh, months)))


def sales_cube(wh: Warehouse) -> DataFrame:
    """Totals for every subset of the three dimensions, from the stored rows.

    ``grouped_by`` names the subset; other dimensions are NULL.  ``buyers`` is an estimate."""
    name = F.array_join(F.array_compact(F.array(*[F.when(F.grouping(d) == 0, d) for d in DIMENSIONS])), ",")
    return wh.table(CUBE_TABLE).cube(*DIMENSIONS).agg(
        name.alias("grouped_by"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("items").alias("items"),
        F.sum("orders").alias("orders"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    ).select("grouped_by", *DIMENSIONS, "revenue", "items", "orders", "buyers")
