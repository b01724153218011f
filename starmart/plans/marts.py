"""The sales and delivery marts, published as views in the ``mart`` database.

The views are SQL over the committed table versions of a warehouse, so a
query against them is planned by Catalyst from the files: unused columns are
pruned at the scan and filters reach Parquet.  The calendar is bounded by
its date range, so it is broadcast; the other dimensions are left to AQE,
which broadcasts a side only when its runtime size is below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.load import FACT_TABLE, Warehouse, loaded_warehouse
from starmart.session import shared_dir

MART_DATABASE = "mart"

SALES_MART_COLUMNS = [
    "purchase_date", "year", "quarter_name", "month_name", "year_month", "customer_unique_id",
    "customer_region", "customer_state", "customer_city", "product_category", "seller_id",
    "seller_state", "payment_type", "order_status", "order_id", "price", "freight_value",
    "item_total", "payment_installments", "review_score", "item_count", "is_first_item"]

DELIVERY_MART_COLUMNS = [
    "year", "year_month", "customer_region", "customer_state", "seller_state", "weight_class",
    "product_category", "order_id", "freight_value", "delivery_days", "delivery_delay_days",
    "is_late", "review_score"]


def _parquet(wh: Warehouse, table: str) -> str:
    return f"parquet.`{wh.store.path(table)}`"


# Output column -> (dimension alias, expression).  Alias "f" is the fact itself.
_SALES = {
    "purchase_date": ("d", "d.full_date"), "year": ("d", "d.year"),
    "quarter_name": ("d", "d.quarter_name"), "month_name": ("d", "d.month_name"),
    "year_month": ("d", "d.year_month"), "customer_unique_id": ("c", "c.customer_unique_id"),
    "customer_region": ("c", "c.region"), "customer_state": ("c", "c.state"),
    "customer_city": ("c", "c.city"), "product_category": ("p", "p.category_name_en"),
    "seller_id": ("s", "s.seller_id"), "seller_state": ("s", "s.state"),
    "payment_type": ("pay", "pay.payment_type"), "order_status": ("st", "st.order_status"),
    "order_id": ("f", "f.order_id"), "price": ("f", "f.price"), "freight_value": ("f", "f.freight_value"),
    "item_total": ("f", "f.item_total"), "payment_installments": ("f", "f.payment_installments"),
    "review_score": ("f", "f.review_score"), "item_count": ("f", "f.item_count"),
    "is_first_item": ("f", "f.is_first_item"),
}
_DELIVERY = {
    "year": ("d", "d.year"), "year_month": ("d", "d.year_month"),
    "customer_region": ("c", "c.region"), "customer_state": ("c", "c.state"),
    "seller_state": ("s", "s.state"), "weight_class": ("p", "p.weight_class"),
    "product_category": ("p", "p.category_name_en"), "order_id": ("f", "f.order_id"),
    "freight_value": ("f", "f.freight_value"), "delivery_days": ("f", "f.delivery_days"),
    "delivery_delay_days": ("f", "f.delivery_delay_days"),
    "is_late": ("f", "CASE WHEN f.delivery_delay_days > 0 THEN 1 ELSE 0 END"),
    "review_score": ("f", "f.review_score"),
}
_JOINS = [("d", "dim_date", "d.date_key = f.purchase_date_key"),
          ("c", "dim_customer", "c.customer_key = f.customer_key"),
          ("p", "dim_product", "p.product_key = f.product_key"),
          ("s", "dim_seller", "s.seller_key = f.seller_key"),
          ("pay", "dim_payment", "pay.payment_key = f.payment_key"),
          ("st", "dim_order_status", "st.status_key = f.status_key")]


def _mart_sql(wh: Warehouse, spec: dict[str, tuple[str, str]], columns: list[str],
              where: str = "") -> str:
    """The mart over the committed tables, joining only the dimensions whose
    columns are asked for.

    The load guarantees that every key of the fact has its dimension row
    (keys come from the dimensions, unknown members exist, keys are never
    deleted), so the other inner joins could not drop a row and are left
    out; the calendar join does filter (purchase dates outside its range)
    and is always kept.  On a large fact this saves the shuffle of the fact
    against the customer dimension whenever no customer column is used."""
    wh.calendar()
    needed = {"d"} | {spec[c][0] for c in columns}
    select = ",\n       ".join(f"{spec[c][1]} AS {c}" for c in columns)
    joins = "\n".join(f"JOIN {_parquet(wh, table)} {alias} ON {on}"
                      for alias, table, on in _JOINS if alias in needed)
    return (f"SELECT /*+ BROADCAST(d) */ {select}\nFROM {_parquet(wh, FACT_TABLE)} f\n{joins}"
            + (f"\nWHERE {where}" if where else ""))


def sales_mart_sql(wh: Warehouse, columns: list[str] | None = None) -> str:
    """SQL of the sales mart over the committed tables, for the given columns (all by default)."""
    return _mart_sql(wh, _SALES, columns or SALES_MART_COLUMNS)


def delivery_mart_sql(wh: Warehouse, columns: list[str] | None = None) -> str:
    """SQL of the delivery mart over the committed tables, for the given columns (all by default)."""
    return _mart_sql(wh, _DELIVERY, columns or DELIVERY_MART_COLUMNS, "f.delivered_date_key <> -1")


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Create or replace ``mart.<name>`` and return it as a DataFrame."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MART_DATABASE} "
              f"LOCATION '{shared_dir(spark)}/starmart/{MART_DATABASE}.db'")
    spark.sql(f"CREATE OR REPLACE VIEW {MART_DATABASE}.{name} AS {sql}")
    return spark.table(f"{MART_DATABASE}.{name}")


def sales_view(wh: Warehouse, columns: list[str] | None = None) -> DataFrame:
    """Every fact item with its purchase calendar, customer version, category,
    seller, payment type and status (the sales mart, not published); only
    the named columns, joining only the dimensions they come from."""
    return wh.spark.sql(sales_mart_sql(wh, columns))


def delivery_view(wh: Warehouse, columns: list[str] | None = None) -> DataFrame:
    """Fact items with a delivery date, whatever their status (the delivery mart);
    only the named columns, joining only the dimensions they come from."""
    return wh.spark.sql(delivery_mart_sql(wh, columns))


# -- jobs -------------------------------------------------------------------------------------
def sales_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``mart.sales_mart`` over the loaded warehouse and return it."""
    return publish_view(spark, "sales_mart", sales_mart_sql(loaded_warehouse(spark, source_dir)))


def delivery_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish ``mart.delivery_mart`` over the loaded warehouse and return it."""
    return publish_view(spark, "delivery_mart", delivery_mart_sql(loaded_warehouse(spark, source_dir)))


# -- reference SQL (DuckDB dialect, over the raw tables) -----------------------------------------
