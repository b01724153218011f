"""Builders for small hand-made source tables used by the case tests.

All ids, names and values here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from starmart.sources.tables import Sources


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def money(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark: SparkSession, origin: str, **rows: list[dict]) -> Sources:
    """All nine tables, empty unless given."""
    return Sources({t: table(spark, t, rows.get(t, [])) for t in SOURCE_TABLES}, origin=origin)


def order(order_id: str, customer_id: str, purchase: str, status: str = "delivered",
          delivered: str | None = None, estimated: str | None = None, approved: str | None = None,
          carrier: str | None = None) -> dict:
    return {"order_id": order_id, "customer_id": customer_id, "order_status": status,
            "order_purchase_timestamp": ts(purchase),
            "order_approved_at": ts(approved) if approved else None,
            "order_delivered_carrier_date": ts(carrier) if carrier else None,
            "order_delivered_customer_date": ts(delivered) if delivered else None,
            "order_estimated_delivery_date": ts(estimated) if estimated else None}


def customer(customer_id: str, person: str, zip_code: str, city: str = "sao paulo",
             state: str = "SP") -> dict:
    return {"customer_id": customer_id, "customer_unique_id": person,
            "customer_zip_code_prefix": zip_code, "customer_city": city, "customer_state": state}


def item(order_id: str, n: int, product: str = "p1", seller: str = "s1", price=10, freight=1) -> dict:
    return {"order_id": order_id, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": None, "price": money(price), "freight_value": money(freight)}


def product(product_id: str, category: str | None = "toys", weight: int | None = 100,
            length: int | None = 10, height: int | None = 10, width: int | None = 10) -> dict:
    return {"product_id": product_id, "product_category_name": category, "product_weight_g": weight,
            "product_length_cm": length, "product_height_cm": height, "product_width_cm": width}


def seller(seller_id: str, zip_code: str = "01001", city: str = "sao paulo", state: str = "SP") -> dict:
    return {"seller_id": seller_id, "seller_zip_code_prefix": zip_code, "seller_city": city,
            "seller_state": state}
