"""Declared schemas of the nine raw sources and the limits staging enforces.

Column order matters: CSV files are read by position.  Staging keeps every
column nullable; the ``required`` lists are the columns the operational
sources declare NOT NULL, and ``primary_keys`` their declared keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DoubleType()
_MONEY = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", _S), ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S), ("customer_city", _S), ("customer_state", _S)),
    "sellers": _struct(
        ("seller_id", _S), ("seller_zip_code_prefix", _S), ("seller_city", _S),
        ("seller_state", _S)),
    "category_translation": _struct(
        ("product_category_name", _S), ("product_category_name_english", _S)),
    "products": _struct(
        ("product_id", _S), ("product_category_name", _S), ("product_name_lenght", _I),
        ("product_description_lenght", _I), ("product_photos_qty", _I),
        ("product_weight_g", _I), ("product_length_cm", _I), ("product_height_cm", _I),
        ("product_width_cm", _I)),
    "order_headers": _struct(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS)),
    "order_items": _struct(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY)),
    "payments": _struct(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY)),
    "reviews": _struct(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS)),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", _S), ("geolocation_lat", _D),
        ("geolocation_lng", _D), ("geolocation_city", _S), ("geolocation_state", _S)),
}

# The six tables of the operational database, parents before children.
OPERATIONAL_TABLES = ["customers", "sellers", "category_translation", "products",
                      "order_headers", "order_items"]
# The three tables that arrive as flat files.
FLAT_FILE_TABLES = ["payments", "reviews", "geolocation"]
SOURCE_TABLES = OPERATIONAL_TABLES + FLAT_FILE_TABLES

# Declared primary keys of the operational tables.
PRIMARY_KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
    "products": ["product_id"],
    "order_headers": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
}

# Columns declared NOT NULL in the operational tables.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "category_translation": ["product_category_name", "product_category_name_english"],
    "products": ["product_id"],
    "order_headers": ["order_id", "customer_id", "order_status"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"],
}

# Character limits of the staging columns.  Ids are 32 characters, zip
# prefixes 5, state codes 2, city and category names 100, statuses 20,
# payment types 30 and review titles 200.
_ID, _ZIP, _STATE, _NAME = 32, 5, 2, 100
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"customer_id": _ID, "customer_unique_id": _ID,
                  "customer_zip_code_prefix": _ZIP, "customer_city": _NAME,
                  "customer_state": _STATE},
    "sellers": {"seller_id": _ID, "seller_zip_code_prefix": _ZIP, "seller_city": _NAME,
                "seller_state": _STATE},
    "category_translation": {"product_category_name": _NAME,
                             "product_category_name_english": _NAME},
    "products": {"product_id": _ID, "product_category_name": _NAME},
    "order_headers": {"order_id": _ID, "customer_id": _ID, "order_status": 20},
    "order_items": {"order_id": _ID, "product_id": _ID, "seller_id": _ID},
    "payments": {"order_id": _ID, "payment_type": 30},
    "reviews": {"review_id": _ID, "order_id": _ID, "review_comment_title": 200},
    "geolocation": {"geolocation_zip_code_prefix": _ZIP, "geolocation_city": _NAME,
                    "geolocation_state": _STATE},
}

# Codes with a fixed length: shorter values break the schema too.
FIXED_LENGTH_COLUMNS: dict[str, dict[str, int]] = {
    "customers": {"customer_zip_code_prefix": _ZIP, "customer_state": _STATE},
    "sellers": {"seller_zip_code_prefix": _ZIP, "seller_state": _STATE},
    "geolocation": {"geolocation_zip_code_prefix": _ZIP, "geolocation_state": _STATE},
}
