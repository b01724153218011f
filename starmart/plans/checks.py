"""Source profiles, constraint checks and warehouse reconciliation.

The operational sources declare keys, NOT NULL columns, references and
length limits that staging does not enforce; these jobs report every
breach instead of failing on the first.  Reports over the warehouse are
figures, never assertions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key
from starmart.functions.text import is_blank, rtrim_lower
from starmart.operators import quality as q
from starmart.plans import dimensions as dims
from starmart.plans.load import Warehouse, loaded_warehouse
from starmart.schemas import (FIXED_LENGTH_COLUMNS, LENGTH_LIMITS, PRIMARY_KEYS,
                              REQUIRED_COLUMNS, SOURCE_TABLES)
from starmart.sources.tables import read_sources


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each of the nine raw sources, repeats and NULL rows included."""
    src = read_sources(spark, source_dir)
    return _union([src[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
                   for t in SOURCE_TABLES])


SOURCE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SOURCE_TABLES)


def profile_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus copies of each raw source table."""
    src = read_sources(spark, source_dir)
    return _union([q.exact_duplicates(src[t], t) for t in SOURCE_TABLES])


PROFILE_EXACT_DUPLICATES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus"
    for t in SOURCE_TABLES)


def profile_missing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts and the missing share for every column of the nine sources."""
    src = read_sources(spark, source_dir)
    return _union([q.missing_values(src[t], t) for t in SOURCE_TABLES])


def _missing_sql(table: str) -> str:
    from pyspark.sql import types as T
    from starmart.schemas import SOURCE_SCHEMAS
    parts = []
    for f in SOURCE_SCHEMAS[table].fields:
        blank = (f"count(*) FILTER (WHERE trim({f.name}) = '')"
                 if isinstance(f.dataType, T.StringType) else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_rows, CAST({blank} AS BIGINT) AS blank_rows, "
            f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {f.name} IS NULL) + {blank}) / count(*) END "
            f"AS missing_share FROM {table}")
    return "\nUNION ALL ".join(parts)


PROFILE_MISSING_VALUES_SQL = "\nUNION ALL ".join(_missing_sql(t) for t in SOURCE_TABLES)


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every column the operational sources declare required."""
    src = read_sources(spark, source_dir, list(REQUIRED_COLUMNS))
    return _union([q.null_counts(src[t], cols, t) for t, cols in REQUIRED_COLUMNS.items()])


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols)


KEY_PROFILES = [("reviews", "order_id"), ("reviews", "review_id"), ("payments", "order_id"),
                ("geolocation", "geolocation_zip_code_prefix"), ("customers", "customer_unique_id"),
                ("order_items", "order_id")]


def profile_key_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the profiled keys repeat (reviews and payments per order, points per zip, ...)."""
    src = read_sources(spark, source_dir, sorted({t for t, _ in KEY_PROFILES}))
    return _union([q.key_multiplicity(src[t], c, f"{t}.{c}") for t, c in KEY_PROFILES])


PROFILE_KEY_MULTIPLICITY_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}.{c}' AS key_column, coalesce(sum(n), 0) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys, coalesce(sum(n), 0) - count(*) AS surplus_rows,
       coalesce(max(n), 0) AS max_rows_per_key
FROM (SELECT {c}, count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})"""
    for t, c in KEY_PROFILES)


def grain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row where a primary key is declared."""
    src = read_sources(spark, source_dir, list(PRIMARY_KEYS))
    return _union([q.duplicate_keys(src[t], keys, t) for t, keys in PRIMARY_KEYS.items()])


GRAIN_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, concat_ws('|', {', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}) AS key_value,
       sum(n) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)}
      GROUP BY ALL) GROUP BY {', '.join(keys)} HAVING sum(n) > 1"""
    for t, keys in PRIMARY_KEYS.items())


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """References with no parent, and order dates outside the calendar."""
    src = read_sources(spark, source_dir, ["customers", "sellers", "products", "order_headers",
                                           "order_items", "payments", "reviews"])
    o = src["order_headers"]
    frames = [
        q.orphans(o, "customer_id", src["customers"], "customer_id", "order_headers.customer_id"),
        q.orphans(src["order_items"], "order_id", o, "order_id", "order_items.order_id"),
        q.orphans(src["payments"], "order_id", o, "order_id", "payments.order_id"),
        q.orphans(src["reviews"], "order_id", o, "order_id", "reviews.order_id"),
        q.orphans(src["order_items"], "product_id", src["products"], "product_id", "order_items.product_id"),
        q.orphans(src["order_items"], "seller_id", src["sellers"], "seller_id", "order_items.seller_id"),
    ]
    calendar = F.broadcast(dims.build_dim_date(spark).where(F.col("date_key") != -1))
    for c in ["order_purchase_timestamp", "order_delivered_customer_date",
              "order_estimated_delivery_date"]:
        key = F.when(F.col(c).isNotNull(), date_key(c))
        frames.append(q.orphans(o, key, calendar, "date_key", f"order_headers.{c}"))
    return _union(frames)


def _orphan_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return (f"SELECT '{child}.{col}' AS relation, CAST({col} AS VARCHAR) AS key_value, count(*) AS child_rows "
            f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} "
            f"WHERE {pcol} IS NOT NULL) GROUP BY {col}")


FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL ".join(
    [_orphan_sql("order_headers", "customer_id", "customers", "customer_id"),
     _orphan_sql("order_items", "order_id", "order_headers", "order_id"),
     _orphan_sql("payments", "order_id", "order_headers", "order_id"),
     _orphan_sql("reviews", "order_id", "order_headers", "order_id"),
     _orphan_sql("order_items", "product_id", "products", "product_id"),
     _orphan_sql("order_items", "seller_id", "sellers", "seller_id")]
    + [f"SELECT 'order_headers.{c}' AS relation, strftime({c}, '%Y%m%d') AS key_value, count(*) AS child_rows "
       f"FROM order_headers WHERE {c} IS NOT NULL AND (CAST({c} AS DATE) < DATE '2016-01-01' "
       f"OR CAST({c} AS DATE) > DATE '2019-12-31') GROUP BY 2"
       for c in ["order_purchase_timestamp", "order_delivered_customer_date",
                 "order_estimated_delivery_date"]])


def schema_conform_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values breaking the staging schema: over-long strings, short fixed codes."""
    src = read_sources(spark, source_dir)
    return _union([q.length_violations(src[t], t, LENGTH_LIMITS[t], FIXED_LENGTH_COLUMNS.get(t))
                   for t in SOURCE_TABLES])


SCHEMA_CONFORM_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'too_long' AS rule, count(*) AS offending_rows, "
     f"min({c}) AS example FROM {t} WHERE length({c}) > {n} HAVING count(*) > 0"
     for t in SOURCE_TABLES for c, n in LENGTH_LIMITS[t].items()]
    + [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'wrong_length' AS rule, count(*) AS offending_rows, "
       f"min({c}) AS example FROM {t} WHERE length({c}) < {n} HAVING count(*) > 0"
       for t, cols in FIXED_LENGTH_COLUMNS.items() for c, n in cols.items()])


def profile_unmatched_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories with no English translation, and orders with no items."""
    src = read_sources(spark, source_dir, ["products", "category_translation", "order_headers",
                                           "order_items"])
    cat = F.col("product_category_name")
    products = src["products"].where(cat.isNotNull() & ~is_blank(cat))
    translated = src["category_translation"].select(rtrim_lower(cat).alias("_k"))
    untranslated = (products.groupBy(cat.alias("key_value"), rtrim_lower(cat).alias("_k"))
                    .agg(F.count(F.lit(1)).alias("rows"))
                    .join(translated, "_k", "left_anti")
                    .select(F.lit("untranslated_category").alias("check"), "key_value", "rows"))
    no_items = (src["order_headers"].select("order_id").join(
        src["order_items"].select("order_id"), "order_id", "left_anti")
        .select(F.lit("order_without_items").alias("check"), F.col("order_id").alias("key_value"),
                F.lit(1).cast("bigint").alias("rows")))
    return untranslated.unionByName(no_items)


PROFILE_UNMATCHED_KEYS_SQL = """
SELECT 'untranslated_category' AS "check", product_category_name AS key_value, count(*) AS rows
FROM products
WHERE product_category_name IS NOT NULL AND trim(product_category_name) <> ''
  AND lower(rtrim(product_category_name)) NOT IN (
      SELECT lower(rtrim(product_category_name)) FROM category_translation
      WHERE product_category_name IS NOT NULL)
GROUP BY product_category_name
UNION ALL
SELECT 'order_without_items', order_id, 1 FROM order_headers
WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)"""


# -- warehouse reconciliation -----------------------------------------------------------------
def validation_metrics(wh: Warehouse) -> DataFrame:
    """Row counts, totals, delivery KPI, unknown-member counts and invariants."""
    spark = wh.spark
    f = wh.fact()
    fact = f.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"), F.sum("is_first_item").alias("first_items"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days"),
        F.count("delivery_days").alias("delivered_items"),
        F.count_if(F.col("payment_key") == -1).alias("unknown_payment_rows"),
        F.count_if(F.col("purchase_date_key") == -1).alias("no_purchase_date_rows"),
        F.count_if(F.col("review_score").isNull()).alias("no_review_rows")).first()
    # the remaining counts as one job: one aggregate per table, unioned
    counted = [
        f.groupBy("order_id", "order_item_id").count().where(F.col("count") > 1)
        .agg(F.lit("grain").alias("k"), F.count(F.lit(1)).alias("n")),
        wh.table("dim_customer").groupBy("customer_unique_id").agg(F.sum("is_current").alias("c"))
        .where(F.col("c") != 1).agg(F.lit("scd2").alias("k"), F.count(F.lit(1)).alias("n")),
        *[wh.table(t).agg(F.lit(t).alias("k"), F.count(F.lit(1)).alias("n"))
          for t in ("dim_product", "dim_seller", "dim_customer", "dim_payment", "dim_order_status")]]
    n = dict(_union(counted).collect())
    grain, scd2 = n["grain"], n["scd2"]
    metrics = [
        ("fact_rows", fact["fact_rows"]),
        ("dim_product_rows", n["dim_product"]),
        ("dim_seller_rows", n["dim_seller"]),
        ("dim_customer_versions", n["dim_customer"]),
        ("payment_types", n["dim_payment"] - 1),
        ("order_statuses", n["dim_order_status"] - 1),
        ("total_price", fact["total_price"]), ("total_freight", fact["total_freight"]),
        ("first_items", fact["first_items"]), ("distinct_orders", fact["distinct_orders"]),
        ("avg_delivery_days", fact["avg_delivery_days"]), ("delivered_items", fact["delivered_items"]),
        ("unknown_payment_rows", fact["unknown_payment_rows"]),
        ("no_purchase_date_rows", fact["no_purchase_date_rows"]),
        ("no_review_rows", fact["no_review_rows"]),
        ("grain_violations", grain), ("scd2_violations", scd2)]
    rows = [(m, float(v) if v is not None else None) for m, v in metrics]
    return spark.createDataFrame(rows, "metric string, value double")


def warehouse_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reconciliation figures of the loaded warehouse, one row per metric."""
    return validation_metrics(loaded_warehouse(spark, source_dir))


def control_totals(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Item count, money, orders and first items of the distinct source items
    beside the same figures of the fact, and their difference."""
    money = "decimal(38,2)"
    s = items.distinct().agg(
        F.count(F.lit(1)).cast(money).alias("item_rows"), F.sum("price").cast(money).alias("total_price"),
        F.sum("freight_value").cast(money).alias("total_freight"),
        F.count_distinct("order_id").cast(money).alias("orders"),
        F.count_if(F.col("order_item_id") == 1).cast(money).alias("first_items"))
    f = fact.agg(
        F.count(F.lit(1)).cast(money).alias("item_rows"), F.sum("price").cast(money).alias("total_price"),
        F.sum("freight_value").cast(money).alias("total_freight"),
        F.count_distinct("order_id").cast(money).alias("orders"),
        F.sum("is_first_item").cast(money).alias("first_items"))
    measures = ["item_rows", "total_price", "total_freight", "orders", "first_items"]
    sv, fv = s.first(), f.first()
    rows = [(m, sv[m], fv[m]) for m in measures]
    out = fact.sparkSession.createDataFrame(
        rows, "measure string, source_value decimal(38,2), fact_value decimal(38,2)")
    return out.withColumn("difference", (F.col("source_value") - F.col("fact_value")).cast(money))


def control_totals_vs_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item count, money, orders and first items of the sources beside the fact's, with the loss."""
    wh = loaded_warehouse(spark, source_dir)
    return control_totals(read_sources(spark, source_dir, ["order_items"])["order_items"], wh.fact())


def current_version_violations(dim_customer: DataFrame) -> DataFrame:
    """People without exactly one current version: (customer_unique_id, current_versions)."""
    return (dim_customer.groupBy("customer_unique_id")
            .agg(F.sum("is_current").cast("bigint").alias("current_versions"))
            .where(F.col("current_versions") != 1))
