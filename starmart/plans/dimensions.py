"""Dimension builds: calendar, zip centroids, payment, status, product, seller, customer.

Each ``build_*`` function is a pure DataFrame plan over the raw sources (and
the current dimension, when it merges into one).  Writing is left to the
load in :mod:`starmart.plans.load`, which writes each dimension before the
next step reads it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import UNKNOWN_DATE_KEY, date_key
from starmart.functions.geo import state_region
from starmart.functions.text import is_blank, normalize_text, rtrim_lower, upper_code
from starmart.operators.merge import insert_if_new, merge_into, require_unique

# Default calendar range of the warehouse: every day of 2016 to 2019.
CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2019, 12, 31)
UNKNOWN_KEY = -1
UNKNOWN_VALUE = "unknown"

DATE_COLUMNS = ["date_key", "full_date", "year", "quarter_no", "quarter_name", "month_no",
                "month_name", "year_month", "day_of_month", "day_name", "week_of_year",
                "is_weekend"]


# -- calendar -----------------------------------------------------------------
def build_dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START,
                   end: _dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` plus the unknown row (key -1).

    The week is the ISO week while the year is the calendar year, so
    2017-01-01 is year 2017, week 52.  The unknown row has only its key and
    'Unknown' month and day names.  Its size is fixed by the range, so joins
    may broadcast it."""
    days = (end - start).days + 1
    d = F.col("full_date")
    calendar = (spark.range(days, numPartitions=1)
                .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
                .select(date_key(d).alias("date_key"), d,
                        F.year(d).alias("year"),
                        F.quarter(d).alias("quarter_no"),
                        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
                        F.month(d).alias("month_no"),
                        F.date_format(d, "MMMM").alias("month_name"),
                        F.date_format(d, "yyyy-MM").alias("year_month"),
                        F.dayofmonth(d).alias("day_of_month"),
                        F.date_format(d, "EEEE").alias("day_name"),
                        F.weekofyear(d).alias("week_of_year"),
                        F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0).alias("is_weekend")))
    unknown = spark.createDataFrame(
        [(UNKNOWN_DATE_KEY, "Unknown", "Unknown")], "date_key int, month_name string, day_name string")
    return calendar.unionByName(unknown, allowMissingColumns=True).select(*DATE_COLUMNS)


# -- zip centroids --------------------------------------------------------------
def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix over all rows, repeats included.

    No point is filtered and no row de-duplicated: the average counts every
    row.  Partial aggregation runs before the shuffle, so a zip holding a
    large share of the rows costs no more than any other."""
    return (geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.avg("geolocation_lat").alias("latitude"),
                 F.avg("geolocation_lng").alias("longitude"),
                 F.count(F.lit(1)).alias("points")))


# -- payment and status: insert-if-new ---------------------------------------------
def _seed(spark: SparkSession, key_col: str, value_col: str) -> DataFrame:
    return spark.createDataFrame([(UNKNOWN_KEY, UNKNOWN_VALUE)], f"{key_col} bigint, {value_col} string")


def build_dim_payment(payments: DataFrame, current: DataFrame | None) -> DataFrame:
    """Add each new normalised payment type; existing rows never change."""
    values = (payments.where(F.col("payment_type").isNotNull())
              .select(normalize_text("payment_type").alias("payment_type")))
    seed = _seed(payments.sparkSession, "payment_key", "payment_type")
    return insert_if_new(current, values, "payment_key", "payment_type", seed_rows=seed)


def build_dim_order_status(orders: DataFrame, current: DataFrame | None) -> DataFrame:
    """Add each new normalised order status; NULL statuses resolve to the unknown row."""
    values = (orders.where(F.col("order_status").isNotNull())
              .select(normalize_text("order_status").alias("order_status")))
    seed = _seed(orders.sparkSession, "status_key", "order_status")
    return insert_if_new(current, values, "status_key", "order_status", seed_rows=seed)


# -- product: Type 1 -----------------------------------------------------------------
PRODUCT_COLUMNS = ["product_key", "product_id", "category_name_pt", "category_name_en",
                   "name_length", "description_length", "photos_qty", "weight_g", "length_cm",
                   "height_cm", "width_cm", "volume_cm3", "weight_class"]


def product_rows(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Cleansed product attributes: translated category, volume and weight class.

    The translation is matched ignoring letter case and trailing spaces."""
    trans = (translation.where(F.col("product_category_name").isNotNull())
             .groupBy(rtrim_lower("product_category_name").alias("_cat"))
             .agg(F.min("product_category_name_english").alias("_en")))
    raw = F.col("product_category_name")
    raw_or_null = F.when(is_blank(raw), F.lit(None)).otherwise(raw)
    length, height, width = (F.col("product_length_cm"), F.col("product_height_cm"),
                             F.col("product_width_cm"))
    weight = F.col("product_weight_g")
    return (products.join(trans, rtrim_lower(raw) == F.col("_cat"), "left")
            .select("product_id",
                    F.coalesce(raw_or_null, F.lit(UNKNOWN_VALUE)).alias("category_name_pt"),
                    F.coalesce(F.col("_en"), raw_or_null, F.lit(UNKNOWN_VALUE)).alias("category_name_en"),
                    F.col("product_name_lenght").alias("name_length"),
                    F.col("product_description_lenght").alias("description_length"),
                    F.col("product_photos_qty").alias("photos_qty"),
                    weight.alias("weight_g"),
                    length.alias("length_cm"), height.alias("height_cm"), width.alias("width_cm"),
                    (length.cast("bigint") * height.cast("bigint") * width.cast("bigint")).alias("volume_cm3"),
                    F.when(weight.isNull(), "Unknown").when(weight < 500, "Light")
                    .when(weight < 5000, "Medium").otherwise("Heavy").alias("weight_class")))


def build_dim_product(products: DataFrame, translation: DataFrame,
                      current: DataFrame | None) -> DataFrame:
    """Upsert by product id: matched rows take every new value, NULLs included."""
    require_unique(products, ["product_id"], "products")
    src = product_rows(products, translation)
    update = [c for c in PRODUCT_COLUMNS if c not in ("product_key", "product_id")]
    return merge_into(current, src, ["product_id"], update, key_col="product_key",
                      key_order=["product_id"], columns=PRODUCT_COLUMNS)


# -- seller: Type 1 ------------------------------------------------------------------
SELLER_COLUMNS = ["seller_key", "seller_id", "zip_code_prefix", "city", "state", "region",
                  "latitude", "longitude"]


def seller_rows(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Cleansed seller attributes: trimmed lower-case city, upper-case state, region, zip centroid."""
    state = upper_code("seller_state")
    return (sellers.join(centroids.select("zip_code_prefix", "latitude", "longitude"),
                         F.col("seller_zip_code_prefix") == F.col("zip_code_prefix"), "left")
            .select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                    normalize_text("seller_city").alias("city"), state.alias("state"),
                    state_region(state).alias("region"), "latitude", "longitude"))


def build_dim_seller(sellers: DataFrame, centroids: DataFrame,
                     current: DataFrame | None) -> DataFrame:
    """Upsert by seller id: matched sellers take every new value and keep their keys."""
    require_unique(sellers, ["seller_id"], "sellers")
    update = [c for c in SELLER_COLUMNS if c not in ("seller_key", "seller_id")]
    return merge_into(current, seller_rows(sellers, centroids), ["seller_id"], update,
                      key_col="seller_key", key_order=["seller_id"], columns=SELLER_COLUMNS)


# -- customer: Type 2 ----------------------------------------------------------------
CUSTOMER_COLUMNS = ["customer_key", "customer_unique_id", "zip_code_prefix", "city", "state",
                    "region", "latitude", "longitude", "start_date", "end_date", "is_current"]
CUSTOMER_VERSION_KEY = ["customer_unique_id", "zip_code_prefix", "city", "state"]


def customer_location(customers: DataFrame) -> DataFrame:
    """customer_id with its person and normalised location (the version key)."""
    return customers.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        normalize_text("customer_city").alias("city"),
        upper_code("customer_state").alias("state"))


def customer_versions(customers: DataFrame, orders: DataFrame, centroids: DataFrame) -> DataFrame:
    """Dated versions derived from the orders: one per person and location.

    A version starts on the date of its first purchase and ends the day
    before the person's next version starts (ordered by start date, then
    zip, city, state); the last one is current.  A location is a version,
    not a run of time: moving A, B, A gives two versions with B current."""
    seen = (customer_location(customers)
            .join(orders.select("customer_id", "order_purchase_timestamp"), "customer_id")
            .groupBy(*CUSTOMER_VERSION_KEY)
            .agg(F.min("order_purchase_timestamp").cast("date").alias("start_date"))
            .where(F.col("start_date").isNotNull()))
    w = (Window.partitionBy("customer_unique_id")
         .orderBy("start_date", "zip_code_prefix", "city", "state"))
    end = F.date_sub(F.lead("start_date").over(w), 1)
    return (seen.withColumn("end_date", end)
            .join(centroids.select("zip_code_prefix", "latitude", "longitude"),
                  "zip_code_prefix", "left")
            .select("customer_unique_id", "zip_code_prefix", "city", "state",
                    state_region("state").alias("region"), "latitude", "longitude",
                    "start_date", "end_date",
                    F.when(F.col("end_date").isNull(), 1).otherwise(0).alias("is_current")))


def build_dim_customer(customers: DataFrame, orders: DataFrame, centroids: DataFrame,
                       current: DataFrame | None) -> DataFrame:
    """Merge the versions seen in this extract into the Type 2 dimension.

    A matched version updates only end_date and is_current; it keeps its
    key, start date, region and coordinates.  New versions are inserted and
    none is deleted."""
    src = customer_versions(customers, orders, centroids)
    return merge_into(current, src, CUSTOMER_VERSION_KEY, ["end_date", "is_current"],
                      key_col="customer_key", key_order=CUSTOMER_VERSION_KEY,
                      columns=CUSTOMER_COLUMNS)
