"""Fact builds: primary payment, latest review, delivery measures, the item fact
and the order-lifecycle snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import UNKNOWN_DATE_KEY, date_key, day_diff
from starmart.functions.text import normalize_text, upper_code
from starmart.operators.merge import merge_into
from starmart.operators.ranking import top_one_per_group
from starmart.plans.dimensions import UNKNOWN_KEY, customer_location

FACT_COLUMNS = ["order_id", "order_item_id", "customer_key", "product_key", "seller_key",
                "payment_key", "status_key", "purchase_date_key", "delivered_date_key",
                "estimated_date_key", "price", "freight_value", "item_total",
                "payment_installments", "review_score", "delivery_days",
                "delivery_delay_days", "item_count", "is_first_item"]
# The stored fact is partitioned by purchase month (yyyymm; the unknown date stays -1).
FACT_PARTITION = "yyyymm"

FULFILLMENT_COLUMNS = ["order_id", "customer_key", "status_key", "purchase_date_key",
                       "approved_date_key", "carrier_date_key", "delivered_date_key",
                       "estimated_date_key", "days_to_approve", "days_to_carrier",
                       "days_carrier_to_customer", "days_total"]
# Columns a later run may change on an order already in the snapshot.
FULFILLMENT_UPDATES = ["status_key", "approved_date_key", "carrier_date_key",
                       "delivered_date_key", "days_to_approve", "days_to_carrier",
                       "days_carrier_to_customer", "days_total"]

ITEM_LOSS_REASONS = ["missing_order", "missing_customer", "missing_customer_version",
                     "missing_product", "missing_seller"]


def purchase_month(key: str | Column = "purchase_date_key") -> Column:
    """yyyymm of a date key; the unknown date key -1 stays -1."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(k == UNKNOWN_DATE_KEY, F.lit(UNKNOWN_DATE_KEY)).otherwise(F.floor(k / 100).cast("int"))


# -- order-level lookups -----------------------------------------------------------------
def primary_payment(payments: DataFrame) -> DataFrame:
    """Each order's single largest payment row.

    Ties go to the smallest sequence, then the smallest normalised type,
    then the fewest installments; NULLs sort after all values.  The largest
    row wins, not the type with the largest total."""
    pay = payments.select("order_id", "payment_sequential",
                          normalize_text("payment_type").alias("payment_type"),
                          "payment_installments", "payment_value")
    order = [F.col("payment_value").desc_nulls_last(), F.col("payment_sequential").asc_nulls_last(),
             F.col("payment_type").asc_nulls_last(), F.col("payment_installments").asc_nulls_last()]
    return (top_one_per_group(pay, ["order_id"], order)
            .select("order_id", "payment_type", "payment_installments", "payment_value"))


def latest_review(reviews: DataFrame) -> DataFrame:
    """Each order's latest review: latest answer, then latest creation, then the
    largest review id, then the highest score; an answered review beats an
    unanswered one."""
    order = [F.col("review_answer_timestamp").desc_nulls_last(),
             F.col("review_creation_date").desc_nulls_last(),
             F.col("review_id").desc_nulls_last(), F.col("review_score").desc_nulls_last()]
    cols = reviews.select("order_id", "review_id", "review_score", "review_answer_timestamp",
                          "review_creation_date")
    return top_one_per_group(cols, ["order_id"], order).select("order_id", "review_id", "review_score")


def delivery_measure_columns(purchase: str = "order_purchase_timestamp",
                             delivered: str = "order_delivered_customer_date",
                             estimated: str = "order_estimated_delivery_date") -> list[Column]:
    """delivery_days, delivery_delay_days and is_late from the order milestones."""
    days = day_diff(delivered, purchase)
    delay = day_diff(delivered, estimated)
    return [days.alias("delivery_days"), delay.alias("delivery_delay_days"),
            F.when(delay > 0, 1).otherwise(0).alias("is_late")]


def delivery_measures(orders: DataFrame) -> DataFrame:
    """Per-order delivery days, days past the promise and the late flag.

    Status plays no part: a cancelled order with a delivery date gets measures."""
    return orders.select("order_id", *delivery_measure_columns())


# -- item fact ---------------------------------------------------------------------------
_ITEM_ATTRS = ["product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def distinct_items(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id), with ``_conflict`` set when two
    different rows share the key.

    The smallest and largest full row of each key are equal exactly when all
    its rows are copies of each other.  Keys hardly repeat, so rows are dealt
    out by order first: grouping before that would sort them all and send two
    copies of each.  The join with the order lookups then needs no new shuffle."""
    row = F.struct(*_ITEM_ATTRS)
    return (items.repartition("order_id").groupBy("order_id", "order_item_id")
            .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .select("order_id", "order_item_id", "_lo.*",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict")))


def order_lookups(orders: DataFrame, customers: DataFrame, dim_customer: DataFrame,
                  dim_status: DataFrame, dim_payment: DataFrame, payments: DataFrame,
                  reviews: DataFrame) -> DataFrame:
    """Everything the fact needs at order grain, keyed by order_id.

    The customer version is found by location (person, raw zip, normalised
    city and state), not by date.  Missing lookups are flagged, not dropped,
    so the load can report what it lost."""
    loc = customer_location(customers).withColumn("_has_customer", F.lit(True))
    versions = dim_customer.select("customer_key", "customer_unique_id", "zip_code_prefix",
                                   "city", "state")
    version_on = reduce(lambda a, b: a & b, [loc[c].eqNullSafe(versions[c]) for c in
                                              ("customer_unique_id", "zip_code_prefix", "city", "state")])
    with_version = loc.join(versions, version_on, "left").select(
        loc["customer_id"], "_has_customer", "customer_key")
    pay = primary_payment(payments)
    pay_keyed = (pay.join(dim_payment, "payment_type", "left")
                 .select("order_id", "payment_key", "payment_installments"))
    rev = latest_review(reviews).select("order_id", "review_score")
    o = orders.select("order_id", "customer_id",
                      normalize_text("order_status").alias("order_status"),
                      "order_purchase_timestamp", "order_delivered_customer_date",
                      "order_estimated_delivery_date")
    return (o.join(with_version, "customer_id", "left")
            .join(dim_status, "order_status", "left")
            .join(pay_keyed, "order_id", "left")
            .join(rev, "order_id", "left")
            .select("order_id", "_has_customer", "customer_key",
                    F.coalesce("payment_key", F.lit(UNKNOWN_KEY)).alias("payment_key"),
                    F.coalesce("status_key", F.lit(UNKNOWN_KEY)).alias("status_key"),
                    date_key("order_purchase_timestamp").alias("purchase_date_key"),
                    date_key("order_delivered_customer_date").alias("delivered_date_key"),
                    date_key("order_estimated_delivery_date").alias("estimated_date_key"),
                    "payment_installments", "review_score",
                    *delivery_measure_columns()[:2],
                    F.lit(True).alias("_has_order")))


def item_fact_candidates(items: DataFrame, lookups: DataFrame, dim_product: DataFrame,
                         dim_seller: DataFrame) -> DataFrame:
    """De-duplicated items joined to their order lookups, product and seller;
    ``_lost`` names the first missing reference (NULL when all are found),
    and the item flags ``_conflict`` and ``_null_money`` are carried along."""
    products = dim_product.select("product_id", "product_key")
    sellers = dim_seller.select("seller_id", "seller_key")
    joined = (items.join(lookups, "order_id", "left")
              .join(products, "product_id", "left")
              .join(sellers, "seller_id", "left"))
    lost = (F.when(F.col("_has_order").isNull(), "missing_order")
            .when(F.col("_has_customer").isNull(), "missing_customer")
            .when(F.col("customer_key").isNull(), "missing_customer_version")
            .when(F.col("product_key").isNull(), "missing_product")
            .when(F.col("seller_key").isNull(), "missing_seller"))
    return joined.select(
        "order_id", "order_item_id", "customer_key", "product_key", "seller_key",
        "payment_key", "status_key", "purchase_date_key", "delivered_date_key",
        "estimated_date_key", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("item_total"),
        "payment_installments", "review_score", "delivery_days", "delivery_delay_days",
        F.lit(1).alias("item_count"),
        F.when(F.col("order_item_id") == 1, 1).otherwise(0).alias("is_first_item"),
        lost.alias("_lost"), "_conflict", "_null_money")


# -- lifecycle snapshot ------------------------------------------------------------------
def fulfillment_rows(orders: DataFrame, dim_status: DataFrame) -> DataFrame:
    """One snapshot row per order, with or without items.

    The status is matched lower-cased, ignoring trailing but not leading
    spaces; no match leaves the key NULL (not -1).  The customer key is not
    filled."""
    status = dim_status.select(F.col("order_status").alias("_status"), "status_key")
    ts = {"p": "order_purchase_timestamp", "a": "order_approved_at",
          "c": "order_delivered_carrier_date", "d": "order_delivered_customer_date",
          "e": "order_estimated_delivery_date"}
    return (orders.join(status, F.rtrim(F.lower("order_status")) == F.col("_status"), "left")
            .select("order_id", F.lit(None).cast("bigint").alias("customer_key"), "status_key",
                    date_key(ts["p"]).alias("purchase_date_key"),
                    date_key(ts["a"]).alias("approved_date_key"),
                    date_key(ts["c"]).alias("carrier_date_key"),
                    date_key(ts["d"]).alias("delivered_date_key"),
                    date_key(ts["e"]).alias("estimated_date_key"),
                    day_diff(ts["a"], ts["p"]).alias("days_to_approve"),
                    day_diff(ts["c"], ts["p"]).alias("days_to_carrier"),
                    day_diff(ts["d"], ts["c"]).alias("days_carrier_to_customer"),
                    day_diff(ts["d"], ts["p"]).alias("days_total")))


def upsert_fulfillment(current: DataFrame | None, orders: DataFrame,
                       dim_status: DataFrame) -> DataFrame:
    """Upsert the snapshot: matched orders update status, approved, carrier and
    delivered keys and the four durations; purchase and estimated keys keep
    their first values; absent orders stay; new ones are inserted."""
    src = fulfillment_rows(orders, dim_status)
    return merge_into(current, src, ["order_id"], FULFILLMENT_UPDATES,
                      columns=FULFILLMENT_COLUMNS)


def state_of(customers: DataFrame) -> DataFrame:
    """customer_id with its upper-cased state."""
    return customers.select("customer_id", upper_code("customer_state").alias("customer_state"))
