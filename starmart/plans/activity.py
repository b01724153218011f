"""Order and customer activity read straight from the raw sources.

These jobs need no warehouse: they join orders to customers on
``customer_id`` to give each order its person (``customer_unique_id``) and
aggregate from there.  Per-person work is done with partial aggregations or
rank-limited windows, so a business buyer with thousands of orders is
reduced inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import day_diff, year_month
from starmart.functions.text import normalize_text
from starmart.operators.ordered import value_ranks
from starmart.plans import facts
from starmart.sources.tables import read_sources

MONEY = "decimal(20,2)"


def person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """order_id, person and purchase timestamp of orders that have both a
    customer row and a purchase timestamp (statuses are not filtered)."""
    return (orders.where(F.col("order_purchase_timestamp").isNotNull())
            .select("order_id", "customer_id", "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))


def purchase_weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by weekday name and hour of the purchase timestamp, with their share."""
    o = read_sources(spark, source_dir, ["order_headers"])["order_headers"]
    ts = F.col("order_purchase_timestamp")
    counts = (o.where(ts.isNotNull())
              .groupBy(F.date_format(ts, "EEEE").alias("day_name"), F.hour(ts).alias("hour"))
              .agg(F.count(F.lit(1)).alias("orders")))
    # at most 7 x 24 rows remain, so a global window over them is cheap
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


PURCHASE_WEEKDAY_HOUR_PROFILE_SQL = """
SELECT strftime(order_purchase_timestamp, '%A') AS day_name,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share
FROM order_headers WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""


def cancellation_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders cancelled or unavailable per purchase month."""
    o = read_sources(spark, source_dir, ["order_headers"])["order_headers"]
    status = normalize_text("order_status")
    out = (o.where(F.col("order_purchase_timestamp").isNotNull())
           .groupBy(year_month("order_purchase_timestamp").alias("year_month"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(status == "canceled").alias("canceled"),
                F.count_if(status == "unavailable").alias("unavailable")))
    return out.withColumn("cancel_rate", (F.col("canceled") + F.col("unavailable")) / F.col("orders"))


CANCELLATION_RATE_BY_MONTH_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS orders,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'canceled') AS canceled,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'unavailable') AS unavailable,
       (count(*) FILTER (WHERE lower(trim(order_status)) IN ('canceled', 'unavailable'))) / count(*) AS cancel_rate
FROM order_headers WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""


def payment_type_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, orders, value and instalment use per normalised payment type."""
    p = read_sources(spark, source_dir, ["payments"])["payments"]
    inst = F.col("payment_installments")
    return (p.groupBy(normalize_text("payment_type").alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                 F.sum("payment_value").cast(MONEY).alias("total_value"),
                 F.avg(inst.cast("double")).alias("avg_installments"),
                 (F.count_if(inst > 1) / F.count(F.lit(1))).alias("multi_installment_share")))


PAYMENT_TYPE_PROFILE_SQL = """
SELECT lower(trim(payment_type)) AS payment_type, count(*) AS rows,
       count(DISTINCT order_id) AS orders, CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       avg(CAST(payment_installments AS DOUBLE)) AS avg_installments,
       (count(*) FILTER (WHERE payment_installments > 1)) / count(*) AS multi_installment_share
FROM payments GROUP BY 1"""


ORDER_VALUE_BANDS = [0, 50, 100, 200, 500, 1000]


def order_basket_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by item count and by order value band (price plus freight)."""
    items = read_sources(spark, source_dir, ["order_items"])["order_items"].distinct()
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_per_order"),
        (F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0))).alias("value"))
    band = F.lit(ORDER_VALUE_BANDS[0])
    for b in ORDER_VALUE_BANDS[1:]:
        band = F.when(F.col("value") >= b, F.lit(b)).otherwise(band)
    counts = (per_order.groupBy("items_per_order", band.alias("value_band"))
              .agg(F.count(F.lit(1)).alias("orders")))
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


ORDER_BASKET_DISTRIBUTION_SQL = """
WITH o AS (SELECT order_id, count(*) AS n,
                  coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS v
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
SELECT n AS items_per_order,
       CASE WHEN v >= 1000 THEN 1000 WHEN v >= 500 THEN 500 WHEN v >= 200 THEN 200
            WHEN v >= 100 THEN 100 WHEN v >= 50 THEN 50 ELSE 0 END AS value_band,
       count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM o GROUP BY 1, 2"""


def review_response_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast reviews are answered, per review score (distinct rows)."""
    r = read_sources(spark, source_dir, ["reviews"])["reviews"].distinct()
    # timestamps carry no zone, so the difference is taken without any zone shift
    hours = F.expr("timestampdiff(MICROSECOND, review_creation_date, review_answer_timestamp)") \
        / F.lit(3_600_000_000)
    answered = F.col("review_answer_timestamp").isNotNull() & F.col("review_creation_date").isNotNull()
    h = F.when(answered, hours)
    out = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(answered).alias("answered"),
        F.avg(h).alias("avg_response_hours"), F.count_if(answered & (hours <= 24)).alias("_fast"))
    share = F.when(F.col("answered") > 0, F.col("_fast") / F.col("answered"))
    return out.select("review_score", "reviews", "answered", "avg_response_hours",
                      share.alias("within_24h_share"))


REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
h AS (SELECT review_score, review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL AS a,
             epoch(review_answer_timestamp - review_creation_date) / 3600.0 AS hours FROM r)
SELECT review_score, count(*) AS reviews, count(*) FILTER (WHERE a) AS answered,
       avg(hours) FILTER (WHERE a) AS avg_response_hours,
       CASE WHEN count(*) FILTER (WHERE a) > 0
            THEN (count(*) FILTER (WHERE a AND hours <= 24)) / count(*) FILTER (WHERE a) END AS within_24h_share
FROM h GROUP BY review_score"""


def estimated_date_padding(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far promised dates run ahead of actual deliveries, per customer state."""
    src = read_sources(spark, source_dir, ["order_headers", "customers"])
    o = src["order_headers"].where(F.col("order_delivered_customer_date").isNotNull()
                                   & F.col("order_estimated_delivery_date").isNotNull())
    padding = day_diff("order_estimated_delivery_date", "order_delivered_customer_date")
    out = (o.join(facts.state_of(src["customers"]), "customer_id")
           .groupBy("customer_state")
           .agg(F.count(F.lit(1)).alias("orders"), F.avg(padding.cast("double")).alias("avg_padding_days"),
                F.count_if(padding < 0).alias("late_orders")))
    return out.withColumn("late_share", F.col("late_orders") / F.col("orders"))


ESTIMATED_DATE_PADDING_SQL = """
WITH o AS (SELECT upper(c.customer_state) AS customer_state,
                  date_diff('day', CAST(o.order_delivered_customer_date AS DATE),
                            CAST(o.order_estimated_delivery_date AS DATE)) AS p
           FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.order_delivered_customer_date IS NOT NULL
             AND o.order_estimated_delivery_date IS NOT NULL)
SELECT customer_state, count(*) AS orders, avg(CAST(p AS DOUBLE)) AS avg_padding_days,
       count(*) FILTER (WHERE p < 0) AS late_orders,
       (count(*) FILTER (WHERE p < 0)) / count(*) AS late_share
FROM o GROUP BY customer_state"""


def repeat_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per person and the days from their first to their second purchase.

    The two earliest purchases come from ``row_number() <= 2``, which
    Catalyst limits inside each task before the shuffle."""
    src = read_sources(spark, source_dir, ["order_headers", "customers"])
    po = person_orders(src["order_headers"], src["customers"])
    counts = po.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    first_two = (po.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
                 .groupBy("customer_unique_id")
                 .agg(F.min(F.when(F.col("_rn") == 1, F.col("order_purchase_timestamp"))).alias("first_purchase"),
                      F.min(F.when(F.col("_rn") == 2, F.col("order_purchase_timestamp"))).alias("second_purchase")))
    return (counts.join(first_two, "customer_unique_id")
            .select("customer_unique_id", "orders", "first_purchase", "second_purchase",
                    day_diff("second_purchase", "first_purchase").alias("days_to_second")))


REPEAT_PURCHASE_GAPS_SQL = """
WITH po AS (SELECT c.customer_unique_id AS p, o.order_purchase_timestamp AS ts,
                   row_number() OVER (PARTITION BY c.customer_unique_id
                                      ORDER BY o.order_purchase_timestamp, o.order_id) AS rn
            FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
            WHERE o.order_purchase_timestamp IS NOT NULL)
SELECT p AS customer_unique_id, count(*) AS orders, min(ts) FILTER (WHERE rn = 1) AS first_purchase,
       min(ts) FILTER (WHERE rn = 2) AS second_purchase,
       CAST(date_diff('day', CAST(min(ts) FILTER (WHERE rn = 1) AS DATE),
                      CAST(min(ts) FILTER (WHERE rn = 2) AS DATE)) AS INTEGER) AS days_to_second
FROM po GROUP BY p"""


def monthly_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """People of each first-purchase month active in each later month."""
    src = read_sources(spark, source_dir, ["order_headers", "customers"])
    po = person_orders(src["order_headers"], src["customers"])
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    active = po.select("customer_unique_id", month.alias("month")).distinct()
    cohort = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    counts = (active.join(cohort, "customer_unique_id")
              .groupBy("cohort_month", offset.cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_people")))
    return (counts.join(sizes, "cohort_month")
            .select(F.date_format("cohort_month", "yyyy-MM").alias("cohort"), "month_offset",
                    "cohort_size", "active_people",
                    (F.col("active_people") / F.col("cohort_size")).alias("retention")))


MONTHLY_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT c.customer_unique_id AS p, date_trunc('month', o.order_purchase_timestamp) AS m
           FROM order_headers o JOIN customers c ON c.customer_id = o.customer_id
           WHERE o.order_purchase_timestamp IS NOT NULL),
c AS (SELECT p, min(m) AS cm FROM a GROUP BY p),
s AS (SELECT cm, count(*) AS n FROM c GROUP BY cm)
SELECT strftime(c.cm, '%Y-%m') AS cohort,
       CAST((year(a.m) * 12 + month(a.m)) - (year(c.cm) * 12 + month(c.cm)) AS INTEGER) AS month_offset,
       any_value(s.n) AS cohort_size, count(*) AS active_people, count(*) / any_value(s.n) AS retention
FROM a JOIN c ON c.p = a.p JOIN s ON s.cm = c.cm GROUP BY 1, 2"""


def _score(rank_col: str, n: int) -> F.Column:
    return (F.lit(1) + F.floor(F.lit(5) * (F.col(rank_col) - 1) / F.lit(max(n, 1)))).cast("int")


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and money per person, each scored 1 to 5.

    Scores come from competition ranks (ties share the lowest rank), which
    are computed from value histograms, not from a global sort in one task."""
    src = read_sources(spark, source_dir, ["order_headers", "customers", "order_items"])
    items = (src["order_items"].distinct()
             .where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
             .select("order_id", (F.col("price") + F.col("freight_value")).alias("amount")))
    po = person_orders(src["order_headers"], src["customers"])
    rows = items.join(po, "order_id")
    per_person = rows.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").cast("date").alias("last_date"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("amount").cast(MONEY).alias("monetary"))
    # one row per person, used by five aggregations below: materialise it once
    per_person = per_person.checkpoint(eager=True)
    stats = per_person.agg(F.date_add(F.max("last_date"), 1).alias("ref"),
                           F.count(F.lit(1)).alias("n")).first()
    reference, n = stats["ref"], stats["n"]
    per_person = per_person.withColumn("recency_days", F.datediff(F.lit(reference), F.col("last_date")))
    scored = per_person
    for value, rank_col, desc in [("recency_days", "_r", True), ("frequency", "_f", False),
                                  ("monetary", "_m", False)]:
        ranks = value_ranks(per_person, value, descending=desc).select(
            value, (F.col("before") + 1).alias(rank_col))
        scored = scored.join(ranks, value)
    return scored.select("customer_unique_id", "recency_days", "frequency", "monetary",
                         _score("_r", n).alias("r_score"), _score("_f", n).alias("f_score"),
                         _score("_m", n).alias("m_score"))


RFM_SEGMENTS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items WHERE price IS NOT NULL AND freight_value IS NOT NULL),
r AS (SELECT c.customer_unique_id AS p, o.order_id, o.order_purchase_timestamp AS ts,
             i.price + i.freight_value AS amount
      FROM i JOIN order_headers o ON o.order_id = i.order_id
      JOIN customers c ON c.customer_id = o.customer_id
      WHERE o.order_purchase_timestamp IS NOT NULL),
pp AS (SELECT p, CAST(max(ts) AS DATE) AS last_date, count(DISTINCT order_id) AS frequency,
              CAST(sum(amount) AS DECIMAL(20,2)) AS monetary FROM r GROUP BY p),
ref AS (SELECT max(last_date) + 1 AS d FROM pp),
x AS (SELECT pp.*, CAST(date_diff('day', last_date, (SELECT d FROM ref)) AS INTEGER) AS recency_days,
             count(*) OVER () AS n FROM pp)
SELECT p AS customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM x"""


def approx_monthly_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying people per month from a HyperLogLog++ sketch (1% relative
    standard error), beside the exact order count."""
    src = read_sources(spark, source_dir, ["order_headers", "customers"])
    po = person_orders(src["order_headers"], src["customers"])
    return (po.groupBy(year_month("order_purchase_timestamp").alias("year_month"))
            .agg(F.approx_count_distinct("customer_unique_id", 0.01).alias("buyers_estimate"),
                 F.count(F.lit(1)).alias("exact_orders")))


def fulfillment_stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days spent in each order stage per purchase month, from the lifecycle snapshot."""
    from starmart.plans.load import fact_order_fulfillment_upsert
    snap = fact_order_fulfillment_upsert(spark, source_dir)
    return (snap.where(F.col("purchase_date_key") != -1)
            .groupBy(F.expr("div(purchase_date_key, 100)").cast("int").alias("yyyymm"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 *[F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in
                   ["days_to_approve", "days_to_carrier", "days_carrier_to_customer", "days_total"]]))


def _fulfillment_sql() -> str:
    from starmart.plans.load import FACT_ORDER_FULFILLMENT_UPSERT_SQL
    return FACT_ORDER_FULFILLMENT_UPSERT_SQL


FULFILLMENT_STAGE_DURATIONS_SQL = "WITH snap AS (" + _fulfillment_sql() + """)
SELECT CAST(purchase_date_key // 100 AS INTEGER) AS yyyymm, count(*) AS orders,
       avg(CAST(days_to_approve AS DOUBLE)) AS avg_days_to_approve,
       avg(CAST(days_to_carrier AS DOUBLE)) AS avg_days_to_carrier,
       avg(CAST(days_carrier_to_customer AS DOUBLE)) AS avg_days_carrier_to_customer,
       avg(CAST(days_total AS DOUBLE)) AS avg_days_total
FROM snap WHERE purchase_date_key <> -1 GROUP BY 1"""



def seller_handover_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each seller hands items to the carrier after the shipping limit.

    Over distinct order items whose order has a carrier hand-over time and
    whose item has a shipping limit: per seller, the items, the items handed
    over late (hand-over time after the limit), their share, and the mean
    hours of lateness over the late items."""
    src = read_sources(spark, source_dir, ["order_items", "order_headers"])
    carrier = src["order_headers"].where(F.col("order_delivered_carrier_date").isNotNull()) \
        .select("order_id", "order_delivered_carrier_date")
    items = (src["order_items"].distinct().where(F.col("shipping_limit_date").isNotNull())
             .select("order_id", "seller_id", "shipping_limit_date").join(carrier, "order_id"))
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    hours = F.expr("timestampdiff(SECOND, shipping_limit_date, order_delivered_carrier_date)") / F.lit(3600.0)
    out = items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(late).alias("late_items"),
        F.avg(F.when(late, hours)).alias("avg_hours_late"))
    return out.select("seller_id", "items", "late_items",
                      (F.col("late_items") / F.col("items")).alias("late_share"), "avg_hours_late")


SELLER_HANDOVER_PUNCTUALITY_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items WHERE shipping_limit_date IS NOT NULL),
j AS (SELECT i.seller_id, o.order_delivered_carrier_date > i.shipping_limit_date AS late,
             epoch(o.order_delivered_carrier_date - i.shipping_limit_date) / 3600.0 AS h
      FROM i JOIN order_headers o ON o.order_id = i.order_id
      WHERE o.order_delivered_carrier_date IS NOT NULL)
SELECT seller_id, count(*) AS items, count(*) FILTER (WHERE late) AS late_items,
       (count(*) FILTER (WHERE late)) / count(*) AS late_share, avg(h) FILTER (WHERE late) AS avg_hours_late
FROM j GROUP BY seller_id"""
