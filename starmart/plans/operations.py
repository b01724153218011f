"""Reports for people who act on orders: the backlog, payments that don't add up,
contradictory milestones, and the address in force when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize_text
from starmart.operators.intervals import daily_open_counts
from starmart.plans import dimensions as dims
from starmart.plans.load import dim_customer_scd2_load
from starmart.sources.tables import read_sources

# Orders with these statuses wait for nothing.
CLOSED_STATUSES = ["canceled", "unavailable"]
# The milestones of an order, in the order in which they should happen.
MILESTONES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date"]


def order_backlog(orders: DataFrame) -> DataFrame:
    """Orders open at the end of every day, by the stage they wait in, and those past their promised date."""
    live = orders.where(F.col("order_purchase_timestamp").isNotNull()
                        & ~F.coalesce(normalize_text("order_status").isin(CLOSED_STATUSES), F.lit(False)))
    bought, approved, handed, delivered = (F.col(m).cast("date") for m in MILESTONES)
    never = F.lit("9999-12-31").cast("date")
    ends = lambda *dates: F.nullif(F.least(never, *dates), never)  # the earliest, NULL if none is known
    counts = daily_open_counts(live, {
        "awaiting_approval": (bought, ends(approved, handed, delivered)),
        "awaiting_carrier": (F.when(approved.isNotNull(), F.greatest(bought, approved)), ends(handed, delivered)),
        "in_transit": (F.when(handed.isNotNull(), F.greatest(bought, handed)), delivered),
        "overdue": (F.when(F.col("order_estimated_delivery_date").isNotNull(),
                           F.greatest(bought, F.date_add(F.col("order_estimated_delivery_date").cast("date"), 1))), delivered),
    }, bought, bought)
    return counts.select("day", (F.col("awaiting_approval") + F.col("awaiting_carrier") + F.col("in_transit")).alias("open_orders"),
                         "awaiting_approval", "awaiting_carrier", "in_transit", "overdue")


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order backlog of every day between the first and the last purchase."""
    return order_backlog(read_sources(spark, source_dir, ["order_headers"])["order_headers"])


DAILY_ORDER_BACKLOG_SQL = """
WITH o AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_approved_at AS DATE) AS a,
         CAST(order_delivered_carrier_date AS DATE) AS c, CAST(order_delivered_customer_date AS DATE) AS d,
         CAST(order_estimated_delivery_date AS DATE) AS e
  FROM order_headers WHERE order_purchase_timestamp IS NOT NULL
    AND coalesce(lower(trim(order_status)), '') NOT IN ('canceled', 'unavailable')),
days AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(p) AS open_orders,
       count(p) FILTER (WHERE coalesce(c > day, true) AND coalesce(a > day, true)) AS awaiting_approval,
       count(p) FILTER (WHERE coalesce(c > day, true) AND a <= day) AS awaiting_carrier,
       count(p) FILTER (WHERE c <= day) AS in_transit, count(p) FILTER (WHERE e < day) AS overdue
FROM days LEFT JOIN o ON p <= day AND (d IS NULL OR d > day) GROUP BY day"""


def payment_differences(items: DataFrame, payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose distinct payments differ from the price and freight of their distinct items, with the reason."""
    money, none = "decimal(20,2)", F.lit(0)
    amount = lambda c: F.coalesce(F.col(c), none).cast(money)
    sides = (items.distinct().select("order_id", (amount("price") + amount("freight_value")).alias("charge"), none.alias("pay"), F.lit("items").alias("side"))
             .unionByName(payments.distinct().select("order_id", none.alias("charge"), amount("payment_value").alias("pay"), F.lit("payments").alias("side"))))
    found = sides.groupBy("order_id").agg(
        F.sum("charge").cast(money).alias("charged"), F.sum("pay").cast(money).alias("paid"),
        F.count_if(F.col("side") == "items").alias("items"), F.count_if(F.col("side") == "payments").alias("payments"))
    status = orders.select("order_id", normalize_text("order_status").alias("order_status"))
    return found.where("charged <> paid").join(status, "order_id", "left").select(
        "order_id", "order_status", "charged", "paid", (F.col("paid") - F.col("charged")).cast(money).alias("difference"),
        F.when(F.col("payments") == 0, "no_payment").when(F.col("items") == 0, "no_items")
        .when(F.col("paid") < F.col("charged"), "underpaid").otherwise("overpaid").alias("reason"))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders to collect money for, or to refund."""
    src = read_sources(spark, source_dir, ["order_items", "payments", "order_headers"])
    return payment_differences(src["order_items"], src["payments"], src["order_headers"])


ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(coalesce(price, 0)) + sum(coalesce(freight_value, 0)) AS charged
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
p AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id)
SELECT order_id, lower(trim(order_status)) AS order_status, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid,
       coalesce(paid, 0) - coalesce(charged, 0) AS difference,
       CASE WHEN p.paid IS NULL THEN 'no_payment' WHEN i.charged IS NULL THEN 'no_items'
            WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS reason
FROM i FULL JOIN p USING (order_id) LEFT JOIN order_headers o USING (order_id)
WHERE coalesce(paid, 0) <> coalesce(charged, 0)"""


def milestone_conflicts(orders: DataFrame) -> DataFrame:
    """One row per order, conflict and milestone: out_of_order, missing, or at odds with the status."""
    status = normalize_text("order_status")
    checks = []
    for at, name in enumerate(MILESTONES):
        earlier, later = [F.col(m) for m in MILESTONES[:at]], [F.col(m) for m in MILESTONES[at + 1:]]
        if earlier:
            checks.append((F.col(name) < F.greatest(F.lit(None), *earlier), "out_of_order", name))
        if later:
            checks.append((F.col(name).isNull() & F.coalesce(*later).isNotNull(), "missing", name))
    checks.append((F.col(MILESTONES[-1]).isNull() == (status == "delivered"), "status", MILESTONES[-1]))
    found = F.array_compact(F.array(*[F.when(c, F.struct(F.lit(conflict).alias("conflict"), F.lit(name).alias("milestone")))
                                      for c, conflict, name in checks]))
    return orders.select("order_id", F.explode(found).alias("c"), status.alias("order_status")).select("order_id", "c.*", "order_status")


def order_milestone_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose milestones contradict each other or the status."""
    return milestone_conflicts(read_sources(spark, source_dir, ["order_headers"])["order_headers"])


ORDER_MILESTONE_CONFLICTS_SQL = """
WITH m AS (
  SELECT order_id, lower(trim(order_status)) AS order_status, unnest([1, 2, 3, 4]) AS n,
         unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date', 'order_delivered_customer_date']) AS milestone,
         unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]) AS t
  FROM order_headers)
SELECT DISTINCT b.order_id, 'out_of_order' AS conflict, b.milestone, b.order_status
FROM m a JOIN m b ON a.order_id = b.order_id AND a.n < b.n AND b.t < a.t
UNION ALL
SELECT DISTINCT a.order_id, 'missing', a.milestone, a.order_status
FROM m a JOIN m b ON a.order_id = b.order_id AND a.n < b.n AND a.t IS NULL AND b.t IS NOT NULL
UNION ALL
SELECT order_id, 'status', milestone, order_status FROM m WHERE n = 4 AND (t IS NULL) = (order_status = 'delivered')"""


def version_in_force(orders: DataFrame, customers: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with the customer version valid on its purchase date.

    A person has a handful of versions, so orders are joined with all versions
    of their person and the validity range keeps one; Spark splits the join
    for people with very many orders.  ``matches_fact`` tells whether the item
    fact, which finds the version by the order's own location, uses the same."""
    place = ["zip_code_prefix", "city", "state"]
    own = dims.customer_location(customers).withColumnsRenamed({c: f"own_{c}" for c in place})
    placed = (orders.where("order_purchase_timestamp is not null")
              .select("order_id", "customer_id", F.col("order_purchase_timestamp").cast("date").alias("purchase_date"))
              .join(own, "customer_id"))
    same = F.lit(True)
    for c in place:
        same = same & F.col(c).eqNullSafe(F.col(f"own_{c}"))
    valid = (F.col("start_date") <= F.col("purchase_date")) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("purchase_date")))
    return (placed.join(versions.select("customer_unique_id", *place, "region", "start_date", "end_date"), "customer_unique_id").where(valid)
            .select("order_id", "customer_unique_id", "purchase_date", *place, "region", "start_date", same.alias("matches_fact")))


def customer_version_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer version in force on the day of each order."""
    src = read_sources(spark, source_dir, ["customers", "order_headers"])
    return version_in_force(src["order_headers"], src["customers"], dim_customer_scd2_load(spark, source_dir))
