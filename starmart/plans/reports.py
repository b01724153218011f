"""Reports over the marts and the item fact.

Every report reads the committed warehouse tables (loading the warehouse
first if needed).  Aggregations are partial-then-final, so a hot category,
seller or state costs one row per task before the shuffle; percentiles and
ranks use the histogram operators of :mod:`starmart.operators.ordered`
instead of sorting a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import UNKNOWN_DATE_KEY
from starmart.functions.geo import great_circle_km
from starmart.operators.ordered import nearest_rank_percentiles, value_ranks
from starmart.operators.ranking import top_k
from starmart.plans.load import Warehouse, loaded_warehouse
from starmart.plans.marts import delivery_view, sales_view

MONEY = "decimal(20,2)"


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def _avg(c: str | F.Column) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("double"))


def _levels(names: list[str]) -> F.Column:
    """Level name of a rollup row from grouping_id(): the deepest grouped column."""
    gid = F.grouping_id()
    n = len(names) - 1  # names[0] is the grand total
    expr = F.when(gid == 0, F.lit(names[-1]))
    for depth in range(1, n + 1):
        expr = expr.when(gid == (1 << depth) - 1, F.lit(names[n - depth]))
    return expr


# -- sales mart reports ---------------------------------------------------------------------------
def top_categories(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the highest item revenue (freight excluded); ties by name."""
    revenue = sales.groupBy("product_category").agg(_sum_money("price").alias("revenue"))
    ranked = top_k(revenue, k, [F.col("revenue").desc_nulls_last(), F.col("product_category").asc()])
    return ranked.select(F.col("rank").cast("int"), "product_category", "revenue")


def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten categories with the highest item revenue in the sales mart."""
    return top_categories(sales_view(loaded_warehouse(spark, source_dir), ["product_category", "price"]))


def revenue_rollup_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, items and orders subtotalled along year > quarter > month > day."""
    cols = ["year", "quarter_name", "year_month", "purchase_date"]
    sales = sales_view(loaded_warehouse(spark, source_dir), cols + ["price", "is_first_item"])
    return (sales.rollup(*cols)
            .agg(_sum_money("price").alias("revenue"), F.count(F.lit(1)).alias("items"),
                 F.sum("is_first_item").cast("bigint").alias("orders"),
                 _levels(["total", "year", "quarter", "month", "day"]).alias("level"))
            .select("level", *cols, "revenue", "items", "orders"))


def revenue_rollup_by_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, items and orders subtotalled along region > state > city."""
    cols = ["customer_region", "customer_state", "customer_city"]
    sales = sales_view(loaded_warehouse(spark, source_dir), cols + ["price", "is_first_item"])
    return (sales.rollup(*cols)
            .agg(_sum_money("price").alias("revenue"), F.count(F.lit(1)).alias("items"),
                 F.sum("is_first_item").cast("bigint").alias("orders"),
                 _levels(["total", "region", "state", "city"]).alias("level"))
            .select("level", *cols, "revenue", "items", "orders"))


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, items and orders by category and customer region."""
    sales = sales_view(loaded_warehouse(spark, source_dir),
                       ["year_month", "product_category", "customer_region", "price", "is_first_item"])
    return (sales.groupBy("year_month", "product_category", "customer_region")
            .agg(_sum_money("price").alias("revenue"), F.count(F.lit(1)).alias("items"),
                 F.sum("is_first_item").cast("bigint").alias("orders")))


def payment_mix_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders (first items) paid by each payment type within each region."""
    sales = sales_view(loaded_warehouse(spark, source_dir),
                       ["customer_region", "payment_type", "is_first_item"])
    counts = (sales.where(F.col("is_first_item") == 1)
              .groupBy("customer_region", "payment_type").agg(F.count(F.lit(1)).alias("orders")))
    # one row per (region, type): the window over this small result is cheap
    region_total = F.sum("orders").over(Window.partitionBy("customer_region"))
    return counts.withColumn("share", F.col("orders") / region_total)


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and month beside the same category's previous calendar month."""
    sales = sales_view(loaded_warehouse(spark, source_dir), ["product_category", "year_month", "price"])
    monthly = (sales.where(F.col("year_month").isNotNull())
               .groupBy("product_category", "year_month").agg(_sum_money("price").alias("revenue")))
    prev = monthly.select(
        "product_category",
        F.date_format(F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), 1), "yyyy-MM")
        .alias("year_month"), F.col("revenue").alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1)
    return (monthly.join(prev, ["product_category", "year_month"], "left")
            .select("product_category", "year_month", "revenue", "prev_revenue",
                    growth.alias("growth")))


# -- delivery mart reports ------------------------------------------------------------------------
def delivery_by_customer_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delivery days and late rate per customer region, weighted by item."""
    d = delivery_view(loaded_warehouse(spark, source_dir), ["customer_region", "delivery_days", "is_late"])
    return d.groupBy("customer_region").agg(_avg("delivery_days").alias("avg_days"),
                                            _avg("is_late").alias("late_rate"))


def lateness_vs_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review scores of late and on-time delivered orders, one record per order."""
    d = delivery_view(loaded_warehouse(spark, source_dir), ["order_id", "is_late", "review_score"])
    per_order = d.select("order_id", "is_late", "review_score").distinct()
    return per_order.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("orders"), F.count("review_score").alias("reviewed_orders"),
        _avg("review_score").alias("avg_review"))


def delivery_lane_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Speed, lateness and freight on each seller-state to customer-state lane."""
    d = delivery_view(loaded_warehouse(spark, source_dir),
                      ["seller_state", "customer_state", "order_id", "delivery_days", "is_late",
                       "freight_value"])
    return d.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
        _avg("delivery_days").alias("avg_days"), _avg("is_late").alias("late_rate"),
        _avg("freight_value").alias("avg_freight"))


def delivery_days_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact nearest-rank p50, p90, p99 and maximum of delivery days per customer state.

    Computed from the histogram of (state, days), never by sorting a
    state's items in one task."""
    d = delivery_view(loaded_warehouse(spark, source_dir), ["customer_state", "delivery_days"])
    out = nearest_rank_percentiles(d, "delivery_days", ["customer_state"],
                                   {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select("customer_state", "items", "p50", "p90", "p99",
                      F.col("max_delivery_days").alias("max_days"))


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """p50, p90, p99 of delivery days per state from a mergeable quantile sketch.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group and
    task; accuracy 10,000 bounds the rank error by 1/10,000 of the rows."""
    d = delivery_view(loaded_warehouse(spark, source_dir), ["customer_state", "delivery_days"]) \
        .where(F.col("delivery_days").isNotNull())
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], 10000)
    return (d.groupBy("customer_state").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
            .select("customer_state", "items", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


# -- fact reports -----------------------------------------------------------------------------------
def revenue_by_purchase_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item revenue per purchase year; the unknown date forms the NULL year."""
    wh = loaded_warehouse(spark, source_dir)
    cal = wh.calendar().select("date_key", "year")
    return (wh.fact().join(F.broadcast(cal), F.col("purchase_date_key") == F.col("date_key"))
            .groupBy("year").agg(_sum_money("price").alias("revenue")))


def review_score_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-weighted mean review (first items) beside the item-weighted mean."""
    f = loaded_warehouse(spark, source_dir).fact()
    first = (F.col("is_first_item") == 1) & F.col("review_score").isNotNull()
    return f.agg(F.count_if(first).alias("orders"),
                 F.avg(F.when(first, F.col("review_score").cast("double"))).alias("avg_review_per_order"),
                 _avg("review_score").alias("avg_review_per_item"))


def _fact_with_product(wh: Warehouse) -> DataFrame:
    p = wh.table("dim_product").select("product_key", "product_id", "category_name_en", "weight_g")
    return wh.fact().join(p, "product_key")


def freight_share_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price and mean weight per category."""
    fp = _fact_with_product(loaded_warehouse(spark, source_dir))
    out = fp.groupBy("category_name_en").agg(
        F.count(F.lit(1)).alias("items"), _sum_money("price").alias("revenue"),
        _sum_money("freight_value").alias("freight"), _avg("weight_g").alias("avg_weight_g"))
    ratio = F.when(F.col("revenue") != 0,
                   F.col("freight").cast("double") / F.col("revenue").cast("double"))
    return out.select("category_name_en", "items", "revenue", "freight",
                      ratio.alias("freight_ratio"), "avg_weight_g")


def revenue_rollup_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, freight and items subtotalled along category > product."""
    fp = _fact_with_product(loaded_warehouse(spark, source_dir))
    return (fp.rollup("category_name_en", "product_id")
            .agg(_sum_money("price").alias("revenue"), _sum_money("freight_value").alias("freight"),
                 F.count(F.lit(1)).alias("items"),
                 _levels(["total", "category", "product"]).alias("level"))
            .select("level", "category_name_en", "product_id", "revenue", "freight", "items"))


def _fact_with_seller(wh: Warehouse) -> DataFrame:
    s = wh.table("dim_seller").select("seller_key", "seller_id", F.col("state").alias("seller_state"),
                                      F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    return wh.fact().join(s, "seller_key")


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, punctuality and reviews per seller.

    Two-level aggregation: per (seller, order) first, then per seller, so
    the review is counted once per order and a large seller is reduced
    inside each task before any shuffle."""
    fs = _fact_with_seller(loaded_warehouse(spark, source_dir))
    per_order = fs.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.count("delivery_days").alias("delivered_items"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late_items"),
        F.max("review_score").alias("review_score"))
    out = per_order.groupBy("seller_id").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
        _sum_money("revenue").alias("revenue"), _sum_money("freight").alias("freight"),
        F.sum("delivered_items").alias("delivered_items"), F.sum("late_items").alias("late_items"),
        _avg("review_score").alias("avg_review"))
    late_rate = F.when(F.col("delivered_items") > 0,
                       F.col("late_items") / F.col("delivered_items"))
    return out.select("seller_id", "items", "orders", "revenue", "freight", "delivered_items",
                      "late_items", late_rate.alias("late_rate"), "avg_review")


def _seller_revenue(wh: Warehouse) -> DataFrame:
    return (wh.fact().groupBy("seller_key").agg(F.sum("price").cast(MONEY).alias("revenue"))
            .join(wh.table("dim_seller").select("seller_key", "seller_id",
                                                F.col("state").alias("seller_state")), "seller_key"))


def top_sellers_per_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by revenue within their state, top three with ties.

    ``rank() <= 3`` lets Catalyst keep only each task's leaders per state
    before the shuffle (WindowGroupLimit), so a crowded state is cheap."""
    rev = _seller_revenue(loaded_warehouse(spark, source_dir))
    w = Window.partitionBy("seller_state").orderBy(F.col("revenue").desc())
    return (rev.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= 3)
            .select("seller_state", "seller_id", "revenue", F.col("rank").cast("int")))


def seller_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top shares and the Gini coefficient of revenue per seller.

    Sellers are reduced to distinct revenue values with counts and the
    number of sellers below each, so no step sorts all sellers in one task.
    A tie group of m sellers at ascending positions a..a+m-1 contributes
    x * m * (2a + m - n - 2) to the Gini sum."""
    # one row per seller, read by three aggregations: materialise once
    rev = _seller_revenue(loaded_warehouse(spark, source_dir)).select("revenue").checkpoint(eager=True)
    asc = value_ranks(rev, "revenue")
    totals = asc.agg(F.sum("n").alias("sellers"),
                     F.sum(F.col("revenue") * F.col("n")).cast(MONEY).alias("total_revenue")).first()
    n, total = int(totals["sellers"] or 0), totals["total_revenue"]
    x = F.col("revenue").cast("double")
    a = F.col("before") + 1
    desc_start = F.lit(n) - F.col("before") - F.col("n") + 1  # first position from the top

    def top_sum(k: int) -> F.Column:
        taken = F.greatest(F.lit(0), F.least(F.col("n"), F.lit(k) - desc_start + 1))
        return F.sum(x * taken)

    k1 = -(-n // 100)
    k10 = -(-n // 10)
    stats = asc.agg(F.max(x).alias("top"), top_sum(k1).alias("t1"), top_sum(k10).alias("t10"),
                    F.sum(x * F.col("n") * (2 * a + F.col("n") - n - 2)).alias("g"))
    tot = F.lit(total).cast("double")
    return stats.select(
        F.lit(n).cast("bigint").alias("sellers"), F.lit(total).cast(MONEY).alias("total_revenue"),
        (F.col("top") / tot).alias("top_seller_share"), (F.col("t1") / tot).alias("top1pct_share"),
        (F.col("t10") / tot).alias("top10pct_share"), (F.col("g") / (F.lit(n) * tot)).alias("gini"))


DISTANCE_BANDS_KM = [0, 50, 200, 500, 1000, 2000]


def _band(value: F.Column, bounds: list[int]) -> F.Column:
    """Lower bound of the band holding ``value`` (bounds ascending, lower bound included)."""
    expr = F.lit(bounds[0])
    for b in bounds[1:]:
        expr = F.when(value >= b, F.lit(b)).otherwise(expr)
    return expr


def seller_customer_distance_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight, delivery time and lateness by seller-to-customer distance band."""
    wh = loaded_warehouse(spark, source_dir)
    c = wh.table("dim_customer").select("customer_key", F.col("latitude").alias("c_lat"),
                                        F.col("longitude").alias("c_lng"))
    fs = _fact_with_seller(wh).join(c, "customer_key")
    fs = fs.where(F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull()
                  & F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull())
    dist = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    fs = fs.withColumn("distance_km", dist).withColumn("band_km", _band(F.col("distance_km"), DISTANCE_BANDS_KM))
    delivered = F.col("delivered_date_key") != UNKNOWN_DATE_KEY
    late = F.when(delivered, F.when(F.col("delivery_delay_days") > 0, 1.0).otherwise(0.0))
    return fs.groupBy("band_km").agg(
        F.count(F.lit(1)).alias("items"), F.avg("distance_km").alias("avg_distance_km"),
        _avg("freight_value").alias("avg_freight"), _avg("delivery_days").alias("avg_days"),
        F.avg(late).alias("late_rate"))


def category_copurchase_pairs(spark: SparkSession, source_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of categories bought in the same order, with support and lift.

    Items are first reduced to distinct (order, category), so the pairs an
    order yields are bounded by the square of its distinct categories, not
    by its item count.  Categories held by fewer than ``min_orders`` orders
    cannot be in a qualifying pair and are dropped before pairing."""
    fp = _fact_with_product(loaded_warehouse(spark, source_dir))
    # read four times below (order count, support, pairs): materialise once
    oc = fp.select("order_id", "category_name_en").distinct().checkpoint(eager=True)
    total_orders = oc.select("order_id").distinct().count()
    support = oc.groupBy("category_name_en").agg(F.count(F.lit(1)).alias("orders_c"))
    frequent = support.where(F.col("orders_c") >= min_orders)
    oc_f = oc.join(frequent.select("category_name_en"), "category_name_en", "left_semi")
    a = oc_f.select("order_id", F.col("category_name_en").alias("category_a"))
    b = oc_f.select("order_id", F.col("category_name_en").alias("category_b"))
    pairs = (a.join(b, "order_id").where(F.col("category_a") < F.col("category_b"))
             .groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders"))
             .where(F.col("orders") >= min_orders))
    sa = support.select(F.col("category_name_en").alias("category_a"), F.col("orders_c").alias("orders_a"))
    sb = support.select(F.col("category_name_en").alias("category_b"), F.col("orders_c").alias("orders_b"))
    lift = (F.col("orders") * F.lit(total_orders)).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return (pairs.join(sa, "category_a").join(sb, "category_b")
            .select("category_a", "category_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


def customers_moved(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose customer versions hold more than one distinct city."""
    dc = loaded_warehouse(spark, source_dir).table("dim_customer")
    return (dc.groupBy("customer_unique_id")
            .agg(F.count_distinct("city").alias("cities"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("cities") > 1))
