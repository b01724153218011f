"""Approximate queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from starmart.plans import activity, load, network, reports
from starmart.plans.marts import delivery_view
from starmart.sources.tables import read_sources
from tests.helpers import data_dir


def test_delivery_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    approx = {r["customer_state"]: r for r in reports.approx_delivery_days_quantiles(spark, folder).collect()}
    d = delivery_view(load.loaded_warehouse(spark, folder)).where(F.col("delivery_days").isNotNull())
    values = {}
    for r in d.select("customer_state", "delivery_days").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(approx) == set(values)
    for state, vals in values.items():
        n = len(vals)
        assert approx[state]["items"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = approx[state][col]
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_monthly_active_buyers_within_error(spark):
    folder = data_dir("sf0.1")
    src = read_sources(spark, folder, ["order_headers", "customers"])
    po = activity.person_orders(src["order_headers"], src["customers"])
    exact = {r[0]: (r[1], r[2]) for r in po.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM"))
             .agg(F.count_distinct("customer_unique_id"), F.count(F.lit(1))).collect()}
    got = activity.approx_monthly_active_buyers(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        people, orders = exact[r["year_month"]]
        assert r["exact_orders"] == orders
        assert abs(r["buyers_estimate"] - people) <= max(0.03 * people, 2)


def test_heavy_hitter_products_bounds(spark):
    folder = data_dir("sf0.1")
    items = read_sources(spark, folder, ["order_items"])["order_items"]
    n = items.count()
    exact = {r[0]: r[1] for r in items.groupBy("product_id").count().collect()}
    got = {r["product_id"]: r["estimated_items"]
           for r in network.approx_heavy_hitter_products(spark, folder).collect()}
    for p, c in exact.items():
        if c >= 0.005 * n:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= (0.005 - 0.001) * n and abs(est - exact[p]) <= math.floor(0.001 * n) + 1e-9
