"""The open-ended model jobs: coverage and basic quality on the regular tables."""

import random

from pyspark.sql import functions as F

from starmart.plans import activity, models
from starmart.sources.tables import read_sources
from tests.helpers import data_dir


def test_segments_cover_every_buyer_and_beat_a_random_split(spark):
    folder = data_dir("sf0.01")
    seg = models.customer_kmeans_segments(spark, folder)
    src = read_sources(spark, folder, ["order_headers", "customers", "order_items"])
    buyers = (activity.person_orders(src["order_headers"], src["customers"])
              .join(src["order_items"].select("order_id").distinct(), "order_id")
              .select("customer_unique_id").distinct())
    assert seg.count() == seg.select("customer_unique_id").distinct().count() == buyers.count()
    rows = seg.select("segment", "recency_days", "frequency", "monetary").collect()
    assert {r["segment"] for r in rows} <= set(range(models.SEGMENTS))
    # recency spread within segments is smaller than within a random split of the same sizes
    def within(groups):
        total = 0.0
        for values in groups.values():
            mean = sum(values) / len(values)
            total += sum((v - mean) ** 2 for v in values)
        return total
    by_segment, shuffled = {}, {}
    labels = [r["segment"] for r in rows]
    random.Random(1).shuffle(labels)
    for r, lab in zip(rows, labels):
        by_segment.setdefault(r["segment"], []).append(float(r["recency_days"]))
        shuffled.setdefault(lab, []).append(float(r["recency_days"]))
    assert within(by_segment) < within(shuffled)


def test_forecast_covers_categories_for_the_next_month(spark):
    folder = data_dir("sf0.01")
    out = models.category_demand_forecast(spark, folder).collect()
    months = {r["forecast_month"] for r in out}
    assert len(months) == 1
    assert all(r["forecast_revenue"] >= 0 for r in out)
    assert len({r["product_category"] for r in out}) == len(out) > 0
    from starmart.plans.load import loaded_warehouse
    from starmart.plans.marts import sales_view
    sales = sales_view(loaded_warehouse(spark, folder), ["product_category", "year_month"]) \
        .where(F.col("year_month").isNotNull())
    last = sales.agg(F.max("year_month")).first()[0]
    year, month = map(int, last.split("-"))
    nxt = f"{year + month // 12}-{month % 12 + 1:02d}"
    assert months == {nxt}
    assert len(out) == sales.select("product_category").distinct().count()


def test_segments_read_the_sources_once(spark):
    seg = models.customer_kmeans_segments(spark, data_dir("sf0.001"))
    assert "FileScan" not in seg._jdf.queryExecution().executedPlan().toString()


def test_review_model_reads_the_sources_once(spark):
    scores = models.review_score_model(spark, data_dir("sf0.001"))
    assert "FileScan" not in scores._jdf.queryExecution().executedPlan().toString()
