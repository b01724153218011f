"""Plan shape: no Python UDF or Cartesian product on the hot paths, pushed-down
filters and pruned scans, map-side limits for top-k per group."""

from starmart.plans import load, reports
from starmart.plans.marts import delivery_view
from starmart.sources.tables import read_sources
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_stays_in_the_jvm(spark):
    folder = data_dir("sf0.01")
    wh = load.loaded_warehouse(spark, folder)
    src = read_sources(spark, folder)
    plan = _plan(wh.build_fact(wh.checked_items(src), src))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_delivery_mart_prunes_and_pushes_down(spark):
    wh = load.loaded_warehouse(spark, data_dir("sf0.01"))
    plan = _plan(delivery_view(wh).select("customer_region", "delivery_days"))
    assert "PushedFilters: [IsNotNull(delivered_date_key), Not(EqualTo(delivered_date_key,-1))" in plan \
        or "Not(EqualTo(delivered_date_key,-1))" in plan
    assert "item_total" not in plan and "review_score" not in plan   # unused columns are not read


def test_top_sellers_limit_before_shuffle(spark):
    df = reports.top_sellers_per_state(spark, data_dir("sf0.01"))
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_have_no_cartesian_products(spark):
    folder = data_dir("sf0.01")
    for job in (reports.seller_revenue_concentration, reports.category_copurchase_pairs,
                reports.delivery_days_percentiles, reports.seller_customer_distance_freight):
        plan = _plan(job(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_reports_join_only_the_dimensions_they_use(spark):
    wh = load.loaded_warehouse(spark, data_dir("sf0.01"))
    top = _plan(reports.top_categories_by_revenue(spark, data_dir("sf0.01")))
    assert "product_key" in top and "date_key" in top
    for unused in ("customer_key", "seller_key", "payment_key", "status_key"):
        assert unused not in top          # neither joined nor read from the fact
    full = _plan(delivery_view(wh))
    for used in ("customer_key", "seller_key", "product_key", "date_key"):
        assert used in full


def test_items_are_dealt_out_before_they_are_sorted(spark):
    wh = load.loaded_warehouse(spark, data_dir("sf0.01"))
    plan = _plan(wh.checked_items(read_sources(spark, data_dir("sf0.01"))))  # the last step stands first
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
