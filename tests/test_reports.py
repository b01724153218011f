"""The reports, marts and checks on one small made-up warehouse, with values worked out by hand.

Four orders: o1 is late; o2 is on time; o3 is on its way, and its buyer P1 has
moved south since o1; o4 has a delivery but no purchase time, payment or second item."""

import datetime as dt
import decimal
import math

import pytest

from starmart.plans import checks, load, marts, operations, reports
from starmart.schemas import SOURCE_TABLES
from tests.cases import customer, item, money, order, product, seller, table, ts

M = money
KM = 6371 * math.pi / 180  # one degree of latitude


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    south = dict(city="pelotas", state="RS")
    rows = {
        "customers": [customer("c1", "P1", "01001"), customer("c2", "P2", "02002", **south),
                      customer("c3", "P1", "02002", **south), customer("c4", "P2", "02002", **south)],
        "sellers": [seller("s1", "01001"), seller("s2", "02002", **south)],
        "products": [product("p1", "toys", 100), product("p2", "books", 600)],
        "order_headers": [
            order("o1", "c1", "2017-12-31 10:00:00", delivered="2018-01-05 09:00:00", estimated="2018-01-04"),
            order("o2", "c2", "2018-01-10 10:00:00", delivered="2018-01-14 09:00:00", estimated="2018-01-20"),
            order("o3", "c3", "2018-01-20 10:00:00", status="shipped"),
            order("o4", "c4", "2018-01-01 10:00:00", delivered="2018-02-03 09:00:00", estimated="2018-02-01") | {"order_purchase_timestamp": None}],
        "order_items": [item("o1", 1, "p1", "s1", 10, 1), item("o1", 2, "p2", "s2", 20, 2), item("o2", 1, "p1", "s1", 30, 3),
                        item("o3", 1, "p2", "s1", 40, 4), item("o3", 2, "p1", "s1", 40, 4), item("o4", 1, "p1", "s2", 5, 1)],
        "payments": [{"order_id": o, "payment_sequential": 1, "payment_type": t, "payment_installments": 1, "payment_value": M(v)}
                     for o, t, v in (("o1", "card", 33), ("o2", "slip", 33), ("o3", "card", 88))],
        "reviews": [{"review_id": f"r{o}", "order_id": o, "review_score": s, "review_creation_date": ts("2018-02-10")}
                    for o, s in (("o1", 1), ("o2", 5), ("o4", 3))],
        "geolocation": [{"geolocation_zip_code_prefix": z, "geolocation_lat": lat, "geolocation_lng": -46.0}
                        for z, lat in (("01001", -20.0), ("02002", -21.0))]}
    path = str(tmp_path_factory.mktemp("sources"))
    for name in SOURCE_TABLES:
        table(spark, name, rows.get(name, [])).write.parquet(f"{path}/{name}.parquet")
    return path


N = None
EXPECTED = {
    reports.top_categories_by_revenue: [(1, "toys", M(85)), (2, "books", M(60))],
    reports.revenue_by_purchase_year: [(2017, M(30)), (2018, M(110)), (N, M(5))],
    reports.revenue_rollup_by_date: [
        ("total", N, N, N, N, M(145), 6, 4), ("year", 2017, N, N, N, M(30), 2, 1), ("year", 2018, N, N, N, M(110), 3, 2),
        ("year", N, N, N, N, M(5), 1, 1), ("quarter", 2017, "Q4", N, N, M(30), 2, 1), ("quarter", 2018, "Q1", N, N, M(110), 3, 2),
        ("quarter", N, N, N, N, M(5), 1, 1), ("month", 2017, "Q4", "2017-12", N, M(30), 2, 1), ("month", 2018, "Q1", "2018-01", N, M(110), 3, 2),
        ("month", N, N, N, N, M(5), 1, 1), ("day", 2017, "Q4", "2017-12", dt.date(2017, 12, 31), M(30), 2, 1),
        ("day", 2018, "Q1", "2018-01", dt.date(2018, 1, 10), M(30), 1, 1), ("day", 2018, "Q1", "2018-01", dt.date(2018, 1, 20), M(80), 2, 1),
        ("day", N, N, N, N, M(5), 1, 1)],
    reports.revenue_rollup_by_geography: [
        ("total", N, N, N, M(145), 6, 4), ("region", "Southeast", N, N, M(30), 2, 1), ("region", "South", N, N, M(115), 4, 3),
        ("state", "Southeast", "SP", N, M(30), 2, 1), ("state", "South", "RS", N, M(115), 4, 3),
        ("city", "Southeast", "SP", "sao paulo", M(30), 2, 1), ("city", "South", "RS", "pelotas", M(115), 4, 3)],
    reports.revenue_rollup_by_category: [
        ("total", N, N, M(145), M(15), 6), ("category", "toys", N, M(85), M(9), 4), ("category", "books", N, M(60), M(6), 2),
        ("product", "toys", "p1", M(85), M(9), 4), ("product", "books", "p2", M(60), M(6), 2)],
    reports.monthly_revenue_trend: [
        ("2017-12", "toys", "Southeast", M(10), 1, 1), ("2017-12", "books", "Southeast", M(20), 1, 0),
        ("2018-01", "toys", "South", M(70), 2, 1), ("2018-01", "books", "South", M(40), 1, 1), (N, "toys", "South", M(5), 1, 1)],
    reports.category_monthly_growth: [
        ("toys", "2017-12", M(10), N, N), ("toys", "2018-01", M(70), M(10), 6.0), ("books", "2017-12", M(20), N, N), ("books", "2018-01", M(40), M(20), 1.0)],
    reports.payment_mix_by_region: [
        ("Southeast", "card", 1, 1.0), ("South", "card", 1, 1 / 3), ("South", "slip", 1, 1 / 3), ("South", "unknown", 1, 1 / 3)],
    reports.delivery_by_customer_region: [("Southeast", 5.0, 1.0), ("South", 4.0, 0.5)],
    reports.lateness_vs_review: [(0, 1, 1, 5.0), (1, 2, 2, 2.0)],
    reports.delivery_lane_performance: [
        ("SP", "SP", 1, 1, 5.0, 1.0, 1.0), ("RS", "SP", 1, 1, 5.0, 1.0, 2.0), ("SP", "RS", 1, 1, 4.0, 0.0, 3.0), ("RS", "RS", 1, 1, N, 1.0, 1.0)],
    reports.delivery_days_percentiles: [("SP", 2, 5, 5, 5, 5), ("RS", 1, 4, 4, 4, 4)],
    reports.approx_delivery_days_quantiles: [("SP", 2, 5, 5, 5), ("RS", 1, 4, 4, 4)],
    reports.review_score_per_order: [(3, 3.0, 2.5)],
    reports.freight_share_by_category: [("toys", 4, M(85), M(9), 9 / 85, 100.0), ("books", 2, M(60), M(6), 0.1, 600.0)],
    reports.seller_scorecard: [("s1", 4, 3, M(120), M(12), 2, 1, 0.5, 3.0), ("s2", 2, 2, M(25), M(3), 1, 2, 2.0, 2.0)],
    reports.top_sellers_per_state: [("SP", "s1", M(120), 1), ("RS", "s2", M(25), 1)],
    reports.seller_revenue_concentration: [(2, M(145), 120 / 145, 120 / 145, 120 / 145, 95 / 290)],
    # o4 counts as delivered and late, though its delivery days are unknown
    reports.seller_customer_distance_freight: [(0, 2, 0.0, 1.0, 5.0, 1.0), (50, 4, KM, 3.25, 4.5, 0.5)],
    reports.category_copurchase_pairs: [("books", "toys", 2, 2, 4, 1.0)],
    reports.customers_moved: [("P1", 2, 2)],
    checks.control_totals_vs_staging: [
        ("item_rows", M(6), M(6), M(0)), ("total_price", M(145), M(145), M(0)), ("total_freight", M(15), M(15), M(0)),
        ("orders", M(4), M(4), M(0)), ("first_items", M(4), M(4), M(0))],
    checks.warehouse_validation_report: [
        ("fact_rows", 6.0), ("dim_product_rows", 2.0), ("dim_seller_rows", 2.0), ("dim_customer_versions", 3.0), ("payment_types", 2.0),
        ("order_statuses", 2.0), ("total_price", 145.0), ("total_freight", 15.0), ("first_items", 4.0), ("distinct_orders", 4.0),
        ("avg_delivery_days", 14 / 3), ("delivered_items", 3.0), ("unknown_payment_rows", 1.0), ("no_purchase_date_rows", 1.0),
        ("no_review_rows", 2.0), ("grain_violations", 0.0), ("scd2_violations", 0.0)],
    operations.customer_version_at_purchase: [
        ("o1", "P1", dt.date(2017, 12, 31), "01001", "sao paulo", "SP", "Southeast", dt.date(2017, 12, 31), True),
        ("o2", "P2", dt.date(2018, 1, 10), "02002", "pelotas", "RS", "South", dt.date(2018, 1, 10), True),
        ("o3", "P1", dt.date(2018, 1, 20), "02002", "pelotas", "RS", "South", dt.date(2018, 1, 20), True)],
}


def _plain(rows):
    plain = lambda v: round(v, 9) if isinstance(v, float) else v.quantize(decimal.Decimal("0.01")) if isinstance(v, decimal.Decimal) else v
    return sorted((tuple(map(plain, r)) for r in rows), key=repr)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda f: f.__name__)
def test_report_values(spark, folder, report):
    assert _plain(report(spark, folder).collect()) == _plain(EXPECTED[report])


def test_mart_rows(spark, folder):
    sales = marts.sales_mart(spark, folder)
    assert sales.columns == marts.SALES_MART_COLUMNS and sales.count() == 6
    assert tuple(sales.where("order_id = 'o1' and price = 20").first()) == (
        dt.date(2017, 12, 31), 2017, "Q4", "December", "2017-12", "P1", "Southeast", "SP", "sao paulo", "books", "s2", "RS", "card",
        "delivered", "o1", M(20), M(2), M(22), 1, 1, 1, 0)
    delivered = marts.delivery_mart(spark, folder)
    assert delivered.columns == marts.DELIVERY_MART_COLUMNS
    assert _plain(delivered.collect()) == _plain([
        (2017, "2017-12", "Southeast", "SP", "SP", "Light", "toys", "o1", M(1), 5, 1, 1, 1),
        (2017, "2017-12", "Southeast", "SP", "RS", "Medium", "books", "o1", M(2), 5, 1, 1, 1),
        (2018, "2018-01", "South", "RS", "SP", "Light", "toys", "o2", M(3), 4, -6, 0, 5),
        (N, N, "South", "RS", "RS", "Light", "toys", "o4", M(1), N, 2, 1, 3)])


def test_expected_counts_beside_actual(spark, folder):
    expected = spark.createDataFrame([("dim_payment", 2), ("dim_product", 5), ("fact_order_item", 6), ("dim_weather", 1)], "table_name string, expected long")
    got = load.loaded_warehouse(spark, folder).compare_counts(expected).collect()
    assert sorted(map(tuple, got)) == [("dim_payment", 2, 2, 0), ("dim_product", 2, 5, -3), ("dim_weather", N, 1, N), ("fact_order_item", 6, 6, 0)]
