"""Stored sales totals: equal to totals of the sales rows, and refreshed by month."""

from pyspark.sql import functions as F

from starmart.plans import cube
from starmart.plans.load import Warehouse
from starmart.plans.marts import sales_view
from tests.cases import customer, item, money, order, product, seller, sources, table

M = money


def test_totals_follow_a_corrected_month(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    src = sources(
        spark, "cube", sellers=[seller("s1")], products=[product("p1", "toys"), product("p2", "books")],
        customers=[customer("c1", "P", "01001"), customer("c2", "Q", "02002", state="RS"), customer("c3", "P", "01001")],
        order_headers=[order("o1", "c1", "2018-07-10 10:00:00"), order("o2", "c2", "2018-08-10 10:00:00"), order("o3", "c3", "2018-08-11 10:00:00"),
                       order("o4", "c1", "2018-01-01") | {"order_purchase_timestamp": None}],
        order_items=[item("o1", 1, "p1", price=10), item("o2", 1, "p1", price=20), item("o2", 2, "p2", price=5), item("o3", 1, "p1", price=7), item("o4", 1, "p1", price=1)])
    wh.full_load(src)
    cube.refresh_totals(wh)
    fix = src.replace("fix", order_headers=src["order_headers"].where("order_id in ('o2', 'o3')"),
                      order_items=table(spark, "order_items", [item("o2", 1, "p1", price=21), item("o3", 1, "p1", price=8)]))
    wh.refresh_fact_months(fix)
    stale = wh.table(cube.CUBE_TABLE).where("year_month = '2018-07'").drop("buyers").collect()
    cube.refresh_totals(wh, ["2018-08"])
    assert wh.table(cube.CUBE_TABLE).where("year_month = '2018-07'").drop("buyers").collect() == stale
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.sales_cube(wh).collect()}
    assert got["", None, None, None] == (M(40), 4, 4, 2)
    assert got["year_month", "2018-08", None, None] == (M(29), 2, 2, 2) and got["year_month", None, None, None] == (M(1), 1, 1, 1)
    assert got["customer_region,product_category", None, "Southeast", "toys"] == (M(19), 3, 3, 1)
    assert got["year_month,customer_region,product_category", "2018-08", "South", "toys"] == (M(21), 1, 1, 1)
    assert not [k for k in got if "books" in k]  # the corrected month no longer has them
    assert len({k[0] for k in got}) == 8
    exact = {tuple(r)[:3]: tuple(r)[3:] for r in sales_view(wh).groupBy(*cube.DIMENSIONS).agg(F.sum("price"), F.count("*")).collect()}
    assert {k[1:]: v[:2] for k, v in got.items() if k[0].count(",") == 2} == exact
