"""Hand-written cases for the load rules and their traps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import dimensions as dims
from starmart.plans import facts
from starmart.plans.load import FactGrainError, Warehouse
from starmart.plans.marts import delivery_view
from tests.cases import customer, item, money, order, product, seller, sources, table, ts

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_product_rules(spark):
    prods = table(spark, "products", [
        product("a", weight=None), product("b", weight=499), product("c", weight=500),
        product("d", weight=4999), product("e", weight=5000, length=2000, height=2000, width=2000),
        product("f", height=None), product("g", category="Brinquedos  "), product("h", category="moveis"),
        product("i", category="   "), product("j", category=None)])
    trans = table(spark, "category_translation", [
        {"product_category_name": "brinquedos", "product_category_name_english": "toys_en"}])
    out = {r["product_id"]: r for r in dims.product_rows(prods, trans).collect()}
    assert [out[k]["weight_class"] for k in "abcde"] == ["Unknown", "Light", "Medium", "Medium", "Heavy"]
    assert out["e"]["volume_cm3"] == 8_000_000_000 and out["f"]["volume_cm3"] is None
    assert out["g"]["category_name_en"] == "toys_en"      # case and trailing spaces ignored
    assert out["h"]["category_name_en"] == "moveis"       # untranslated keeps its name
    assert (out["i"]["category_name_pt"], out["i"]["category_name_en"]) == ("unknown", "unknown")
    assert (out["j"]["category_name_pt"], out["j"]["category_name_en"]) == ("unknown", "unknown")


def test_seller_region_and_centroid(spark):
    geo = table(spark, "geolocation", [
        {"geolocation_zip_code_prefix": "01001", "geolocation_lat": lat, "geolocation_lng": -46.0}
        for lat in (-10.0, -10.0, -40.0)])
    cent = dims.zip_centroids(geo)
    assert rows(cent, "zip_code_prefix", "latitude", "points") == [("01001", -20.0, 3)]
    sel = table(spark, "sellers", [seller("s1", state="sp"), seller("s2", state="DF"),
                                   seller("s3", state="XX"), seller("s4", state=None)])
    out = rows(dims.seller_rows(sel, cent), "seller_id", "state", "region", "latitude")
    assert out == [("s1", "SP", "Southeast", -20.0), ("s2", "DF", "Central-West", -20.0),
                   ("s3", "XX", "Unknown", -20.0), ("s4", None, "Unknown", -20.0)]


def test_primary_payment_and_latest_review(spark):
    pay = table(spark, "payments", [
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "voucher", "payment_value": money(30)},
        {"order_id": "o1", "payment_sequential": 2, "payment_type": "voucher", "payment_value": money(30)},
        {"order_id": "o1", "payment_sequential": 3, "payment_type": " Card", "payment_value": money(50),
         "payment_installments": 3},
        {"order_id": "o2", "payment_sequential": 1, "payment_type": "slip", "payment_value": money(50)},
        {"order_id": "o2", "payment_sequential": 2, "payment_type": "card", "payment_value": money(50)}])
    assert rows(facts.primary_payment(pay), "order_id", "payment_type") == [("o1", "card"), ("o2", "slip")]
    rev = table(spark, "reviews", [
        {"review_id": "r1", "order_id": "o1", "review_score": 1, "review_creation_date": ts("2018-01-01"),
         "review_answer_timestamp": ts("2018-01-05 10:00:00")},
        {"review_id": "r2", "order_id": "o1", "review_score": 4, "review_creation_date": ts("2018-01-02"),
         "review_answer_timestamp": ts("2018-01-05 10:00:00")},
        {"review_id": "r3", "order_id": "o1", "review_score": 2, "review_creation_date": ts("2018-01-03"),
         "review_answer_timestamp": None}])
    assert rows(facts.latest_review(rev), "order_id", "review_id", "review_score") == [("o1", "r2", 4)]


def test_delivery_measures_midnight_and_lateness(spark):
    o = table(spark, "order_headers", [
        order("m", "c", "2018-01-01 23:59:00", delivered="2018-01-02 00:01:00", estimated="2018-01-05"),
        order("e", "c", "2018-01-01 10:00:00", delivered="2018-01-10 18:00:00", estimated="2018-01-10"),
        order("n", "c", "2018-01-01 10:00:00", delivered="2018-01-10 18:00:00"),
        order("u", "c", "2018-01-01 10:00:00", status="canceled", delivered="2018-01-12 09:00:00",
              estimated="2018-01-10")])
    out = {r["order_id"]: r for r in facts.delivery_measures(o).collect()}
    assert out["m"]["delivery_days"] == 1
    assert (out["e"]["delivery_delay_days"], out["e"]["is_late"]) == (0, 0)
    assert (out["n"]["delivery_delay_days"], out["n"]["is_late"]) == (None, 0)
    assert (out["u"]["delivery_delay_days"], out["u"]["is_late"]) == (2, 1)   # status plays no part


def test_calendar(spark):
    cal = dims.build_dim_date(spark)
    assert cal.count() == 1462
    jan1 = cal.where(F.col("date_key") == 20170101).first()
    assert (jan1["year"], jan1["day_name"], jan1["week_of_year"], jan1["is_weekend"]) == (2017, "Sunday", 52, 1)
    unknown = cal.where(F.col("date_key") == -1).first()
    assert (unknown["month_name"], unknown["day_name"], unknown["year"]) == ("Unknown", "Unknown", None)


def _move_sources(spark, origin, extra_orders=(), extra_customers=()):
    """Return move A -> B -> A for one person, plus a same-day move for another."""
    custs = [customer("c1", "P", "01001"), customer("c2", "P", "02002", city="rio", state="RJ"),
             customer("c3", "P", "01001"), customer("c4", "Q", "01001"), customer("c5", "Q", "01002"),
             *extra_customers]
    ords = [order("o1", "c1", "2017-01-10 10:00:00"), order("o2", "c2", "2017-06-01 10:00:00"),
            order("o3", "c3", "2018-02-01 10:00:00"), order("o4", "c4", "2017-03-05 09:00:00"),
            order("o5", "c5", "2017-03-05 15:00:00"), *extra_orders]
    items = [item(o["order_id"], 1) for o in ords]
    return sources(spark, origin, customers=custs, order_headers=ords, order_items=items,
                   products=[product("p1")], sellers=[seller("s1")])


def test_type2_return_and_same_day_moves(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    src = _move_sources(spark, "moves")
    wh.full_load(src)
    dc = {(r["customer_unique_id"], r["zip_code_prefix"]): r for r in wh.table("dim_customer").collect()}
    a, b = dc[("P", "01001")], dc[("P", "02002")]
    assert (a["start_date"], a["end_date"], a["is_current"]) == (D(2017, 1, 10), D(2017, 5, 31), 0)
    assert (b["start_date"], b["end_date"], b["is_current"]) == (D(2017, 6, 1), None, 1)
    q1, q2 = dc[("Q", "01001")], dc[("Q", "01002")]
    assert (q1["end_date"], q1["is_current"], q2["is_current"]) == (D(2017, 3, 4), 0, 1)
    fact = {r["order_id"]: r["customer_key"] for r in wh.fact().collect()}
    assert fact["o3"] == a["customer_key"]          # found by location, not by date


def test_type2_backdated_reload_keeps_keys(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.full_load(_move_sources(spark, "moves-1"))
    before = {r["zip_code_prefix"]: r["customer_key"] for r in wh.table("dim_customer").collect()
              if r["customer_unique_id"] == "P"}
    wh.full_load(_move_sources(spark, "moves-2", extra_orders=[order("o6", "c6", "2016-12-01 10:00:00")],
                               extra_customers=[customer("c6", "P", "02002", city="rio", state="RJ")]))
    after = {r["zip_code_prefix"]: r for r in wh.table("dim_customer").collect()
             if r["customer_unique_id"] == "P"}
    b, a = after["02002"], after["01001"]
    assert (b["start_date"], b["end_date"]) == (D(2017, 6, 1), D(2017, 1, 9))   # start kept, end moved
    assert a["is_current"] == 1 and b["is_current"] == 0
    assert {z: r["customer_key"] for z, r in after.items()} == before


def test_partial_extract_leaves_two_current_versions(spark, tmp_path):
    from starmart.plans.checks import current_version_violations
    wh = Warehouse(spark, str(tmp_path))
    full = _move_sources(spark, "moves")
    cent = wh.centroids(full)
    wh.load_dim_customer(full, cent)
    partial = _move_sources(spark, "partial").replace(
        "partial-c", customers=table(spark, "customers", [customer("c9", "P", "03003", city="x", state="MG")]),
        order_headers=table(spark, "order_headers", [order("o9", "c9", "2018-05-01 10:00:00")]))
    dim = wh.load_dim_customer(partial, cent)
    assert rows(current_version_violations(dim), "customer_unique_id", "current_versions") == [("P", 2)]


def test_fact_rules(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    src = sources(
        spark, "fact-rules",
        customers=[customer("c1", "P", "01001")],
        order_headers=[order("o1", "c1", "2018-01-01 10:00:00", status=" DELIVERED ",
                             delivered="2018-01-05 10:00:00", estimated="2018-01-04"),
                       order("o2", "c1", "2018-02-01 10:00:00", status=None),
                       order("o3", "c1", "2018-03-01 10:00:00")],
        order_items=[item("o1", 1), item("o1", 1), item("o1", 2, price=None),
                     item("o2", 2), item("o2", 3), item("o9", 1), item("o1", 3, product="nope")],
        products=[product("p1")], sellers=[seller("s1")])
    wh.full_load(src)
    f = wh.fact()
    assert rows(f, "order_id", "order_item_id") == [("o1", 1), ("o2", 2), ("o2", 3)]
    o1 = f.where("order_id = 'o1'").first()
    assert (o1["payment_key"], o1["payment_installments"], o1["review_score"]) == (-1, None, None)
    assert (o1["delivery_days"], o1["delivery_delay_days"], o1["is_first_item"]) == (4, 1, 1)
    assert o1["status_key"] > 0
    o2 = f.where("order_id = 'o2'").collect()
    assert {r["status_key"] for r in o2} == {-1} and sum(r["is_first_item"] for r in o2) == 0
    assert {r["delivered_date_key"] for r in o2} == {-1}
    report = dict(rows(wh.table("fact_order_item_load_report"), "measure", "items"))
    assert report["missing_order"] == 1 and report["missing_product"] == 1
    assert report["quarantined_null_money"] == 1
    assert delivery_view(wh).where("order_id = 'o2'").count() == 0


def test_fact_grain_conflict_keeps_previous_fact(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    base = dict(customers=[customer("c1", "P", "01001")],
                order_headers=[order("o1", "c1", "2018-01-01 10:00:00")],
                products=[product("p1")], sellers=[seller("s1")])
    wh.full_load(sources(spark, "ok", order_items=[item("o1", 1)], **base))
    bad = sources(spark, "bad", order_items=[item("o1", 1, price=10), item("o1", 1, price=11)], **base)
    with pytest.raises(FactGrainError):
        wh.load_fact(bad)
    assert rows(wh.fact(), "order_id", "price") == [("o1", money(10))]


def test_type1_reload_and_rerun_changes_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    trans = []
    first = sources(spark, "t1", products=[product("a", weight=100), product("b")],
                    category_translation=trans)
    wh.load_dim_product(first)
    keys = dict(rows(wh.table("dim_product"), "product_id", "product_key"))
    second = sources(spark, "t2", products=[product("a", weight=None), product("c")])
    wh.load_dim_product(second)
    out = {r["product_id"]: r for r in wh.table("dim_product").collect()}
    assert out["a"]["product_key"] == keys["a"] and out["a"]["weight_g"] is None
    assert out["a"]["weight_class"] == "Unknown" and "b" in out
    assert out["c"]["product_key"] > max(keys.values())
    snapshot = sorted(tuple(r) for r in wh.table("dim_product").collect())
    wh.load_dim_product(second)
    assert sorted(tuple(r) for r in wh.table("dim_product").collect()) == snapshot


def test_lifecycle_update_and_orders_without_items(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = table(spark, "order_headers", [
        order("o1", "c1", "2018-01-01 10:00:00", status="shipped", estimated="2018-01-20",
              approved="2018-01-01 12:00:00", carrier="2018-01-03 08:00:00")])
    wh.upsert_fulfillment(first)
    second = table(spark, "order_headers", [
        order("o1", "c1", "2018-01-02 10:00:00", status="delivered", estimated="2018-01-25",
              approved="2018-01-01 12:00:00", carrier="2018-01-03 08:00:00", delivered="2018-01-09 10:00:00"),
        order("o2", "c2", "2018-02-01 10:00:00", status="DELIVERED")])
    snap = {r["order_id"]: r for r in wh.upsert_fulfillment(second).collect()}
    o1 = snap["o1"]
    assert (o1["purchase_date_key"], o1["estimated_date_key"]) == (20180101, 20180120)   # frozen
    assert (o1["delivered_date_key"], o1["days_total"], o1["days_carrier_to_customer"]) == (20180109, 7, 6)
    assert o1["customer_key"] is None
    assert snap["o2"]["status_key"] is not None     # lower-cased, so it matches 'delivered'


def test_keys_do_not_depend_on_partitions(spark):
    from starmart.operators import keys
    df = spark.range(0, 3000).select(F.format_string("k%05d", (F.col("id") * 7919) % 3000).alias("bk"))
    want = [(f"k{i:05d}", i + 1 + 10) for i in range(3000)]
    for parts in (1, 3, 17):
        out = keys.assign_surrogate_keys(df.repartition(parts), "key", ["bk"], 10, partitions=parts)
        assert rows(out, "bk", "key") == want


def test_month_refresh_touches_only_its_partition(spark, tmp_path):
    import glob
    import os
    wh = Warehouse(spark, str(tmp_path / "wh"))
    base = sources(
        spark, "months",
        customers=[customer("c1", "P", "01001"), customer("c2", "P", "01001")],
        order_headers=[order("o1", "c1", "2018-07-10 10:00:00"), order("o2", "c2", "2018-08-10 10:00:00")],
        order_items=[item("o1", 1, price=10), item("o2", 1, price=20)],
        products=[product("p1")], sellers=[seller("s1")])
    wh.full_load(base)
    folder = wh.store.path("fact_order_item")
    july = {(f, os.path.getmtime(f)) for f in glob.glob(f"{folder}/yyyymm=201807/*.parquet")}
    extract = base.replace(
        "months-fix", order_headers=table(spark, "order_headers", [order("o2", "c2", "2018-08-10 10:00:00")]),
        order_items=table(spark, "order_items", [item("o2", 1, price=21)]))
    wh.refresh_fact_months(extract)
    assert {(f, os.path.getmtime(f)) for f in glob.glob(f"{folder}/yyyymm=201807/*.parquet")} == july
    assert rows(wh.fact(), "order_id", "price") == [("o1", money(10)), ("o2", money(21))]


def test_published_views_answer_sql(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.full_load(_move_sources(spark, "views"), publish=True)
    got = spark.sql("""
        SELECT d.year, count(*) AS items, sum(f.price) AS revenue
        FROM dw.fact_order_item f JOIN dw.dim_date d ON d.date_key = f.purchase_date_key
        GROUP BY d.year ORDER BY d.year""").collect()
    assert [(r["year"], r["items"]) for r in got] == [(2017, 4), (2018, 1)]
    assert spark.table("dw.dim_customer").count() == wh.table("dim_customer").count()
    regions = spark.sql("SELECT dw.state_region('SP'), dw.state_region('RS'), dw.state_region('sp'), dw.state_region(NULL)").first()
    assert list(regions) == ["Southeast", "South", "Unknown", "Unknown"]
