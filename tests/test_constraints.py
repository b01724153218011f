"""Declared constraints, group commits and comparisons of two loads, on made-up rows."""

import datetime as dt

import pytest

from starmart.plans.constraints import WAREHOUSE_TABLES, ConstraintError, constraint_violations, type_problems
from starmart.plans.load import ROW_KEYS, Warehouse
from starmart.operators.compare import table_changes
from starmart.sources.store import TableStore
from tests.cases import customer, item, order, product, seller, sources

DATE_KEYS = ("purchase_date_key", "delivered_date_key", "estimated_date_key")


def _extract(spark, name, products=("p1",), price=10, extra=()):
    return sources(spark, name, customers=[customer("c1", "P", "01001")], sellers=[seller("s1")],
                   products=[product(p) for p in products], order_headers=[order("o1", "c1", "2018-01-01 10:00:00", delivered="2031-01-05 10:00:00")],
                   order_items=[item("o1", 1, price=price), *extra])


def test_violation_leaves_every_table_as_it_was(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.full_load(_extract(spark, "first"))  # the delivery of 2031 is outside the calendar, which is allowed
    versions = dict(wh.store.versions())
    with pytest.raises(ConstraintError, match=r"dim_product not_null \(product_id\): 1"):
        wh.full_load(_extract(spark, "second", products=("p1", "p2", None), price=99))
    for store in (wh.store, TableStore(spark, str(tmp_path))):  # this session's view, and a new reader's
        assert store.versions() == versions
    assert [r.price for r in Warehouse(spark, str(tmp_path)).fact().collect()] == [10]
    wh.full_load(_extract(spark, "third", products=("p1", "p2"), price=99))
    again = Warehouse(spark, str(tmp_path))
    assert again.table("dim_product").count() == 2 and [r.price for r in again.fact().collect()] == [99]
    changes = {r.table_name: tuple(r)[1:] for r in again.changes_since(versions).collect()}
    assert set(changes) == set(ROW_KEYS)
    assert changes["dim_product"] == (1, 2, 1, 0, 0) and changes["fact_order_item"] == (1, 1, 0, 1, 0) and changes["dim_seller"] == (1, 1, 0, 0, 0)


def test_tables_become_current_together(spark, tmp_path):
    store, rows = TableStore(spark, str(tmp_path)), spark.range(3)
    store.write("a", rows)
    with pytest.raises(RuntimeError), store.together():
        store.write("a", spark.range(5))
        assert store.read("a").count() == 5 and TableStore(spark, str(tmp_path)).read("a").count() == 3
        raise RuntimeError("stopped between two tables")
    assert store.read("a").count() == 3 and not store.has("b")
    with store.together():
        store.write("a", spark.range(7))
        with store.together():
            store.write("b", rows)
        assert not TableStore(spark, str(tmp_path)).has("b")
    fresh = TableStore(spark, str(tmp_path))
    assert (fresh.read("a").count(), fresh.read("b").count()) == (7, 3)


def test_each_rule_counts_its_violations(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, WAREHOUSE_TABLES[name].columns)
    day = (dt.date(2018, 1, 1), *[None] * 10)
    fact = lambda o, n, c=1, purchase=20180101, price=None: (o, n, c, 1, 1, -1, -1, purchase, -1, -1, price, None, *[None] * 5, 1, 1)
    tables = {
        "dim_date": frame("dim_date", [(20180101, *day), (-1, *day)]),
        "dim_payment": frame("dim_payment", [(-1, "unknown"), (1, "card"), (2, "card"), (2, None)]),
        "dim_order_status": frame("dim_order_status", [(-1, "unknown")]),
        "dim_product": frame("dim_product", [(1, "p", *[None] * 11)]),
        "dim_seller": frame("dim_seller", [(1, "s", *[None] * 6)]),
        "dim_customer": frame("dim_customer", [(1, "P", *[None] * 8, 1)]),
        "fact_order_item": frame("fact_order_item", [fact("o", 1), fact("o", 1), fact("o", 2, c=7), fact("o", 3, c=7), fact(None, 4, purchase=20310101)])}
    found = {tuple(r)[:3]: r.violations for r in constraint_violations(tables).collect()}
    assert len(found) == sum(len(WAREHOUSE_TABLES[t].rules()) for t in tables)
    assert {k: n for k, n in found.items() if n} == {
        ("dim_payment", "not_null", "payment_type"): 1, ("dim_payment", "unique", "payment_key"): 1, ("dim_payment", "unique", "payment_type"): 1,
        ("dim_customer", "not_null", "start_date"): 1, ("fact_order_item", "not_null", "order_id"): 1,
        ("fact_order_item", "not_null", "price"): 5, ("fact_order_item", "not_null", "freight_value"): 5,
        ("fact_order_item", "unique", "order_id,order_item_id"): 1, ("fact_order_item", "reference", "customer_key"): 2,
        ("fact_order_item", "reference", "purchase_date_key"): 1}
    assert type_problems("dim_payment", spark.createDataFrame([(1,)], "payment_key int")) == [
        "dim_payment.payment_key: int, declared bigint", "dim_payment.payment_type: missing, declared string"]


def test_table_changes_tell_nulls_apart(spark):
    before = spark.createDataFrame([(1, None, "a"), (2, "x", "y"), (None, "n", "n"), (4, "g", "g")], "k int, a string, b string")
    after = spark.createDataFrame([(1, "a", None), (2, "x", "y"), (None, "n", "m"), (5, "g", "g")], "k int, a string, b string")
    assert tuple(table_changes(before, after, ["k"], "t").first()) == ("t", 4, 4, 1, 2, 1)
    assert tuple(table_changes(before.where("false"), before, ["k"], "t").first()) == ("t", 0, 4, 4, 0, 0)


def test_check_groups_the_values_once(spark):
    tables = {t: spark.createDataFrame([], WAREHOUSE_TABLES[t].columns) for t in ("dim_product", "dim_seller")}
    plan = constraint_violations(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [family") == 2 and "LeftAnti" not in plan
