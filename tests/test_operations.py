"""Reports on orders, cities and reviews, on made-up rows with hand-written results."""

import datetime as dt

import pytest

from starmart.operators.merge import DuplicateKeyError
from starmart.plans import geography, operations, reviews
from starmart.plans.load import Warehouse
from tests.cases import item, money, order, table

M = money


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_backlog_follows_each_order_through_its_stages(spark):
    orders = table(spark, "order_headers", [
        order("a", "c", "2018-01-01 23:00:00", approved="2018-01-02 01:00:00", carrier="2018-01-03 08:00:00", delivered="2018-01-05 08:00:00", estimated="2018-01-03"),
        order("b", "c", "2018-01-03 10:00:00", status="shipped", carrier="2018-01-04 10:00:00"),   # never approved, never promised
        order("c", "c", "2018-01-06 10:00:00", status=" CANCELED "), order("d", "c", "2018-01-06 10:00:00", status=None),
        order("e", "c", "2018-01-02 10:00:00", delivered="2018-01-02 11:00:00"),                   # gone the same day
        order("f", "c", "2018-01-06 10:00:00", approved="2018-01-05 10:00:00", delivered="2018-01-04 10:00:00")])
    day = lambda n: dt.date(2018, 1, n)
    assert _rows(operations.order_backlog(orders)) == [
        (day(1), 1, 1, 0, 0, 0), (day(2), 1, 0, 1, 0, 0), (day(3), 2, 1, 0, 1, 0), (day(4), 2, 0, 0, 2, 1), (day(5), 1, 0, 0, 1, 0), (day(6), 2, 1, 0, 1, 0)]
    assert operations.order_backlog(orders.where("false")).count() == 0


def test_payment_differences(spark):
    items = table(spark, "order_items", [item("a", 1, price=10, freight=1), item("a", 1, price=10, freight=1), item("b", 1, price=5, freight=None), item("c", 1), item("d", 1, price=0, freight=0)])
    pay = lambda o, v, n=1: {"order_id": o, "payment_sequential": n, "payment_type": "card", "payment_value": M(v)}
    payments = table(spark, "payments", [pay("a", 11), pay("a", 11), pay("b", 3), pay("b", 3, 2), pay("e", 7), pay("c", "10.99")])
    orders = table(spark, "order_headers", [order(o, "c", "2018-01-01", status=" Delivered") for o in "abc"])
    assert _rows(operations.payment_differences(items, payments, orders)) == [
        ("b", "delivered", M(5), M(6), M(1), "overpaid"), ("c", "delivered", M(11), M("10.99"), M("-0.01"), "underpaid"), ("e", None, M(0), M(7), M(7), "no_items")]
    assert _rows(operations.payment_differences(items.where("order_id = 'c'"), payments.where("false"), orders)) == [
        ("c", "delivered", M(11), M(0), M(-11), "no_payment")]


def test_milestone_conflicts(spark):
    orders = table(spark, "order_headers", [
        order("ok", "c", "2018-01-01", approved="2018-01-01", carrier="2018-01-02", delivered="2018-01-03"),
        order("late", "c", "2018-01-05", status="shipped", carrier="2018-01-04", delivered="2018-01-06"), order("none", "c", "2018-01-05", status="DELIVERED ")])
    assert _rows(operations.milestone_conflicts(orders)) == [
        ("late", "missing", "order_approved_at", "shipped"), ("late", "out_of_order", "order_delivered_carrier_date", "shipped"),
        ("late", "status", "order_delivered_customer_date", "shipped"), ("none", "status", "order_delivered_customer_date", "delivered")]


def test_cities_share_one_spelling(spark):
    names = [("São Paulo", "SP", "customers")] * 2 + [(" sao  paulo", "sp", "sellers"), ("SÃO PAULO / SP", "SP", "points"), ("sao paulo/sp", "SP", "points"),
             ("Sao Paulo", "RJ", "points"), (None, "SP", "points"), ("x", None, "points"), ("Água-Boa/x", "MT", "points")]
    got = _rows(geography.standard_cities(spark.createDataFrame(names, "city string, state string, origin string")))
    assert got == [("agua-boa/x", "MT", "água-boa/x", 1, 0, 0, 1), ("sao paulo", "RJ", "sao paulo", 1, 0, 0, 1), ("sao paulo", "SP", "são paulo", 4, 2, 1, 2)]


def test_words_of_bad_and_good_reviews(spark):
    told = [("1", 1, "Não chegou, não CHEGOU! ❤️2x"), ("2", 2, "não"), ("3", 5, "chegou"), ("4", 3, "assim"), ("5", 4, "12 !"), ("6", 1, None), ("1", 1, "Não chegou, não CHEGOU! ❤️2x")]
    rows = table(spark, "reviews", [{"review_id": i, "order_id": i, "review_score": s, "review_comment_message": m} for i, s, m in told])
    assert _rows(reviews.words_by_score(rows)) == [("chegou", 1, 1, 0.5, 0.5), ("não", 2, 0, 1.0, 0.0), ("x", 1, 0, 0.5, 0.0)]
    assert _rows(reviews.words_by_score(rows.where("review_score > 3"))) == [("chegou", 0, 1, None, 0.5)]


def test_repeated_order_stops_the_snapshot(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(DuplicateKeyError):
        wh.upsert_fulfillment(table(spark, "order_headers", [order("a", "c", "2018-01-01"), order("a", "c", "2018-01-02")]))
    assert not wh.store.versions()
