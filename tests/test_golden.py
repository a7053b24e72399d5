"""Hand-worked cases: NULLs, the cutoff boundary, orphans and repeated keys."""

from __future__ import annotations

import datetime as dt

from marketlens import schemas
from marketlens.operators import churn
from tests.compare import rows_of_spark


def _df(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


# Hand-made rows for the test; each comment says which rule the row exercises.
CUSTOMERS = [
    {"customer_id": "c1", "customer_unique_id": "u1"},
    {"customer_id": "c2", "customer_unique_id": "u1"},  # same person counted again
    {"customer_id": "c3", "customer_unique_id": "u2"},  # churned by one second
    {"customer_id": "c4", "customer_unique_id": "u3"},  # exactly on the cutoff
    {"customer_id": "c5", "customer_unique_id": "u4"},  # no delivered order
    {"customer_id": "c6", "customer_unique_id": "u5"},  # delivered with no time
    {"customer_id": "c7", "customer_unique_id": "u6"},  # status in another case
    {"customer_id": "c8", "customer_unique_id": None},  # not counted
]

ORDERS = [
    ("o1", "c1", "delivered", "2018-01-10 09:00:00"),
    ("o2", "c2", "delivered", "2018-09-15 12:00:00"),  # after the as-of date, still used
    ("o3", "c3", "delivered", "2018-07-29 23:59:59"),
    ("o4", "c4", "delivered", "2018-07-30 00:00:00"),
    ("o5", "c5", "canceled", "2017-03-01 00:00:00"),
    ("o6", "c6", "delivered", None),
    ("o7", "c7", "Delivered", "2017-01-01 00:00:00"),
    ("o8", "c8", "delivered", "2017-01-01 00:00:00"),
    ("o9", "c3", "shipped", "2018-08-20 00:00:00"),
    ("o10", "c99", "delivered", "2017-01-01 00:00:00"),
]

ITEMS = [
    ("o1", "1", "p1", "s1", 10.0, 2.0),
    ("o1", "2", "p1", "s1", 20.0, 4.0),
    ("o1", "3", "p2", "s1", 5.0, None),
    ("o3", "1", "p9", "s1", None, 1.0),
    ("o4", "1", "p1", "s1", 8.0, 2.0),
    ("o5", "1", "p1", "s2", 7.5, 1.5),
    ("o99", "1", "p1", "s1", 99.0, 9.0),
]

REVIEWS = [("r1", "o1", 5), ("r1", "o1", 2), ("r2", "o1", 2), ("r3", "o5", None), ("r4", "o3", 4), ("r5", "o99", 1)]
PRODUCTS = [("p1", "toys"), ("p2", None)]


def tables(spark):
    customers = _df(spark, schemas.CUSTOMERS, CUSTOMERS)
    orders = _df(
        spark,
        schemas.ORDERS,
        [
            {"order_id": o, "customer_id": c, "order_status": s, "order_purchase_timestamp": ts(t)}
            for o, c, s, t in ORDERS
        ],
    )
    items = _df(
        spark,
        schemas.ORDER_ITEMS,
        [
            {"order_id": o, "order_item_id": n, "product_id": p, "seller_id": s, "price": pr, "freight_value": fr}
            for o, n, p, s, pr, fr in ITEMS
        ],
    )
    revs = _df(
        spark, schemas.REVIEWS, [{"review_id": r, "order_id": o, "review_score": sc} for r, o, sc in REVIEWS]
    )
    products = _df(spark, schemas.PRODUCTS, [{"product_id": p, "product_category_name": c} for p, c in PRODUCTS])
    return customers, orders, items, revs, products


def test_churn_summary(spark):
    customers, orders, *_ = tables(spark)
    got = sorted(rows_of_spark(churn.churn_summary(customers, orders)))
    assert got == [(1, "churned"), (6, "retained")]


def test_churn_summary_without_retained_records(spark):
    customers, orders, *_ = tables(spark)
    only_c3 = customers.where("customer_id = 'c3'")
    assert rows_of_spark(churn.churn_summary(only_c3, orders)) == [(1, "churned")]


def test_longer_lookback_never_raises_churn(spark):
    customers, orders, *_ = tables(spark)

    def churned(days):
        rows = dict((s, n) for n, s in rows_of_spark(churn.churn_summary(customers, orders, lookback_days=days)))
        return rows.get("churned", 0)

    counts = [churned(d) for d in (1, 30, 60, 400, 800)]
    assert counts == sorted(counts, reverse=True)
