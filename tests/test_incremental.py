"""Daily merges of the sales table equal one full computation, and are idempotent."""

from __future__ import annotations

import datetime as dt
import os
from marketlens.plans.incremental import IncrementalSales
from marketlens.session import run_folder


def test_a_late_line_touches_only_its_day(spark):
    schema = "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date timestamp_ntz, price double, freight_value double"
    day = dt.datetime(2018, 1, 1)
    rows = [(f"o{i}", 1, "p", "s", day + dt.timedelta(days=i), 2.0, None) for i in range(5)]
    orders = spark.createDataFrame(
        [(f"o{i}", "c", "delivered", day) for i in range(5)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
    )
    store = IncrementalSales(run_folder(spark, "incremental_day"))
    store.apply(spark.createDataFrame(rows, schema), orders)
    more = spark.createDataFrame([*rows, ("o3", 2, "p", "s", day + dt.timedelta(days=3), 5.0, None)], schema)
    assert store.pending(more, orders) == ["2018-01-04"]
    assert store.apply(more, orders) == 1
    got = {r["order_id"]: (r["total_sales"], r["avg_sales"], r["avg_freight"]) for r in store.current(spark).collect()}
    assert got == {f"o{i}": (7.0, 3.5, None) if i == 3 else (2.0, 2.0, None) for i in range(5)}
