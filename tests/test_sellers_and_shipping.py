"""Seller histories, shipping times, itemsets, the sales cube and watch lists."""

from __future__ import annotations

import math
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators import baskets
from marketlens.operators.ranking import running_totals
from marketlens.sources.tables import ShopTables
from marketlens.streaming import watch_lists
from marketlens.streaming.io import UpsertLog, file_stream, run_to_end
from tests.compare import assert_same, rows_of_sql


def test_itemsets_equal_counting_all_sets(spark, dataset):
    folder, con = dataset
    bought = defaultdict(set)
    sql = """SELECT DISTINCT customer_unique_id, product_category_name FROM order_items JOIN shop_orders USING (order_id)
             JOIN shop_customers USING (customer_id) JOIN products USING (product_id)
             WHERE customer_unique_id IS NOT NULL AND product_category_name IS NOT NULL"""
    for person, category in rows_of_sql(con, sql)[1]:
        bought[person].add(category)
    several = [b for b in bought.values() if len(b) > 1]
    n, expected = len(several), {}
    persons = lambda found: sum(found <= basket for basket in several)
    common = lambda sets: {found for found in sets if persons(found) >= max(2, n / 200)}
    singles = common({frozenset([c]) for basket in several for c in basket})
    level = singles
    while level := common({a | b for a in level for b in singles if not b <= a}):
        for found in level:
            chance = math.prod(persons(frozenset([c])) / n for c in found)
            expected[tuple(sorted(found))] = (persons(found), pytest.approx(persons(found) / n / chance))
    assert {tuple(r.categories): (r.persons, r.lift) for r in baskets.run_basket_itemsets(spark, folder).collect()} == expected


def test_running_totals_split_a_hot_group(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, 'hot') AS seller", "if(id < 2, null, id) AS time", "id % 7 AS amount")
    found = running_totals(rows, ["seller"], ["time"], ["amount"]).where("time = 2999").first()
    assert found.amount == sum(i % 7 for i in range(3000) if i % 3)


def test_lists_do_not_depend_on_arrival(spark, small):
    """Rows land in three rounds, late ones and repeats included, and the query restarts in between."""
    folder, con = small
    t = ShopTables(spark, folder)
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    unpaid, stuck = UpsertLog(f"{state}/unpaid", ["order_id"]), UpsertLog(f"{state}/stuck", ["order_id"])
    for part in (2, 0, 1, 0):
        for name, rows in (("orders", t.orders()), ("payments", t.payments())):
            rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{landing}/{name}")
        orders, payments = (file_stream(spark, f"{landing}/{name}", rows.schema) for name, rows in (("orders", t.orders()), ("payments", t.payments())))
        run_to_end(watch_lists.start_unpaid_orders(orders, payments, unpaid, f"{state}/unpaid_progress"))
        run_to_end(watch_lists.start_stuck_orders(orders, stuck, f"{state}/stuck_progress"))
    assert_same(watch_lists.unpaid_orders(unpaid.current(spark)), con, watch_lists.STREAM_UNPAID_ORDERS_SQL)
    assert_same(watch_lists.stuck_orders(stuck.current(spark)), con, watch_lists.STREAM_STUCK_ORDERS_SQL)
