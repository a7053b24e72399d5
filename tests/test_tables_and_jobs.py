"""Typed scans keep every row; city clean-up; the published jobs and previews."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import pytest

from marketlens.operators.customers import city_name_normalized_counts
from marketlens.sources import tables
from marketlens.sources.tables import ShopTables
from tests.compare import assert_same, norm, rows_of_spark

SCANS = {
    "scan_customers": (tables.scan_customers, tables.SCAN_CUSTOMERS_SQL),
    "scan_orders": (tables.scan_orders, tables.SCAN_ORDERS_SQL),
    "scan_order_items": (tables.scan_order_items, tables.SCAN_ORDER_ITEMS_SQL),
    "scan_reviews": (tables.scan_reviews, tables.SCAN_REVIEWS_SQL),
    "scan_products": (tables.scan_products, tables.SCAN_PRODUCTS_SQL),
    "scan_category_names": (tables.scan_category_names, tables.SCAN_CATEGORY_NAMES_SQL),
}


@pytest.mark.parametrize("name", sorted(SCANS))
def test_scan_keeps_every_row(spark, dataset, name):
    folder, con = dataset
    run, sql = SCANS[name]
    assert_same(run(spark, folder), con, sql)


def fold(city):
    if city is None:
        return None
    text = "".join(c for c in unicodedata.normalize("NFKD", city) if not unicodedata.combining(c))
    return " ".join(text.lower().split()) or None


def test_city_names_against_python(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    customers = ShopTables(spark, folder).customers()
    rows = customers.select("customer_state", "customer_city", "customer_unique_id").collect()
    records, persons = Counter(), {}
    for state, city, person in rows:
        key = (state, fold(city))
        records[key] += 1
        persons.setdefault(key, set())
        if person is not None:
            persons[key].add(person)
    expected = [(norm(k[0]), norm(k[1]), records[k], len(persons[k])) for k in records]
    got = sorted(rows_of_spark(city_name_normalized_counts(customers)), key=repr)
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _items_orders(spark, folder):
    t = ShopTables(spark, folder)
    return t.items(), t.orders()
