"""Reconciliation, the line mart, address history, profiles, forecasts and recommendations."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import addresses, forecast, profile, recommendations
from marketlens.sources.tables import ShopTables
from tests.conftest import data_root, duck_for


def test_returning_to_an_address_starts_a_version(spark):
    day = lambda n: dt.datetime(2018, 1, n)
    zips = ["1000", "01000", "22000", "01000"]
    customers = spark.createDataFrame([(f"c{i}", "p", z, "x", "SP") for i, z in enumerate(zips)], schemas.CUSTOMERS)
    orders = spark.createDataFrame(
        [(f"o{i}", f"c{i}", "delivered", day(i + 1), *[None] * 4) for i in range(4)], schemas.ORDERS
    )
    found = addresses.person_address_history(customers, orders.union(orders)).orderBy("version").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "01000", "SP", day(1), day(3)),
        (2, "22000", "SP", day(3), day(4)),
        (3, "01000", "SP", day(4), None),
    ]


def test_profile_counts(spark, dataset):
    folder, con = dataset
    rows = profile.run_export_column_profile(spark, folder).collect()
    assert len(rows) == 36
    for r in rows:
        total, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) - count({r.column_name}), count(DISTINCT {r.column_name}) FROM {r.table_name}"
        ).fetchone()
        assert (r.row_count, r.null_count) == (total, nulls)
        assert abs(r.distinct_count - distinct) <= 0.05 * distinct


def test_profile_of_blank_and_missing_values(spark):
    table = spark.createDataFrame([("",), ("   \r\n",), ("a",), ("A ",), (None,)], "t string")
    assert profile.column_profile(table, "x").collect() == [("x", "t", 5, 1, 2, 4)]
    assert profile.column_profile(table.where("false"), "x").collect() == [("x", "t", 0, 0, 0, 0)]


ACTUAL_LINES_SQL = """
SELECT product_category_name, CAST(date_trunc('week', purchased) AS DATE) AS week, count(*) AS lines
FROM (SELECT DISTINCT order_id, order_item_id, product_id FROM order_items)
JOIN (SELECT order_id, min(order_purchase_timestamp) AS purchased FROM shop_orders GROUP BY order_id) USING (order_id)
JOIN products USING (product_id)
WHERE product_category_name IS NOT NULL AND purchased IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_quarter(spark, scale):
    folder = os.path.join(data_root(), scale)
    actual = {r[:2]: r[2] for r in duck_for(folder).execute(ACTUAL_LINES_SQL).fetchall()}
    rows = forecast.run_category_demand_forecast(spark, folder).collect()
    known = {category for category, week in actual if week < forecast.FIRST_WEEK}
    assert len(rows) == 13 * len(known)
    quarter = dt.timedelta(weeks=13)
    error = sum((r.forecast_lines - actual.get((r[0], r.week), 0)) ** 2 for r in rows)
    repeated = sum((actual.get((r[0], r.week - quarter), 0) - actual.get((r[0], r.week), 0)) ** 2 for r in rows)
    assert error <= 0.8 * repeated


def test_forecast_ignores_later_lines(spark, small):
    t = ShopTables(spark, small[0])
    earlier = t.orders().where(F.col("order_purchase_timestamp") < F.lit("2018-07-02").cast("timestamp_ntz"))
    forecasts = [forecast.category_demand_forecast(t.items(), o, t.products()) for o in (t.orders(), earlier)]
    assert sorted(forecasts[0].collect()) == sorted(forecasts[1].collect())


def test_recommendations_run_out_with_few_products(spark):
    bought = [("p", "a"), ("p", "b"), ("q", "b"), ("r", "c")]
    purchases = spark.createDataFrame([(*b, dt.datetime(2018, 1, 1)) for b in bought], "customer_unique_id string, product_id string, purchased timestamp_ntz")
    found = sorted(map(tuple, recommendations.product_recommendations(purchases).collect()))
    assert found == [("p", 1, "c"), ("q", 1, "a"), ("q", 2, "c"), ("r", 1, "b"), ("r", 2, "a")]
    assert recommendations.product_recommendations(purchases.where("false")).collect() == []
