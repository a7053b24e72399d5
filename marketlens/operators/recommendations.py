"""Products to recommend to buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timecols import lit_ntz
from marketlens.operators.lines import purchase_times
from marketlens.session import cut_lineage
from marketlens.sources.tables import ShopTables

LEARN_BEFORE = dt.date(2018, 6, 1)


def first_purchases(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per person and product bought, with the time of the first purchase."""
    persons = customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id").distinct()
    lines = items.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
    return (
        orders.select("order_id", "customer_id")
        .distinct()
        .join(purchase_times(orders).where("purchased IS NOT NULL"), "order_id")
        .join(lines, "order_id")
        .join(persons, "customer_id")
        .groupBy("customer_unique_id", "product_id")
        .agg(F.min("purchased").alias("purchased"))
    )


def product_recommendations(purchases: DataFrame, before: dt.date = LEARN_BEFORE, count: int = 5) -> DataFrame:
    """For every earlier buyer the ``count`` products with the most buyers that they have not bought.

    Most persons buy once, which tells little about their taste, so products rank by their
    number of different buyers (ties by product_id).  Somebody who bought ``n`` products
    finds theirs among the first ``n + count``; the longest such list is all that is ranked.
    """
    earlier = cut_lineage(
        purchases.where(F.col("purchased") < lit_ntz(before)).select("customer_unique_id", "product_id")
    )
    most = earlier.groupBy("customer_unique_id").count().agg(F.max("count")).first()[0] or 0
    best = [F.desc("buyers"), F.asc("product_id")]
    top = earlier.groupBy("product_id").agg(F.count("*").alias("buyers")).orderBy(*best).limit(most + count)
    top = cut_lineage(top.select("product_id", F.row_number().over(Window.orderBy(*best)).alias("place")))
    bought = (
        earlier.join(top, "product_id", "left")
        .groupBy("customer_unique_id")
        .agg(F.collect_list("place").alias("places"))
    )
    open_places = F.array_except(F.sequence(F.lit(1), F.size("places") + count), F.col("places"))
    return (
        bought.select("customer_unique_id", F.posexplode(F.slice(open_places, 1, count)).alias("before", "place"))
        .join(top, "place")
        .select("customer_unique_id", (F.col("before") + 1).alias("rank"), "product_id")
    )


def run_product_recommendations(spark, data_dir: str) -> DataFrame:
    """Five products for everyone who bought before June 2018."""
    t = ShopTables(spark, data_dir)
    return product_recommendations(first_purchases(t.customers(), t.orders(), t.items()))


PRODUCT_RECOMMENDATIONS_SQL = """
WITH persons AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL
), times AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchased FROM shop_orders GROUP BY order_id
), earlier AS (
    SELECT DISTINCT customer_unique_id, product_id
    FROM shop_orders JOIN persons USING (customer_id) JOIN times USING (order_id) JOIN order_items USING (order_id)
    WHERE purchased < TIMESTAMP '2018-06-01' AND product_id IS NOT NULL
), top AS (
    SELECT product_id, count(*) AS buyers FROM earlier GROUP BY product_id ORDER BY buyers DESC, product_id LIMIT 200
)
SELECT customer_unique_id, row_number() OVER best AS rank, product_id
FROM (SELECT DISTINCT customer_unique_id FROM earlier) CROSS JOIN top ANTI JOIN earlier USING (customer_unique_id, product_id)
WINDOW best AS (PARTITION BY customer_unique_id ORDER BY buyers DESC, product_id) QUALIFY rank <= 5
"""
