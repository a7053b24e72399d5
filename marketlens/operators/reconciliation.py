"""Money checks: what was sold against what buyers paid and what sellers received."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timecols import month_start
from marketlens.operators.lines import distinct_lines, purchase_times
from marketlens.sources.tables import ShopTables


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0.0)).alias(column)


def order_payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: goods, freight, payments, the amount paid and its difference from goods plus freight.

    A negative difference means underpaid.  Orders known from one table only are kept, with
    zeros for the other; repeated lines and payments count once.
    """
    # Partitioned by order first, so that dropping copies, adding up and joining share one shuffle.
    lines = items.where("order_id IS NOT NULL").select("order_id", "order_item_id", "price", "freight_value")
    sold = (
        distinct_lines(lines.repartition("order_id"))
        .groupBy("order_id")
        .agg(F.sum("price").alias("goods"), F.sum("freight_value").alias("freight"))
    )
    paid = (
        payments.where("order_id IS NOT NULL")
        .select("order_id", "payment_id", "value")
        .repartition("order_id")
        .dropDuplicates(["order_id", "payment_id"])
        .groupBy("order_id")
        .agg(F.count("*").alias("payments"), F.sum("value").alias("paid"))
    )
    amounts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("goods", "freight", "paid")]
    return sold.join(paid, "order_id", "full").select(
        "order_id", *amounts[:2], F.coalesce("payments", F.lit(0)).alias("payments"), amounts[2]
    ).withColumn("difference", F.round(F.col("paid") - F.col("goods") - F.col("freight"), 2))


def run_order_payment_reconciliation(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return order_payment_reconciliation(t.items(), t.payments())


ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH sold AS (
    SELECT order_id, sum(price) AS goods, sum(freight_value) AS freight
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY order_id
), received AS (
    SELECT order_id, count(*) AS payments, sum(value) AS paid
    FROM (SELECT DISTINCT ON (payment_id) * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, coalesce(goods, 0) AS goods, coalesce(freight, 0) AS freight, coalesce(payments, 0) AS payments,
       coalesce(paid, 0) AS paid,
       round(coalesce(paid, 0) - coalesce(goods, 0) - coalesce(freight, 0), 2) AS difference
FROM sold FULL JOIN received USING (order_id)
"""


def seller_payout_reconciliation(
    items: DataFrame, orders: DataFrame, payments: DataFrame, payouts: DataFrame
) -> DataFrame:
    """Per seller and purchase month: goods, freight, the part no buyer paid for, payouts, and the difference.

    Payouts belong to the month in which their order was bought, so late transfers and
    reversals meet the sales they are for.  The month is NULL where the order or its time
    is unknown.  Lines and payouts become entries of one ledger, which is added up once; a
    seller with many lines is summed before the shuffle.
    """
    months = purchase_times(orders).select("order_id", month_start("purchased").alias("month"))
    paid_orders = payments.select("order_id").distinct().withColumn("collected", F.lit(True))
    value = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    sales = distinct_lines(items).join(paid_orders, "order_id", "left").select(
        "order_id",
        "seller_id",
        F.col("price").alias("goods"),
        F.col("freight_value").alias("freight"),
        F.when(F.col("collected").isNull(), value).alias("uncollected"),
    )
    transfers = payouts.dropDuplicates(["payout_id"]).select("order_id", "seller_id", F.col("amount").alias("paid_out"))
    ledger = sales.unionByName(transfers, allowMissingColumns=True).join(months, "order_id", "left")
    return (
        ledger.groupBy("seller_id", "month")
        .agg(*map(_total, ["goods", "freight", "uncollected", "paid_out"]))
        .withColumn("difference", F.round(F.col("paid_out") - F.col("goods") - F.col("freight"), 2))
    )


def run_seller_payout_reconciliation(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return seller_payout_reconciliation(t.items(), t.orders(), t.payments(), t.payouts())


SELLER_PAYOUT_RECONCILIATION_SQL = """
WITH months AS (
    SELECT order_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS month
    FROM shop_orders GROUP BY order_id
), ledger AS (
    SELECT order_id, seller_id, price AS goods, freight_value AS freight,
           CASE WHEN order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)
                THEN coalesce(price, 0) + coalesce(freight_value, 0) END AS uncollected, NULL AS paid_out
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items)
    UNION ALL
    SELECT order_id, seller_id, NULL, NULL, NULL, amount
    FROM (SELECT DISTINCT ON (payout_id) * FROM seller_payouts)
)
SELECT seller_id, month, coalesce(sum(goods), 0) AS goods, coalesce(sum(freight), 0) AS freight,
       coalesce(sum(uncollected), 0) AS uncollected, coalesce(sum(paid_out), 0) AS paid_out,
       round(coalesce(sum(paid_out), 0) - coalesce(sum(goods), 0) - coalesce(sum(freight), 0), 2) AS difference
FROM ledger LEFT JOIN months USING (order_id) GROUP BY seller_id, month
"""
