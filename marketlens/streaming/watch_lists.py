"""Lists of orders that need attention, kept current while order and payment rows stream in.

Rows may arrive in any order and very late, so each job keeps the facts that decide about an
order, its earliest times and what has happened to it, in a keyed table that every micro-batch
updates.  All facts are minima, maxima and flags: neither repeated rows nor the order of arrival
change them.  The list is read from the table, against the newest purchase seen so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.functions.predicates import CANCELED, DELIVERED
from marketlens.session import run_folder
from marketlens.streaming.io import UpsertLog, run_to_end, start_update, table_stream


def _ever(condition: str) -> Column:
    return F.coalesce(F.bool_or(F.expr(condition)), F.lit(False))


def payment_facts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order of both streams: purchased_at, newest purchase time, and whether it is settled (paid or cancelled)."""
    events = orders.select("order_id", F.col("order_purchase_timestamp").alias("time"), (F.col("order_status") == CANCELED).alias("settled"))
    paid = payments.select("order_id", F.lit(None).cast("timestamp_ntz").alias("time"), F.lit(True).alias("settled"))
    return events.union(paid).where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.min("time").alias("purchased_at"), F.max("time").alias("newest"), _ever("settled").alias("settled")
    )


def unpaid_orders(facts: DataFrame, hours: int = 72) -> DataFrame:
    """Orders neither paid nor cancelled ``hours`` after purchase: order_id and purchased_at."""
    clock = facts.agg(F.max("newest").alias("now"))
    overdue = F.col("purchased_at") <= F.col("now") - F.expr(f"INTERVAL '{hours}' HOUR")
    return facts.where("NOT settled").join(F.broadcast(clock), overdue).select("order_id", "purchased_at")  # one row


def start_unpaid_orders(orders: DataFrame, payments: DataFrame, table: UpsertLog, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    return start_update(payment_facts(orders, payments), table.sink(), checkpoint, trigger_once, "unpaid_orders")


def run_stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and payments to their end and return the orders unpaid for three days."""
    folder = run_folder(spark, "stream_unpaid")
    table = UpsertLog(f"{folder}/table", ["order_id"])
    orders = table_stream(spark, data_dir, "shop_orders", schemas.ORDERS)
    payments = table_stream(spark, data_dir, "order_payments", schemas.ORDER_PAYMENTS)
    run_to_end(start_unpaid_orders(orders, payments, table, f"{folder}/checkpoint"))
    return unpaid_orders(table.current(spark))


STREAM_UNPAID_ORDERS_SQL = """
SELECT order_id, min(order_purchase_timestamp) AS purchased_at
FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)
GROUP BY order_id
HAVING NOT coalesce(bool_or(order_status = 'canceled'), false)
   AND min(order_purchase_timestamp) <= (SELECT max(order_purchase_timestamp) FROM shop_orders) - INTERVAL 72 HOUR
"""

STEPS = {"purchased": "order_purchase_timestamp", "approved": "order_approved_at", "shipped": "order_delivered_carrier_date"}
CLOSED = f"order_delivered_customer_date IS NOT NULL OR order_status IN ('{DELIVERED}', '{CANCELED}', 'unavailable')"


def progress_facts(orders: DataFrame) -> DataFrame:
    """Per order: the earliest time of each step, the newest purchase time, and whether it is closed."""
    return orders.where("order_id IS NOT NULL").groupBy("order_id").agg(
        *[F.min(column).alias(step) for step, column in STEPS.items()],
        F.max("order_purchase_timestamp").alias("newest"),
        _ever(CLOSED).alias("closed"),
    )


def stuck_orders(facts: DataFrame, hours: int = 720) -> DataFrame:
    """Open orders whose last step lies more than ``hours`` back: order_id, last_step and since."""
    clock = facts.agg(F.max("newest").alias("now"))
    last = F.coalesce(*[F.when(F.col(step).isNotNull(), F.struct(F.lit(step).alias("last_step"), F.col(step).alias("since"))) for step in reversed(STEPS)])
    stale = F.col("last.since") < F.col("now") - F.expr(f"INTERVAL '{hours}' HOUR")
    waiting = facts.where("NOT closed").select("order_id", last.alias("last"))
    return waiting.join(F.broadcast(clock), stale).select("order_id", "last.last_step", "last.since")  # one row


def start_stuck_orders(orders: DataFrame, table: UpsertLog, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    return start_update(progress_facts(orders), table.sink(), checkpoint, trigger_once, "stuck_orders")


def run_stream_stuck_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders to their end and return open orders without progress for 30 days."""
    folder = run_folder(spark, "stream_stuck")
    table = UpsertLog(f"{folder}/table", ["order_id"])
    run_to_end(start_stuck_orders(table_stream(spark, data_dir, "shop_orders", schemas.ORDERS), table, f"{folder}/checkpoint"))
    return stuck_orders(table.current(spark))


STREAM_STUCK_ORDERS_SQL = """
WITH facts AS (
    SELECT order_id, min(order_purchase_timestamp) AS purchased, min(order_approved_at) AS approved,
           min(order_delivered_carrier_date) AS shipped,
           coalesce(bool_or(order_delivered_customer_date IS NOT NULL
                            OR order_status IN ('delivered', 'canceled', 'unavailable')), false) AS closed
    FROM shop_orders GROUP BY order_id
)
SELECT order_id, CASE WHEN shipped IS NOT NULL THEN 'shipped' WHEN approved IS NOT NULL THEN 'approved' ELSE 'purchased' END AS last_step,
       coalesce(shipped, approved, purchased) AS since
FROM facts
WHERE NOT closed AND since < (SELECT max(order_purchase_timestamp) FROM shop_orders) - INTERVAL 720 HOUR
"""
