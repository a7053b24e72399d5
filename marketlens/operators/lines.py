"""Shared reductions of the order exports.

The exports repeat rows.  Analyses that count *lines* or *orders* first reduce
the input to one row per key; Spark plans each reduction as a partial aggregation,
so repeated rows collapse on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.predicates import DELIVERED, is_completed_delivery

LINE_KEY = ["order_id", "order_item_id"]


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id); rows sharing that key are copies."""
    return items.dropDuplicates(LINE_KEY)


def purchase_times(orders: DataFrame) -> DataFrame:
    """One row per order_id with ``purchased``, its earliest known purchase time."""
    return orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchased"))


def delivered_order_facts(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """One row per order with a delivered row that has purchase and delivery times.

    Columns: order_id, customer_id, order_purchase_timestamp,
    order_delivered_customer_date, order_estimated_delivery_date.
    """
    return (
        orders.where(is_completed_delivery(status))
        .select(
            "order_id",
            "customer_id",
            "order_purchase_timestamp",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        )
        .dropDuplicates(["order_id"])
    )


def is_late(delivered: str = "order_delivered_customer_date",
            estimated: str = "order_estimated_delivery_date"):
    """Delivered after the estimated date; NULL when either is NULL."""
    return F.col(delivered) > F.col(estimated)
