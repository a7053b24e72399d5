"""Row predicates on the orders export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status that marks a completed order, compared exactly (case and spaces matter).
DELIVERED = "delivered"
CANCELED = "canceled"

# Every status the order system writes.
KNOWN_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


def is_delivered(status: str = DELIVERED) -> Column:
    """True for rows whose ``order_status`` equals ``status`` exactly; NULL never."""
    return F.col("order_status") == F.lit(status)


def is_completed_delivery(status: str = DELIVERED) -> Column:
    """A delivered row with both purchase and customer delivery times present."""
    return (
        is_delivered(status)
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
