"""Declared schemas of the marketplace tables.

Columns bind by position, so the order of the fields matters.  Every field is
nullable: nothing is checked upstream.  Times are naive wall-clock timestamps
(``timestamp_ntz``), so no session time zone can shift them.
"""

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", _S),
    ("customer_unique_id", _S),
    ("customer_zip_code_prefix", _S),
    ("customer_city", _S),
    ("customer_state", _S),
)

ORDERS = _schema(
    ("order_id", _S),
    ("customer_id", _S),
    ("order_status", _S),
    ("order_purchase_timestamp", _TS),
    ("order_approved_at", _TS),
    ("order_delivered_carrier_date", _TS),
    ("order_delivered_customer_date", _TS),
    ("order_estimated_delivery_date", _TS),
)

ORDER_ITEMS = _schema(
    ("order_id", _S),
    ("order_item_id", _S),
    ("product_id", _S),
    ("seller_id", _S),
    ("shipping_limit_date", _TS),
    ("price", _D),
    ("freight_value", _D),
)

REVIEWS = _schema(
    ("review_id", _S),
    ("order_id", _S),
    ("review_score", _I),
    ("review_comment_title", _S),
    ("review_comment_message", _S),
    ("review_creation_date", _TS),
    ("review_answer_timestamp", _TS),
)

# The measure names keep the source files' spelling ("lenght").
PRODUCTS = _schema(
    ("product_id", _S),
    ("product_category_name", _S),
    ("product_name_lenght", _I),
    ("product_description_lenght", _I),
    ("product_photos_qty", _I),
    ("product_weight_g", _I),
    ("product_length_cm", _I),
    ("product_height_cm", _I),
    ("product_width_cm", _I),
)

CATEGORY_NAMES = _schema(
    ("product_category_name", _S),
    ("product_category_name_english", _S),
)

ORDER_PAYMENTS = _schema(
    ("payment_id", T.LongType()),
    ("order_id", _S),
    ("payment_type", _S),
    ("installments", _I),
    ("value", _D),
)

SELLER_PAYOUTS = _schema(
    ("payout_id", T.LongType()),
    ("seller_id", _S),
    ("order_id", _S),
    ("amount", _D),
    ("paid_at", _TS),
)

SELLERS = _schema(
    ("record_id", T.LongType()),
    ("seller_id", _S),
    ("seller_state", _S),
    ("seller_zip", _S),
)

ZIP_POINTS = _schema(
    ("point_id", T.LongType()),
    ("zip_prefix", _S),
    ("latitude", _D),
    ("longitude", _D),
)

REVIEW_EXPORT_LINES = _schema(
    ("file_name", _S),
    ("line_no", T.LongType()),
    ("line", _S),
)

# Table name on disk -> declared schema.
TABLES: dict[str, T.StructType] = {
    "shop_customers": CUSTOMERS,
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": REVIEWS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "order_payments": ORDER_PAYMENTS,
    "seller_payouts": SELLER_PAYOUTS,
    "sellers": SELLERS,
    "zip_points": ZIP_POINTS,
    "review_export_lines": REVIEW_EXPORT_LINES,
}

SALES_KEYS = ["order_id", "product_id", "seller_id", "customer_id", "order_status"]
REVIEW_SCORE_KEYS = ["order_id", "seller_id", "product_id", "review_id", "product_category_name"]
