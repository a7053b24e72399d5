"""Monthly scorecards that combine sales, delivery and review figures.

Each figure is aggregated on its own grain first (orders, lines, reviews), and the
per-group results, one row per group each, are joined at the end, so no join ever
multiplies detail rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timecols import month_start
from marketlens.operators.lines import delivered_order_facts, distinct_lines
from marketlens.operators.skew import hot_keys, lookup_join
from marketlens.sources.tables import ShopTables

REVIEW_KEY = ["review_id", "order_id", "review_score"]


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month of delivered orders: orders, late share, reviews
    with a score and their mean, and freight as a share of goods plus freight.

    Lines are summed per (seller, order) first, so one row per seller and order
    carries the order's month, lateness and money into a single aggregation.
    """
    facts = delivered_order_facts(orders).select(
        "order_id",
        month_start("order_purchase_timestamp").alias("month"),
        F.coalesce(
            (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double"),
            F.lit(0.0),
        ).alias("late"),
    )
    seller_orders = (
        distinct_lines(items)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(F.sum("price").alias("goods"), F.sum("freight_value").alias("freight"))
        .join(facts, "order_id")
    )
    keys = ["seller_id", "month"]
    delivery = seller_orders.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("late").alias("late_share"),
        F.sum("goods").alias("_goods"),
        F.sum("freight").alias("_freight"),
    )
    scored = (
        seller_orders.select(*keys, "order_id")
        .join(reviews.where(F.col("review_score").isNotNull()).select(*REVIEW_KEY).distinct(), "order_id")
        .select(*keys, *REVIEW_KEY)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"))
    )
    total = F.coalesce(F.col("_goods"), F.lit(0.0)) + F.coalesce(F.col("_freight"), F.lit(0.0))
    return delivery.join(scored, keys, "left").select(
        *keys,
        "orders",
        "late_share",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "avg_review_score",
        F.when(total != 0, F.coalesce(F.col("_freight"), F.lit(0.0)) / total).alias("freight_share"),
    )


def run_seller_delivery_scorecard(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return seller_delivery_scorecard(t.items(), t.orders(), t.reviews())


SELLER_DELIVERY_SCORECARD_SQL = """
WITH d AS (
  SELECT DISTINCT ON (order_id) order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL),
so AS (SELECT DISTINCT i.seller_id, i.order_id, d.month, d.late
       FROM order_items i JOIN d ON i.order_id = d.order_id WHERE i.seller_id IS NOT NULL),
a AS (SELECT seller_id, month, count(*) AS orders,
             avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share FROM so GROUP BY 1, 2),
r AS (SELECT seller_id, month, count(*) AS reviews, avg(review_score) AS avg_review_score FROM (
        SELECT DISTINCT so.seller_id, so.month, v.review_id, v.order_id, v.review_score
        FROM so JOIN order_reviews v ON so.order_id = v.order_id WHERE v.review_score IS NOT NULL)
      GROUP BY 1, 2),
l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
m AS (SELECT so.seller_id, so.month, sum(l.price) AS goods, sum(l.freight_value) AS freight
      FROM l JOIN so ON l.order_id = so.order_id AND l.seller_id = so.seller_id GROUP BY 1, 2)
SELECT a.seller_id, a.month, a.orders, a.late_share, coalesce(r.reviews, 0) AS reviews, r.avg_review_score,
       CASE WHEN coalesce(m.goods, 0) + coalesce(m.freight, 0) <> 0
            THEN coalesce(m.freight, 0) / (coalesce(m.goods, 0) + coalesce(m.freight, 0)) END AS freight_share
FROM a LEFT JOIN r ON a.seller_id = r.seller_id AND a.month = r.month
LEFT JOIN m ON a.seller_id = m.seller_id AND a.month = m.month
"""


def category_month_trends(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Per product category (NULL a group) and purchase month over all statuses:
    lines, orders, sales, and the mean score of the distinct reviews of those orders."""
    months = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    categorised = lookup_join(
        distinct_lines(items).select("order_id", "product_id", "price"),
        products.select("product_id", "product_category_name"),
        "product_id",
        hot=hot_keys(items, "product_id"),
    ).join(months, "order_id")
    keys = ["product_category_name", "month"]
    sales = categorised.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("price").alias("total_sales"),
    )
    scores = (
        categorised.select(*keys, "order_id").distinct()
        .join(reviews.where(F.col("review_score").isNotNull()).select(*REVIEW_KEY).distinct(), "order_id")
        .select(*keys, *REVIEW_KEY)
        .distinct()
        .groupBy(*keys)
        .agg(F.avg("review_score").alias("avg_review_score"))
    )
    cond = [sales[k].eqNullSafe(scores[k]) for k in keys]
    return sales.join(scores, cond[0] & cond[1], "left").select(
        *[sales[k] for k in keys], "lines", "orders", "total_sales", "avg_review_score"
    )


def run_category_month_trends(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return category_month_trends(t.items(), t.orders(), t.reviews(), t.products())


CATEGORY_MONTH_TRENDS_SQL = """
WITH mo AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
            FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
l AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
c AS (SELECT p.product_category_name, mo.month, l.order_id, l.price
      FROM l JOIN products p ON l.product_id = p.product_id JOIN mo ON l.order_id = mo.order_id),
s AS (SELECT product_category_name, month, count(*) AS lines, count(DISTINCT order_id) AS orders,
             sum(price) AS total_sales FROM c GROUP BY 1, 2),
r AS (SELECT product_category_name, month, avg(review_score) AS avg_review_score FROM (
        SELECT DISTINCT c.product_category_name, c.month, v.review_id, v.order_id, v.review_score
        FROM c JOIN order_reviews v ON c.order_id = v.order_id WHERE v.review_score IS NOT NULL)
      GROUP BY 1, 2)
SELECT s.product_category_name, s.month, s.lines, s.orders, s.total_sales, r.avg_review_score
FROM s LEFT JOIN r ON s.product_category_name IS NOT DISTINCT FROM r.product_category_name AND s.month = r.month
"""


def seller_cohort_retention(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Sellers active in each month after the month of their first delivered sale,
    per first-sale month (``month_offset`` 0 is the cohort size)."""
    months = delivered_order_facts(orders).select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    active = (
        items.where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
        .join(months, "order_id")
        .select("seller_id", "month")
        .distinct()
    )
    # One row per seller and month, so the window per seller is small.
    first = F.min("month").over(Window.partitionBy("seller_id"))
    offset = F.months_between("month", "cohort_month").cast("int")
    return (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("sellers"))
    )


def run_seller_cohort_retention(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return seller_cohort_retention(t.items(), t.orders())


SELLER_COHORT_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL),
a AS (SELECT DISTINCT i.seller_id, d.month FROM order_items i JOIN d ON i.order_id = d.order_id
      WHERE i.seller_id IS NOT NULL),
f AS (SELECT seller_id, min(month) AS cohort_month FROM a GROUP BY seller_id)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS sellers
FROM a JOIN f ON a.seller_id = f.seller_id GROUP BY 1, 2
"""


def review_sentiment_drift(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Per category (NULL a group) and purchase month: distinct reviews with a score
    and a non-blank comment, and the share of them scored 1 or 2."""
    months = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", month_start("order_purchase_timestamp").alias("month"))
        .distinct()
    )
    order_categories = (
        lookup_join(
            items.select("order_id", "product_id"),
            products.select("product_id", "product_category_name"),
            "product_id",
            hot=hot_keys(items, "product_id"),
        )
        .select("order_id", "product_category_name")
        .distinct()
    )
    commented = (
        reviews.where(
            F.col("review_score").isNotNull()
            & (F.regexp_replace("review_comment_message", r"^\s+|\s+\z", "") != "")
        )
        .select(*REVIEW_KEY)
        .distinct()
    )
    tuples = (
        commented.join(order_categories, "order_id")
        .join(months, "order_id")
        .select("product_category_name", "month", *REVIEW_KEY)
        .distinct()
    )
    return tuples.groupBy("product_category_name", "month").agg(
        F.count(F.lit(1)).alias("commented_reviews"),
        F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share"),
    )


def run_review_sentiment_drift(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return review_sentiment_drift(t.items(), t.orders(), t.reviews(), t.products())


REVIEW_SENTIMENT_DRIFT_SQL = r"""
WITH mo AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
            FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
oc AS (SELECT DISTINCT i.order_id, p.product_category_name
       FROM order_items i JOIN products p ON i.product_id = p.product_id),
r AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews
      WHERE review_score IS NOT NULL
        AND regexp_replace(review_comment_message, '^\s+|\s+$', '', 'g') <> ''),
t AS (SELECT DISTINCT oc.product_category_name, mo.month, r.review_id, r.order_id, r.review_score
      FROM r JOIN oc ON r.order_id = oc.order_id JOIN mo ON r.order_id = mo.order_id)
SELECT product_category_name, month, count(*) AS commented_reviews,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM t GROUP BY 1, 2
"""
