"""Person-level purchase history: repeat rate, cohorts, RFM, order sequences, places.

A person is a non-NULL ``customer_unique_id``.  Delivered orders are reduced to one
(person, order, purchase time) row each, so repeated rows never count twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.predicates import DELIVERED, is_delivered
from marketlens.functions.text import normalize_city
from marketlens.functions.timecols import as_date, days_between, lit_date, month_start
from marketlens.operators.churn import AS_OF, PERSON
from marketlens.operators.lines import distinct_lines
from marketlens.operators.ranking import rank_within_groups
from marketlens.sources.tables import ShopTables


def person_orders(
    customers: DataFrame, orders: DataFrame, status: str = DELIVERED, with_time: bool = True
) -> DataFrame:
    """Distinct (person, order_id, order_purchase_timestamp) of delivered orders."""
    delivered = orders.where(is_delivered(status))
    if with_time:
        delivered = delivered.where(F.col("order_purchase_timestamp").isNotNull())
    return (
        delivered.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(customers.select("customer_id", PERSON).distinct(), "customer_id")
        .where(F.col(PERSON).isNotNull())
        .select(PERSON, "order_id", "order_purchase_timestamp")
        .distinct()
    )


def repeat_purchase_rate(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Persons with a delivered order, those with two or more, and the rate."""
    per_person = (
        person_orders(customers, orders, with_time=False)
        .select(PERSON, "order_id")
        .distinct()
        .groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per_person.agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("long").alias("repeat_persons"),
    )
    return agg.select(
        "persons",
        F.coalesce("repeat_persons", F.lit(0)).cast("long").alias("repeat_persons"),
        F.when(F.col("persons") > 0, F.col("repeat_persons") / F.col("persons")).alias("repeat_rate"),
    )


def run_repeat_purchase_rate(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return repeat_purchase_rate(t.customers(), t.orders())


_PERSON_ORDERS_SQL = """
  SELECT DISTINCT c.customer_unique_id AS u, o.order_id, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH p AS ({_PERSON_ORDERS_SQL}),
n AS (SELECT u, count(DISTINCT order_id) AS n FROM p GROUP BY u)
SELECT count(*) AS persons, CAST(coalesce(sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeat_persons,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) / count(*) END AS repeat_rate
FROM n
"""


def _person_months(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (person, purchase month) with each person's first month.

    A person has at most one row per calendar month here, so the window that finds
    the first month is small even for the busiest person.
    """
    months = person_orders(customers, orders).select(
        PERSON, month_start("order_purchase_timestamp").alias("month")
    ).distinct()
    return months.withColumn("first_month", F.min("month").over(Window.partitionBy(PERSON)))


def monthly_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active persons per (first-purchase month, months since it)."""
    pm = _person_months(customers, orders)
    offset = F.months_between("month", "first_month").cast("int")
    return pm.groupBy(F.col("first_month").alias("cohort_month"), offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("persons")
    )


def run_monthly_cohort_retention(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return monthly_cohort_retention(t.customers(), t.orders())


_PERSON_MONTHS_SQL = f"""
  SELECT DISTINCT u, CAST(date_trunc('month', ts) AS DATE) AS month
  FROM ({_PERSON_ORDERS_SQL}) WHERE ts IS NOT NULL"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH m AS ({_PERSON_MONTHS_SQL}),
f AS (SELECT u, min(month) AS first_month FROM m GROUP BY u)
SELECT f.first_month AS cohort_month,
       CAST(date_diff('month', f.first_month, m.month) AS INTEGER) AS month_offset,
       count(*) AS persons
FROM m JOIN f ON m.u = f.u GROUP BY 1, 2
"""


def new_vs_returning_monthly(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month, first-time persons versus persons who bought before."""
    pm = _person_months(customers, orders)
    is_new = F.col("month") == F.col("first_month")
    return pm.groupBy("month").agg(
        F.sum(is_new.cast("int")).cast("long").alias("new_persons"),
        F.sum((~is_new).cast("int")).cast("long").alias("returning_persons"),
    )


def run_new_vs_returning_monthly(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return new_vs_returning_monthly(t.customers(), t.orders())


NEW_VS_RETURNING_MONTHLY_SQL = f"""
WITH m AS ({_PERSON_MONTHS_SQL}),
f AS (SELECT u, min(month) AS first_month FROM m GROUP BY u)
SELECT m.month, CAST(sum(CASE WHEN m.month = f.first_month THEN 1 ELSE 0 END) AS BIGINT) AS new_persons,
       CAST(sum(CASE WHEN m.month > f.first_month THEN 1 ELSE 0 END) AS BIGINT) AS returning_persons
FROM m JOIN f ON m.u = f.u GROUP BY m.month
"""


def customer_rfm(
    customers: DataFrame, orders: DataFrame, items: DataFrame, as_of: str | dt.date = AS_OF
) -> DataFrame:
    """Recency (days), frequency (orders) and money spent per person as of ``as_of``."""
    po = person_orders(customers, orders)
    spend = (
        distinct_lines(items)
        .groupBy("order_id")
        .agg(F.sum("price").alias("spend"))
    )
    per_order = po.groupBy(PERSON, "order_id").agg(F.max("order_purchase_timestamp").alias("ts"))
    return (
        per_order.join(spend, "order_id", "left")
        .groupBy(PERSON)
        .agg(
            F.datediff(lit_date(as_date(as_of)), F.to_date(F.max("ts"))).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("spend"), F.lit(0.0)).alias("monetary"),
        )
    )


def run_customer_rfm(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return customer_rfm(t.customers(), t.orders(), t.items())


CUSTOMER_RFM_SQL = f"""
WITH p AS (SELECT u, order_id, max(ts) AS ts FROM ({_PERSON_ORDERS_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2),
l AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, price FROM order_items),
s AS (SELECT order_id, sum(price) AS spend FROM l GROUP BY order_id)
SELECT p.u AS customer_unique_id,
       CAST(date_diff('day', CAST(max(p.ts) AS DATE), DATE '2018-08-29') AS INTEGER) AS recency_days,
       count(*) AS frequency, coalesce(sum(s.spend), 0) AS monetary
FROM p LEFT JOIN s ON p.order_id = s.order_id GROUP BY p.u
"""


def person_order_sequence(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each person's delivered orders in time order with days since the previous.

    Positions come from the skew-safe range sort, and the previous order is found
    by joining on (person, position - 1), a key that is unique per row.
    """
    per_order = (
        person_orders(customers, orders)
        .groupBy(PERSON, "order_id")
        .agg(F.min("order_purchase_timestamp").alias("order_purchase_timestamp"))
    )
    ranked = rank_within_groups(per_order, [PERSON], ["order_purchase_timestamp", "order_id"], "seq")
    ranked = ranked.withColumn("seq", F.col("seq").cast("int"))
    previous = ranked.select(
        PERSON, (F.col("seq") + 1).alias("seq"), F.col("order_purchase_timestamp").alias("_prev")
    )
    return ranked.join(previous, [PERSON, "seq"], "left").select(
        PERSON,
        "order_id",
        "order_purchase_timestamp",
        "seq",
        days_between("_prev", "order_purchase_timestamp").alias("days_since_previous"),
    )


def run_person_order_sequence(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return person_order_sequence(t.customers(), t.orders())


PERSON_ORDER_SEQUENCE_SQL = f"""
WITH p AS (SELECT u, order_id, min(ts) AS ts FROM ({_PERSON_ORDERS_SQL}) WHERE ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT u, order_id, ts, CAST(row_number() OVER (PARTITION BY u ORDER BY ts, order_id) AS INTEGER) AS seq,
             lag(ts) OVER (PARTITION BY u ORDER BY ts, order_id) AS prev FROM p)
SELECT u AS customer_unique_id, order_id, ts AS order_purchase_timestamp, seq,
       epoch_us(ts - prev) / 86400000000.0 AS days_since_previous
FROM s
"""


def city_name_normalized_counts(customers: DataFrame) -> DataFrame:
    """Records and distinct persons per (state, cleaned city).

    Records are first counted per raw spelling and person, so the Unicode clean-up
    (a vectorised pandas UDF) runs once per distinct spelling group, not per row.
    """
    raw = customers.groupBy("customer_state", "customer_city", PERSON).agg(
        F.count(F.lit(1)).alias("_records")
    )
    cleaned = raw.withColumn("city", normalize_city("customer_city"))
    return cleaned.groupBy("customer_state", "city").agg(
        F.sum("_records").cast("long").alias("records"), F.countDistinct(PERSON).alias("persons")
    )


def run_city_name_normalized_counts(spark, data_dir: str) -> DataFrame:
    return city_name_normalized_counts(ShopTables(spark, data_dir).customers())


CITY_NAME_NORMALIZED_COUNTS_SQL = r"""
WITH c AS (
  SELECT customer_state, customer_unique_id,
         nullif(trim(regexp_replace(lower(strip_accents(customer_city)), '\s+', ' ', 'g')), '') AS city
  FROM shop_customers)
SELECT customer_state, city, count(*) AS records, count(DISTINCT customer_unique_id) AS persons
FROM c GROUP BY 1, 2
"""


def approx_distinct_persons_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons per state (HyperLogLog++, relative error ``rsd``)."""
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct(PERSON, rsd).cast("double").alias("approx_persons")
    )


def run_approx_distinct_persons_by_state(spark, data_dir: str) -> DataFrame:
    return approx_distinct_persons_by_state(ShopTables(spark, data_dir).customers())
