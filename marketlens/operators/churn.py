"""Customer churn and retention from the last delivered purchase of each person.

A *person* is a ``customer_unique_id``; one person may own several customer records
(one per order).  Orders are reduced to one latest purchase per customer record
before they meet the customer table, and joins and groupings are keyed by the
customer record wherever possible: a person with very many records is then only
ever met by partial aggregations, never gathered by a join or a window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.predicates import DELIVERED, is_delivered
from marketlens.functions.timecols import as_date, lit_date, lit_ntz, month_start
from marketlens.operators.skew import hot_keys, lookup_join
from marketlens.sources.tables import ShopTables

PERSON = "customer_unique_id"
AS_OF = dt.date(2018, 8, 29)
LOOKBACK_DAYS = 30


def churn_cutoff(as_of: str | dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> dt.date:
    """The as-of date less the lookback; purchases strictly before it churn."""
    return as_date(as_of) - dt.timedelta(days=lookback_days)


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Orders whose status equals ``status`` exactly; all columns, repeats kept."""
    return orders.where(is_delivered(status))


def run_delivered_orders(spark, data_dir: str) -> DataFrame:
    return delivered_orders(ShopTables(spark, data_dir).orders())


DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"


def _latest_per_record(orders: DataFrame, status: str) -> DataFrame:
    """Latest delivered purchase per customer record (aggregated below the join)."""
    return (
        delivered_orders(orders, status)
        .groupBy("customer_id")
        .agg(F.max("order_purchase_timestamp").alias("last_purchase_date"))
    )


def last_purchase_per_person(
    orders: DataFrame, customers: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Latest delivered purchase time per person; NULL person is a group of its own."""
    per_record = _latest_per_record(orders, status)
    return (
        per_record.join(customers.select("customer_id", PERSON), "customer_id")
        .groupBy(PERSON)
        .agg(F.max("last_purchase_date").alias("last_purchase_date"))
    )


def run_last_purchase_per_person(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return last_purchase_per_person(t.orders(), t.customers())


LAST_PURCHASE_PER_PERSON_SQL = """
SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_date
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_unique_id
"""


def churn_flag(last_purchase: str | Column, cutoff: dt.date) -> Column:
    """1 when the last purchase is strictly before the cutoff, else 0 (NULL gives 0)."""
    col = F.col(last_purchase) if isinstance(last_purchase, str) else last_purchase
    return F.coalesce((col < lit_ntz(cutoff)).cast("int"), F.lit(0))


def status_label(flag: str | Column) -> Column:
    """'churned' for flag 1, 'retained' for anything else."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return F.when(col == 1, F.lit("churned")).otherwise(F.lit("retained"))


def customer_churn_status(
    customers: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    status: str = DELIVERED,
) -> DataFrame:
    """Each customer record with its person's last delivered purchase and churn flag.

    The per-person side has one row per person; a person with very many records is
    salted over several join tasks.
    """
    cutoff = churn_cutoff(as_of, lookback_days)
    last = last_purchase_per_person(orders, customers, status).where(F.col(PERSON).isNotNull())
    records = customers.select("customer_id", PERSON)
    return (
        lookup_join(records, last, PERSON, "left", hot=hot_keys(customers, PERSON))
        .select(
            "customer_id",
            PERSON,
            "last_purchase_date",
            churn_flag("last_purchase_date", cutoff).alias("churned"),
        )
    )


def run_customer_churn_status(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return customer_churn_status(t.customers(), t.orders())


CUSTOMER_CHURN_STATUS_SQL = """
WITH last AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT c.customer_id, c.customer_unique_id, l.last_purchase_date,
       CASE WHEN l.last_purchase_date < TIMESTAMP '2018-07-30 00:00:00' THEN 1 ELSE 0 END AS churned
FROM shop_customers c LEFT JOIN last l ON c.customer_unique_id = l.customer_unique_id
"""


def person_records(customers: DataFrame, orders: DataFrame, status: str, *extra: str) -> DataFrame:
    """Per person (and ``extra`` columns): customer records and last delivered purchase.

    Orders are first reduced to one latest purchase per customer record; every
    customer row then picks up its record's latest purchase in one left join, so
    the customer table is read once.  Grouping by person is a partial aggregation,
    so a person with very many records never reaches one task whole.
    """
    records = customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON, *extra)
    joined = records.join(_latest_per_record(orders, status), "customer_id", "left")
    return joined.groupBy(PERSON, *extra).agg(
        F.count(F.lit(1)).alias("records"), F.max("last_purchase_date").alias("last_purchase_date")
    )


def churn_summary(
    customers: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    status: str = DELIVERED,
) -> DataFrame:
    """Customer records per churn status (``customer_count``, ``status``).

    A record takes its person's status: 'churned' when the person's last delivered
    purchase is strictly before ``as_of - lookback_days``, else 'retained' (also when
    the person has no delivered purchase).  Records without a person are not counted;
    a status without records has no row.
    """
    cutoff = churn_cutoff(as_of, lookback_days)
    per_person = person_records(customers, orders, status)
    return (
        per_person.groupBy(status_label(churn_flag("last_purchase_date", cutoff)).alias("status"))
        .agg(F.sum("records").cast("long").alias("customer_count"))
        .select("customer_count", "status")
    )


def run_churn_summary_rows(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return churn_summary(t.customers(), t.orders())


CHURN_SUMMARY_SQL = """
WITH last AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_seen
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT count(c.customer_unique_id) AS customer_count,
       CASE WHEN l.last_seen < TIMESTAMP '2018-07-30 00:00:00' THEN 'churned' ELSE 'retained' END AS status
FROM shop_customers c LEFT JOIN last l ON c.customer_unique_id = l.customer_unique_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY 2
"""


def churn_by_state(
    customers: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    status: str = DELIVERED,
) -> DataFrame:
    """Customer records per (customer_state, status), statuses as in ``churn_summary``."""
    cutoff = churn_cutoff(as_of, lookback_days)
    per_state = person_records(customers, orders, status, "customer_state")
    # A person's rows here are one per state they used, so this window is small.
    person_last = F.max("last_purchase_date").over(Window.partitionBy(PERSON))
    labelled = per_state.select(
        "customer_state", "records", status_label(churn_flag(person_last, cutoff)).alias("status")
    )
    return labelled.groupBy("customer_state", "status").agg(
        F.sum("records").cast("long").alias("customer_count")
    )


def run_churn_by_state(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return churn_by_state(t.customers(), t.orders())


CHURN_BY_STATE_SQL = """
WITH last AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_seen
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY 1)
SELECT c.customer_state,
       CASE WHEN l.last_seen < TIMESTAMP '2018-07-30 00:00:00' THEN 'churned' ELSE 'retained' END AS status,
       count(*) AS customer_count
FROM shop_customers c LEFT JOIN last l ON c.customer_unique_id = l.customer_unique_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY 1, 2
"""


def churn_rate_by_person(
    customers: DataFrame,
    orders: DataFrame,
    as_of: str | dt.date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    status: str = DELIVERED,
) -> DataFrame:
    """Distinct persons per status ('churned', 'retained', 'never_delivered') and share."""
    cutoff = churn_cutoff(as_of, lookback_days)
    persons = customers.where(F.col(PERSON).isNotNull()).select(PERSON).distinct()
    last = last_purchase_per_person(orders, customers, status)
    label = (
        F.when(F.col("last_purchase_date").isNull(), F.lit("never_delivered"))
        .when(F.col("last_purchase_date") < lit_ntz(cutoff), F.lit("churned"))
        .otherwise(F.lit("retained"))
    )
    counts = (
        persons.join(last, PERSON, "left")
        .groupBy(label.alias("status"))
        .agg(F.count(F.lit(1)).alias("person_count"))
    )
    # At most three rows, so a window over all of them is cheap.
    total = F.sum("person_count").over(Window.partitionBy(F.lit(0)))
    return counts.select("status", "person_count", (F.col("person_count") / total).alias("share"))


def run_churn_rate_by_person(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return churn_rate_by_person(t.customers(), t.orders())


CHURN_RATE_BY_PERSON_SQL = """
WITH persons AS (SELECT DISTINCT customer_unique_id FROM shop_customers WHERE customer_unique_id IS NOT NULL),
last AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_seen
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY 1),
s AS (
  SELECT CASE WHEN l.last_seen IS NULL THEN 'never_delivered'
              WHEN l.last_seen < TIMESTAMP '2018-07-30 00:00:00' THEN 'churned' ELSE 'retained' END AS status
  FROM persons p LEFT JOIN last l ON p.customer_unique_id = l.customer_unique_id)
SELECT status, count(*) AS person_count, count(*) / sum(count(*)) OVER () AS share
FROM s GROUP BY status
"""


def _person_purchases(customers: DataFrame, orders: DataFrame, status: str) -> DataFrame:
    """Distinct (person, purchase time) of delivered orders with a time and a person."""
    times = (
        delivered_orders(orders, status)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", F.col("order_purchase_timestamp").alias("ts"))
        .distinct()
    )
    return (
        times.join(customers.select("customer_id", PERSON), "customer_id")
        .where(F.col(PERSON).isNotNull())
        .select(PERSON, "ts")
        .distinct()
    )


def churn_as_of_sweep(
    customers: DataFrame,
    orders: DataFrame,
    start: str | dt.date = "2017-01-01",
    end: str | dt.date = "2018-10-01",
    lookback_days: int = LOOKBACK_DAYS,
    status: str = DELIVERED,
) -> DataFrame:
    """Churned and active persons at each month start from ``start`` to ``end``.

    At date d a person counts when they have a delivered purchase before d; they are
    active when one falls in [d - lookback, d), else churned.  Rather than replaying
    the history once per date, each purchase is sent to the few month starts whose
    lookback window holds it, and each person's first purchase to the
    first date that counts them; a running sum over the dates finishes the job.
    """
    spark = orders.sparkSession
    start_d, end_d = as_date(start), as_date(end)
    calendar = spark.range(1).select(
        F.explode(
            F.sequence(lit_date(start_d), lit_date(end_d), F.expr("INTERVAL 1 MONTH"))
        ).alias("as_of")
    )
    purchases = _person_purchases(customers, orders, status)

    month = month_start("ts")
    # A purchase is inside the lookback window of the month starts that follow it
    # within ``lookback_days``; months are at least 28 days long.
    span = lookback_days // 28 + 2
    candidates = F.array(*[F.add_months(month, k) for k in range(1, span + 1)])
    active = (
        purchases.select(PERSON, "ts", F.explode(candidates).alias("as_of"))
        .where(
            (F.col("as_of") >= lit_date(start_d))
            & (F.col("as_of") <= lit_date(end_d))
            & (F.col("ts") < F.col("as_of").cast("timestamp_ntz"))
            & (F.col("ts") >= F.date_sub("as_of", lookback_days).cast("timestamp_ntz"))
        )
        .groupBy("as_of")
        .agg(F.countDistinct(PERSON).alias("active_persons"))
    )
    newly = (
        purchases.groupBy(PERSON)
        .agg(F.min("ts").alias("first_ts"))
        .select(F.greatest(F.add_months(month_start("first_ts"), 1), lit_date(start_d)).alias("as_of"))
        .groupBy("as_of")
        .agg(F.count(F.lit(1)).alias("new_persons"))
    )
    # The calendar holds one row per month start, so this window is tiny.
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(newly, "as_of", "left")
        .join(active, "as_of", "left")
        .select(
            "as_of",
            F.sum(F.coalesce("new_persons", F.lit(0))).over(running).alias("counted"),
            F.coalesce("active_persons", F.lit(0)).alias("active_persons"),
        )
        .select(
            "as_of",
            (F.col("counted") - F.col("active_persons")).cast("long").alias("churned_persons"),
            F.col("active_persons").cast("long").alias("active_persons"),
        )
    )


def run_churn_as_of_sweep(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return churn_as_of_sweep(t.customers(), t.orders())


CHURN_AS_OF_SWEEP_SQL = """
WITH d AS (
  SELECT CAST(x AS DATE) AS as_of
  FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2018-10-01', INTERVAL 1 MONTH) t(x)),
p AS (
  SELECT DISTINCT c.customer_unique_id AS u, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND c.customer_unique_id IS NOT NULL),
l AS (
  SELECT d.as_of, p.u, max(p.ts) AS last_seen
  FROM d JOIN p ON p.ts < CAST(d.as_of AS TIMESTAMP) GROUP BY 1, 2)
SELECT d.as_of,
       count(l.u) FILTER (WHERE l.last_seen < CAST(d.as_of AS TIMESTAMP) - INTERVAL 30 DAY) AS churned_persons,
       count(l.u) FILTER (WHERE l.last_seen >= CAST(d.as_of AS TIMESTAMP) - INTERVAL 30 DAY) AS active_persons
FROM d LEFT JOIN l ON d.as_of = l.as_of
GROUP BY d.as_of
"""
