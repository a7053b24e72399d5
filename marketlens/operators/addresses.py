"""Where persons lived when: dated versions of their address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import ShopTables


def person_address_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and address version, valid from its first purchase until the next version's.

    Every order brings its own customer record with an address.  Neighbouring records with
    the same postcode (leading zeros restored) and state are one version; the city's
    spelling plays no part.  Records never used for a dated order, or without person,
    postcode or state, say nothing about time and place and are left out.
    """
    times = (
        orders.where("order_purchase_timestamp IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.min("order_purchase_timestamp").alias("valid_from"))
    )
    prefix = F.col("customer_zip_code_prefix")
    records = (
        customers.dropna(subset=["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_state"])
        .dropDuplicates(["customer_id"])
        .withColumn("zip", F.when(F.length(prefix) < 5, F.lpad(prefix, 5, "0")).otherwise(prefix))
        .join(times, "customer_id")
    )
    in_time = Window.partitionBy("customer_unique_id").orderBy("valid_from", "customer_id")
    address = F.struct("zip", "customer_state")
    moves = records.withColumn("before", F.lag(address).over(in_time)).where(
        F.col("before").isNull() | (F.col("before") != address)
    )
    return moves.select(
        "customer_unique_id",
        F.row_number().over(in_time).alias("version"),
        "zip",
        "customer_state",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )


def run_person_address_history(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return person_address_history(t.customers(), t.orders())


PERSON_ADDRESS_HISTORY_SQL = """
WITH times AS (
    SELECT customer_id, min(order_purchase_timestamp) AS valid_from FROM shop_orders GROUP BY customer_id
), records AS (
    SELECT DISTINCT customer_id, customer_unique_id, customer_state, valid_from,
           repeat('0', greatest(0, 5 - length(customer_zip_code_prefix))) || customer_zip_code_prefix AS zip
    FROM shop_customers JOIN times USING (customer_id)
    WHERE valid_from IS NOT NULL AND customer_unique_id IS NOT NULL AND customer_state IS NOT NULL
      AND customer_zip_code_prefix IS NOT NULL
), moves AS (
    SELECT * FROM records
    WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY valid_from, customer_id)
    QUALIFY lag(zip || '/' || customer_state) OVER in_time IS DISTINCT FROM zip || '/' || customer_state
)
SELECT customer_unique_id, row_number() OVER in_time AS version, zip, customer_state, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM moves WINDOW in_time AS (PARTITION BY customer_unique_id ORDER BY valid_from, customer_id)
"""
