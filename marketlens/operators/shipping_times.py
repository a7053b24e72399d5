"""How long orders take: survival of open orders, and delivery by distance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.predicates import is_completed_delivery
from marketlens.functions.timecols import days_between, lit_ntz
from marketlens.operators.churn import AS_OF
from marketlens.operators.lines import distinct_lines
from marketlens.sources.tables import ShopTables

EARTH_RADIUS_KM = 6371.0


def delivery_survival_curve(orders: DataFrame, customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Per customer state and age in days, the chance that an order is still on its way.

    A Kaplan-Meier estimate: orders still open at ``as_of`` count as at risk up to their present
    age, so slow deliveries aren't missed.  Cancelled and unavailable orders that were never
    delivered are left out.
    """
    delivered = F.min("order_delivered_customer_date").alias("delivered_at")
    given_up = F.coalesce(F.bool_or(F.col("order_status").isin("canceled", "unavailable")), F.lit(False)).alias("given_up")
    known = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("bought_at"), delivered, given_up)
    done = F.coalesce(F.col("delivered_at") < lit_ntz(as_of), F.lit(False))
    age = F.floor(days_between("bought_at", F.when(done, F.col("delivered_at")).otherwise(lit_ntz(as_of)))).cast("int")
    aged = (
        known.where(F.col("bought_at") < lit_ntz(as_of))
        .where((done & (F.col("delivered_at") >= F.col("bought_at"))) | (~done & ~F.col("given_up")))
        .select("order_id", age.alias("days"), done.cast("long").alias("delivered"))
    )
    records = customers.where("customer_state IS NOT NULL").select("customer_id", "customer_state").distinct()
    states = orders.select("order_id", "customer_id").distinct().join(records, "customer_id").select("order_id", "customer_state").distinct()
    ages = aged.join(states, "order_id", "left").groupBy("customer_state", "days").agg(
        F.count("*").alias("orders"), F.sum("delivered").alias("delivered")
    )
    # One row per state and day of age, so a window holds a few hundred rows.
    older = Window.partitionBy("customer_state").orderBy(F.desc("days"))
    younger = Window.partitionBy("customer_state").orderBy("days")
    at_risk = ages.withColumn("at_risk", F.sum("orders").over(older)).where("delivered > 0")
    still_open = F.product(1 - F.col("delivered") / F.col("at_risk")).over(younger)
    return at_risk.select("customer_state", "days", "at_risk", "delivered", still_open.alias("still_open"))


def run_delivery_survival_curve(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return delivery_survival_curve(t.orders(), t.customers())


DELIVERY_SURVIVAL_CURVE_SQL = """
WITH known AS (
    SELECT order_id, min(order_purchase_timestamp) AS bought_at, min(order_delivered_customer_date) AS delivered_at,
           coalesce(bool_or(order_status IN ('canceled', 'unavailable')), false) AS given_up
    FROM shop_orders GROUP BY order_id
), aged AS (
    SELECT order_id, coalesce(delivered_at < TIMESTAMP '2018-08-29', false) AS done,
           epoch_us(CASE WHEN done THEN delivered_at ELSE TIMESTAMP '2018-08-29' END - bought_at) // 86400000000 AS days
    FROM known WHERE bought_at < TIMESTAMP '2018-08-29' AND CASE WHEN done THEN delivered_at >= bought_at ELSE NOT given_up END
), states AS (
    SELECT DISTINCT order_id, customer_state FROM shop_orders JOIN shop_customers USING (customer_id) WHERE customer_state IS NOT NULL
), each_state AS (SELECT customer_state, days, done FROM aged LEFT JOIN states USING (order_id)),
ages AS (SELECT DISTINCT customer_state, days FROM each_state WHERE done),
counted AS (
    SELECT a.customer_state, a.days, count(*) AS at_risk, count(*) FILTER (e.done AND e.days = a.days) AS delivered
    FROM ages a JOIN each_state e ON e.customer_state IS NOT DISTINCT FROM a.customer_state AND e.days >= a.days GROUP BY ALL
)
SELECT customer_state, CAST(days AS INTEGER) AS days, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS still_open
FROM counted
"""


def full_zip(zip_code: str) -> Column:
    """A postcode with its leading zeros restored."""
    return F.when(F.length(zip_code) < 5, F.lpad(zip_code, 5, "0")).otherwise(F.col(zip_code))


def places_of(zips: DataFrame, zip_points: DataFrame, prefix: str) -> DataFrame:
    """``zips`` with the mean ``<prefix>_latitude`` and ``<prefix>_longitude`` of each ``zip``'s points, in radians."""
    points = zip_points.dropna(subset=["latitude", "longitude"]).dropDuplicates(["point_id"])
    means = [F.radians(F.avg(c)).alias(f"{prefix}_{c}") for c in ("latitude", "longitude")]
    return zips.join(points.groupBy(F.col("zip_prefix").alias("zip")).agg(*means), "zip", "left").drop("zip")


def delivery_by_distance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, zip_points: DataFrame, step_km: int = 100
) -> DataFrame:
    """Shipments, mean delivery days and mean freight by distance between seller and buyer.

    A shipment is what one seller sends for one delivered order.  Distances are great-circle
    ones between the middles of both postcodes, in steps of ``step_km``; NULL where a place is
    unknown.
    """
    freight = distinct_lines(items).groupBy("order_id", "seller_id").agg(F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"))
    delivered = orders.where(is_completed_delivery()).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date"
    ).distinct()
    buyers = places_of(customers.dropDuplicates(["customer_id"]).select("customer_id", full_zip("customer_zip_code_prefix").alias("zip")), zip_points, "buyer")
    current = sellers.groupBy("seller_id").agg(F.max_by("seller_zip", "record_id").alias("zip"))
    origins = places_of(current.select("seller_id", full_zip("zip").alias("zip")), zip_points, "seller")
    shipments = freight.join(delivered, "order_id").join(buyers, "customer_id", "left").join(origins, "seller_id", "left")

    def haversine(c: str) -> Column:
        return F.pow(F.sin((F.col(f"buyer_{c}") - F.col(f"seller_{c}")) / 2), 2)

    chord = haversine("latitude") + F.cos("buyer_latitude") * F.cos("seller_latitude") * haversine("longitude")
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    band = F.when(chord.isNotNull(), (F.floor(distance / step_km) * step_km).cast("int")).alias("distance_km")
    return shipments.groupBy(band).agg(
        F.count("*").alias("shipments"),
        F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("avg_delivery_days"),
        F.avg("freight").alias("avg_freight"),
    )


def run_delivery_by_distance(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return delivery_by_distance(t.items(), t.orders(), t.customers(), t.sellers(), t.zip_points())


DELIVERY_BY_DISTANCE_SQL = """
WITH places AS (
    SELECT zip_prefix AS zip, radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon
    FROM (SELECT DISTINCT ON (point_id) * FROM zip_points) WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY zip_prefix
), buyers AS (
    SELECT customer_id, lat, lon
    FROM (SELECT DISTINCT customer_id, repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix AS zip FROM shop_customers)
    JOIN places USING (zip)
), origins AS (
    SELECT seller_id, lat, lon
    FROM (SELECT DISTINCT ON (seller_id) seller_id, repeat('0', 5 - length(seller_zip)) || seller_zip AS zip
          FROM sellers ORDER BY seller_id, record_id DESC)
    JOIN places USING (zip)
), freight AS (
    SELECT order_id, seller_id, coalesce(sum(freight_value), 0) AS freight
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY ALL
), delivered AS (
    SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS arrived
    FROM shop_orders WHERE order_status = 'delivered' AND bought IS NOT NULL AND arrived IS NOT NULL
)
SELECT CAST(floor(12742 * asin(sqrt(pow(sin((b.lat - o.lat) / 2), 2)
            + cos(b.lat) * cos(o.lat) * pow(sin((b.lon - o.lon) / 2), 2))) / 100) * 100 AS INTEGER) AS distance_km,
       count(*) AS shipments, avg(epoch_us(arrived - bought) / 86400000000.0) AS avg_delivery_days, avg(freight) AS avg_freight
FROM freight JOIN delivered USING (order_id)
LEFT JOIN buyers b USING (customer_id) LEFT JOIN origins o USING (seller_id) GROUP BY 1
"""
