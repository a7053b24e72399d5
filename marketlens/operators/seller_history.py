"""Sellers over time: scores as known at a purchase, balances, and turns for the worse.

One seller may hold a large share of all lines, so sums over time run over ranges of rows
(``ranking.running_totals``), not over one window per seller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.lines import LINE_KEY, distinct_lines, purchase_times
from marketlens.operators.ranking import running_totals
from marketlens.sources.tables import ShopTables

REVIEW = ["review_id", "order_id", "review_score", "review_answer_timestamp"]


def seller_reviews(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every complete review once for each seller of its order: seller_id, score and answered."""
    sellers = items.where("seller_id IS NOT NULL").select("order_id", "seller_id").distinct()
    complete = reviews.select(*REVIEW).dropna().distinct()
    return complete.join(sellers, "order_id").select(
        "seller_id", F.col("review_score").alias("score"), F.col("review_answer_timestamp").alias("answered")
    )


def score_at_purchase(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each order line with its seller's reviews answered before the purchase: their number and mean score.

    Lines and reviews of a seller stand in one time line; at equal times lines come first, so a
    review answered at the very moment of the purchase isn't known yet.
    """
    bought = purchase_times(orders).withColumnRenamed("purchased", "purchased_at")
    lines = distinct_lines(items).select(*LINE_KEY, "seller_id").join(bought, "order_id", "left")
    dated = "seller_id IS NOT NULL AND purchased_at IS NOT NULL"
    events = lines.where(dated).select(
        "seller_id", F.col("purchased_at").alias("time"), F.lit(0).alias("kind"), *LINE_KEY,
        F.lit(0).cast("long").alias("reviews_known"), F.lit(0).cast("long").alias("scores"),
    )
    given = seller_reviews(items, reviews).groupBy("seller_id", F.col("answered").alias("time")).agg(
        F.count("*").alias("reviews_known"), F.sum("score").alias("scores")
    )
    events = events.unionByName(given.withColumn("kind", F.lit(1)), allowMissingColumns=True)
    known = running_totals(events, ["seller_id"], ["time", "kind"], ["reviews_known", "scores"]).where("kind = 0")
    unknown = lines.where(f"NOT ({dated})").select(*LINE_KEY, "seller_id", "purchased_at", F.lit(0).cast("long"), F.lit(None).cast("double"))
    average = F.try_divide(F.col("scores").cast("double"), "reviews_known").alias("avg_score_known")
    return known.select(*LINE_KEY, "seller_id", F.col("time").alias("purchased_at"), "reviews_known", average).union(unknown)


def run_score_at_purchase(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return score_at_purchase(t.items(), t.orders(), t.reviews())


_SELLER_REVIEWS_SQL = """
SELECT seller_id, review_score, review_answer_timestamp AS answered
FROM (SELECT DISTINCT review_id, order_id, review_score, review_answer_timestamp FROM order_reviews
      WHERE review_id IS NOT NULL AND review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL)
JOIN (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) USING (order_id)
"""

SCORE_AT_PURCHASE_SQL = f"""
WITH given AS ({_SELLER_REVIEWS_SQL}),
bought AS (SELECT order_id, min(order_purchase_timestamp) AS purchased_at FROM shop_orders GROUP BY order_id),
lines AS (SELECT DISTINCT ON (order_id, order_item_id) order_id, order_item_id, seller_id FROM order_items)
SELECT l.order_id, l.order_item_id, l.seller_id, b.purchased_at, count(g.answered) AS reviews_known,
       avg(g.review_score) AS avg_score_known
FROM lines l LEFT JOIN bought b USING (order_id)
LEFT JOIN given g ON g.seller_id = l.seller_id AND g.answered < b.purchased_at
GROUP BY ALL
"""


def seller_balance_timeline(items: DataFrame, orders: DataFrame, payouts: DataFrame) -> DataFrame:
    """What each seller earned, was paid and is owed at every time with a delivery or payout.

    A line earns its price and freight when its order is first delivered.  Unknown amounts count
    as zero; an unknown seller or time is a value of its own, and unknown times come first.
    """
    delivered = orders.groupBy("order_id").agg(F.min("order_delivered_customer_date").alias("time")).where("time IS NOT NULL")
    earned = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    sales = distinct_lines(items).join(delivered, "order_id").select(
        "seller_id", "time", earned.alias("earned"), F.lit(0.0).alias("paid_out")
    )
    paid = payouts.dropDuplicates(["payout_id"]).select(
        "seller_id", F.col("paid_at").alias("time"), F.lit(0.0).alias("earned"), F.coalesce("amount", F.lit(0.0)).alias("paid_out")
    )
    moments = sales.union(paid).groupBy("seller_id", "time").agg(F.sum("earned").alias("earned"), F.sum("paid_out").alias("paid_out"))
    moments = moments.withColumn("balance", F.col("earned") - F.col("paid_out"))
    return running_totals(moments, ["seller_id"], ["time"], ["balance"]).withColumn("balance", F.round("balance", 2))


def run_seller_balance_timeline(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return seller_balance_timeline(t.items(), t.orders(), t.payouts())


SELLER_BALANCE_TIMELINE_SQL = """
WITH delivered AS (
    SELECT order_id, min(order_delivered_customer_date) AS time FROM shop_orders
    GROUP BY order_id HAVING min(order_delivered_customer_date) IS NOT NULL
), entries AS (
    SELECT seller_id, time, coalesce(price, 0) + coalesce(freight_value, 0) AS earned, 0 AS paid_out
    FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) JOIN delivered USING (order_id)
    UNION ALL
    SELECT seller_id, paid_at, 0, coalesce(amount, 0) FROM (SELECT DISTINCT ON (payout_id) * FROM seller_payouts)
), moments AS (SELECT seller_id, time, sum(earned) AS earned, sum(paid_out) AS paid_out FROM entries GROUP BY ALL)
SELECT seller_id, time, earned, paid_out,
       round(sum(earned - paid_out) OVER (PARTITION BY seller_id ORDER BY time NULLS FIRST), 2) AS balance
FROM moments
"""


def seller_quality_changes(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The week from which a seller's scores were lower than before, and the means on both sides.

    It is the week before which the scores lie most above the seller's mean in total.  Sums are
    taken per week first, so a seller has no more rows than there are weeks.  The deviation is
    compared in whole numbers, multiplied by the number of reviews; ties go to the earliest week.
    """
    week = F.to_date(F.date_trunc("week", F.col("answered"))).alias("week")
    weeks = seller_reviews(items, reviews).groupBy("seller_id", week).agg(
        F.count("*").alias("n"), F.sum("score").alias("scores")
    )
    seller = Window.partitionBy("seller_id")
    earlier = seller.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    sums = weeks.select(
        "seller_id", "week",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "scores")],
        *[F.sum(c).over(seller).alias(f"{c}_all") for c in ("n", "scores")],
    ).withColumn("above", F.col("scores_before") * F.col("n_all") - F.col("scores_all") * F.col("n_before"))
    best = F.row_number().over(seller.orderBy(F.desc("above"), "week"))
    after = F.col("n_all") - F.col("n_before")
    return sums.withColumn("place", best).where("place = 1 AND above > 0").select(
        "seller_id", "week", F.col("n_before").alias("reviews_before"), (F.col("scores_before") / F.col("n_before")).alias("avg_before"),
        after.alias("reviews_after"), ((F.col("scores_all") - F.col("scores_before")) / after).alias("avg_after"),
    )


def run_seller_quality_changes(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return seller_quality_changes(t.items(), t.reviews())


SELLER_QUALITY_CHANGES_SQL = f"""
WITH given AS (SELECT *, date_trunc('week', answered)::DATE AS week FROM ({_SELLER_REVIEWS_SQL})),
splits AS (
    SELECT w.seller_id, w.week, count(*) FILTER (g.week < w.week) AS n_before,
           coalesce(sum(g.review_score) FILTER (g.week < w.week), 0) AS before, count(*) AS n, sum(g.review_score) AS total
    FROM (SELECT DISTINCT seller_id, week FROM given) w JOIN given g USING (seller_id) GROUP BY ALL
)
SELECT seller_id, week, n_before AS reviews_before, before / n_before AS avg_before,
       n - n_before AS reviews_after, (total - before) / (n - n_before) AS avg_after
FROM splits WHERE before * n > total * n_before
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY before * n - total * n_before DESC, week) = 1
"""
