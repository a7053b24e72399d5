"""Demand forecasts for stock planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timecols import lit_date, lit_ntz
from marketlens.operators.lines import distinct_lines, purchase_times
from marketlens.sources.tables import ShopTables

FIRST_WEEK = dt.date(2018, 7, 2)


def category_demand_forecast(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    first_week: dt.date = FIRST_WEEK,
    weeks: int = 13,
    level_weeks: int = 8,
    share_weeks: int = 52,
) -> DataFrame:
    """Expected order lines per category and week, for ``weeks`` weeks from the Monday ``first_week``.

    Single categories sell too few lines a week to show a trend of their own, so the
    forecast is the recent weekly level of the whole shop times the category's share of
    the last year.  Only lines bought before ``first_week`` are read.  Categories that sold
    nothing within the last year are expected to sell nothing.
    """
    start = lambda weeks_back: lit_ntz(first_week - dt.timedelta(weeks=weeks_back))
    times = purchase_times(orders).where(F.col("purchased") < lit_ntz(first_week))
    # Lines are counted per product first: a product that sells a lot joins its category as one row.
    per_product = (
        distinct_lines(items)
        .join(times, "order_id")
        .groupBy("product_id")
        .agg(
            F.count_if(F.col("purchased") >= start(level_weeks)).alias("recent"),
            F.count_if(F.col("purchased") >= start(share_weeks)).alias("year"),
        )
    )
    per_category = (
        per_product.join(products.select("product_id", "product_category_name"), "product_id")
        .where("product_category_name IS NOT NULL")
        .groupBy("product_category_name")
        .agg(F.sum("recent").alias("recent"), F.sum("year").alias("year"))
    )
    shop = Window.partitionBy()  # over one row per category
    level = F.sum("recent").over(shop) / level_weeks
    share = F.try_divide(F.col("year"), F.sum("year").over(shop))
    last_week = first_week + dt.timedelta(weeks=weeks - 1)
    return per_category.withColumn("forecast_lines", F.coalesce(level * share, F.lit(0.0))).select(
        "product_category_name",
        F.explode(F.sequence(lit_date(first_week), lit_date(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week"),
        "forecast_lines",
    )


def run_category_demand_forecast(spark, data_dir: str) -> DataFrame:
    """Lines per category and week of the quarter from 2 July 2018."""
    t = ShopTables(spark, data_dir)
    return category_demand_forecast(t.items(), t.orders(), t.products())
