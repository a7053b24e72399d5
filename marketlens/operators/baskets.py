"""Categories that the same persons buy."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.churn import PERSON
from marketlens.sources.tables import ShopTables


def basket_itemsets(
    items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame, min_share: float = 1 / 200, min_persons: int = 2
) -> DataFrame:
    """Sets of two or more categories that at least ``min_share`` of the persons bought in full.

    Returns categories (sorted), persons and lift, the factor by which the set is more common
    than if its categories were bought independently.  Only persons with several categories
    count.  Sets are found with frequent-pattern trees, so no pairs are listed for each person,
    whose basket holds a category once and is no longer than the list of categories.
    """
    pairs = (
        items.select("order_id", "product_id").distinct()
        .join(products.select("product_id", "product_category_name").dropna(), "product_id")
        .select("order_id", "product_category_name").distinct()
        .join(orders.select("order_id", "customer_id").distinct(), "order_id")
        .join(customers.select("customer_id", PERSON).dropna().distinct(), "customer_id")
    )
    baskets = pairs.groupBy(PERSON).agg(F.collect_set("product_category_name").alias("bought")).where("size(bought) > 1").persist()
    n = baskets.count()
    # Half a person less, so that rounding never asks for one more.
    support = (max(min_persons, -(-n * min_share // 1)) - 0.5) / max(n, 1)
    found = FPGrowth(itemsCol="bought", minSupport=min(1.0, support)).fit(baskets).freqItemsets
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("category"), (F.col("freq") / n).alias("share"))
    sets = found.where("size(items) > 1").select(F.array_sort("items").alias("categories"), F.col("freq").alias("persons"))
    chance = sets.select("*", F.explode("categories").alias("category")).join(single, "category").groupBy("categories", "persons").agg(
        F.product("share").alias("chance")
    )
    return chance.select("categories", "persons", (F.col("persons") / n / F.col("chance")).alias("lift"))


def run_basket_itemsets(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return basket_itemsets(t.items(), t.orders(), t.customers(), t.products())
