"""Product and category analyses: revenue, translations, rankings, price ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.lines import distinct_lines
from marketlens.operators.skew import hot_keys, lookup_join
from marketlens.sources.tables import ShopTables

CATEGORY = "product_category_name"


def _with_category(rows: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``rows`` (taken from ``items``) joined to their product's category; the few
    products on a large share of lines are salted across several join tasks."""
    return lookup_join(
        rows, products.select("product_id", CATEGORY), "product_id", hot=hot_keys(items, "product_id")
    )


def _category_totals(items: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
    """Lines, goods value and freight per category and ``keys``.

    Lines are summed per product before products are joined, so a product on a large
    share of all lines is no more work for the join than any other.
    """
    per_product = (
        distinct_lines(items)
        .groupBy("product_id", *keys)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"))
    )
    return (
        per_product.join(products.select("product_id", CATEGORY), "product_id")
        .groupBy(*keys, CATEGORY)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("price").alias("total_sales"),
            F.sum("freight").alias("total_freight"),
        )
    )


def _names(category_names: DataFrame) -> DataFrame:
    return category_names.select(CATEGORY, "product_category_name_english")


def untranslated_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Categories without an English name, with their number of products."""
    return (
        products.where(F.col(CATEGORY).isNotNull())
        .join(_names(category_names), CATEGORY, "left_anti")
        .groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("products"))
    )


def run_untranslated_categories(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return untranslated_categories(t.products(), t.category_names())


UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS products FROM products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_names n WHERE n.product_category_name = p.product_category_name)
GROUP BY product_category_name
"""


def category_revenue_share(items: DataFrame, products: DataFrame) -> DataFrame:
    """Goods value per category and its share of all goods value."""
    revenue = _category_totals(items, products).select(CATEGORY, F.col("total_sales").alias("revenue"))
    # One row per category, so a window over all of them is small.
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return revenue.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def run_category_revenue_share(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return category_revenue_share(t.items(), t.products())


_LINES_SQL = "SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items"

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH l AS ({_LINES_SQL}),
r AS (SELECT p.product_category_name, sum(l.price) AS revenue
      FROM l JOIN products p ON l.product_id = p.product_id GROUP BY 1)
SELECT product_category_name, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END AS share
FROM r
"""


def sales_by_category_english(
    items: DataFrame, products: DataFrame, category_names: DataFrame
) -> DataFrame:
    """Lines, sales and freight per category under its English name if it has one."""
    category = F.coalesce("product_category_name_english", CATEGORY)
    return (
        _category_totals(items, products)
        .join(_names(category_names), CATEGORY, "left")
        .groupBy(category.alias("category"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("total_sales").alias("total_sales"),
            F.sum("total_freight").alias("total_freight"),
        )
    )


def run_sales_by_category_english(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return sales_by_category_english(t.items(), t.products(), t.category_names())


SALES_BY_CATEGORY_ENGLISH_SQL = f"""
WITH l AS ({_LINES_SQL})
SELECT coalesce(n.product_category_name_english, p.product_category_name) AS category,
       count(*) AS lines, sum(l.price) AS total_sales, sum(l.freight_value) AS total_freight
FROM l JOIN products p ON l.product_id = p.product_id
LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
GROUP BY 1
"""


def seller_category_matrix(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and sales for every (seller, category) pair that occurs."""
    return _category_totals(items, products, "seller_id").drop("total_freight")


def run_seller_category_matrix(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return seller_category_matrix(t.items(), t.products())


SELLER_CATEGORY_MATRIX_SQL = f"""
WITH l AS ({_LINES_SQL})
SELECT l.seller_id, p.product_category_name, count(*) AS lines, sum(l.price) AS total_sales
FROM l JOIN products p ON l.product_id = p.product_id GROUP BY 1, 2
"""


def top_products_per_category(items: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` products in each category found in the most distinct orders.

    Orders are counted per product before categories are joined, and each task keeps only
    its best ``n`` products per category before the shuffle.
    """
    per_product = (
        items.select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    )
    best = Window.partitionBy(CATEGORY).orderBy(F.desc("orders"), F.asc("product_id"))
    return (
        per_product.join(products.select("product_id", CATEGORY), "product_id")
        .where(F.col(CATEGORY).isNotNull())
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select(CATEGORY, "rank", "product_id", "orders")
    )


def run_top_products_per_category(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return top_products_per_category(t.items(), t.products())


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT p.product_category_name, i.product_id, count(DISTINCT i.order_id) AS orders
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  WHERE p.product_category_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name
                                         ORDER BY orders DESC, product_id) AS INTEGER) AS rank FROM c)
SELECT product_category_name, rank, product_id, orders FROM r WHERE rank <= 3
"""


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, computed exactly.

    For n sorted values and quantile q the position is h = (n - 1) q (0-based); the
    result lies between the values at floor(h) and ceil(h).  Equal values are counted
    before they are sorted, so a group brings one row per distinct value, however many
    rows it has.  That suits money and other values of limited precision.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*groups)
    upto = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counts.withColumns({"_last": F.sum("_n").over(upto), "_size": F.sum("_n").over(whole)})
    aggs = []
    for name, q in qs.items():
        h = (F.col("_size") - 1) * F.lit(q)
        # The first value whose running count passes a position stands there.
        lo = F.min(F.when(F.col("_last") > F.floor(h), F.col(value)))
        hi = F.min(F.when(F.col("_last") > F.ceil(h), F.col(value)))
        aggs.append((lo + F.max(h - F.floor(h)) * (hi - lo)).alias(name))
    return counted.groupBy(*groups).agg(*aggs)


def price_outliers_by_category(items: DataFrame, products: DataFrame, k: float = 1.5) -> DataFrame:
    """Lines priced above q3 + k (q3 - q1) of their category."""
    lines = _with_category(
        distinct_lines(items).where(F.col("price").isNotNull()).select("order_id", "order_item_id", "product_id", "price"),
        items,
        products,
    )
    bounds = exact_quantiles(lines, [CATEGORY], "price", {"q1": 0.25, "q3": 0.75})
    bounds = bounds.select(F.col(CATEGORY).alias("_category"), (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("upper"))
    joined = lines.join(bounds, F.col(CATEGORY).eqNullSafe(F.col("_category")))
    return joined.where(F.col("price") > F.col("upper")).select(
        "order_id", "order_item_id", CATEGORY, "price", "upper"
    )


def run_price_outliers_by_category(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return price_outliers_by_category(t.items(), t.products())


PRICE_OUTLIERS_BY_CATEGORY_SQL = f"""
WITH l AS (SELECT l.order_id, l.order_item_id, p.product_category_name, l.price
           FROM ({_LINES_SQL}) l JOIN products p ON l.product_id = p.product_id
           WHERE l.price IS NOT NULL),
b AS (SELECT product_category_name,
             quantile_cont(price, 0.75) + 1.5 * (quantile_cont(price, 0.75) - quantile_cont(price, 0.25)) AS upper
      FROM l GROUP BY 1)
SELECT l.order_id, l.order_item_id, l.product_category_name, l.price, b.upper
FROM l JOIN b ON l.product_category_name IS NOT DISTINCT FROM b.product_category_name
WHERE l.price > b.upper
"""


def approx_price_quantiles_by_category(
    items: DataFrame, products: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of line price per category."""
    lines = _with_category(distinct_lines(items).where(F.col("price").isNotNull()), items, products)
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.groupBy(CATEGORY)
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(CATEGORY, "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def run_approx_price_quantiles_by_category(spark, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return approx_price_quantiles_by_category(t.items(), t.products())


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on more than ``share`` of all item rows, with their line counts.

    Counting per product is a partial aggregation, so the exact count costs one
    small shuffle; the total row count is a single scalar.
    """
    total = items.count()
    return (
        items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
        .where(F.col("approx_lines") > F.lit(share * total))
    )


def run_approx_top_products(spark, data_dir: str) -> DataFrame:
    return approx_top_products(ShopTables(spark, data_dir).items())


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, count(*) AS approx_lines FROM order_items
WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(*) > 0.01 * (SELECT count(*) FROM order_items)
"""
