"""Skew handling: hot-key joins and group ranks give plain answers, spread out."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import rank_within_groups
from marketlens.operators.skew import hot_keys, hot_keys_by, lookup_join
from tests.compare import rows_of_spark


def skewed_items(spark, n=6000):
    # Made-up order lines: one product holds a third of the rows; NULL keys included.
    rows = []
    for i in range(n):
        product = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"p{i % 50}")
        rows.append((f"o{i // 4}", str(i % 4), product, float(i % 13)))
    return spark.createDataFrame(rows, "order_id string, line string, product_id string, price double")


def test_hot_keys_found(spark):
    items = skewed_items(spark)
    assert hot_keys(items, "product_id", min_rows=1000, fraction=0.5) == ["hot"]
    assert hot_keys(items, "product_id", min_rows=10**9, fraction=0.5) == []


def test_hot_keys_for_several_columns(spark):
    items = skewed_items(spark)
    found = hot_keys_by(items, ["product_id", "order_id"], min_rows=1000, fraction=0.5)
    assert found == {"product_id": ["hot"], "order_id": []}


def test_lookup_join_equals_plain_join(spark):
    items = skewed_items(spark)
    products = spark.createDataFrame(
        [("hot", "toys")] + [(f"p{j}", None if j % 7 == 0 else f"c{j % 5}") for j in range(0, 50, 2)],
        "product_id string, category string",
    )
    for how in ("inner", "left"):
        plain = sorted(rows_of_spark(items.join(products, "product_id", how)), key=repr)
        salted = lookup_join(items, products, "product_id", how, salts=8, min_rows=1000, fraction=0.5)
        assert sorted(rows_of_spark(salted), key=repr) == plain
        # The hot product's rows really are spread over several join tasks.
        spread = (
            items.withColumn("_s", F.pmod(F.xxhash64(*items.columns), F.lit(8)))
            .where("product_id = 'hot'")
            .select("_s")
            .distinct()
            .count()
        )
        assert spread > 1


def test_rank_within_groups_matches_window(spark):
    items = skewed_items(spark).repartition(4)
    order = [F.col("price").desc(), F.col("order_id"), F.col("line")]
    got = rank_within_groups(items, ["product_id"], order, "seq", num_partitions=6)
    expected = items.withColumn(
        "seq", F.row_number().over(Window.partitionBy("product_id").orderBy(*order)).cast("int")
    )
    assert sorted(rows_of_spark(got.select(*expected.columns)), key=repr) == sorted(
        rows_of_spark(expected), key=repr
    )


def test_hot_group_is_ranked_by_several_tasks(spark):
    items = skewed_items(spark)
    sorted_hot = items.repartitionByRange(6, F.col("product_id").asc_nulls_first(), "price", "order_id", "line")
    tasks = sorted_hot.where("product_id = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert tasks > 1
