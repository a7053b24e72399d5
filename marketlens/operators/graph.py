"""Connected sets of products linked by being bought in the same order.

Every product of an order is linked to the order's smallest product, so an order
becomes a star with one link per line: the connected sets are those of "bought in
the same order", yet nothing ever pairs the products of an order, and a huge basket
costs its size, not its square.  Every product starts with its own id as label;
each round gives every product the smallest label among its links, and then lets it
jump to its label's label, which halves long chains.  Rounds repeat until no label
changes (counted while the round is written, with no extra pass); each round's labels
are checkpointed so the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlens.session import cut_lineage
from marketlens.sources.tables import ShopTables


def product_components(items: DataFrame) -> DataFrame:
    """(product_id, component, size): component is the smallest product id of the
    connected set, size the number of products in it."""
    edges = (
        items.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    # Link every product of an order to the order's smallest product: a star per
    # order, as many links as lines, with the same connected sets as all pairs.
    hubs = edges.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    star = edges.join(hubs, "order_id").where(F.col("product_id") != F.col("hub"))
    links = cut_lineage(
        star.select(F.col("product_id").alias("a"), F.col("hub").alias("b"))
        .unionByName(star.select(F.col("hub").alias("a"), F.col("product_id").alias("b")))
        .distinct()
    )
    products = edges.select("product_id").distinct()
    # Products never bought with another one keep their own label; only linked
    # products take part in the rounds.
    linked = links.select(F.col("a").alias("product_id")).distinct()
    labels = cut_lineage(linked.withColumn("label", F.col("product_id")))
    while True:
        reached = (
            links.join(labels.select(F.col("product_id").alias("b"), "label"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("reached"))
        )
        stepped = labels.join(reached.withColumnRenamed("a", "product_id"), "product_id", "left").select(
            "product_id",
            F.col("label").alias("previous"),
            F.least("label", F.coalesce("reached", "label")).alias("label"),
        )
        jump = stepped.select(F.col("product_id").alias("label"), F.col("label").alias("label_of_label"))
        jumped = stepped.join(jump, "label", "left").select(
            "product_id", "previous", F.least("label", F.coalesce("label_of_label", "label")).alias("label")
        )
        # The number of changed labels is observed while the round is written.
        watch = Observation()
        new_labels = cut_lineage(
            jumped.observe(watch, F.sum((F.col("label") != F.col("previous")).cast("long")).alias("changed"))
        )
        changed = watch.get["changed"] or 0
        labels = new_labels.select("product_id", "label")
        if changed == 0:
            alone = products.join(labels, "product_id", "left_anti").withColumn("label", F.col("product_id"))
            labels = labels.unionByName(alone)
            sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
            return labels.join(sizes, "label").select(
                "product_id", F.col("label").alias("component"), "size"
            )


def run_product_copurchase_components(spark, data_dir: str) -> DataFrame:
    """Connected sets of products bought in the same order, with their sizes."""
    return product_components(ShopTables(spark, data_dir).items())
