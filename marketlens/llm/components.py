"""Connected components of a set of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, component), the smallest node reachable; nodes without links are left out.

    Each round hangs every node's larger neighbours, then its smaller ones, under the
    smallest it knows, until nothing changes; chains shrink by half, so rounds are few.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = cut_lineage(links.select(high, low).where("high > low").distinct())
    state = None
    while True:
        signature = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if signature == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = signature
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        hung = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        hung = hung.distinct()
        least = hung.groupBy("high").agg(F.min("low").alias("least"))
        links = cut_lineage(
            hung.join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .where("high > low")
            .union(least)
            .distinct()
        )
