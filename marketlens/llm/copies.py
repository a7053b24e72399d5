"""Exact deduplication by merging runs of digests up a tree.

Every input partition is a run: its rows are reduced to one entry per digest.  In each
round ``fan_in`` neighbouring runs exchange their entries and merge into one in the order of
the digests, keeping the verified best identifier of each, until a single run is left.  The outcome then goes
back down the same tree.  A value that fills a third of all rows therefore never meets in
one task: each merge sees at most ``fan_in`` entries of it, and each row looks its group up
inside its own run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def merge_sorted(entries: DataFrame, key: list[str], largest: bool = False) -> DataFrame:
    """Runs of the same number merged: sorted by ``key``, equal neighbours become one entry.

    Among equal entries the best identifier sorts first; it stays, with the sum of their sizes.
    """
    best = F.desc("keep_id") if largest else F.asc("keep_id")
    equal = Window.partitionBy("run", *key).orderBy(best)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = entries.withColumns({"place": F.row_number().over(equal), "group_size": F.sum("group_size").over(whole)})
    return places.where("place = 1").select("run", *key, "keep_id", "group_size")


def merge_hashed(entries: DataFrame, key: list[str], largest: bool = False) -> DataFrame:
    """The same entries as ``merge_sorted``, in no order."""
    pick = F.max if largest else F.min
    return entries.groupBy("run", *key).agg(pick("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def equal_groups(
    rows: DataFrame, row_id: str, key: list[str], largest: bool = False, fan_in: int = 8, merge=merge_hashed
) -> DataFrame:
    """``rows`` with ``keep_id``, the best ``row_id`` among rows equal in ``key``, and ``group_size``.

    The best identifier is the smallest, or the largest on request.  ``key`` columns must
    not be NULL.  The rows are materialised once in the shared checkpoint folder, so the
    assignment of rows to runs stays the same when an executor is lost.
    """
    pick = F.max if largest else F.min
    rows = cut_lineage(rows.withColumn("run", F.spark_partition_id()))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    levels = [rows.groupBy("run", *key).agg(pick(row_id).alias("keep_id"), F.count("*").alias("group_size"))]
    while runs > 1:
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        levels.append(merge(merged, key, largest))
        runs = -(-runs // fan_in)
    groups = levels.pop().where("group_size > 1")
    while levels:
        child = levels.pop().select(F.col("run").alias("child"), *key)
        child = child.withColumn("run", F.floor(F.col("child") / fan_in).cast("int"))
        groups = child.join(groups, ["run", *key]).drop("run").withColumnRenamed("child", "run")
    return (
        rows.join(groups, ["run", *key], "left")
        .withColumn("keep_id", F.coalesce("keep_id", row_id))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
        .drop("run")
    )


def digest(text: Column) -> list[Column]:
    """SHA-256 of a text, with its length and a second hash that verify a match."""
    return [
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("text_bytes"),
        F.xxhash64(text).alias("text_check"),
    ]


def exact_copies(docs: DataFrame, largest: bool = True) -> DataFrame:
    """For every document the copy that stays: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical byte for byte; a NULL text counts as empty, and empty
    texts are copies of each other.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", *digest(text))
    found = equal_groups(rows, "doc_id", ["text_sha256", "text_bytes", "text_check"], largest, merge=merge_sorted)
    return found.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents; the row with the largest doc_id stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"))
