"""Exact positions within groups that stay parallel when one group is huge.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each whole group
to one task.  Here the rows are instead range-partitioned on ``(g, o)`` - a hot
group spreads over many tasks - and each row's position is its position inside its
task plus the number of rows of its group in earlier tasks.  That count comes from
a small table with one row per (task, group), so no step ever gathers a group.
The sorted rows are checkpointed once so every later step sees the same layout.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; the keys appear once."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return left.join(renamed, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def rank_within_groups(
    df: DataFrame,
    groups: list[str],
    order: list[Column | str],
    rank_col: str = "seq",
    num_partitions: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """``df`` with ``rank_col``: the 1-based position of each row in its group.

    ``order`` must order the rows of a group totally (add a unique tie-breaker);
    NULL group values form groups of their own.  With ``size_col`` the group's
    row count is added too.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + order_cols
    # Sized like any other shuffle of the session unless the caller says otherwise.
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(
        df.repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_task", F.shiftright("_id", _ROW_BITS))
        .withColumn("_pos", F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1))
    )
    per_task = tagged.groupBy("_task", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*groups)).alias(size_col)] if size_col else []
    offsets = per_task.select(
        "_task",
        *groups,
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *extra,
    )
    ranked = _null_safe_join(tagged, offsets, ["_task", *groups])
    return ranked.withColumn(
        rank_col, F.col("_pos") - F.col("_first") + F.col("_before") + 1
    ).drop("_id", "_task", "_pos", "_first", "_before")


def running_totals(df: DataFrame, groups: list[str], order: list[str], values: list[str]) -> DataFrame:
    """``df`` with every value column replaced by its sum over the group's rows up to this one.

    ``order`` must order the rows of a group totally, NULL first, or rows that tie must not
    care which of them comes first.  As with ranks, a hot group spreads over many tasks: each
    row adds the sums of its group in earlier tasks to those inside its own.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in [*groups, *order]]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = cut_lineage(df.repartitionByRange(parts, *sort_cols).withColumn("_task", F.spark_partition_id()))
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = tagged.groupBy("_task", *groups).agg(*[F.sum(v).alias(v) for v in values])
    before = per_task.select("_task", *groups, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy("_task", *groups).orderBy(*sort_cols[len(groups) :]).rowsBetween(Window.unboundedPreceding, 0)
    sums = tagged.withColumns({v: F.coalesce(F.sum(v).over(within), F.lit(0)) for v in values})
    totals = {v: F.col(v) + F.col(f"_before_{v}") for v in values}
    return _null_safe_join(sums, before, ["_task", *groups]).withColumns(totals).select(*df.columns)
