"""Joins that stay balanced when a few keys carry a large share of the rows.

A sort-merge join sends every row of one key to one task.  ``lookup_join`` first
finds the heaviest keys of the large side from a small sample (at most
``max_keys`` of them, so the list is bounded), spreads the large side's rows of
those keys over ``salts`` buckets by a hash of the whole row, and copies the
lookup side's rows of those keys once per bucket.  Other keys join as usual.  The
result is the same multiset of rows as a plain join; only the work is spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"

# Detection defaults: a key is hot when a 0.1% sample suggests a million rows or more.
MIN_ROWS = 1_000_000
FRACTION = 0.001
MAX_KEYS = 1_000


def hot_keys(
    df: DataFrame,
    key: str,
    min_rows: int | None = None,
    fraction: float | None = None,
    max_keys: int | None = None,
    seed: int = 29,
) -> list:
    """Keys estimated (from a ``fraction`` sample) to hold at least ``min_rows`` rows,
    the ``max_keys`` heaviest at most."""
    min_rows = MIN_ROWS if min_rows is None else min_rows
    fraction = FRACTION if fraction is None else fraction
    max_keys = MAX_KEYS if max_keys is None else max_keys
    threshold = max(1.0, min_rows * fraction)
    heavy = (
        df.select(key)
        .where(F.col(key).isNotNull())
        .sample(fraction=fraction, seed=seed)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .orderBy(F.col("_n").desc())
        .limit(max_keys)
    )
    return [r[0] for r in heavy.collect()]


def hot_keys_by(
    df: DataFrame,
    keys: list[str],
    min_rows: int | None = None,
    fraction: float | None = None,
    max_keys: int | None = None,
    seed: int = 29,
) -> dict[str, list]:
    """``hot_keys`` for several string key columns from one sample of ``df``."""
    min_rows = MIN_ROWS if min_rows is None else min_rows
    fraction = FRACTION if fraction is None else fraction
    max_keys = MAX_KEYS if max_keys is None else max_keys
    threshold = max(1.0, min_rows * fraction)
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in keys]))
    heavy = (
        df.select(*keys)
        .sample(fraction=fraction, seed=seed)
        .select(pairs.alias("p"))
        .where(F.col("p.v").isNotNull())
        .groupBy(F.col("p.k").alias("k"), F.col("p.v").alias("v"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= threshold)
        .orderBy(F.col("_n").desc())
        .limit(max_keys * len(keys))
    )
    found: dict[str, list] = {k: [] for k in keys}
    for row in heavy.collect():
        if len(found[row["k"]]) < max_keys:
            found[row["k"]].append(row["v"])
    return found


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    salts: int = 32,
    hot: list | None = None,
    **detect,
) -> DataFrame:
    """``big.join(small, key, how)`` with the hot keys of ``big`` salted.

    ``how`` is 'inner' or 'left' (rows of ``big`` are kept).  ``hot`` gives the
    keys to salt; by default they are detected with ``hot_keys(big, key, **detect)``.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join keeps the large side: use 'inner' or 'left'")
    hot = hot_keys(big, key, **detect) if hot is None else hot
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(hot)
    spread = F.when(is_hot, F.pmod(F.xxhash64(*big.columns), F.lit(salts))).otherwise(F.lit(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_big = big.withColumn(_SALT, spread.cast("int"))
    salted_small = small.withColumn(_SALT, F.explode(copies))
    return salted_big.join(salted_small, [key, _SALT], how).drop(_SALT)
