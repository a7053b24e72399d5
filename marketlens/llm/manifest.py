"""A Merkle manifest of a dataset: one root digest, and a path from every row up to it.

Rows are leaves of one tree per group (its source), and the groups' own roots are leaves of a
last tree.  On every level ``FAN`` neighbouring nodes form a run.  Windows over a run give each
node its siblings by lag and lead columns of fixed offsets, masked by the node's slot and the
run's length; the first node of each run hashes the parent.  Going down again, every node puts
its siblings before its parent's path.  A window never holds more than one run, so a group may
hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ranking import rank_within_groups
from marketlens.session import cut_lineage

FAN = 16


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and the value, ``-`` for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    return _digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Adds the joined digests of a node's siblings ``before`` and ``after`` it in its run."""
    nodes = nodes.withColumn("run", F.floor(F.col("place") / FAN)).withColumn("slot", F.col("place") % FAN)
    run = Window.partitionBy("tree", "run").orderBy("slot")
    length = F.least(F.lit(FAN), F.col("size") - F.col("run") * FAN)
    before = [F.when(F.col("slot") >= i, F.lag("digest", i).over(run)) for i in range(FAN - 1, 0, -1)]
    after = [F.when(F.col("slot") + i < length, F.lead("digest", i).over(run)) for i in range(1, FAN)]
    return nodes.withColumns({"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)})


def climb(leaves: DataFrame, order: str) -> list[DataFrame]:
    """All levels of the trees over ``leaves`` (tree, ``order``, digest), the leaves first.

    Every level has tree, place (from 0), size (nodes of the tree on this level) and digest.
    """
    ranked = rank_within_groups(leaves, ["tree"], [order], "place", size_col="size")
    levels = [ranked.withColumn("place", F.col("place") - 1)]
    most = levels[0].agg(F.max("size")).first()[0] or 1
    while most > 1:
        first = with_siblings(levels[-1].where("size > 1")).where("slot = 0")
        size = F.ceil(F.col("size") / FAN).alias("size")
        levels.append(cut_lineage(first.select("tree", F.col("run").alias("place"), size, _digest("digest", "after").alias("digest"))))
        most = -(-most // FAN)
    return levels


def descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings level by level upwards, and the other columns of ``tops``.

    ``tops`` has one row per tree, with the path from its highest node on.
    """
    found = None
    for nodes in reversed(levels):
        lone = nodes.where("size = 1").join(tops, "tree")
        if found is not None:
            above = found.select("tree", F.col("place").alias("run"), *tops.drop("tree").columns)
            below = with_siblings(nodes.where("size > 1")).join(above, ["tree", "run"])
            path = F.concat(F.array(F.struct("before", "after")), "path")
            lone = below.withColumn("path", path).select(*lone.columns).union(lone)
        found = lone
    return found


def manifest(rows: DataFrame, columns: list[str], row_id: str = "doc_id", group: str = "source", received: DataFrame | None = None) -> DataFrame:
    """Proofs that each row belongs to the dataset: row_id, leaf, subroot (of its group), root and path.

    The digests cover ``columns``.  Rows stand in the order of ``row_id``, which must be unique,
    and groups in the order of their UTF-8 bytes, NULL first.  ``path`` lists the digests
    ``before`` and ``after`` the row's node on every level.  With ``received``, rows to be
    checked against the dataset, there is also ``received_leaf``, NULL for missing rows.
    An empty table has no proofs; other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col(row_id).alias("row"), leaf_digest(columns).alias("digest"))
    if received is not None:
        leaves = leaves.join(received.select(F.col(row_id).alias("row"), leaf_digest(columns).alias("received_leaf")), "row", "left")
    levels = climb(leaves, "row")
    tops = levels[0].where("size = 1").select("tree", "digest")
    for nodes in levels[1:]:
        tops = tops.union(nodes.where("size = 1").select("tree", "digest"))
    # The last tree stands over the groups' own roots.
    upper = climb(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "group")
    steps = "array<struct<before:string,after:string>>"
    root = upper[-1].where("size = 1").select("tree", F.col("digest").alias("root"), F.array().cast(steps).alias("path"))
    tops = descend(upper, root).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    found = descend(levels, cut_lineage(tops))
    more = [] if received is None else ["received_leaf"]
    return found.select(F.col("row").alias(row_id), F.col("digest").alias("leaf"), "subroot", "root", "path", *more)


def folded_root(leaf: str, path: str = "path") -> Column:
    """The root that a leaf digest and its path lead to."""
    return F.aggregate(path, F.col(leaf), lambda node, step: _digest(step["before"], node, step["after"]))


def verified_rows(rows: DataFrame, received: DataFrame, columns: list[str], row_id: str = "doc_id", group: str = "source") -> DataFrame:
    """Checks ``received`` rows against the dataset ``rows``, each by its own path alone.

    Returns row_id, leaf, subroot, root, proof_sha256 (digest of the path), folded_root and
    verified.  A row that was not received has no folded root and is not verified.
    """
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    found = manifest(rows, columns, row_id, group, received).withColumn("folded_root", folded_root("received_leaf"))
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return found.select(
        row_id, "leaf", "subroot", "root", _digest(siblings).alias("proof_sha256"), "folded_root", verified.alias("verified")
    )
