"""All pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

On unit vectors, a cosine threshold is a distance threshold.  The top level of the tree
deals vectors to their nearest pivot; a vector visits another cell only if the cell's
covering radius lets a partner be there.  Inside a cell, nested levels with halving radii
follow.  Two trees are traversed together: a pair of nodes is dropped when their centres
are further apart than both covering radii and the threshold, and what is left at the
bottom is compared exactly in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.copies import equal_groups
from marketlens.session import cut_lineage

RADII = (0.5, 0.25, 0.125)  # below the cells; wider nodes can't be told apart in many dimensions
SLACK = 1e-9  # for rounding in bounds; never in the comparison itself
TILE = 1024
FIRST = 256  # centres tried at once


def pack_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and ``packed``, the vector as doubles; NULL if it can't be compared."""

    def pack(batches):
        for batch in batches:
            packed = []
            for value in batch["embedding"]:
                vector = np.array(value.as_py() or [], "f8")
                good = len(vector) and np.isfinite(vector).all() and vector.any()
                packed.append(vector.tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(packed, pa.binary())], ["vec_id", "packed"])

    return vectors.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, packed binary")


def unit_rows(packed, width: int = 0) -> np.ndarray:
    """Unit vectors as rows; shorter ones count as zero in the dimensions they lack."""
    rows = [np.frombuffer(p, "f8") for p in packed]
    out = np.zeros((len(rows), max([width, *map(len, rows)])))
    for i, row in enumerate(rows):
        row = row / np.abs(row).max()  # keeps the norm within range
        out[i, : len(row)] = row / np.linalg.norm(row)
    return out


def distances(a, b) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_levels(points: np.ndarray) -> np.ndarray:
    """For every point its centre at each radius, as row numbers; centres of a level lie within nodes of the one above."""
    levels = np.zeros((len(RADII), len(points)), "i4")
    parents = np.zeros(len(points), "i4")
    for level, radius in enumerate(RADII):
        order = np.argsort(parents, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(parents[order])) + 1):
            while len(members):
                near = distances(points[members[:FIRST]], points[members]) <= radius
                free = np.ones(len(members), bool)
                for i in range(len(near)):
                    if free[i]:
                        near[i, i] = True
                        levels[level, members[near[i] & free]] = members[i]
                        free &= ~near[i]
                members = members[free]
        parents = levels[level]
    return levels


class Links:
    """Collects link counts of two sets of vectors, and links enough to connect them."""

    def __init__(self, a, b, same: bool, min_cosine: float):
        self.a, self.b, self.same, self.min_cosine = a, b, same, min_cosine
        self.reach = np.sqrt(2 - 2 * min_cosine) + SLACK
        self.counts_a, self.counts_b = np.zeros(len(a["node"]), "i8"), np.zeros(len(b["node"]), "i8")
        self.found = [np.empty((0, 2), "i8")]

    def visit(self, i, j, level: int = 0) -> None:
        """Compares members ``i`` of one tree with members ``j`` of the other from a level on."""
        if level == len(RADII) or len(i) * len(j) <= 4096:
            for at in range(0, len(i), TILE):
                for to in range(0, len(j), TILE):
                    self.compare(i[at : at + TILE], j[to : to + TILE])
            return
        nodes_i, nodes_j = self.nodes(self.a, i, level), self.nodes(self.b, j, level)
        (centres_i, radius_i), (centres_j, radius_j) = (
            (side["points"][[n[0] for n in nodes]].astype("f4"), np.array([n[2] for n in nodes]))
            for side, nodes in ((self.a, nodes_i), (self.b, nodes_j))
        )
        for at in range(0, len(nodes_i), TILE):
            # Centres too far apart for any two nodes go first; what is left has its own bound.
            cosine = centres_i[at : at + TILE] @ centres_j.T
            bound = lambda radii: 1 - np.minimum(radii + self.reach, 2) ** 2 / 2 - 1e-5
            p, q = np.nonzero(cosine >= bound(radius_i[at : at + TILE].max() + radius_j.max()))
            near = cosine[p, q] >= bound(radius_i[at + p] + radius_j[q])
            for p, q in zip(at + p[near], q[near]):
                if p != q or not self.same or len(nodes_i[p][1]) > 1:
                    self.visit(nodes_i[p][1], nodes_j[q][1], level + 1)

    @staticmethod
    def nodes(side, members, level):
        """(centre, members, covering radius) of each node of a level."""
        centres = side["levels"][level][members]
        order = np.argsort(centres, kind="stable")
        cuts = np.flatnonzero(np.diff(centres[order])) + 1
        far = side["far"][level]
        return [(centres[g[0]], members[g], far[members[g]].max() + SLACK) for g in np.split(order, cuts)]

    def compare(self, i, j) -> None:
        linked = self.a["points"][i] @ self.b["points"][j].T >= self.min_cosine
        if self.same:
            linked &= i[:, None] != j
        if not linked.any():
            return
        self.counts_a[i] += linked @ self.b["copies"][j]
        if not self.same:
            self.counts_b[j] += self.a["copies"][i] @ linked
        pairs = np.argwhere(linked) if linked.sum() <= 4 * sum(linked.shape) else spanning(linked)
        self.found.append(np.stack((self.a["node"][i[pairs[:, 0]]], self.b["node"][j[pairs[:, 1]]]), 1))


def spanning(linked: np.ndarray) -> np.ndarray:
    """Few of the links of a dense table that connect all it connects."""
    rows, columns, found = linked.any(1), linked.any(0), []
    while rows.any():
        reached = np.flatnonzero(rows)[:1]
        rows[reached] = False
        while len(reached):
            open_ = np.flatnonzero(columns)
            part = linked[np.ix_(reached, open_)]
            new = open_[part.any(0)]
            found.append(np.stack((reached[part.argmax(0)[part.any(0)]], new), 1))
            columns[new] = False
            if not len(new):
                break
            open_ = np.flatnonzero(rows)
            part = linked[np.ix_(open_, new)]
            reached = open_[part.any(1)]
            found.append(np.stack((reached, new[part.argmax(1)[part.any(1)]]), 1))
            rows[reached] = False
    return np.concatenate(found)


def near_pairs(nodes: DataFrame, min_cosine: float, block: int, max_pivots: int) -> DataFrame:
    """Links between distinct vectors: (node, other) rows that connect, and (node, NULL, links) counts.

    ``nodes`` has node, packed and copies.  Pivots are a bounded sample; they decide only
    where vectors meet, never whether.
    """
    total = nodes.count()
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(min(max_pivots, total // block + 1)).collect()
    pivots = unit_rows([r.packed for r in chosen])
    reach = np.sqrt(2 - 2 * min_cosine) + SLACK

    def deal(batches):
        for batch in batches:
            points = unit_rows(batch["packed"].to_pylist(), pivots.shape[1])
            apart = distances(points[:, : pivots.shape[1]], pivots)
            cell = apart.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell), pa.array(apart[np.arange(len(cell)), cell])], [*batch.schema.names, "cell", "apart"]
            )

    dealt = cut_lineage(nodes.select("node", "packed", "copies").mapInArrow(deal, "node long, packed binary, copies long, cell long, apart double"))
    cells = {r.cell: r for r in dealt.groupBy("cell").agg(F.max("apart").alias("radius"), F.count("*").alias("n")).collect()}
    radius = np.array([cells[c].radius if c in cells else -10.0 for c in range(len(pivots))])
    blocks = np.array([-(-cells[c].n // block) if c in cells else 0 for c in range(len(pivots))], "i8")
    first = np.cumsum(blocks) - blocks
    cell_of = np.repeat(np.arange(len(blocks)), blocks)

    def grow(frame: pd.DataFrame) -> pd.DataFrame:
        """Builds the tree of one block and sends it to every block where partners may be."""
        own, points = int(frame["block"].iloc[0]), unit_rows(frame["packed"], pivots.shape[1])
        frame["levels"] = list(cover_levels(points).T)
        frame["row"] = np.arange(len(frame))
        visits = (distances(points[:, : pivots.shape[1]], pivots) <= radius + reach + SLACK)[:, cell_of]
        home = cell_of == cell_of[own]
        visits[:, home] = True
        sent = []
        for other in np.flatnonzero(visits.any(0)):
            sent.append(frame[visits[:, other]].assign(low=min(own, other), high=max(own, other)))
        return pd.concat(sent)[["low", "high", "block", "row", "node", "copies", "packed", "levels"]]

    def side(frame: pd.DataFrame, width: int) -> dict:
        frame = frame.sort_values("row")
        points, rows = unit_rows(frame["packed"], width), frame["row"].to_numpy()
        # A centre that didn't come along is replaced by the first member that did.
        levels = np.stack(frame["levels"].to_numpy()).T
        levels = np.stack([np.unique(x, return_index=True)[1][np.unique(x, return_inverse=True)[1]] for x in levels]) if len(rows) else levels
        far = [np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[x]), 0)) for x in levels]
        return {"node": frame["node"].to_numpy(), "copies": frame["copies"].to_numpy(), "points": points, "levels": levels, "far": far}

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        low, high = int(frame["low"].iloc[0]), int(frame["high"].iloc[0])
        width = max(map(len, frame["packed"])) // 8
        parts = [frame[frame["block"] == b] for b in (low, high)]
        if not all(map(len, parts)):
            return pd.DataFrame({"node": [], "other": [], "links": []})
        a = side(parts[0], width)
        b = a if low == high else side(parts[1], width)
        links = Links(a, b, low == high, min_cosine)
        links.visit(np.arange(len(a["node"])), np.arange(len(b["node"])))
        pairs = np.unique(np.concatenate(links.found), axis=0)
        counts = np.concatenate((links.counts_a, links.counts_b))
        some = counts > 0
        return pd.concat([
            pd.DataFrame({"node": pairs[:, 0], "other": pd.array(pairs[:, 1], "Int64"), "links": 0}),
            pd.DataFrame({"node": np.concatenate((a["node"], b["node"]))[some], "other": pd.array([None] * some.sum(), "Int64"), "links": counts[some]}),
        ])

    starts, sizes = (F.array(*[F.lit(int(x)) for x in v] or [F.lit(0)]) for v in (first, np.maximum(blocks, 1)))
    block_of = F.get(starts, F.col("cell")) + F.pmod(F.xxhash64("node"), F.get(sizes, F.col("cell")))
    trees = dealt.select(block_of.alias("block"), "node", "packed", "copies").groupBy("block")
    sent = trees.applyInPandas(grow, "low long, high long, block long, row long, node long, copies long, packed binary, levels array<int>")
    return cut_lineage(sent.groupBy("low", "high").applyInPandas(join, "node long, other long, links long"))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.95, block: int = 8192, max_pivots: int = 1024) -> DataFrame:
    """For every vector its direct links and its group: vec_id, n_links, component_id, kept.

    Vectors link at a cosine of at least ``min_cosine``.  Equal vectors are compared once
    and counted as often as they occur.  A vector that is NULL, empty or zero, or has NULL or
    non-finite components, links with nothing.
    """
    packed = cut_lineage(pack_vectors(vectors))
    good = packed.where("packed IS NOT NULL").withColumn("digest", F.sha2("packed", 256))
    groups = cut_lineage(equal_groups(good, "vec_id", ["digest"]).drop("digest"))
    nodes = groups.where("vec_id = keep_id").select(F.col("vec_id").alias("node"), "packed", F.col("group_size").alias("copies"))
    alone = packed.where("packed IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = near_pairs(nodes, min_cosine, block, max_pivots)
    counts = found.where("other IS NULL").groupBy(F.col("node").alias("id")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = counts.join(joined, F.col("id") == F.col("node"), "left").select("id", "links", "component")
    result = groups.join(linked, groups.keep_id == linked.id, "left").select(
        "vec_id",
        (F.col("group_size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "keep_id").alias("component_id"),
    )
    return result.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, whatever their labels."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
