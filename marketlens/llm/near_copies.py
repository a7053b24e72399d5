"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is embedded as the number of set bits in each two-bit segment, written in
unary, so that the Manhattan distance of two embeddings is a bit count and never exceeds
the distance of the fingerprints.  Segments are gathered into bands; two embeddings at
Manhattan distance ``d`` agree wholly in all but ``d`` bands.  The grid therefore has a
cell for every choice of that many bands, every pair within range shares a cell, and pairs
in a cell are tested by the bound first and by the fingerprints themselves then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.copies import equal_groups
from marketlens.session import cut_lineage

LOW_BITS = 0x5555555555555555
SHINGLES_AT_ONCE = 1 << 16
SMALL_CELL = 12


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends, n = ends.tolist()[shingle - 1 :], len(words) - shingle + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        some = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in some], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint (long) of every whole text; a NULL text counts as empty."""

    def hash_batches(batches):
        for batch in batches:
            prints = [simhash(t.as_py() or "", shingle) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(hash_batches, "doc_id long, fingerprint long")


def embed(fingerprint):
    """Set bits per two-bit segment, in unary: 00, 01 or 11."""
    lower = fingerprint & np.uint64(LOW_BITS)
    upper = (fingerprint >> np.uint64(1)) & np.uint64(LOW_BITS)
    return lower | upper | ((lower & upper) << np.uint64(1))


def _embedded(c: str) -> Column:
    lower = F.col(c).bitwiseAND(F.lit(LOW_BITS))
    upper = F.shiftrightunsigned(c, 1).bitwiseAND(F.lit(LOW_BITS))
    return lower.bitwiseOR(upper).bitwiseOR(F.shiftleft(lower.bitwiseAND(upper), 1))


def cells(prints: DataFrame, distance: int, bands: int) -> DataFrame:
    """One row per fingerprint and choice of ``bands - distance`` bands, with its grid cell."""
    edges = [2 * (32 * i // bands) for i in range(bands + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    choices = [sum(chosen) for chosen in combinations(masks, bands - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in choices]
    cell = [F.xxhash64(F.lit(i), F.col("embedded").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]
    return prints.withColumn("embedded", _embedded("fingerprint")).select(
        F.explode(F.array(*cell)).alias("cell"), "node", "fingerprint"
    )


def _near(a, b, distance: int):
    """Whether fingerprints are near: the bound first, then exactly for those it lets through."""
    near = np.bitwise_count(embed(a) ^ embed(b)) <= distance
    near[near] = np.bitwise_count((a ^ b)[near] if np.ndim(b) else a[near] ^ b) <= distance
    return near


def _connect(node, prints, distance: int) -> Iterator[tuple]:
    """Links that connect what is near within one cell, at most one per member.

    Members reached are no longer compared with each other, so a cell full of near copies
    takes little more than one pass.
    """
    open_ = np.arange(len(node))
    while len(open_):
        reached, open_ = [open_[0]], open_[1:]
        while reached and len(open_):
            at = reached.pop()
            near = _near(prints[open_], prints[at], distance)
            yield np.full(near.sum(), node[at]), node[open_[near]]
            reached.extend(open_[near])
            open_ = open_[~near]


def _cell_links(cell, node, prints, distance: int) -> list[tuple]:
    """Links within the cells of sorted rows, enough to connect all that is near."""
    starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    sizes = np.diff(np.append(starts, len(cell)))
    links = []
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        links.extend(_connect(node[start : start + size], prints[start : start + size], distance))
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    cell, node, prints = cell[small], node[small], prints[small]
    for lag in range(1, SMALL_CELL):
        first = np.flatnonzero(cell[lag:] == cell[:-lag])
        if not len(first):
            break
        first = first[_near(prints[first], prints[first + lag], distance)]
        links.append((node[first], node[first + lag]))
    return links


def near_links(prints: DataFrame, distance: int = 4, bands: int = 8) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has node and fingerprint, each fingerprint once.  Pairs far apart are never
    linked, and no near pair is left unconnected.
    """

    def link_batches(batches):
        held = None
        for batch in batches:
            rows = [batch[c].to_numpy() for c in ("cell", "node", "fingerprint")]
            if not len(rows[0]):
                continue
            if held and held[0][0][0] == rows[0][-1]:  # one cell goes on through the whole batch
                held.append(rows)
                continue
            rows = [np.concatenate(c) for c in zip(*held, rows)] if held else rows
            last = np.searchsorted(rows[0], rows[0][-1])  # the last cell may go on in the next batch
            held = [[c[last:] for c in rows]]
            yield from batch_of(_cell_links(*(c[:last] for c in rows[:2]), rows[2][:last].view(np.uint64), distance))
        if held:
            rows = [np.concatenate(c) for c in zip(*held)]
            yield from batch_of(_cell_links(*rows[:2], rows[2].view(np.uint64), distance))

    def batch_of(links):
        if links and (pairs := np.unique(np.concatenate([np.stack(x, 1) for x in links]), axis=0)).size:
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    sorted_cells = cells(prints, distance, bands).repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(link_batches, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, fingerprint (hexadecimal), component_id.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at
    most ``distance`` bits.  Texts without words share the fingerprint zero.  Documents with
    equal fingerprints are compared once, so large groups of copies cost nothing extra.
    """
    found = equal_groups(fingerprints(docs, shingle), "doc_id", ["fingerprint"])
    found = cut_lineage(found.select("doc_id", "fingerprint", "keep_id"))
    distinct = found.where("doc_id = keep_id").select(F.col("keep_id").alias("node"), "fingerprint")
    groups = connected_components(near_links(distinct, distance)).where("node > component")
    return found.join(groups, found.keep_id == groups.node, "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component", "keep_id").alias("component_id"),
    )


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
