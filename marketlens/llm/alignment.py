"""Alignment of two tokenizers over a corpus: which tokens cover the same bytes.

A byte-level vocabulary and a sentence-piece vocabulary cut the same bytes differently.  Their
lists of token ends are intersected by galloping: each end of the shorter list starts near its
place in the longer one, steps on in doubling strides until it is bracketed, and is then found
by binary search.  Ends that both lists have cut a text into groups, and the differences
between neighbouring ranks are the ranges of tokens that overlap.

The corpus is encoded once and stored.  A first pass over the token ids counts in how many
documents each pair of ids is linked; the counts lie in the shared folder as sorted arrays, at
most one entry per pair of vocabulary entries, and a second pass looks them up.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.ngrams import local_path, merged, open_table, packet_schema, packets, save_columns
from marketlens.llm.tokens import byte_letters
from marketlens.session import cut_lineage, run_folder

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Contractions, letters, digits and other symbols, each with one space before; white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")
SLICE = 1 << 19
SPREAD = np.uint64(2654435761)  # an odd factor: spreads ids over 32 bits, each to a place of its own
LOW = np.uint64(0xFFFFFFFF)
TABLE_COLUMNS = ("u8", "u8", "u1")


class Tokenizers(dict):
    """Both tokenizers; as a dict, the packed ids of recent words, or None if the bytes don't survive.

    No token of either vocabulary goes on from a word over the space behind it, so texts can be
    encoded word by word.
    """

    def __init__(self, byte_level: bytes, pieces: bytes, remembered: int = 200_000):
        spec = json.loads(byte_level)
        of_letter = {c: b for b, c in byte_letters().items()}
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(of_letter[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        formed = [spec["model"]["vocab"][m.replace(" ", "")] for m in merges]
        if formed != sorted(formed):
            raise ValueError("the vocabulary must number its tokens in the order of their merges")
        self.first = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("pieces must not hold a space behind other characters")
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = [
            bytes([int(name[3:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        ]
        self.remembered = remembered

    def __missing__(self, word: str) -> tuple[bytes, bytes] | None:
        first, want = self.first.encode_ordinary(" " + word), f" {word}".encode()
        second = self.second.encode(word) if word else [self.second.piece_to_id("▁")]
        same = b"".join(map(self.first_bytes.__getitem__, first)) == want == b"".join(map(self.second_bytes.__getitem__, second))
        ids = (np.array(first, "<u4").tobytes(), np.array(second, "<u4").tobytes()) if same else None
        if len(word) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """Packed ids of a space and the text by each tokenizer; none if either loses bytes."""
        words = SPACE_AFTER_WORD.split(text) if "  " in text or text[:1] == " " else text.split(" ")
        found = list(map(self.__getitem__, words)) if text else []
        if None in found:
            return b"", b""
        return b"".join([f for f, _ in found]), b"".join([s for _, s in found])


@lru_cache(maxsize=2)
def _tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    """One pair of tokenizers per worker process."""
    return Tokenizers(byte_level, pieces)


def encode_with_both(docs: DataFrame, byte_level: bytes, pieces: bytes) -> DataFrame:
    """doc_id and the packed token ids of every whole text, ``first`` and ``second``."""
    files = docs.sparkSession.sparkContext.broadcast((byte_level, pieces))  # a few MB, whatever the corpus

    def encode(batches):
        both = _tokenizers(*files.value)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                rows.append((doc_id, *both.encode(text.as_py() or "")))
                size += len(rows[-1][1])
                if size > 4 * SLICE or len(rows) == len(batch):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types, names = [pa.int64(), pa.binary(), pa.binary()], ["doc_id", "first", "second"]
    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, first binary, second binary")


def gallop(short: np.ndarray, long: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many values of ``long`` are smaller than each of ``short``, searched outwards from ``start``."""
    low, high = np.zeros(len(short), "i8"), np.full(len(short), len(long))
    up = long[np.minimum(start, len(long) - 1)] < short
    low[up], high[~up] = start[up] + 1, start[~up]
    for way, active in ((1, np.flatnonzero(up)), (-1, np.flatnonzero(~up))):
        stride = 1
        while len(active):
            at = start[active] + way * stride
            inside = (at >= 0) & (at < len(long))
            active, at = active[inside], at[inside]
            smaller = long[at] < short[active]
            low[active[smaller]], high[active[~smaller]] = at[smaller] + 1, at[~smaller]
            active = active[smaller if way > 0 else ~smaller]
            stride *= 2
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        smaller = long[middle] < short[active]
        low[active[smaller]], high[active[~smaller]] = middle[smaller] + 1, middle[~smaller]
        active = active[low[active] < high[active]]
    return low


def align(first_ends, second_ends, first_counts, second_counts):
    """Common ends and overlapping tokens of texts that follow each other.

    Takes the ends of all tokens and how many of them each text has.  Returns the places of the
    common ends in either list, and the linked tokens as places in either list.
    """
    swap = len(first_ends) > len(second_ends)
    short, long = (second_ends, first_ends) if swap else (first_ends, second_ends)
    here, there = (second_counts, first_counts) if swap else (first_counts, second_counts)
    place = np.arange(len(short)) - np.repeat(np.cumsum(here) - here, here)
    start = np.repeat(np.cumsum(there) - there, here) + place * np.repeat(there, here) // np.repeat(here, here)
    rank = gallop(short, long, start)
    common = long[rank] == short
    # A token overlaps what stands between the end before it and its own.
    since = np.concatenate(([0], (rank + common)[:-1]))
    many = rank - since + 1
    here = np.repeat(np.arange(len(short)), many)
    there = np.arange(len(here)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(since, many)
    cuts, links = (np.flatnonzero(common), rank[common]), (here, there)
    return (*cuts[::-1], *links[::-1]) if swap else (*cuts, *links)


@lru_cache(maxsize=8)
def _followed_by(mark: str, ids: int) -> np.ndarray:
    """The decimal text of every id with a mark behind it."""
    return np.array([f"{i}{mark}" for i in range(ids)], object)


class Aligned:
    """A slice of encoded documents with its groups and links."""

    def __init__(self, rows: list[tuple[int, bytes, bytes]], sizes: tuple[np.ndarray, np.ndarray]):
        self.doc_ids = [r[0] for r in rows]
        self.first, self.second = (np.frombuffer(b"".join([r[k] for r in rows]), "<u4") for k in (1, 2))
        self.n_first, self.n_second = (np.array([len(r[k]) // 4 for r in rows], "i8") for k in (1, 2))
        ends = (np.cumsum(size[ids]) for size, ids in zip(sizes, (self.first, self.second)))
        self.first_cuts, self.second_cuts, self.left, self.right = align(*ends, self.n_first, self.n_second)
        self.row = np.repeat(np.arange(len(rows)), self.n_first)
        link_row, base = self.row[self.left].astype("u8"), np.uint64(len(sizes[1]))
        span = base * np.uint64(len(sizes[0]))
        pairs = self.first[self.left].astype("u8") * base + self.second[self.right]
        # Every pair once per document, with how often it is linked there.
        found, self.times = np.unique(link_row * span + pairs, return_counts=True)
        self.pair_row = (found // span).astype("i8")
        ids = found % span
        self.keys = ((ids // base * SPREAD) & LOW) << np.uint64(32) | ids % base

    def groups(self, sizes) -> list[str]:
        """Per document its groups as ``a1,a2|b1;a3|b2,b3``."""
        n, m = len(self.first), len(self.second)
        text = np.empty(n + m, object)
        group_first = np.searchsorted(self.first_cuts, np.arange(n))
        group_second = np.searchsorted(self.second_cuts, np.arange(m))
        ends = [np.concatenate(([0], cuts + 1)) for cuts in (self.first_cuts, self.second_cuts)]
        at_first = np.arange(n) + ends[1][group_first]
        at_second = np.arange(m) + ends[0][group_second + 1]
        for k, at, ids, cuts in ((0, at_first, self.first, self.first_cuts), (1, at_second, self.second, self.second_cuts)):
            text[at] = _followed_by(",", len(sizes[k]))[ids]
            text[at[cuts]] = _followed_by("|;"[k], len(sizes[k]))[ids[cuts]]
        stops = np.cumsum(self.n_first + self.n_second)
        return ["".join(text[a:b].tolist())[:-1] for a, b in zip([0, *stops], stops)]


def slices(batch: pa.RecordBatch):
    """Encoded documents of a batch, about ``SLICE`` tokens at a time."""
    rows, size = [], 0
    for row in zip(*(c.to_pylist() for c in batch.columns)):
        rows.append(row)
        size += len(row[1]) // 4
        if size >= SLICE:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def count_links(encoded: DataFrame, sizes, folder: str) -> list[tuple[str, int]]:
    """Files of sorted id pairs, the number of documents that link each, and whether it is its first id's highest."""

    def count(batches):
        for batch in batches:
            for rows in slices(batch):
                keys, n = np.unique(Aligned(rows, sizes).keys, return_counts=True)
                yield packets(((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype("i8"), keys, n)

    def save(part, keys, counts):
        starts = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=np.uint64(1 << 33)))
        best = np.maximum.reduceat(counts, starts)
        highest = counts == np.repeat(best, np.diff(starts, append=len(keys)))
        path = save_columns(folder, keys, counts, highest.astype("u1"))
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n": len(keys)}])

    parts = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = merged(encoded.mapInArrow(count, packet_schema(1)), parts, save, "part long, path string, n long")
    return [(r.path, r.n) for r in sorted(cut_lineage(files).collect())]  # one row per part


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str, folder: str) -> DataFrame:
    """How two tokenizers cut every whole text, and how common each of their links is.

    ``byte_level`` and ``pieces`` are paths of tokenizer files, ``folder`` a fresh shared folder.
    Returns doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping pairs of tokens), n_best
    (links whose ids are linked in as many documents as the first id ever is with any), count_sum
    (documents that link the same ids, summed over links) and groups (``a1,a2|b1;a3|b2,b3``).
    A NULL or empty text, or one whose bytes a tokenizer changes, has no tokens: all counts are
    0 and groups is empty.
    """
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        files = a.read(), b.read()
    both = Tokenizers(*files)
    sizes = tuple(np.array(list(map(len, tokens)), "i8") for tokens in (both.first_bytes, both.second_bytes))
    encode_with_both(docs, *files).write.option("compression", "zstd").parquet(f"{folder}/encoded")
    encoded = docs.sparkSession.read.parquet(f"{folder}/encoded")
    table = count_links(encoded, sizes, local_path(folder))

    def look_up(batches):
        counts = open_table(table, TABLE_COLUMNS) if table else None
        for batch in batches:
            for rows in slices(batch):
                found, n = Aligned(rows, sizes), len(rows)
                keys, where = np.unique(found.keys, return_inverse=True)
                at = counts.find(keys) if len(keys) else np.zeros(0, "i8")
                documents, highest = (counts.take(k, at)[where] if len(keys) else at for k in (1, 2))
                per_row = lambda row, weights=None: np.bincount(row, weights, n).astype("i8")
                columns = [
                    found.n_first, found.n_second, per_row(found.row[found.first_cuts]), per_row(found.row[found.left]),
                    per_row(found.pair_row, found.times * highest), per_row(found.pair_row, found.times * documents.astype("f8")),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(found.doc_ids, pa.int64()), *map(pa.array, columns), pa.array(found.groups(sizes), pa.string())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return encoded.mapInArrow(look_up, ", ".join(f"{c} long" for c in names[:-1]) + ", groups string")


def run_aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of a byte-level and a sentence-piece vocabulary over all documents, groups as digests."""
    names = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL_FILE, PIECE_FILE))
    found = aligned_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *names, run_folder(spark, "alignment"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select(*found.columns[:-1], digest.alias("groups_sha256"))
