"""An interpolated modified Kneser-Ney bigram model of a corpus, and texts scored by it.

Counting is a Spark job: tasks count the words, then the word pairs, of their documents and
send packed sorted arrays to the task that owns the range.  Owners write sorted arrays into
the shared folder, and scoring workers map those files into memory, so the model may be
larger than any worker's memory and grows with the corpus; nothing is pruned.
"""

from __future__ import annotations

import re
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import cut_lineage, run_folder

START, END = np.uint64(1), np.uint64(2)  # stand before and after each text
SLICE = 1 << 20
WORD_COLUMNS = ("u8", "u8", "u8")
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def local_path(uri: str) -> str:
    """The path of a shared folder that is mounted on every worker, which mapping files into memory needs."""
    path = re.sub("^file:/+", "/", uri)
    if "://" in path:
        raise ValueError(f"{uri} is not mounted as a folder; name one that is")
    return path


def token_slices(texts):
    """Word hashes of texts in bounded slices: rows, hashes, which ones start a text, and the hash before the slice."""
    held, size, before = [], 0, START
    for row, text in enumerate(texts):
        text, at = (text.as_py() or "").encode().lower(), 0
        while at <= len(text):
            cut = SPACE.search(text, at + 8 * SLICE)
            stop = cut.start() if cut else len(text)
            found = [*map(xxhash.xxh64_intdigest, text[at:stop].split()), *([] if cut else [int(END)])]
            found = np.array(found, np.uint64)
            held.append((np.full(len(found), row), found, np.arange(len(found)) == (-1 if at else 0)))
            size, at = size + len(found), stop if cut else len(text) + 1
            if size >= SLICE:
                rows, hashes, firsts = map(np.concatenate, zip(*held))
                yield rows, hashes, firsts, before
                held, size, before = [], 0, hashes[-1]
    if size:
        yield *map(np.concatenate, zip(*held)), before


def pairs_of(hashes, firsts, before):
    """Distinct words of a slice, and for each token the places of the word before it and of itself."""
    known, where = np.unique(np.concatenate((hashes, [before, START])), return_inverse=True)
    left = np.concatenate((where[-2:-1], where[:-3]))
    left[firsts] = where[-1]
    return known, left, where[:-2]


class Table:
    """Columns in files, in order of a sorted first column, mapped into memory."""

    def __init__(self, parts: list[tuple[str, int]], kinds: str):
        self.starts = np.cumsum([0, *(n for _, n in parts)])
        self.columns = []
        for i, kind in enumerate(kinds):
            before = lambda n, i=i: n * sum(np.dtype(k).itemsize for k in kinds[:i])
            self.columns.append([np.memmap(path, kind, "r", before(n), n) for path, n in parts])
        self.first = np.array([c[0] for c in self.columns[0]], kinds[0])

    def find(self, keys):
        """Positions of sorted keys, -1 where absent."""
        found, cuts = np.full(len(keys), -1), [0, *np.searchsorted(keys, self.first[1:]), len(keys)]
        for column, start, a, b in zip(self.columns[0], self.starts, cuts, cuts[1:]):
            at = np.minimum(np.searchsorted(column, keys[a:b]), len(column) - 1)
            found[a:b] = np.where(column[at] == keys[a:b], at + start, -1)
        return found

    def take(self, column: int, positions):
        """Values at sorted positions; 0 at -1."""
        values, cuts = np.zeros(len(positions), self.columns[column][0].dtype), np.searchsorted(positions, self.starts)
        for data, start, a, b in zip(self.columns[column], self.starts, cuts, cuts[1:]):
            values[a:b] = data[positions[a:b] - start]
        return values


@lru_cache(maxsize=8)
def _opened(parts: tuple, kinds: tuple) -> Table:
    return Table(parts, kinds)


def open_table(parts, kinds) -> Table:
    """The table over these files, opened once per worker process."""
    return _opened(tuple(map(tuple, parts)), tuple(kinds))


def totals(keys, *values):
    """Sorted distinct keys with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else []
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def packets(owner, keys, *counts) -> pa.RecordBatch:
    """Rows (part, keys, counts...) for sorted ``keys``, one per owning part, in few bytes.

    Keys are written as differences, which leaves mostly zeros in their upper bytes.
    """
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    rows = [
        (int(owner[a]), *(zstandard.compress(c.tobytes(), 1) for c in (np.diff(keys[a:b], prepend=np.uint64(0)), *(c[a:b].astype("u8") for c in counts))))
        for a, b in zip(cuts, [*cuts[1:], len(keys)])
    ]
    columns = list(zip(*rows)) or [()] * (2 + len(counts))
    arrays = [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.binary()) for c in columns[1:])]
    return pa.RecordBatch.from_arrays(arrays, ["part", "keys", *(f"count{i}" for i in range(len(counts)))])


def packet_schema(counts: int) -> str:
    return "part long, keys binary" + "".join(f", count{i} binary" for i in range(counts))


def merged(sent: DataFrame, parts: int, finish, schema: str) -> DataFrame:
    """Brings the packets of each part together, adds up equal keys, and hands the sums to ``finish``."""

    def merge(part, held):
        columns = list(zip(*held))
        keys = np.concatenate([np.cumsum(np.frombuffer(zstandard.decompress(k), "u8")) for k in columns[0]])
        counts = [np.frombuffer(b"".join(map(zstandard.decompress, c)), "u8") for c in columns[1:]]
        return finish(part, *totals(keys, *counts))

    def merge_batches(batches):
        part, held = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != part:
                    yield from merge(part, held)
                    held = []
                part = row[0]
                held.append(row[1:])
        if held:
            yield from merge(part, held)

    return sent.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(merge_batches, schema)


def save_columns(folder: str, *columns) -> str:
    path = f"{folder}/{uuid.uuid4().hex}"
    with open(path, "wb") as file:
        for column in columns:
            column.tofile(file)
    return path


def discounts(n) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, from how often counts 1 to 4 occur."""
    n1, n2, n3, n4 = (float(x) for x in n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0, *(min(max(d, 0.05), k) for k, d in enumerate(raw, 1))])


def counts_of(counts) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def count_words(docs: DataFrame, folder: str, parts: int) -> list:
    """The vocabulary: files of sorted word hashes, their counts, and the tokens before each word."""

    def count(batches):
        for batch in batches:
            for _, hashes, firsts, _ in token_slices(batch["text"]):
                words, counts = np.unique(np.append(hashes, np.repeat(START, firsts.sum())), return_counts=True)
                owner = (words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                yield packets(owner.astype("i8"), words, counts)

    def save(part, words, counts):
        path = save_columns(folder, words, counts, np.cumsum(counts) - counts)
        texts = int(counts[words == START].sum())
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n": len(words), "tokens": int(counts.sum()), "texts": texts}])

    listing = merged(docs.mapInArrow(count, packet_schema(1)), parts, save, "part long, path string, n long, tokens long, texts long")
    return sorted(cut_lineage(listing).collect())


def count_pairs(docs: DataFrame, folder: str, parts: int, words: list) -> DataFrame:
    """Files of sorted word pairs with their counts, and per word how many pairs it starts or ends.

    Rows with part -1 name a file; the others are packets for the owner of the word.
    """
    vocabulary, first_id = [(r.path, r.n) for r in words], np.cumsum([0, *(r.n for r in words)])
    before = np.cumsum([0, *(r.tokens for r in words)])

    def count(batches):
        table = open_table(vocabulary, WORD_COLUMNS)
        for batch in batches:
            for _, hashes, firsts, last in token_slices(batch["text"]):
                known, left, right = pairs_of(hashes, firsts, last)
                ids = table.find(known)
                pairs, counts = np.unique(ids[left].astype("u8") << np.uint64(32) | ids[right].astype("u8"), return_counts=True)
                # Parts hold about equally many tokens; a frequent first word is split by the second.
                at = np.searchsorted(ids, (pairs >> np.uint64(32)).astype("i8"))
                mass = table.take(2, ids) + before[np.searchsorted(first_id, ids, "right") - 1]
                within = (pairs & np.uint64(0xFFFFFFFF)) / first_id[-1] * table.take(1, ids)[at]
                owner = np.minimum((mass[at] + within) / before[-1] * parts, parts - 1)
                yield packets(owner.astype("i8"), pairs, counts)

    def save(_, pairs, counts):
        path = save_columns(folder, pairs, counts)
        yield pa.RecordBatch.from_pylist(
            [{"part": -1, "path": path, "first": int(pairs[0]), "n": len(pairs), "often": counts_of(counts)}], schema=arrow
        )
        left, right, one = pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF), np.ones(len(pairs), "u8")
        starts = totals(left, *((np.minimum(counts, 3) == k).astype("u8") for k in (1, 2, 3)))
        ends, ended = totals(right, one)
        ids, *sums = totals(
            np.concatenate((starts[0], ends)),
            *(np.concatenate((s, np.zeros(len(ends), "u8"))) for s in starts[1:]),
            np.concatenate((np.zeros(len(starts[0]), "u8"), ended)),
        )
        sent = packets(np.searchsorted(first_id, ids.astype("i8"), "right") - 1, ids, *sums)
        yield pa.RecordBatch.from_arrays(
            [sent[f.name] if f.name in sent.schema.names else pa.nulls(len(sent), f.type) for f in arrow], schema=arrow
        )

    columns = [("part", pa.int64()), ("keys", pa.binary()), *((f"count{i}", pa.binary()) for i in range(4))]
    arrow = pa.schema([*columns, ("path", pa.string()), ("first", pa.int64()), ("n", pa.int64()), ("often", pa.list_(pa.int64()))])
    schema = packet_schema(4) + ", path string, first long, n long, often array<long>"
    return cut_lineage(merged(docs.mapInArrow(count, packet_schema(1)), parts, save, schema))


def train(docs: DataFrame, folder: str) -> dict:
    """Counts all texts of ``docs`` into ``folder``; returns the small description that scoring needs.

    It lists the files, one per part, and a handful of totals.  Counts take 64 bits and word ids 32; more
    distinct words than those hold raise an OverflowError.
    """
    folder, parts = local_path(folder), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("text")
    words = count_words(docs, folder, parts)
    model = {"words": [(r.path, r.n) for r in words], "tokens": sum(r.tokens - r.texts for r in words)}
    if not words:
        return model | {"pairs": [], "contexts": [], "types": 0}
    first_id = np.cumsum([0, *(r.n for r in words)])
    if first_id[-1] > 1 << 32:
        raise OverflowError(f"{first_id[-1]} distinct words; a pair of word ids has room for {1 << 32}")
    sent = count_pairs(docs, folder, parts, words)

    def save(part, ids, *sums):
        dense = np.zeros((4, words_in[part]), "u8")
        dense[:, ids.astype("i8") - first_id[part]] = sums
        row = {"part": part, "path": save_columns(folder, *dense), "n": words_in[part], "often": counts_of(dense[3])}
        yield pa.RecordBatch.from_pylist([row])

    words_in = [r.n for r in words]
    names = packet_schema(4).replace(" long", "").replace(" binary", "").split(", ")
    contexts = merged(sent.where("part >= 0").select(*names), parts, save, "part long, path string, n long, often array<long>")
    contexts = sorted(cut_lineage(contexts).collect())
    pairs = sent.where("part < 0").select("path", "first", "n", "often").orderBy("first").collect()
    return model | {
        "types": int(first_id[-1]) - 1,
        "pairs": [(r.path, r.n) for r in pairs],
        "contexts": [(r.path, r.n) for r in contexts],
        "distinct_pairs": sum(r.n for r in pairs),
        "pair_discounts": discounts(np.sum([r.often for r in pairs], axis=0)),
        "word_discounts": discounts(np.sum([r.often for r in contexts], axis=0)),
        "often": np.sum([r.often for r in contexts], axis=0).tolist(),
    }


class Scorer:
    """Looks tokens up in a trained model whose files are mapped into memory."""

    def __init__(self, model: dict):
        self.model, self.empty = model, not model["words"]
        if not self.empty:
            self.words = open_table(model["words"], WORD_COLUMNS)
            self.pairs = open_table(model["pairs"], ("u8", "u8"))
            self.contexts = open_table(model["contexts"], ("u8",) * 4)
            # What discounting takes from the words goes to all of them and one unknown word alike.
            d, often = model["word_discounts"], model["often"]
            more = model["types"] - often[0] - often[1]
            self.spread = (d[1] * often[0] + d[2] * often[1] + d[3] * more) / model["distinct_pairs"] / (model["types"] + 1)

    def tokens(self, hashes, firsts, before):
        """Per token: its training count, and its log10 probability after the word before it."""
        if self.empty:
            return np.zeros(len(hashes), "u8"), np.zeros(len(hashes))
        known, left, right = pairs_of(hashes, firsts, before)
        ids = self.words.find(known)
        order = np.argsort(ids, kind="stable")
        counts, *contexts = (self._by_id(t, c, ids, order) for t, c in [(self.words, 1), *((self.contexts, i) for i in range(4))])
        d = self.model["word_discounts"]
        word = np.maximum(contexts[3] - d[np.minimum(contexts[3], 3)], 0) / self.model["distinct_pairs"] + self.spread
        d = self.model["pair_discounts"]
        seen = np.maximum(counts, 1)
        back = np.where(counts > 0, (d[1] * contexts[0] + d[2] * contexts[1] + d[3] * contexts[2]) / seen, 1.0)
        pairs = np.where((ids[left] >= 0) & (ids[right] >= 0), ids[left] << 32 | ids[right], -1).astype("u8")
        distinct, where = np.unique(pairs, return_inverse=True)
        found = self.pairs.take(1, np.sort(at := self.pairs.find(distinct)))[np.argsort(np.argsort(at, kind="stable"))][where]
        chance = np.maximum(found - d[np.minimum(found, 3)], 0) / seen[left] + back[left] * word[right]
        return counts[right], np.log10(chance)

    @staticmethod
    def _by_id(table, column, ids, order):
        values = np.empty(len(ids), "i8")
        values[order] = table.take(column, ids[order])
        return values


def score(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every whole text.

    ``score`` is the log10 probability of the words and the end of the text; ``base_score``
    is that of a unigram model with one added to every count.  A NULL text counts as empty.
    Both scores are 0 if the model was trained on nothing.
    """
    tokens, types = model["tokens"], model["types"]

    def score_batches(batches):
        scorer = Scorer(model)
        for batch in batches:
            sums = np.zeros((4, len(batch)))
            for rows, hashes, firsts, before in token_slices(batch["text"]):
                counts, chance = scorer.tokens(hashes, firsts, before)
                base = np.log10((counts + 1.0) / (tokens + types + 1))
                for i, values in enumerate((np.ones(len(rows)), counts > 0, base, chance)):
                    sums[i] += np.bincount(rows, values, len(batch))
            columns = [batch["doc_id"], *(pa.array(s.astype("i8")) for s in sums[:2]), *map(pa.array, sums[2:])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return docs.select("doc_id", "text").mapInArrow(score_batches, schema)


def held_out(doc_id: str = "doc_id", folds: int = 7, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def run_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a model of those outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out()), run_folder(spark, "ngrams"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model["tokens"]).cast("long").alias("train_tokens"), "base_score", "score",
    )
