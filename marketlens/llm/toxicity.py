"""Toxicity scores from a learned lexicon, with misspellings and context.

Terms are words, or stems that cover inflected forms, which occur far more often in
documents labelled toxic.  A trie of the terms is intersected with the Levenshtein
automaton of each unknown word, so misspelled terms count too, unless clean documents use
the word as well.  The words around a hit tell abuse from quotation.  A logistic model of
the hits gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+|[\"“”„«»‹›]")
QUOTES = frozenset("\"“”„«»‹›")
# Words that introduce somebody else's words, in the corpus languages.
REPORTING = frozenset("said says wrote quote quoted called sagte schrieb zitat dit écrit cité dijo escribió cita".split())
WINDOW = 6
STEMS = (4, 5, 6, 7, 8)
MIN_FUZZY = 5
EXACT, MISSPELLED, STEM = 1, 2, 3


def trie_of(terms) -> dict:
    root: dict = {}
    for term in terms:
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = term
    return root


def misspelled(word: str, trie: dict, edits: int = 1) -> str | None:
    """A term within ``edits`` insertions, deletions or substitutions of the word, if the trie has one.

    States of the word's Levenshtein automaton are rows of edit distances; a branch of the
    trie is left as soon as its state can't accept any more.
    """
    open_ = [(trie, list(range(len(word) + 1)))]
    while open_:
        node, row = open_.pop()
        if "" in node and row[-1] <= edits:
            return node[""]
        for letter, child in node.items():
            if letter:
                state, left = [row[0] + 1], row[0] + 1
                for i, other in enumerate(word):
                    left = min(left + 1, row[i + 1] + 1, row[i] + (letter != other))
                    state.append(left)
                if min(state) <= edits:
                    open_.append((child, state))
    return None


class Speller:
    """Finds misspelled terms; words that share neither half of any term are passed over at once."""

    def __init__(self, terms):
        terms = [t for t in terms if len(t) >= MIN_FUZZY]
        self.trie = trie_of(terms)
        # One edit leaves the first or the second half of a term as it is.
        self.heads, self.tails = {t[: len(t) // 2] for t in terms}, {t[len(t) // 2 :] for t in terms}
        self.head_sizes, self.tail_sizes = sorted({*map(len, self.heads)}), sorted({*map(len, self.tails)})

    def __call__(self, word: str) -> bool:
        if not MIN_FUZZY <= len(word) <= 40:
            return False
        half = any(word[:n] in self.heads for n in self.head_sizes) or any(word[-n:] in self.tails for n in self.tail_sizes)
        return half and misspelled(word, self.trie) is not None


class Lexicon(dict):
    """Maps each word to the kind of hit it is, 0 for none; remembers recent words."""

    def __init__(self, words, stems, clean, remembered: int = 400_000):
        self.words, self.stems, self.clean = frozenset(words), frozenset(stems), frozenset(clean)
        self.speller, self.remembered = Speller(words), remembered

    def __missing__(self, word: str) -> int:
        kind = 0
        if word in self.words:
            kind = EXACT
        elif any(word[:n] in self.stems for n in STEMS):
            kind = STEM
        elif word not in self.clean and self.speller(word):
            kind = MISSPELLED
        if len(self) >= self.remembered:
            self.clear()
        self[word] = kind
        return kind

    def features(self, text: str) -> list[float]:
        """Log counts of words, misspellings and stems used as abuse, of quoted hits, and their share of the text."""
        words = TOKEN.findall(text.lower())
        kinds = list(map(self.__getitem__, words))
        counts, quoted = [0, 0, 0, 0], 0
        if any(kinds):
            for i, kind in enumerate(kinds):
                if kind:
                    before, after = words[max(0, i - WINDOW) : i], words[i + 1 : i + 1 + WINDOW]
                    said = not REPORTING.isdisjoint(before) or not REPORTING.isdisjoint(after)
                    marks = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
                    quoted += said or marks
                    counts[kind] += not (said or marks)
        hits = sum(counts) + quoted
        return [*(math.log1p(n) for n in counts[1:]), math.log1p(quoted), math.log1p(100 * hits / max(1, len(words)))]


def forms(docs: DataFrame) -> DataFrame:
    """Words of all texts, and their stems as ``stem*``, with the numbers of toxic and clean documents that use them."""

    def count(batches):
        for batch in batches:
            counts = Counter(), Counter()
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                words = set(TOKEN.findall((text.as_py() or "").lower())) - QUOTES
                counts[toxic].update(words)
                counts[toxic].update({f"{w[:n]}*" for w in words for n in STEMS if len(w) > n})
            found = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(found, pa.string()), *(pa.array([c[f] for f in found], pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["form", "clean", "toxic"])

    counts = docs.select("toxic", "text").mapInArrow(count, "form string, clean long, toxic long")
    return counts.groupBy("form").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> list[float]:
    """Weights of a logistic model, the constant first, by Newton's method."""
    x = np.column_stack((np.ones(len(x)), x))
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights.tolist()


def with_features(docs: DataFrame, lexicon: dict) -> DataFrame:
    """doc_id and the hit features of every whole text."""

    def look_up(batches):
        known = _lexicon(lexicon["words"], lexicon["stems"], lexicon["clean"])
        for batch in batches:
            features = [known.features(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(features, pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(look_up, "doc_id long, features array<double>")


@lru_cache(maxsize=2)
def _lexicon(*terms) -> Lexicon:
    return Lexicon(*terms)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, max_terms: int = 2_000, min_docs: int = 8, min_odds: float = 3.0) -> dict:
    """Learns lexicon and weights from ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic).

    Learning uses a seeded sample of at most ``max_docs`` labelled documents, one of those
    with the same label that begin or end alike, and keeps the ``max_terms`` most frequent
    terms.  Reruns learn from the same documents.  Rows without a label are left out.  Without
    any toxic document all scores are low.
    """
    chosen = labels.where("toxic IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")))  # max_docs rows
    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id")).drop("id")
    # Near copies would make terms of all their words; most share their first or last characters.
    # The one with the smallest doc_id stands for those with the same label.
    for end in (F.left("text", F.lit(200)), F.right("text", F.lit(200))):
        first = F.min(F.struct("doc_id", "text")).alias("first")
        sample = sample.groupBy(end.alias("end"), "toxic").agg(first).select("first.*", "toxic")
    sample = sample.persist()
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = forms(sample).persist()
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    terms = counts.where((F.col("toxic") >= min_docs) & (odds >= min_odds)).orderBy(F.desc("toxic"), "form").limit(max_terms)
    terms = [r.form for r in terms.collect()]
    words = tuple(t for t in terms if not t.endswith("*"))
    stems = tuple(t[:-1] for t in terms if t.endswith("*"))
    speller = Speller(words)

    def neighbours(batches):
        for batch in batches:
            yield batch.filter(pa.array([speller(f.as_py()) for f in batch["form"]], pa.bool_()))

    # Clean words one edit away from a term are few: a term has a bounded number of neighbours.
    near = counts.where((F.col("clean") > 0) & ~F.col("form").endswith("*"))
    near = [r.form for r in near.select("form").mapInArrow(neighbours, "form string").collect()]
    lexicon = {"words": words, "stems": stems, "clean": tuple(set(near) - set(words))}
    rows = with_features(sample, lexicon).join(sample.select("doc_id", "toxic"), "doc_id").select("features", "toxic").collect()
    x, y = np.array([r.features for r in rows] or np.zeros((1, 5))), np.array([r.toxic for r in rows] or [0], "f8")
    counts.unpersist()
    sample.unpersist()
    return lexicon | {"weights": fit_logistic(x, y)}


def score(docs: DataFrame, model: dict) -> DataFrame:
    """doc_id, score from 0 to 1 and predicted (1 from 0.5 on); a NULL text counts as empty."""
    constant, *weights = map(F.lit, model["weights"])
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), constant)
    return with_features(docs, model).select("doc_id", (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document's labels are kept from learning."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def train_on_labels(docs: DataFrame, labels: DataFrame, **options) -> dict:
    """The model learned from the labels outside the held-out fold."""
    return train(docs, labels.where(~held_out()), **options)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """All documents scored by a model of the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
