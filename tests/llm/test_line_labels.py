"""Quality counts against plain versions, label sequences against all possible ones, and held-out accuracy."""

import itertools
import os
import random

import numpy as np
import pytest

from marketlens.llm.line_labels import FEATURES, judge, train, viterbi
from tests.conftest import data_root

EVEN = {"weights": [1.0] + [0.0] * (FEATURES - 1), "steps": [[0.0, 0.0], [0.0, 0.0]]}


def plain_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = text or ""
    for space in "\t\x0b\x0c\r":
        text = text.replace(space, " ")
    lines = [x for x in text.split("\n") if x.strip(" ")]
    words = [w for x in text.split("\n") for w in x.split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_and_rules(documents):
    rng = random.Random(4)
    texts = [None, "", "\n", "  \n\t", "one", "a b c a b c", "a a a a", "x y  z\n\n", "é # é\r\né # é\r\n", "😀 " * 60 + "\n", "w\n" * 80]
    texts += ["".join(rng.choice(["a", "b", "cé", "#1"]) + rng.choice([" ", " ", "\n", "  "]) for _ in range(rng.randrange(150))) for _ in range(60)]
    docs = documents(texts).selectExpr("*", "1 AS n_words", "'x' AS labels", "2 AS kept", "3 AS quality", "4 AS id")
    rows = {r.doc_id: r for r in judge(docs, EVEN).collect()}
    for i, text in enumerate(texts):
        r, expected = rows[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (not r.base_failed)


def test_viterbi_finds_the_best_of_all_sequences():
    rng = np.random.default_rng(6)
    for n in (1, 2, 5, 9):
        scores, steps = rng.normal(size=n), rng.normal(size=(2, 2))
        value = lambda labels: np.dot(scores, labels) + sum(steps[a, b] for a, b in zip(labels, labels[1:]))
        assert tuple(viterbi(scores, steps)) == max(itertools.product((0, 1), repeat=n), key=value)


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where("doc_id % 2 = 0"))
    found = judge(docs, model).where("NOT base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good, bad = ([r.kept for r in found if r.quality == q] for q in (1, 0))
    assert len(good) > 100 and len(bad) > 5
    assert np.mean(good) >= 0.98 and np.mean(bad) <= 0.25


def test_training_without_labels_keeps_all(spark, documents):
    docs = documents([" ".join(f"w{i}" for i in range(60))])
    for labels in ("doc_id long, quality int", "doc_id long, quality int, id long, text string"):
        assert judge(docs, train(docs, spark.createDataFrame([], labels))).first().kept


@pytest.mark.parametrize("text", ["word " * 400_000, "line of text\n" * 100_000, "x" * 2_000_000])
def test_very_long_texts(documents, text):
    assert judge(documents([text]), EVEN).first().base_failed


def test_empty_table(documents):
    assert judge(documents([]).where("false"), EVEN).count() == 0
