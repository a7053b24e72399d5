"""Toxicity scores on held-out documents; the texts and insults are made up for the test."""

import os

import numpy as np
import pytest

from marketlens.llm.toxicity import Lexicon, misspelled, run_toxicity, score, train, trie_of
from tests.conftest import data_root


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b):
            row.append(min(row[-1] + 1, last[j + 1] + 1, last[j] + (x != y)))
    return row[-1]


def test_automaton_finds_terms_within_one_edit():
    terms = ["blockhead", "clodpole", "clodpoles", "numbskull"]
    trie = trie_of(terms)
    for word in ["blockhead", "bl0ckhead", "lockhead", "bblockhead", "blokched", "clodpoless", "numbskul", "numb", "", "x" * 50]:
        assert bool(misspelled(word, trie)) == any(edits(word, t) <= 1 for t in terms), word


def test_quoted_hits_are_told_from_abuse():
    lexicon = Lexicon(["blockhead"], ["clod"], ["blockheat"])
    direct = lexicon.features("you blockhead and clodpole, you bl0ckhead with a blockheat")
    quoted = lexicon.features('the paper wrote that someone shouted "blockhead" then')
    assert all(v > 0 for v in direct[:3]) and direct[3] == 0
    assert quoted[:3] == [0, 0, 0] and quoted[3] > 0


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = run_toxicity(spark, folder).join(labels, "doc_id").where("held_out").select("score", "predicted", "toxic").collect()
    toxic, predicted = np.array([r.toxic for r in rows]), np.array([r.predicted for r in rows])
    assert (predicted[toxic == 1] == 1).mean() > 0.9
    assert (predicted[toxic == 0] == 0).mean() > 0.98


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, None)]])
def test_nothing_to_learn_from(spark, documents, labels):
    model = train(documents(["a b c"]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(0 <= r.score < 0.5 for r in score(documents(["", None, "a b"]), model).collect())
