"""Merkle proofs against trees built node by node; the texts are made up for the test."""

import hashlib
import random

import pytest

from marketlens.llm.manifest import manifest, verified_rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in COLUMNS))


def plain_tree(nodes):
    """The top node and, for every leaf, its siblings before and after it on each level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            start = at // 16 * 16
            paths[i].append(("".join(nodes[start:at]), "".join(nodes[at + 1 : start + 16])))
        nodes = [h(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        above = [at // 16 for at in above]
    return nodes[0], paths


def plain_proofs(rows):
    sources = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sources[s]]) for s in order}
    root, upper = plain_tree([trees[s][0] for s in order])
    return {
        row["doc_id"]: (leaf(row), trees[s][0], root, path + upper[i])
        for i, s in enumerate(order)
        for row, path in zip(sources[s], trees[s][1])
    }


@pytest.mark.parametrize("sources", [1, 5, 40])
def test_same_as_plain_trees(documents, sources):
    rng = random.Random(sources)
    name = lambda: rng.choice(["big", "big", None, "", *(f"s{i}é" for i in range(sources))]) if sources > 1 else "one"
    docs = documents([(rng.choice([None, "", "text A", f"Text {i}"]), name()) for i in range(700)], first_id=95)
    docs = docs.selectExpr("*", "1 AS place", "'x' AS digest", "2 AS run", "'y' AS path")
    found = verified_rows(docs, docs.selectExpr("doc_id", "source", "lang", "n_chars", "lower(text) AS text"), COLUMNS).collect()
    rows = {r["doc_id"]: r for r in docs.collect()}
    expected = plain_proofs(rows.values())
    assert len(found) == len(rows)
    for r in found:
        own, subroot, root, path = expected[r.doc_id]
        text = rows[r.doc_id]["text"]
        assert (r.leaf, r.subroot, r.root) == (own, subroot, root)
        assert r.proof_sha256 == h(*(x for step in path for x in step))
        assert r.verified == (text is None or text == text.lower())
        node = leaf({**rows[r.doc_id].asDict(), "text": text and text.lower()})
        for before, after in path:
            node = h(before, node, after)
        assert r.folded_root == node


def test_missing_rows_are_not_verified(documents):
    docs = documents(["a", "b"])
    found = {r.doc_id: r for r in verified_rows(docs, docs.where("doc_id = 0"), COLUMNS).collect()}
    assert found[0].verified and not found[1].verified and found[1].folded_root is None


def test_very_long_text_and_single_row(documents):
    row = manifest(documents(["x" * 3_000_000]), COLUMNS).first()
    assert row.leaf == row.subroot == row.root and row.path == []


def test_empty_table(documents):
    assert manifest(documents([]).where("false"), COLUMNS).count() == 0
