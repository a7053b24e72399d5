"""Near-duplicate groups against all pairs, on small tables."""

import random

import numpy as np
import pytest
import xxhash

from marketlens.llm.components import connected_components
from marketlens.llm.near_copies import embed, near_copies, near_links, simhash


def components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def plain_simhash(text, size=4):
    words = [w for w in text.encode().lower().split()]
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(documents):
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \t", "one", "ONE", "one two three", "É a b c d", "é a b c d"]
    for i in range(90):
        words = rng.choice(base).split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = f"x{i}"
        texts.append(" ".join(words))
    prints = [plain_simhash(t or "") for t in texts]
    near = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = components(len(texts), near)
    rows = {r.doc_id: r for r in near_copies(documents(texts)).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == expected


@pytest.mark.parametrize("flips", [2, 4])
def test_links_connect_all_near_fingerprints(spark, flips):
    rng = random.Random(flips)
    prints = {rng.getrandbits(64) for _ in range(20)} | {0, (1 << 64) - 1}
    for p in list(prints):
        for _ in range(25):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), flips)))
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = near_links(spark.createDataFrame(signed, "node long, fingerprint long")).collect()
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert components(len(prints), links) == components(len(prints), near)


def test_embedding_bounds_the_distance():
    a, b = np.random.default_rng(1).integers(0, 2**63, (2, 5000), dtype=np.uint64)
    assert (np.bitwise_count(embed(a) ^ embed(b)) <= np.bitwise_count(a ^ b)).all()


def test_chain_of_links_is_one_component(spark):
    links = spark.range(1, 400).selectExpr("id AS a", "id - 1 AS b").union(spark.sql("SELECT 900L, 901L"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(400)} | {900: 900, 901: 900}


def test_long_text_in_pieces_and_empty_table(documents):
    text = " ".join(f"w{i % 1013}" for i in range(70_000))
    assert simhash(text) % 2**64 == plain_simhash(text)
    assert near_copies(documents([]).where("false")).count() == 0
