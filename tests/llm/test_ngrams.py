"""The bigram model against the formulas worked out over plain counters."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.ngrams import discounts, merged, packet_schema, packets, score, train


def plain_scores(training, texts):
    tokens = lambda t: [*(w.decode() for w in (t or "").encode().lower().split()), "</s>"]
    words, pairs = Counter(), Counter()
    for t in training:
        words.update(tokens(t))
        pairs.update(zip(["<s>", *tokens(t)], tokens(t)))
    ends, starts = Counter(v for _, v in pairs), Counter()
    for (u, _), n in pairs.items():
        starts[u] += n
    often = lambda c: [sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]
    d2, d1 = discounts(often(pairs)), discounts(often(ends))
    spread = sum(d1[min(n, 3)] for n in ends.values()) / len(pairs) / (len(words) + 1)
    back = Counter()
    for (u, _), n in pairs.items():
        back[u] += d2[min(n, 3)]

    def chance(u, v):
        word = max(ends[v] - d1[min(ends[v], 3)], 0) / len(pairs) + spread
        if not starts[u]:
            return word
        return max(pairs[u, v] - d2[min(pairs[u, v], 3)], 0) / starts[u] + back[u] / starts[u] * word

    assert sum(chance("a", v) for v in [*words, "never seen"]) == pytest.approx(1)
    total = sum(words.values())
    for t in texts:
        ts = tokens(t)
        yield (
            len(ts), sum(w in words for w in ts),
            sum(math.log10((words[w] + 1) / (total + len(words) + 1)) for w in ts),
            sum(math.log10(chance(u, v)) for u, v in zip(["<s>", *ts], ts)),
        )


def test_scores_follow_the_formulas(documents, tmp_path):
    rng = random.Random(2)
    text = lambda: " ".join(rng.choice("a a a b b c d e f g h".split()) + rng.choice(["", "", "1", "2"]) for _ in range(rng.randrange(60)))
    training = [None, "", "A b\tc", *(text() for _ in range(80))]
    texts = [None, "", "a zzz a", "zzz zzz", "é a\x1cb", *(text() for _ in range(20))]
    model = train(documents(training), str(tmp_path))
    rows = {r.doc_id: r for r in score(documents(texts), model).collect()}
    for i, (n, known, base, full) in enumerate(plain_scores(training, texts)):
        assert (rows[i].n_tokens, rows[i].n_known) == (n, known)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score == pytest.approx(full)


def test_long_texts_go_on_across_slices(documents, tmp_path, monkeypatch):
    import marketlens.llm.ngrams as ngrams

    class Text(str):
        as_py = str.__str__

    whole = list(ngrams.token_slices([Text("a b c d " * 50), Text("e")]))
    monkeypatch.setattr(ngrams, "SLICE", 4)
    pieces = list(ngrams.token_slices([Text("a b c d " * 50), Text("e")]))
    assert len(pieces) > 5
    pairs = lambda slices: [(int(k[a]), int(k[b])) for _, h, f, last in slices for k, l, r in [ngrams.pairs_of(h, f, last)] for a, b in zip(l, r)]
    assert pairs(pieces) == pairs(whole)


def test_counts_grow_beyond_32_bits(spark):
    def send(batches):
        for _ in batches:
            yield packets(np.zeros(2, "i8"), np.array([5, 9], "u8"), np.array([1 << 33, 1]))

    def total(part, keys, counts):
        yield pa.RecordBatch.from_pylist([{"key": int(k), "n": int(n)} for k, n in zip(keys, counts)])

    sent = spark.range(3, numPartitions=3).mapInArrow(send, packet_schema(1))
    assert {r.key: r.n for r in merged(sent, 2, total, "key long, n long").collect()} == {5: 3 << 33, 9: 3}


def test_nothing_to_learn_from(documents, tmp_path):
    model = train(documents([]).where("false"), str(tmp_path))
    assert [r.score for r in score(documents(["a", None]), model).collect()] == [0, 0]
