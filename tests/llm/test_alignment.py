"""Token alignment against the libraries' own encodings and a comparison of all token ranges."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm.alignment import BYTE_LEVEL_FILE, PIECE_FILE, aligned_tokens, gallop
from marketlens.llm.tokens import byte_letters
from marketlens.session import run_folder


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_LEVEL_FILE, PIECE_FILE)]


def plain_alignment(texts, files):
    """Rows as the operator returns them, from every pair of tokens whose byte ranges meet."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    of_letter = {c: b for b, c in byte_letters().items()}
    docs = []
    for text in texts:
        full = f" {text or ''}".encode()
        a = first.encode(full.decode(), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(of_letter[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        if not text or b"".join(a_bytes) != full or b"".join(b_bytes) != full:
            docs.append(([], [], "", []))
            continue
        a_ends, b_ends = (list(np.cumsum(list(map(len, x)))) for x in (a_bytes, b_bytes))
        groups, i, j = [], 0, 0
        for end in sorted({*a_ends} & {*b_ends}):
            i2, j2 = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:i2])) + "|" + ",".join(map(str, b[j:j2])))
            i, j = i2, j2
        links = [
            (a[i], b[j])
            for i in range(len(a))
            for j in range(len(b))
            if a_ends[i] - len(a_bytes[i]) < b_ends[j] and b_ends[j] - len(b_bytes[j]) < a_ends[i]
        ]
        docs.append((a, b, ";".join(groups), links))
    count = Counter(pair for *_, links in docs for pair in {*links})
    best = Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    return [
        (
            i, len(a), len(b), groups.count("|"), len(links),
            sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links), groups,
        )
        for i, (a, b, groups, links) in enumerate(docs)
    ]


def test_same_as_comparing_all_tokens(spark, documents, files):
    rng = random.Random(5)
    parts = ["word", "unbelievable", "don't", " ", "  ", "\n", "\t", "\n  ", "naïve", "中文", "😀", "12345", "'ll", "...", "\x1c", "é"]
    texts = [None, "", " ", "  x", "x  ", "a<|endoftext|>b</s>", "▁ odd", "the same text", "the same text", "nospace" * 60, " " * 90, "a\x00b"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "", " "]) for _ in range(rng.randrange(40))) for _ in range(60)]
    found = aligned_tokens(documents(texts), *files, run_folder(spark, "alignment"))
    assert sorted(map(tuple, found.collect())) == plain_alignment(texts, files)


def test_galloping_finds_ranks_from_any_start():
    rng = np.random.default_rng(2)
    long, short = np.unique(rng.integers(0, 900, 300)), np.unique(rng.integers(0, 999, 80))
    start = rng.integers(0, len(long), len(short))
    assert gallop(short, long, start).tolist() == np.searchsorted(long, short).tolist()


def test_very_long_text_and_other_columns(spark, documents, files):
    docs = documents(["many words in one text " * 50_000, "b" * 30_000]).selectExpr("*", "1 AS n_a", "'x' AS groups", "2 AS first")
    rows = {r.doc_id: r for r in aligned_tokens(docs, *files, run_folder(spark, "alignment")).collect()}
    assert rows[0].n_groups == 250_001 and rows[1].n_a > 0


def test_empty_table(spark, documents, files):
    assert aligned_tokens(documents([]).where("false"), *files, run_folder(spark, "alignment")).count() == 0
