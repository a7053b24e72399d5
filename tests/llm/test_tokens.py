"""Encoding and decoding against the tokenizers library."""

import hashlib
import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.tokens import Encoder, default_tokenizer, sufficient_lookahead, token_round_trip


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_same_ids_and_text_as_the_library(documents, library):
    texts = [
        None, "", " \n", "Hello, it's I'LL  ''s $$'t naïve Ünï 123", "a<|endoftext|>b <|startoftext|>", "ΑΣ İ ﬁ Å é",
        "中文 текст हिन्दी 𝄞 😀😀", "word " * 30_000, "nospace" * 20_000, "á" * 5000, "..!?" * 5000,
    ]
    rows = {r.doc_id: r for r in token_round_trip(documents(texts), default_tokenizer()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids and rows[i].n_tokens == len(ids)
        assert hashlib.sha256(rows[i].decoded.encode()).digest() == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).digest()


def test_long_words_leave_in_stable_pieces(library):
    encoder = Encoder(json.load(open(default_tokenizer(), encoding="utf-8")))
    rng = random.Random(3)
    for letters in ("ab", "etaoinshr"):
        word = "".join(rng.choice(letters) for _ in range(4000))
        pieces = list(encoder.word(word))
        assert len(pieces) > 5
        assert np.frombuffer(b"".join(pieces), "<u4").tolist() == library.encode(word, add_special_tokens=False).ids


def test_lookahead_follows_chains_of_merges():
    assert sufficient_lookahead([("a", "b")]) == 2
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 4  # ab waits for bc, which waits for cd


def test_empty_table(documents):
    assert token_round_trip(documents([]).where("false"), default_tokenizer()).count() == 0
