"""Byte-pair encoding and decoding as streaming transducers.

The encoder works through a text piece by piece.  Inside a word, a merge can only be
disturbed by merges of lower rank to its right, which in turn depend on still lower ranks
further right; following these chains through the merge list gives the number of symbols
after which a token can no longer change.  Long words are encoded with that lookahead:
tokens leave as soon as they are stable, and memory stays constant however long a word is.
The decoder is an incremental byte-to-text state machine.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
CHUNK = 1 << 16
# Words of this tokenizer: contractions, runs of letters, single digits, runs of other symbols.
# Characters that Unicode 16 or later has added may fall into other words than in the
# tokenizers library, whose character tables are of another version.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SPACE = regex.compile(r"\s")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def sufficient_lookahead(merges: list[tuple[str, str]], end: str = "") -> int:
    """Symbols from a token's start on that decide whether and how it is formed."""
    size = lambda t: len(t.removesuffix(end)) if end else len(t)
    formed: dict[str, int] = {}  # token -> symbols that decide its forming
    rivals: dict[str, tuple[list[int], list[int]]] = {}  # token -> ranks of merges it starts, largest reach so far
    longest = 1
    for rank, (left, right) in enumerate(merges):
        reach = size(left) + size(right)
        for offset, part in ((0, left), (size(left), right)):
            ranks, reaches = rivals.get(part, ((), ()))
            before = bisect_left(ranks, rank)
            reach = max(reach, offset + formed.get(part, 1), offset + (reaches[before - 1] if before else 0))
        formed[left + right] = max(reach, formed.get(left + right, 0))
        ranks, reaches = rivals.setdefault(left, ([], []))
        ranks.append(rank)
        reaches.append(max(reach, reaches[-1] if reaches else 0))
        longest = max(longest, reach)
    return longest


class Encoder(dict):
    """Encodes texts with a word-level byte-pair vocabulary; as a dict it remembers recent words."""

    def __init__(self, spec: dict, remembered: int = 400_000):
        model = spec["model"]
        self.vocab, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges, self.end)
        self.letters = {b: c for b, c in byte_letters().items() if chr(b) != c}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.remembered = remembered

    def __missing__(self, word: str) -> bytes:
        ids = b"".join(self.word(word))
        if len(word) <= 64:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = ids
        return ids

    def merge(self, symbols: list[str]) -> list[str]:
        """Applies the merges to a list of symbols, lowest rank first, leftmost first among equals."""
        never, rank = len(self.ranks), self.ranks.get
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) != never:
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((symbols[i - 1], symbols[i]), never)
            if i < len(ranks):
                ranks[i] = rank((symbols[i], symbols[i + 1]), never)
        return symbols

    def word(self, word: str) -> Iterator[bytes]:
        """Packed ids of one word, in pieces as soon as their tokens are stable."""
        letters = word.encode().decode("latin-1").translate(self.letters)
        window, start = 2 * self.lookahead + 64, 0
        while len(letters) - start > window:
            done = 0
            stable = []
            for token in self.merge(list(letters[start : start + window])):
                if done + self.lookahead > window:
                    break
                stable.append(token)
                done += len(token)
            start += done
            yield self.pack(stable)
        yield self.pack(self.merge([*letters[start:-1], letters[-1] + self.end]))

    def pack(self, tokens: list[str]) -> bytes:
        return b"".join(self.vocab[t].to_bytes(4, "little") for t in tokens)

    def encode(self, text: str) -> Iterator[bytes]:
        """Packed ids of a text, little-endian unsigned 32-bit, piece by piece."""
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
                continue
            start = 0
            while start < len(part):
                # White space separates words and starts a new unit for normalisation.
                cut = SPACE.search(part, start + CHUNK) if len(part) - start > CHUNK else None
                stop = cut.start() if cut else len(part)
                piece = unicodedata.normalize("NFC", part[start:stop])
                # Letter by letter: a capital sigma has one lower case, wherever it stands.
                piece = piece.replace("Σ", "σ").lower()
                yield b"".join(map(self.__getitem__, WORDS.findall(piece)))
                start = stop


class Decoder:
    """Turns packed ids back into text, holding back bytes of an unfinished character.

    Vocabularies that name a byte-level decoder give the original bytes.  Without a decoder
    the tokens are written as they stand in the vocabulary, separated by spaces.
    """

    def __init__(self, spec: dict):
        by_id = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        if spec.get("decoder"):
            bytes_of = {c: b for b, c in byte_letters().items()}
            self.table = {i.to_bytes(4, "little"): bytes(bytes_of[c] for c in t) for i, t in by_id.items()}
            self.between = b""
        else:
            self.table = {i.to_bytes(4, "little"): t.encode() for i, t in by_id.items()}
            self.between = b" "

    def decode(self, ids: bytes) -> Iterator[str]:
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), 4 * CHUNK):
            stop = min(start + 4 * CHUNK, len(ids))
            pieces = self.between.join([self.table[ids[i : i + 4]] for i in range(start, stop, 4)])
            yield state.decode((self.between if start else b"") + pieces)
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def _machines(spec: str) -> tuple[Encoder, Decoder]:
    """One encoder and decoder per worker process."""
    parsed = json.loads(spec)
    return Encoder(parsed), Decoder(parsed)


def token_round_trip(docs: DataFrame, tokenizer: str, decode: bool = True) -> DataFrame:
    """Encodes every whole text and decodes it again: doc_id, ids, n_tokens, decoded.

    ``tokenizer`` is the path of a tokenizer file; its content, a few MB whatever the
    corpus, travels with the tasks.  ``ids`` holds little-endian unsigned 32-bit integers.
    A NULL or empty text has no tokens.  Without ``decode`` that column is left out.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode_batches(batches):
        encoder, decoder = _machines(spec.value)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                ids = b"".join(encoder.encode(text))
                rows.append((doc_id, ids, len(ids) // 4, *(["".join(decoder.decode(ids))] if decode else [])))
                size += len(text)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.binary(), pa.int64(), pa.string()][: 3 + decode]
    names = ["doc_id", "ids", "n_tokens", "decoded"][: 3 + decode]
    schema = "doc_id long, ids binary, n_tokens long" + (", decoded string" if decode else "")
    return docs.select("doc_id", "text").mapInArrow(encode_batches, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def run_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    trip = token_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer())
    return trip.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
