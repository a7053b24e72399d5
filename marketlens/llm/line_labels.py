"""Quality rules: lines are labelled content or boilerplate, and the share of content decides.

A linear-chain conditional random field scores every line by its features and every pair of
neighbouring labels; Viterbi decoding finds the best labels of a whole document.  The field is
trained from labels of documents: lines of good ones count as content, those of bad ones as
boilerplate.  Plain rules on length and repetition reject documents whatever the field says.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Bytes counted per line: upper case, lower case and all others beyond ASCII, digits, symbols, marks of emphasis.
CLASSES = np.zeros((5, 256), "u1")
for _row, _bytes in enumerate((range(65, 91), [*range(97, 123), *range(128, 256)], range(48, 58), SYMBOLS.encode(), b"!?_=~^")):
    CLASSES[_row, list(_bytes)] = 1
FEATURES = 10


class Lines:
    """The lines of a text that hold words, with word and repetition counts."""

    def __init__(self, text: str):
        data = text.encode()
        lines = data.split(b"\n")
        words = [line.split() for line in lines]
        seen, repeated = set(), []
        for line, own in zip(lines, words):
            if own:
                repeated.append(line in seen)
                seen.add(line)
        self.repeated = np.array(repeated, bool)
        self.in_line = np.array([len(own) for own in words if own], "i8")
        index: dict[bytes, int] = {}
        ids = np.array([index.setdefault(w, len(index)) for own in words for w in own], "i8")
        self.often = in_repeated_windows(ids, len(index))
        self.n_words = len(ids)
        self.word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
        self.n_symbols = sum(map(text.count, SYMBOLS))
        # Where each of these lines starts in the text, to count bytes per line.
        starts = np.cumsum([0, *(len(line) + 1 for line in lines[:-1])])
        self.starts, self.data = starts, np.frombuffer(data, "u1")
        self.with_words = np.array(list(map(bool, words)))
        self.last = np.array([line.rstrip()[-1] for line, own in zip(lines, words) if own], "u1")

    def features(self) -> np.ndarray:
        """One row per line, all values from 0 to 1, the constant first."""
        if not self.n_words:
            return np.zeros((0, FEATURES))
        # An empty last line would start behind the text.
        inside = np.minimum(self.starts, len(self.data) - 1)
        counts = np.array([np.add.reduceat(row[self.data], inside, dtype="i8")[self.with_words] for row in CLASSES])
        upper, lower, digits, symbols, marks = counts
        firsts = np.cumsum(self.in_line) - self.in_line
        often = np.add.reduceat(self.often, firsts, dtype="i8") / self.in_line
        size = np.maximum(counts.sum(axis=0), 1)
        return np.column_stack((
            np.ones(len(size)), np.minimum(10 * symbols / size, 1), upper / np.maximum(upper + lower, 1), np.minimum(3 * digits / size, 1),
            np.minimum(10 * marks / size, 1), often, self.repeated, self.in_line < 4, ~np.isin(self.last, list(b".!?:;\"'")),
            np.minimum(size / self.in_line / 20, 1),
        ))


def in_repeated_windows(ids: np.ndarray, distinct: int, width: int = 3) -> np.ndarray:
    """Which words stand in a window of ``width`` words that occurs twice or more."""
    found = np.zeros(len(ids), bool)
    n = len(ids) - width + 1
    if n < 2:
        return found
    windows = ids[:n]
    for k in range(1, width):
        windows = np.unique(windows * distinct + ids[k : k + n], return_inverse=True)[1]
    twice = np.bincount(windows)[windows] > 1
    for k in range(width):
        found[k : k + n] |= twice
    return found


def viterbi(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best labels of a chain: ``scores`` favour label 1 over 0, ``steps[i, j]`` label j after i."""
    (same0, to1), (to0, same1) = steps.tolist()
    off, on, back = 0.0, 0.0, []
    for k, score in enumerate(scores.tolist()):
        if k:
            from0, from1 = (off + same0 >= on + to0), (off + to1 > on + same1)
            back.append((not from0, not from1))
            off, on = (off + same0 if from0 else on + to0), (off + to1 if from1 else on + same1)
        on += score
    label = on > off
    labels = [label]
    for choice in reversed(back):
        label = choice[label]
        labels.append(label)
    return np.array(labels[::-1], bool)[: len(scores)]


def fit_chains(x: np.ndarray, y: np.ndarray, real: np.ndarray, rounds: int = 200, ridge: float = 1e-3):
    """Weights of features and label steps that make the labels most likely, by gradient ascent.

    Arrays run over line, chain and feature; ``real`` marks lines that exist, from the first on.
    """
    weights, steps = np.zeros(x.shape[2]), np.zeros((2, 2))
    moments = [np.zeros(x.shape[2] + 4) for _ in range(2)]
    pairs = real[1:]
    n = real.sum()
    seen = np.array([[((y[:-1] == i) & (y[1:] == j) & pairs).sum() for j in (0, 1)] for i in (0, 1)])
    for t in range(1, rounds + 1):
        local = np.exp(np.stack((np.zeros(y.shape), np.clip(x @ weights, -30, 30)), axis=-1))
        move = np.exp(steps)
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0] / local[0].sum(-1, keepdims=True)
        for k in range(1, len(x)):
            forward[k] = (forward[k - 1] @ move) * local[k]
            forward[k] /= forward[k].sum(-1, keepdims=True)
        for k in range(len(x) - 2, -1, -1):
            after = (backward[k + 1] * local[k + 1]) @ move.T
            backward[k] = np.where(real[k + 1][:, None], after / after.sum(-1, keepdims=True), 1.0)
        on = forward * backward
        on = on[..., 1] / on.sum(-1)
        joint = forward[:-1, :, :, None] * move * (local[1:] * backward[1:])[:, :, None, :]
        joint = (joint / joint.sum((-1, -2), keepdims=True) * pairs[..., None, None]).sum((0, 1))
        slope = np.concatenate((np.einsum("kn,knf->f", (y - on) * real, x), (seen - joint).ravel())) / n
        slope -= ridge * np.concatenate((weights, steps.ravel()))
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move_by = 0.3 * moments[0] / (1 - 0.9**t) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-8)
        weights, steps = weights + move_by[:-4], steps + move_by[-4:].reshape(2, 2)
    return weights, steps


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 3_000, max_lines: int = 16) -> dict:
    """Learns the field from ``docs`` (doc_id, text) by ``labels`` (doc_id, quality 0 or 1).

    Learning uses a seeded sample of at most ``max_docs`` labelled documents, and of each a
    seeded stretch of at most ``max_lines`` lines.  Without labels every line is content.
    """
    chosen = labels.where("quality IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("quality")))  # max_docs rows

    def stretches(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                x = Lines(text.as_py() or "").features()
                start = doc_id * 7919 % max(1, len(x) - max_lines + 1)
                found.append(x[start : start + max_lines].astype("f4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(found, pa.binary())], ["doc_id", "quality", "x"])

    sample = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id")).select("doc_id", "quality", "text")
    rows = sample.mapInArrow(stretches, "doc_id long, quality int, x binary").where("length(x) > 0").orderBy("doc_id").collect()
    if len({r.quality for r in rows}) < 2:
        return {"weights": [1.0] + [0.0] * (FEATURES - 1), "steps": [[0.0, 0.0], [0.0, 0.0]]}
    chains = [np.frombuffer(r.x, "f4").reshape(-1, FEATURES).astype("f8") for r in rows]
    x = np.zeros((max(map(len, chains)), len(chains), FEATURES))
    y, real = np.zeros(x.shape[:2]), np.zeros(x.shape[:2], bool)
    for k, (row, chain) in enumerate(zip(rows, chains)):
        x[: len(chain), k], y[: len(chain), k], real[: len(chain), k] = chain, row.quality, True
    weights, steps = fit_chains(x, y, real)
    return {"weights": weights.tolist(), "steps": steps.tolist()}


def judge(docs: DataFrame, model: dict, min_content: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Counts, rules and verdict for every whole text.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal
    to an earlier one), n_repeat_words (words in windows of three that occur twice), base_failed
    (under ``min_words`` or over ``max_repeated`` of the words repeated), content_share (of the
    words, in lines labelled content), labels (``c`` or ``b`` per line that has words) and kept.
    A NULL text counts as empty, which fails the rules.
    """

    def label(batches):
        weights, steps = np.array(model["weights"]), np.array(model["steps"])
        for batch in batches:
            rows = []
            for text in batch["text"]:
                lines = Lines(text.as_py() or "")
                content = viterbi(lines.features() @ weights, steps) if lines.n_words else np.zeros(0, bool)
                share = float(lines.in_line[content].sum() / max(1, lines.n_words))
                repeated = int(lines.often.sum())
                failed = lines.n_words < min_words or repeated > max_repeated * lines.n_words
                rows.append((
                    lines.n_words, lines.word_chars, lines.n_symbols, int(lines.repeated.sum()), repeated, failed,
                    share, "".join(np.where(content, "c", "b")), not failed and share >= min_content,
                ))
            columns = [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types))]
            yield pa.RecordBatch.from_arrays(columns, names)

    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.string(), pa.bool_()]
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "labels", "kept"]
    schema = ", ".join(f"{c} long" for c in names[:6]) + ", base_failed boolean, content_share double, labels string, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(label, schema)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged by a field learned from the quality labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet"))).drop("labels")
