"""Document quality by attention over passages (multiple-instance learning).

A text is a bag of passages. Every passage is encoded by the bytes and byte pairs it holds; gated attention,
learned from document labels alone, weighs the passages, and the weighted encoding is scored.

The model is fitted on the driver from a bounded sample of labelled documents (``SAMPLE``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.sampling import held_out

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 3000
#: Longer texts are scored like all others, but not learned from.
MOST_LEARNED_BYTES = 200_000
PASSAGE_BYTES = 1024
#: Bytes encoded at a time.
BLOCK_BYTES = 64 * PASSAGE_BYTES
PAIR_BINS = 256
#: Bytes, byte pairs, and the shares of repeated words.
WIDTH = 256 + PAIR_BINS + 2
ATTENTION = 16
ROUNDS = 250
#: Documents scored below this are rejected.
THRESHOLD = 0.3


def encode_block(text: bytes, after: bytes) -> np.ndarray:
    """One row per passage: square roots of the shares of its bytes, hashed byte pairs and repeated words.

    ``after`` is the byte that follows the block, if any: the last pair needs it.
    """
    codes = np.frombuffer(text + after, np.uint8).astype(np.int32)
    size = len(text)
    passages = -(-size // PASSAGE_BYTES)
    base = np.arange(size, dtype=np.int32) // PASSAGE_BYTES * WIDTH
    pairs = 256 + (codes[:-1] * 31 + codes[1:] * 17) % PAIR_BINS
    counts = np.bincount(np.concatenate((base + codes[:size], base[:len(pairs)] + pairs)), minlength=passages * WIDTH)
    rows = counts.reshape(passages, WIDTH).astype(np.float32)
    rows /= rows.sum(axis=1, keepdims=True)
    for i, row in enumerate(rows):
        words = text[i * PASSAGE_BYTES:(i + 1) * PASSAGE_BYTES].lower().split()
        if words:
            row[-2:] = sum(map(eq, words, words[1:])) / len(words), 1 - len(set(words)) / len(words)
    return np.sqrt(rows)


def encode_passages(text: bytes) -> Iterator[np.ndarray]:
    """All passages of a text, some at a time: long texts are never encoded as a whole."""
    text = text or b"\0"
    for at in range(0, len(text), BLOCK_BYTES):
        end = at + BLOCK_BYTES
        yield encode_block(text[at:end], text[end:end + 1])


def share(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Attention of each passage within its text: a softmax per text."""
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
    return raw / np.repeat(np.add.reduceat(raw, starts), sizes)


@dataclass
class Model:
    mean: np.ndarray
    gate: np.ndarray
    signal: np.ndarray
    weigh: np.ndarray
    judge: np.ndarray
    bias: np.ndarray

    def attend(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much each passage calls for attention, and the two gate layers."""
        signal, gate = np.tanh(x @ self.signal), 1 / (1 + np.exp(-(x @ self.gate)))
        return (signal * gate) @ self.weigh, signal, gate

    def score(self, texts: list[bytes]) -> np.ndarray:
        sizes = np.zeros(len(texts), np.int64)
        raw, said = [], []
        blocks = ((i, rows) for i, text in enumerate(texts) for rows in encode_passages(text))
        for some in batched(blocks, 64):
            for i, rows in some:
                sizes[i] += len(rows)
            x = np.concatenate([rows for _, rows in some]) - self.mean
            raw.append(self.attend(x)[0])
            said.append(x @ self.judge)
        starts = np.cumsum(sizes) - sizes
        logits = np.add.reduceat(share(np.concatenate(raw), starts, sizes) * np.concatenate(said), starts) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -30, 30)))


def fit(texts: list[bytes], labels: np.ndarray) -> Model:
    """Gradient descent (Adam) on the log loss of document labels. Without rows, every score is 0.5."""
    random = np.random.default_rng(5)
    draw = lambda *shape: random.normal(0, 0.1, shape).astype(np.float32)
    model = Model(np.zeros(WIDTH, np.float32), draw(WIDTH, ATTENTION), draw(WIDTH, ATTENTION), draw(ATTENTION), np.zeros(WIDTH, np.float32), np.zeros(1, np.float32))
    if not texts:
        return model
    encoded = [np.concatenate(list(encode_passages(text))) for text in texts]
    sizes = np.array([len(rows) for rows in encoded])
    starts, x = np.cumsum(sizes) - sizes, np.concatenate(encoded)
    model.mean = x.mean(axis=0)
    x -= model.mean
    names = ("gate", "signal", "weigh", "judge", "bias")
    first, second = ({n: np.zeros_like(getattr(model, n)) for n in names} for _ in range(2))
    for step in range(1, ROUNDS + 1):
        raw, signal, gate = model.attend(x)
        attention = share(raw, starts, sizes)
        said = x @ model.judge
        score = 1 / (1 + np.exp(-np.clip(np.add.reduceat(attention * said, starts) + model.bias, -30, 30)))
        error = (score - labels).astype(np.float32) / len(labels)
        spread = np.repeat(error, sizes)
        pulled = attention * spread * (said - np.repeat(np.add.reduceat(attention * said, starts), sizes))
        back = pulled[:, None] * model.weigh
        slopes = {
            "judge": x.T @ (attention * spread) + 1e-5 * model.judge, "bias": error.sum(keepdims=True), "weigh": (signal * gate).T @ pulled,
            "signal": x.T @ (back * gate * (1 - signal ** 2)), "gate": x.T @ (back * signal * gate * (1 - gate))}
        for name, slope in slopes.items():
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope ** 2
            change = first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
            setattr(model, name, getattr(model, name) - np.float32(0.05) * change.astype(np.float32))
    return model


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on labelled documents (doc_id, text; doc_id, quality) that are not held out, at most ``sample``.

    So the driver holds ``sample`` texts of MOST_LEARNED_BYTES at most.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample))
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= MOST_LEARNED_BYTES).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(sample).collect()
    return fit([(r.text or "").encode() for r in rows], np.array([r.quality for r in rows], np.float32))


def score(text: Column, model: Model) -> Column:
    """0 (reject) to 1 for each text. Null and empty texts are scored as one passage without content."""
    def judge(texts: pa.Array) -> pa.Array:
        values = [t.as_py() or b"" for t in texts.cast(pa.binary())]
        scores = [model.score(values[i:i + 256]) for i in range(0, len(values), 256)]
        return pa.array(np.concatenate(scores) if scores else np.empty(0), pa.float64())

    return F.arrow_udf(judge, "double")(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model does not reject, with their columns unchanged.

    Null and empty texts are scored like one passage without content. Repeated rows get equal scores, so all or none stay.
    """
    return docs.where(score(F.col("text"), learn(docs, labels)) >= THRESHOLD)
