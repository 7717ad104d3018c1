"""Language of texts by a string kernel.

The kernel of two texts is the number of byte n-grams (one to three long) that both hold, over the geometric
mean of what each holds. Kernel values with a few landmark texts span the Nystroem approximation, in which a
one-versus-rest ridge regression is solved per language. Texts are scored in batches by matrix products.

The model is fitted on the driver from a bounded sample of each language (``SAMPLE``).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.sampling import held_out

#: Documents of each language that the model is fitted on, at most.
SAMPLE = 500
LANDMARKS = 128
BINS = 1 << 14
BATCH = 128
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
_lower = np.arange(256, dtype=np.uint32)
_lower[65:91] += 32


def held_ngrams(texts: list[bytes]) -> np.ndarray:
    """1 for every hashed n-gram that a text holds, over the square root of their number."""
    held = np.zeros((len(texts), BINS), np.float32)
    for row, text in zip(held, texts):
        codes = _lower[np.frombuffer(text, np.uint8)]
        row[codes] = 1
        pairs = codes[:-1] << 8 | codes[1:]
        row[pairs * np.uint32(2654435761) >> np.uint32(18)] = 1
        row[(pairs[:-1] << 8 | codes[2:]) * np.uint32(2246822519) >> np.uint32(18)] = 1
    return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


@dataclass
class Model:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """A score for each text and language."""
        return held_ngrams(texts) @ self.landmarks.T @ self.weights


def fit(texts: list[bytes], languages: list[str], ridge: float = 1e-3) -> Model:
    """texts in an order in which the first ones of each language may serve as landmarks."""
    names = sorted(set(languages))
    share, taken, seen = -(-LANDMARKS // max(len(names), 1)), [], dict.fromkeys(names, 0)
    for i, name in enumerate(languages):
        if seen[name] < share:
            taken.append(i)
            seen[name] += 1
    landmarks = held_ngrams([texts[i] for i in taken])
    if not names:
        return Model(names, landmarks, np.zeros((0, 0), np.float32))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    kernel = np.concatenate([held_ngrams(texts[i:i + BATCH]) @ landmarks.T for i in range(0, len(texts), BATCH)])
    features = kernel @ whiten
    targets = np.array(languages)[:, None] == np.array(names)
    weights = np.linalg.solve(features.T @ features + ridge * len(texts) * np.eye(len(taken)), features.T @ targets)
    return Model(names, landmarks, (whiten @ weights).astype(np.float32))


def learn(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on documents (doc_id, text, lang) with a language that are not held out, at most ``sample`` of each."""
    in_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # The chosen ids are as bounded as the sample itself, whose texts go to the driver.
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(in_language)).where(F.col("n") <= sample)
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).orderBy("n", "lang", "text").collect()
    rows = [r for r in rows if LETTER.search(r.text or "")]
    return fit([r.text.encode() for r in rows], [r.lang for r in rows])


def predict(text: Column, model: Model) -> Column:
    """(lang, score from 0 to 1) of each text; ``und`` and 0 for null texts and texts without a letter."""
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for at in range(0, len(texts), BATCH):
            values = texts.slice(at, BATCH).to_pylist()
            found = model.predict([(v or "").encode() for v in values]) if model.languages else None
            for i, value in enumerate(values):
                known = found is not None and value and LETTER.search(value)
                names.append(model.languages[int(found[i].argmax())] if known else UNKNOWN)
                scores.append(float(np.clip(found[i].max(), 0, 1)) if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(identify, "struct<lang:string,score:double>")(text)
