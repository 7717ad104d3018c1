import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import likelihood
from roadpulse.llm.sampling import held_out

LONG = "ab" * 3000


@pytest.fixture(scope="module")
def pieces():
    return likelihood.read_pieces()


def all_paths(pieces, word):
    """{segmentation (pieces' lengths): probability}, by trying every piece at every place."""
    steps, known = dict(zip(pieces.edges.tolist(), pieces.targets.tolist())), {}
    for part in {word[i:j] for i in range(len(word)) for j in range(i + 1, len(word) + 1)}:
        node = 0
        for byte in part:
            node = steps.get(node << 8 | byte, -1) if node >= 0 else -1
        if node > 0 and pieces.piece_at[node] >= 0:
            known[part] = math.exp(pieces.logs[pieces.piece_at[node]]), int(pieces.piece_at[node])
    paths = {(): (1.0, b"")}
    done = []
    while paths:
        paths = {(*path, known[piece][1]): (chance * known[piece][0], read + piece)
                 for path, (chance, read) in paths.items() for piece in known if word.startswith(read + piece)}
        done += [(path, chance) for path, (chance, read) in paths.items() if read == word]
    return done


@pytest.mark.filterwarnings("error")
def test_all_segmentations_count(pieces):
    words = [b" the", b" nation", "é".encode(), b" "]
    found, expected = pieces.work_out(words, np.array([2, 1, 5, 1]))
    again = np.zeros(len(expected))
    for word, count, log in zip(words, (2, 1, 5, 1), found):
        paths = all_paths(pieces, word)
        total = sum(chance for _, chance in paths)
        assert math.isclose(log, math.log(total), rel_tol=1e-9)
        for path, chance in paths:
            for piece in path:
                again[piece] += count * chance / total
    assert np.allclose(expected[:-1], again[:-1])


@pytest.mark.filterwarnings("error")
def test_blocks_change_nothing(pieces, monkeypatch):
    words = [b" " + LONG.encode(), b" international"]
    whole, expected = pieces.work_out(words, np.array([1, 3]))
    monkeypatch.setattr(likelihood, "BLOCK", 7)
    blocks, again = pieces.work_out(words, np.array([1, 3]))
    assert np.allclose(whole, blocks) and np.allclose(expected[:-1], again[:-1])


def test_scores_of_texts(spark, pieces, monkeypatch):
    texts = ["The cat the\tCAT\x0bsat", None, "", LONG, "the cat", "unseen été 漢字", "the cat"] * 2 + ["zebra"]
    rows = [(i if i < 12 else 12, t, "x") for i, t in enumerate(texts)] + [(None, "the", "x"), (3, LONG, "x"), (3, "other", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string").repartition(3)
    learns = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 != 0
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["\n"]
    counts = Counter(w for i, t, _ in rows if learns(i) for w in words(t))
    size, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for i, text, _ in rows:
        base = sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (distinct + 1))) for w in words(text))
        expected[i, len(words(text)), sum(w in counts for w in words(text)), size, round(base, 6)] += 1
    for most in (200_000, 10):  # with and without words joined by shuffling
        monkeypatch.setattr(likelihood, "MOST_FREQUENT", most)
        found = likelihood.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0, pieces).collect()
        assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
        assert all(r.score < 0 for r in found)
    nothing = likelihood.score_texts(docs.limit(0), F.lit(True), pieces)
    assert nothing.collect() == []


def test_learning_helps_on_held_out_texts(spark, data_dir, pieces):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    tested = F.sum(F.when(held_out(F.col("doc_id")), F.col("score")))
    taught, untaught = (likelihood.score_texts(docs, learns, pieces).agg(tested).first()[0] for learns in (~held_out(F.col("doc_id")), F.lit(False)))
    assert taught > 0.8 * untaught
