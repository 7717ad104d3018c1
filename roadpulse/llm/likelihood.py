"""How likely a text is under a subword language model, summed over all ways to segment it.

The pieces come from an existing vocabulary. A word (with the space before it) is a lattice whose paths are its
segmentations; a forward recursion in log space adds the probabilities of all paths. No piece crosses a word, so a
document's probability is the product over its words and its end, and each distinct word is worked out once.

The vocabulary's own scores only rank the pieces. Probabilities start from these ranks and are refined by the
expected counts of pieces over all words to learn from, in rounds; the vocabulary itself stays as it is.
"""

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadpulse.workspace import stage

#: Stands for the end of a text among its words; no word holds it.
END = "\n"
ROUNDS = 3
#: What the vocabulary's ranks weigh against counted pieces.
PRIOR_PIECES = 10_000
#: The logarithm of a chance of nothing; a finite number keeps sums and differences defined.
IMPOSSIBLE = -1e200
#: Bytes of a word whose lattice is held at a time, and of all words that are worked out together.
BLOCK = 4096
TOGETHER = 20_000
#: Longer words are cut when learning from them, not when they are scored.
LEARNED_TOGETHER = 1024
#: Words that make up one in so many or more are looked up in memory: there can't be more of them than this.
MOST_FREQUENT = 200_000
#: Longer words are never held in memory.
MOST_LETTERS = 64


@dataclass
class Pieces:
    """A byte trie over the vocabulary, and the natural logarithm of each piece's probability (last: the end's)."""

    edges: np.ndarray
    targets: np.ndarray
    piece_at: np.ndarray
    longest: int
    logs: np.ndarray

    def ending(self, codes: np.ndarray, start: int, end: int) -> np.ndarray:
        """Pieces that end behind each byte from start to end, by word, byte and length; -1 for none."""
        first = max(0, start - self.longest + 1)
        word, at = (i.ravel() for i in np.indices((len(codes), end - first)))
        at += first
        node = np.zeros(len(at), np.int64)
        hits = []
        for length in range(self.longest):
            left = at + length < end
            word, at, node = word[left], at[left], node[left]
            key = node << 8 | codes[word, at + length]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            left = self.edges[edge] == key
            word, at, node = word[left], at[left], self.targets[edge[left]]
            if not len(word):
                break
            piece = self.piece_at[node]
            hit = (piece >= 0) & (at + length >= start)
            hits.append((word[hit], at[hit] + length - start, piece[hit]))
        found = np.full((len(codes), end - start, max(1, len(hits))), -1, np.int32)
        for length, (word, at, piece) in enumerate(hits):
            found[word, at, length] = piece
        return found

    def work_out(self, words: list[bytes], counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The logarithm of each word's probability; with counts, also how often each piece is expected in all words."""
        sizes = np.array(list(map(len, words)))
        width, pad, rows = sizes.max(), self.longest, np.arange(len(words))
        codes = np.frombuffer(b"".join(w.ljust(width, b"\xff") for w in words), np.uint8).reshape(len(words), width)
        costs = np.append(self.logs[:-1], IMPOSSIBLE)
        reached = np.full((len(words), pad + width + 1), IMPOSSIBLE)
        reached[:, pad] = 0
        steps = []
        for start in range(0, width, BLOCK):
            pieces = self.ending(codes, start, min(start + BLOCK, width))
            cost = costs[pieces]
            for i in range(cost.shape[1]):
                end = pad + start + i + 1
                paths = reached[:, end - cost.shape[2]:end][:, ::-1] + cost[:, i]
                top = paths.max(axis=1)
                share = np.exp(paths - top[:, None])
                total = share.sum(axis=1)
                reached[:, end] = top + np.log(total)
                if counts is not None:
                    steps.append((end, pieces[:, i], share / total[:, None]))
        expected = np.zeros(len(self.logs))
        if counts is not None:
            mass = np.zeros(reached.shape)
            mass[rows, pad + sizes] = counts
            for end, _, share in reversed(steps):
                share *= mass[:, end, None]
                mass[:, end - share.shape[1]:end] += share[:, ::-1]
            used = np.concatenate([pieces.ravel() for _, pieces, _ in steps])
            expected = np.bincount(used % len(expected), np.concatenate([share.ravel() for _, _, share in steps]), len(expected))
        return reached[rows, pad + sizes], expected


def spaced(words: pa.Array) -> list[bytes]:
    """Each word with the space before it."""
    return [b" " + word.as_py().encode() for word in words]


def grouped(words: list[bytes]) -> Iterator[np.ndarray]:
    """Places of words that are worked out together: of similar length, and not too many."""
    sizes = np.array(list(map(len, words)))
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        some = max(1, TOGETHER // sizes[order[0]])
        yield order[:some]
        order = order[some:]


def read_pieces(path: str | None = None) -> Pieces:
    """Pieces of a sentencepiece model; the default is piece_bpe_32k.model in the folder TOKENIZER_DIR.

    Single bytes follow all other pieces in rank. Pieces with a space behind their first letter are left out, as no word
    holds one. By Zipf's law, a piece's first probability falls with its rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    usual = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = [model.id_to_piece(i).replace("▁", " ").encode() for i in sorted(usual, key=lambda i: -model.get_score(i))]
    pieces = list(dict.fromkeys([t for t in texts if b" " not in t[1:]] + [bytes([b]) for b in range(255)]))
    trie: dict[int, int] = {}
    ending = {}
    for number, piece in enumerate(pieces):
        node = 0
        for byte in piece:
            node = trie.setdefault(node << 8 | byte, len(trie) + 1)
        ending[node] = number
    edges = np.array(sorted(trie))
    chances = 1 / np.arange(2, len(pieces) + 3)
    return Pieces(edges, np.array([trie[e] for e in edges.tolist()]), np.array([ending.get(n, -1) for n in range(len(trie) + 1)]),
                  max(map(len, pieces)), np.log(chances / chances.sum()))


def learn(pieces: Pieces, words: DataFrame, rounds: int = ROUNDS) -> Pieces:
    """Refine the pieces' probabilities on words (word, c: how often) in rounds; END among them counts the texts.

    The driver gets one number per piece.
    """
    texts = words.where(F.col("word") == END).agg(F.sum("c")).first()[0] or 0
    first = np.exp(pieces.logs) * PRIOR_PIECES

    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], pieces: Pieces = pieces) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(pieces.logs))
            for batch in batches:
                parts = [(whole[at:at + LEARNED_TOGETHER], count) for whole, count in zip(spaced(batch.column(0)), batch.column(1).to_pylist())
                         for at in range(0, len(whole), LEARNED_TOGETHER)]
                words, counts = [p for p, _ in parts], np.array([c for _, c in parts])
                for at in grouped(words):
                    total += pieces.work_out([words[i] for i in at], counts[at])[1]
            used = np.flatnonzero(total[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["piece", "expected"])

        counted = words.where((F.col("word") != END) & (F.col("c") > 0)).select("word", "c").mapInArrow(expect, "piece int, expected double")
        found = first.copy()
        found[-1] += texts
        for row in counted.groupBy("piece").agg(F.sum("expected").alias("expected")).collect():
            found[row.piece] += row.expected
        pieces = Pieces(pieces.edges, pieces.targets, pieces.piece_at, pieces.longest, np.log(found / found.sum()))
    return pieces


def word_score(word: Column, pieces: Pieces) -> Column:
    """The base-10 logarithm of each word's probability over all its segmentations."""

    def score(words: pa.Array) -> pa.Array:
        texts, found = spaced(words), np.zeros(len(words))
        for at in grouped(texts):
            found[at] = pieces.work_out([texts[i] for i in at])[0]
        return pa.array(found / np.log(10))

    return F.when(word == END, F.lit(float(pieces.logs[-1] / np.log(10)))).otherwise(F.arrow_udf(score, "double")(word))


def words_of(text: bytes | None) -> list[bytes]:
    """Words between white space, with A to Z in lower case, and END. Null and empty texts have END only."""
    return [*(text or b"").lower().split(), END.encode()]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word stands in all texts (n) and in those to learn from (c), from columns text and learns."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, learns in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
                found[learns].update(words_of(text.as_py()))
            for learns, counted in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counted), pa.binary()).cast(pa.string()), pa.array(list(counted.values()), pa.int64()), pa.array([bool(learns)] * len(counted), pa.bool_())],
                    ["word", "n", "learns"])

    parts = docs.select("text", "learns").mapInArrow(count, "word string, n long, learns boolean")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("learns"), F.col("n")).otherwise(0)).alias("c"))


def sum_frequent(text: Column, frequent: list[Row]) -> Column:
    """Sums over each text's frequent words, and its other words one by one."""
    places = {row.word.encode(): i for i, row in enumerate(frequent)}
    values = np.array([(1, row.c > 0, row.base_score, row.score) for row in frequent] + [(0, 0, 0, 0)], float).reshape(-1, 4)

    def add(texts: pa.Array) -> pa.Array:
        sums, others = np.zeros((len(texts), 4)), []
        for i, text in enumerate(texts.cast(pa.binary())):
            words = words_of(text.as_py())
            at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
            sums[i] = values[at].sum(axis=0)
            others.append(list(compress(words, at < 0)))
        return pa.StructArray.from_arrays(
            [pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1].astype(np.int64)), pa.array(sums[:, 2]), pa.array(sums[:, 3]),
             pa.array(others, pa.list_(pa.binary())).cast(pa.list_(pa.string()))], ["n_tokens", "n_known", "base_score", "score", "others"])

    return F.arrow_udf(add, "n_tokens long, n_known long, base_score double, score double, others array<string>")(text)


def score_texts(docs: DataFrame, learns: Column, pieces: Pieces) -> DataFrame:
    """Log-10 probabilities of all texts (doc_id, text), learned from the rows that ``learns`` marks (null: no).

    Returns doc_id, n_tokens and n_known (words and end; those that were learned), train_tokens, base_score (a word
    model with 0.1 added to each count and to one unknown word) and score (the piece model). Repeated rows are all
    returned; a null doc_id is kept; other columns are ignored. Nothing to learn from leaves the vocabulary's ranks.

    Frequent words are summed where the text is; only the others travel to the table of words.
    """
    counts = stage(count_words(docs.select("text", F.coalesce(learns, F.lit(False)).alias("learns"))), "likelihood-counts")
    totals = counts.agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.count_if(F.col("c") > 0).alias("distinct")).first()
    chance = (F.col("c") + 0.1) / F.lit((totals.c or 0) + 0.1 * (totals.distinct + 1))
    words = stage(counts.select("word", "n", "c", F.log10(chance).alias("base_score"), word_score(F.col("word"), learn(pieces, counts)).alias("score")), "likelihood-words")

    frequent = ((F.col("n") * MOST_FREQUENT >= (totals.n or 0)) & (F.length("word") <= MOST_LETTERS)) | (F.col("word") == END)
    summed = stage(docs.select("doc_id", F.hash("text").alias("text_hash"), sum_frequent(F.col("text"), words.where(frequent).collect()).alias("found"))
                   .select("doc_id", "text_hash", "found.*"), "likelihood-texts")
    others = summed.select("doc_id", "text_hash", F.explode("others").alias("word")).join(words.where(~frequent), "word").select(
        "doc_id", "text_hash", F.lit(0).alias("rows"), F.lit(1).alias("n_tokens"), (F.col("c") > 0).cast("int").alias("n_known"), "base_score", "score")
    # Equal rows of one document are summed together and told apart by their number.
    names = ["n_tokens", "n_known", "base_score", "score"]
    sums = summed.select("doc_id", "text_hash", F.lit(1).alias("rows"), *names).unionByName(others).groupBy("doc_id", "text_hash").agg(
        F.sum("rows").alias("rows"), *(F.sum(name).alias(name) for name in names))
    each = lambda name: (F.col(name) / F.col("rows")).alias(name)
    return sums.select("doc_id", each("n_tokens").cast("long"), each("n_known").cast("long"), F.lit(totals.c or 0).cast("long").alias("train_tokens"),
                       each("base_score"), each("score"), F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("copy")).drop("copy")
