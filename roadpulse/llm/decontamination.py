"""Benchmark passages found in training documents through full-text indexes.

Every batch of documents is a shard with an FM-index of its own over words: the Burrows-Wheeler transform
in a wavelet matrix that counts a word's occurrences before any row, and a sample of suffix positions. The
phrases of the benchmark are searched backwards, all at once; their occurrences are located from the sampled
positions and merged into runs of words to remove.

Words are letters (any case of A-Z), digits and all non-ASCII characters. A phrase is any 13 words in a row of
a benchmark item; an item of fewer words is one phrase.
"""

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from roadpulse.llm.spans import replace_spans
from roadpulse.workspace import stage

PHRASE_WORDS = 13
#: Bytes of text in one index, and of benchmark text sent to the tasks at once. Longer documents stay whole.
SHARD_BYTES = 4_000_000
BENCHMARK_BYTES = 8_000_000
#: Every so many positions of a shard, one is kept for locating.
SAMPLE_STEP = 8
WORD = np.uint64(1 << 63)

_chars = np.zeros(256, np.uint64)
_codes = [*range(48, 58), *range(97, 123), *range(128, 256)]
_chars[_codes] = np.random.default_rng(7).integers(1, 1 << 63, len(_codes), dtype=np.uint64)
_chars[65:91] = _chars[97:123]


@dataclass
class Words:
    """The words of several texts in a row: hash, byte range, and for each text its number of words."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    counts: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    sizes = np.array([len(t) for t in texts], np.int64)
    offsets = np.cumsum(sizes + 1) - sizes - 1
    values = _chars[np.frombuffer(b"\0".join([*texts, b""]), np.uint8)]
    edges = np.flatnonzero(np.diff((values > 0).astype(np.int8), prepend=0))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return Words(np.empty(0, np.uint64), begin, end, np.zeros(len(texts), np.int64))
    # Each word is a polynomial of its characters' random values.
    place = np.arange(len(values)) - np.repeat(np.append(0, begin), np.diff(np.concatenate(([0], begin, [len(values)]))))
    powers = np.cumprod(np.full(int((end - begin).max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    values *= powers[np.minimum(place, len(powers) - 1)]
    hashes = np.add.reduceat(values, begin)
    hashes ^= hashes >> np.uint64(29)
    return Words(hashes | WORD, begin, end, np.diff(np.searchsorted(begin, np.append(offsets, len(values)))))


def suffix_ranks(symbols: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Each position's place among all suffixes in order.

    symbols numbers the words in order; firsts has the number of smaller ones. Doubles the compared length
    until no suffixes tie; those already in place take no further part.
    """
    n, step = len(symbols), 1
    ranks = firsts[symbols]
    tied = np.flatnonzero(np.diff(np.append(firsts, n))[symbols] > 1)
    while len(tied):
        keys = ranks[tied] << 32 | ranks[(tied + step) % n]
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        outer = np.append(True, keys[1:] >> 32 != keys[:-1] >> 32)
        at = np.arange(len(keys))
        group, start = np.maximum.accumulate(np.where(new, at, 0)), np.maximum.accumulate(np.where(outer, at, 0))
        ranks[tied] = (keys >> 32) + group - start
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
        step *= 2
    return ranks


class ShardIndex:
    """FM-index over the words of a shard's texts, each text closed by a mark of its own."""

    def __init__(self, words: Words):
        texts = len(words.counts)
        ends = np.cumsum(words.counts + 1) - 1
        tokens = np.empty(len(words.hashes) + texts, np.uint64)
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = False
        tokens[ends], tokens[is_word] = np.arange(texts, dtype=np.uint64), words.hashes
        order = np.argsort(tokens)
        ordered = tokens[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        self.firsts = np.flatnonzero(new)
        self.vocabulary = ordered[self.firsts]
        symbols = np.empty(len(tokens), np.int64)
        symbols[order] = np.cumsum(new) - 1
        ranks = suffix_ranks(symbols, self.firsts)
        self.last = np.empty(len(tokens), np.int64)
        self.last[ranks] = np.roll(symbols, 1)
        sampled = np.arange(0, len(tokens), SAMPLE_STEP)
        self.samples = np.full(len(tokens), -1, np.int32)
        self.samples[ranks[sampled]] = sampled
        self.size = len(tokens)
        self.levels = []
        rest = self.last.astype(np.int32)
        for bit in reversed(range(int(len(self.vocabulary)).bit_length())):
            ones = (rest >> bit & 1).astype(bool)
            zeros = np.zeros(len(rest) + 1, np.int32)
            np.cumsum(~ones, out=zeros[1:])
            self.levels.append((bit, zeros))
            rest = np.concatenate((rest[~ones], rest[ones]))

    def before(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before its row."""
        low, high = np.zeros_like(rows), rows
        for bit, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            low, high = (np.where(one, zeros[-1] + x - zeros[x], zeros[x]) for x in (low, high))
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row ranges of the suffixes that open with each phrase; phrases has one row of word hashes each."""
        symbols = np.searchsorted(self.vocabulary, phrases)
        known = (self.vocabulary[np.minimum(symbols, len(self.vocabulary) - 1)] == phrases).all(axis=1)
        low, high = np.zeros(len(phrases), np.int64), np.where(known, self.size, 0)
        live = np.flatnonzero(known)
        for column in reversed(range(phrases.shape[1])):
            step = symbols[live, column]
            low[live], high[live] = (self.firsts[step] + self.before(step, x[live]) for x in (low, high))
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back to the nearest sampled one."""
        found, at, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(at):
            known = self.samples[rows]
            found[at[known >= 0]] = known[known >= 0] + steps
            at, rows = at[known < 0], rows[known < 0]
            rows = self.firsts[self.last[rows]] + self.before(self.last[rows], rows)
            steps += 1
        return found


@dataclass
class Benchmark:
    """Word hashes of all items in a row, and each item's number of words and id."""

    hashes: np.ndarray
    counts: np.ndarray
    ids: list[int | None]

    @cached_property
    def phrases(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Phrases by length, each with its word hashes and the number of its item.

        They take many times the room of the words, so they are built by the tasks that search them.
        """
        grouped = {}
        for item, (end, count) in enumerate(zip(np.cumsum(self.counts), self.counts)):
            if count:
                size = min(PHRASE_WORDS, int(count))
                views = np.lib.stride_tricks.sliding_window_view(self.hashes[end - count:end], size)
                grouped.setdefault(size, []).append((views, np.full(len(views), item)))
        return [tuple(np.concatenate(x) for x in zip(*parts)) for parts in grouped.values()]


def benchmark_words(items: list[Row]) -> Benchmark:
    words = split_words([item.text.encode() for item in items])
    return Benchmark(words.hashes, words.counts, [item.item_id for item in items])


def search_shard(texts: list[bytes], benchmark: Benchmark) -> list[dict]:
    """For each text its number of words, runs of words to remove with their bytes, and items found."""
    words = split_words(texts)
    starts = np.cumsum(words.counts + 1) - words.counts - 1
    results = [{"n_words": int(n), "runs": [], "items": []} for n in words.counts]
    if not len(words.hashes):
        return results
    index = ShardIndex(words)
    change = np.zeros(index.size + 1, np.int64)
    pairs = []
    for phrases, items in benchmark.phrases:
        low, high = index.search(phrases)
        found = np.flatnonzero(high > low)
        sizes = (high - low)[found]
        if not len(found):
            continue
        rows = np.repeat(low[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        unique, back = np.unique(rows, return_inverse=True)
        places = index.locate(unique)[back]
        np.add.at(change, places, 1)
        np.add.at(change, places + phrases.shape[1], -1)
        text = np.searchsorted(starts, places, side="right") - 1
        pairs.append(np.unique(np.stack((text, np.repeat(items[found], sizes))), axis=1))
    if pairs:
        for text, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T:
            if benchmark.ids[item] is not None:
                results[text]["items"].append(benchmark.ids[item])
        edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0))
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        for begin, end in zip(edges[::2], edges[1::2]):
            text = np.searchsorted(starts, begin, side="right") - 1  # a run never crosses a text's closing mark
            first, last = begin - text, end - text - 1  # the marks of earlier texts are no words
            results[text]["runs"].append({
                "first": int(begin - starts[text]), "last": int(end - starts[text]),
                "start": int(words.begin[first] - offsets[text]), "end": int(words.end[last] - offsets[text])})
    return results


def characters(text: bytes, runs: list[dict]) -> list[dict]:
    """Turn the runs' byte places into code points."""
    done = count = 0
    for run in runs:
        for name in ("start", "end"):
            count += len(text[done:run[name]].decode())
            done, run[name] = run[name], count
    return runs


RUNS = "array<struct<first:int,last:int,start:int,end:int>>"
HITS = f"struct<n_words:long,runs:{RUNS},items:array<long>>"


def hits(text: Column, benchmark: Benchmark) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        found, batch, size = [], [], 0

        def flush() -> None:
            # Equal texts are indexed once.
            unique = list(dict.fromkeys(batch))
            by_text = dict(zip(unique, search_shard(unique, benchmark)))
            for one in unique:
                characters(one, by_text[one]["runs"])
            found.extend(map(by_text.__getitem__, batch))

        for value in texts.cast(pa.binary()):
            batch.append(value.as_py() or b"")
            size += len(batch[-1])
            if size >= SHARD_BYTES:
                flush()
                batch, size = [], 0
        if batch:
            flush()
        kind = pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")]))
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("runs", kind), ("items", pa.list_(pa.int64()))]))

    return F.arrow_udf(search, HITS)(text)


def merge_runs(runs: Column) -> Column:
    """Join runs that overlap or touch; runs are found for one part of the benchmark at a time."""
    def extend(done: Column, run: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
                          last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
        return F.when(last["last"] >= run["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(F.array_sort(runs), F.array().cast(RUNS), extend)


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``runs`` to every document, replacing columns of those names.

    docs has text, benchmark has item_id and text. A word is hit if it lies inside any occurrence of a
    phrase; ``items`` has the ids of the items whose phrases occur, each once, in order. ``runs`` has the hit words
    (first, last exclusive) and their code points (start, end exclusive). Null and empty texts hold no words
    and no phrases; items without an id mark words but aren't listed.

    The benchmark is sent to the tasks in parts of bounded size. With several parts, the documents are searched for
    one at a time; what each finds is written and then merged by text, so that one part is held at once.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    if parts == 1:
        found = docs.withColumn("_hits", hits(F.col("text"), benchmark_words(items.collect())))
    else:
        found = search_parts(docs, items, parts)
    runs = F.col("_hits.runs")
    return (found.withColumns({"n_words": F.col("_hits.n_words"), "items": F.array_sort(F.array_distinct("_hits.items")),
                               "runs": F.when(F.size(runs) > 0, merge_runs(runs)).otherwise(runs)})
            .withColumn("n_hit", F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"])).drop("_hits"))


def search_parts(docs: DataFrame, items: DataFrame, parts: int) -> DataFrame:
    """Add ``_hits``, the hits of all parts of the benchmark in each document."""
    digest, written = F.sha2("text", 256), []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if rows:
            written.append(stage(docs.select(digest.alias("_digest"), hits(F.col("text"), benchmark_words(rows)).alias("hits")), "benchmark_hits"))
    hit = reduce(DataFrame.union, written).where(F.size("hits.runs") > 0)
    # Equal texts have equal hits, which are kept once.
    merged = hit.groupBy("_digest").agg(*[F.flatten(F.collect_set(f"hits.{name}")).alias(f"_{name}") for name in ("runs", "items")])
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+")), F.lit(0)).cast("long")
    return (docs.withColumn("_digest", digest).join(merged, "_digest", "left")
            .withColumn("_hits", F.struct(n_words.alias("n_words"), F.coalesce("_runs", F.array().cast(RUNS)).alias("runs"),
                                          F.coalesce("_items", F.array().cast("array<long>")).alias("items"))).drop("_digest", "_runs", "_items"))


def contaminated() -> Column:
    """At least a twentieth of a document's words stand in benchmark phrases."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut the benchmark's passages out of contaminated documents; drop those of which no word is left."""
    found = find_benchmark(docs, benchmark).where(~contaminated() | (F.col("n_hit") < F.col("n_words")))
    cut = replace_spans(F.col("text"), F.col("runs"), lambda run: F.lit(""))
    return found.withColumn("text", F.when(contaminated(), cut).otherwise(F.col("text"))).drop("n_words", "n_hit", "items", "runs")
