"""Near-duplicate texts by SimHash: fingerprints few bits apart are linked, and links form groups.

Fingerprints that differ in at most r bits agree on two or more of r + 2 bit blocks, so it is enough to compare
those that share a pair of blocks. There, a table of Hamming distances to reference fingerprints discards pairs:
two fingerprints at most r apart have distances to any reference at most r apart. The rest are compared bit by bit.

Equal fingerprints are merged before anything is compared. A group of fingerprints yields links that join what
belongs together, not all its pairs, and groups too large for one task are compared in parts.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.workspace import stage

SEED = 42
#: Fingerprints compared at once.
PART = 4096
REFERENCES = np.random.default_rng(11).integers(0, 1 << 64, 16, dtype=np.uint64)


def fingerprint_of(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(len(words) - shingle, 0)
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), last + 1
    for at in range(0, n, 1 << 16):
        cuts = zip(starts[at:min(at + (1 << 16), n)].tolist(), ends[at:at + (1 << 16)])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in cuts], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash over shingles of words; white space parts words and A-Z count as a-z.

    Fewer words than a shingle make one shingle. Null texts and texts without words have fingerprint 0.
    """
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or b"", shingle) for t in texts.cast(pa.binary())], pa.int64())

    return F.arrow_udf(compute, "long")(text)


def close_to(one: np.ndarray, table: np.ndarray, prints: np.ndarray, distances: np.ndarray, radius: int) -> np.ndarray:
    """Which prints differ from one in at most radius bits, decided by the distance table wherever it can."""
    left = np.flatnonzero(np.abs(distances[:, 0] - table[0]) <= radius)
    left = left[(np.abs(distances[left] - table) <= radius).all(axis=1)]
    return left[np.bitwise_count(prints[left] ^ one) <= radius]


def join_close(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (larger, smaller) that connect all prints which chains of close ones connect."""
    prints = np.unique(prints)
    distances = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    links = []
    while len(prints) > 1:
        root, waiting = prints[0], [(prints[0], distances[0])]
        prints, distances = prints[1:], distances[1:]
        while waiting and len(prints):
            near = close_to(*waiting.pop(), prints, distances, radius)
            if len(near):
                links += [(int(p), int(root)) for p in prints[near]]
                waiting += zip(prints[near], distances[near])
                prints, distances = np.delete(prints, near), np.delete(distances, near, axis=0)
    return links


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column print) that join each near-duplicate group."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for i, m in enumerate(signed)])
    keyed = prints.select(F.explode(keys).alias("key"), "print").select("key.pair", "key.bits", "print")
    crowded = (keyed.groupBy("pair", "bits").count().where(F.col("count") > PART)
               .select("pair", "bits", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    # A crowded group is dealt to parts, and every two parts meet in a group of their own.
    dealt = keyed.join(crowded, ["pair", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    met = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = (met.groupBy("pair", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
              .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1))

    def link(groups: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        signed = lambda p: p - (1 << 64) if p >> 63 else p
        return pa.array([[{"a": signed(a), "b": signed(b)} for a, b in join_close(g.values.to_numpy().view(np.uint64), radius)] for g in groups], kind)

    found = groups.select(F.explode(F.arrow_udf(link, "array<struct<a:long,b:long>>")("prints")).alias("link"))
    return found.select("link.a", "link.b").distinct()


def connect(links: DataFrame) -> DataFrame:
    """The smallest member of the connected component of every linked number: (print, root).

    Links are turned to point at ever smaller neighbours, larger ones first, then smaller ones, until each
    component is a star. Every round is written to the shared folder, which also cuts the lineage.
    """
    state = stage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b"), "simhash-links")
    before = None
    while True:
        both = state.union(state.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        state = stage(small.select("l.a", "l.b").where("a <> b").distinct(), "simhash-links")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("print"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, print, component_id) for every row of docs (doc_id, text).

    Texts whose fingerprints differ in at most ``radius`` bits are linked; component_id is the smallest doc_id
    that links reach, the row's own included. Empty and null texts share fingerprint 0 and link like others.
    Repeated rows stay; a null doc_id never names a component unless all its members lack one.
    """
    printed = stage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "simhash-prints")
    prints = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    rooted = (prints.join(connect(close_links(prints.select("print"), radius)), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    members = rooted.join(smallest, "root").select("print", "component_id")
    return printed.join(members, "print").select("doc_id", "print", "component_id")


def keep_one(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Keep the document of smallest doc_id from each near-duplicate group, with all its columns."""
    kept = near_duplicates(docs, shingle, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept.withColumnRenamed("doc_id", "_kept"), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
