import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from roadpulse.llm import simhash


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, prints):
    prints, parent = np.array(prints, np.uint64), list(range(len(ids)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= 4) + i + 1:
            parent[root(i)] = root(int(j))
    smallest = {}
    for i, name in enumerate(ids):
        smallest[root(i)] = min(smallest.get(root(i), name), name)
    return {name: smallest[root(i)] for i, name in enumerate(ids)}


def check(docs):
    rows = docs.collect()
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_print(r.text) for r in rows]
    assert {r.doc_id: got[r.doc_id].print % (1 << 64) for r in rows} == dict(zip((r.doc_id for r in rows), prints))
    assert {k: r.component_id for k, r in got.items()} == plain_components([r.doc_id for r in rows], prints)


def test_stored_documents(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))


def test_odd_texts(spark):
    texts = [None, "", "\x1c", "A b", "a\tB ", "one two three four", "One two three four five", "w " * 70000, *[f"{'same long text ' * 30} {i}" for i in range(40)]]
    check(spark.createDataFrame([(9 - i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, print string"))


@pytest.mark.parametrize("part", [4096, 16])
def test_links_lose_no_group(spark, monkeypatch, part):
    """Chains and dense balls of fingerprints, also when groups are compared in parts."""
    monkeypatch.setattr(simhash, "PART", part)
    random = np.random.default_rng(3)
    prints = [int(x) for x in random.integers(0, 1 << 63, 100)]
    for _ in range(300):
        flipped = prints[int(random.integers(0, 20) if random.random() < 0.5 else len(prints) - 1)]
        for bit in random.integers(0, 64, random.integers(1, 6)):
            flipped ^= 1 << int(bit)
        prints.append(flipped)
    prints = list(dict.fromkeys(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "print long"), 4)
    roots = {r.print: r.root for r in simhash.connect(links).collect()}
    assert {p: roots.get(p, p) for p in signed} == plain_components(signed, prints)


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c", "x"), (1, "a b c", "y"), (2, "other words here now", None), (None, None, None)], "doc_id long, text string, component_id string")
    assert sorted((r.doc_id or 0, r.component_id) for r in simhash.keep_one(docs).collect()) == [(0, None), (1, "y"), (2, None)]
    assert simhash.keep_one(docs.where(F.lit(False))).count() == 0
