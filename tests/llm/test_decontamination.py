import pickle
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import decontamination as dc


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        other = words_of(passage)
        size = min(13, len(other))
        windows = {tuple(other[i:i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(i for i in found if i is not None)


def check(docs, benchmark):
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    rows = dc.find_benchmark(docs, benchmark).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.n_hit, r.items) == expected(r.text, items), r.text[:200]
        assert r.n_hit == sum(len(words_of(r.text[run.start:run.end])) for run in r.runs)


LONG = " ".join(f"w{i}" for i in range(30))
ITEMS = [(1, LONG), (2, "Short item"), (3, None), (4, "..."), (None, "no id here"), (2, "Short item"), (5, "a a a a a a a a a a a a a a")]
TEXTS = [None, "", "short, ITEM! short item", "x " + LONG.upper() + " y " + LONG[:60], "é no id hére no id here", "a " * 40, "w1 w2 w3", "short", "item",
         "x" * 100000 + " short item", LONG, LONG, "w " * 20000 + LONG]


@pytest.mark.parametrize("part_bytes", [dc.BENCHMARK_BYTES, 40])
def test_odd_texts_equal_a_plain_search(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(dc, "BENCHMARK_BYTES", part_bytes)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, items string")
    check(docs, spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_one_part_of_the_benchmark_is_held_at_once(spark, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(5000)))], "item_id long, text string")
    assert len(pickle.dumps(dc.benchmark_words(items.collect()))) < 2 * 8 * 5000
    monkeypatch.setattr(dc, "BENCHMARK_BYTES", 40)
    found = dc.find_benchmark(spark.createDataFrame([(1, LONG)], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()


def test_stored_documents_equal_a_plain_search(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet"))


def test_suffixes_are_in_order():
    text = np.random.default_rng(1).integers(0, 4, 400)
    text[-1] = -1
    values, symbols = np.unique(text, return_inverse=True)
    firsts = np.searchsorted(np.sort(text), values)
    suffixes = sorted(range(len(text)), key=lambda i: text[i:].tolist())
    assert np.argsort(dc.suffix_ranks(symbols, firsts)).tolist() == suffixes


def test_passages_are_cut_from_contaminated_documents_only(spark):
    docs = spark.createDataFrame([(1, f"before {LONG}. after"), (2, LONG), (3, "word " * 1000 + LONG), (4, None)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in dc.remove_benchmark(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()}
    assert left == {1: "before . after", 3: "word " * 1000 + LONG, 4: None}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, LONG)], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert dc.find_benchmark(docs.limit(0), items).count() == 0
    assert dc.find_benchmark(docs, items.limit(0)).select(F.sum("n_hit")).first()[0] == 0
