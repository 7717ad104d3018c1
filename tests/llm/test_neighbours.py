import numpy as np
import pytest

from roadpulse.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, queries, k):
    good = {i: np.array(v, float) for i, v, _ in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted(((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q))[:k] for q in queries if q in good}


@pytest.mark.parametrize("part", [20_000, 50])
def test_recall_scores_and_ties(spark, monkeypatch, part):
    monkeypatch.setattr(neighbours, "PART", part)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(1500, 16)).astype(np.float32) * random.uniform(0.5, 1, (1500, 1)).astype(np.float32)
    vectors[700:1000] = vectors[700]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] + [1.0] * 15, "x"), (2003, [None] + [1.0] * 15, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    truth = exact(rows, range(0, 2020, 20), 10)
    assert got.keys() == truth.keys()
    assert np.mean([len({i for _, i in truth[q]} & {i for _, i in got[q]}) / 10 for q in truth]) >= 0.9
    assert all(found == sorted(found) and len(found) == 10 for found in got.values())
    assert [i for _, i in got[800]][-3:] == [i for _, i in truth[800]][-3:]


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [-1.0, 0.0], "x"), (2, [0.0, 1.0], "x"), (2, [0.0, 1.0], "x")], SCHEMA)
    got = neighbours.nearest(table, table.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(1, 2, 0.0), (2, 1, -1.0)]
    assert neighbours.nearest(table.limit(0), table, 5).count() == 0


def test_each_vector_length_is_searched_on_its_own(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x"), (2, [0.0, 1.0], "x"), (3, [9.0, 9.0, 9.0], "x"), (4, [1.0, 0.0, 0.0], "x"), (5, [1.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = neighbours.nearest(table, table.unionByName(spark.createDataFrame([(6, [1.0] * 4, "x")], SCHEMA)), 5).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in got} == {
        (0, 1, 1, 0.5), (0, 2, 2, 0.0), (1, 1, 0, 0.5), (1, 2, 2, 0.5), (2, 1, 1, 0.5), (2, 2, 0, 0.0), (3, 1, 4, 9.0), (4, 1, 3, 9.0)}


def recall(spark, vectors, k=10):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, SCHEMA.replace("float", "double"))
    truth, got = exact(rows, range(0, len(rows), 20), k), {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    return np.mean([len({i for _, i in truth[q]} & got[q]) / k for q in truth])


@pytest.mark.parametrize("scale", [1e-7, 1e-100, 1e9])
def test_short_and_long_vectors_are_ranked_exactly(spark, scale):
    assert recall(spark, np.random.default_rng(3).normal(size=(800, 16)) * scale) >= 0.9


def test_one_very_long_vector_leaves_the_buckets_of_the_others(spark):
    vectors = np.random.default_rng(4).normal(size=(800, 16))
    vectors[7] *= 1e4
    assert recall(spark, vectors) >= 0.9
