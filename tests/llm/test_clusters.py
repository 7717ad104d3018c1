import hashlib
import math
import random

import numpy as np

from roadpulse.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def restated(rows, count=8, rounds=10):
    """Row by row in plain integers: {vec_id: (cluster, distance)}, centroids."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:count]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        mine = {k: [] for k in range(len(centroids))}
        for _, v in kept:
            mine[near(v)[1]].append(v)
        centroids = [[sum(x) // len(mine[k]) for x in zip(*mine[k])] if mine[k] else c for k, c in enumerate(centroids)]
    return {i: near(v)[::-1] for i, v in kept}, centroids


def test_clusters_equal_a_restatement(spark):
    draw = random.Random(1)
    middles = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, np.float32([x + draw.gauss(0, 0.3) for x in draw.choice(middles)]).tolist(), "x") for i in range(300)]
    rows += [(i + 300, rows[i][1], None) for i in range(40)]
    rows += [(900, None, "x"), (901, [1.0] * 63, "x"), (902, [None] * 64, "x"), (903, [math.nan] * 64, "x"), (904, [math.inf] * 64, "x"), (905, [], "x"), (906, [0.0] * 64, "x")]
    expected, centroids = restated(rows)
    found = clusters.cluster(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == 341
    assert all(r.centroid == centroids[r.cluster] for r in found)
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())


def test_few_or_no_vectors(spark):
    three = [(1, [0.5] * 64, "x"), (2, [0.25] * 64, "x"), (2, [0.25] * 64, "x")]
    found = clusters.cluster(spark.createDataFrame(three, SCHEMA)).collect()
    assert [r.distance for r in found] == [0, 0, 0] and found[1] == found[2]
    assert clusters.cluster(spark.createDataFrame([(1, None, "x")], SCHEMA)).collect() == []


def test_search_equals_brute_force_for_ties_and_large_components():
    draw = np.random.default_rng(3)
    for size in (2, 1000, 2 ** 27):
        rows, centroids = draw.integers(-size, size, (200, 64)), draw.integers(-size, size, (7, 64))
        centroids[5] = centroids[2]
        rows[:50] = centroids[draw.integers(0, 7, 50)]
        whole = ((rows[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2)
        place, distance = clusters.nearest(rows, centroids)
        assert place.tolist() == whole.argmin(axis=1).tolist() and distance.tolist() == whole.min(axis=1).tolist()
