from collections import Counter

import pytest

from roadpulse.llm import sharding


@pytest.mark.parametrize("rows", [0, 1, 7, 1000])
def test_counts_differ_by_one_and_slots_have_no_gaps(spark, rows):
    docs = spark.range(rows).selectExpr("id AS doc_id", "'x' AS shard", "id AS slot")
    got = sharding.assign_shards(docs, "doc_id", 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(rows))
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values(), default=0) - min((sizes[s] for s in range(8)), default=0) <= 1
    for shard, size in sizes.items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))


def test_null_and_repeated_keys_are_placed(spark):
    docs = spark.createDataFrame([(None,)] * 5 + [(1,)] * 20 + [(2,)], "doc_id long")
    got = sharding.assign_shards(docs, "doc_id", 4).collect()
    assert len(got) == 26 and len({(r.shard, r.slot) for r in got}) == 26


def test_a_new_shard_moves_few_rows(spark):
    docs = spark.range(20000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in sharding.assign_shards(docs, "doc_id", 8).collect()}
    after = {r.doc_id: r.shard for r in sharding.assign_shards(docs, "doc_id", 9).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.35 * len(before)


def test_overflow_continues_clockwise():
    runs = sharding.deal_cells({0: 6, 2: 2}, [0, 1, 2, 0], 3)
    assert [(r["cell"], r["to"], r["first"], r["end"], r["slot"]) for r in runs] == [(0, 0, 0, 3, 0), (2, 2, 0, 2, 0), (0, 1, 3, 6, 0)]
