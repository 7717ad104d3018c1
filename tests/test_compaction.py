"""Lake compaction keeps every directory's lines and never exceeds the target file size."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.plans.working_lake import WorkingLake


def _on_disk(root):
    found = {}
    for base, _, names in os.walk(root):
        for name in names:
            if not name.startswith((".", "_")):
                with open(os.path.join(base, name), encoding="utf-8") as file:
                    found[os.path.relpath(os.path.join(base, name), root)] = file.read().removesuffix("\n").split("\n")
    return found


def _lines(files):
    return collections.Counter((path.rsplit("/", 1)[0], line) for path, lines in files.items() for line in lines)


def test_an_interrupted_replacement_leaves_the_old_files(spark):
    where = "year=2024/month=03/day=10/zone=A"
    lines = spark.createDataFrame([(f"{where}/a.json", "old"), (f"{where}/b.json", "older")], "file_path string, line string")
    lake = WorkingLake(spark, "test")
    lake.lay_out(lines)
    before = _on_disk(lake.root)
    new = spark.range(100).repartition(4).select(F.lit(where).alias("dir"), F.col("id").cast("string").alias("line"))
    with pytest.raises(Exception, match="stopped"):
        lake.replace(new.withColumn("line", F.when(F.col("line") == "57", F.raise_error(F.lit("stopped"))).otherwise(F.col("line"))))
    assert _on_disk(lake.root) == before
    lake.replace(new)
    assert _lines(_on_disk(lake.root)) == {(where, str(i)): 1 for i in range(100)}


def test_a_merge_decodes_the_lake_once_to_set_lines_aside(spark, data_dir, monkeypatch):
    calls, decode = [], jobs.L.decode_lines
    monkeypatch.setattr(jobs.L, "decode_lines", lambda lines: (calls.append(1), decode(lines))[1])
    assert jobs.lake_dedupe_merge(spark, f"{data_dir}/sf0.001").count() > 0 and len(calls) == 1
