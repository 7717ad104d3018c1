"""A lake laid out under exact file names; a scan of some days reads nothing else."""

import os

import pytest
from pyspark.sql import functions as F

from roadpulse import jobs
from roadpulse.sources import lake

DAY = "year=2024/month=03/day={}/zone={}/{}"
# Made-up lines: other days, hidden folders, zones that differ in case, form or spelling, and text that is no object.
LINES = [(DAY.format(day, zone, name), line) for day, zone, name, line in [
    ("10", "A", "a.json", '{"zone": "A"}'), ("11", "A", "a.json", '{"zone": "A", "event_time": "2024-03-10"}'),
    ("11", "A", "a.json", '{"zone": "A", "event_time": "2024-03-10"}'), ("11", "a", "b 1.json", '{"zone": "Centre Historique"}'),
    ("12", "Vall\u00e9e", "a.json", '{"zone": 1,\r"lane": "x"}'), ("12", "Valle\u0301e", "a.json", '{"sensor_id"'), ("12", "007", "a%20.json", "{}"),
    ("13", "A", "a.json", "{}")]] + [("_error/unknown_date/a.json", "{}")]


@pytest.fixture(scope="module")
def laid_out(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    lines = spark.createDataFrame(LINES, "file_path string, line string")
    written = {r.file_path: r.lines for r in lake.write_lake_files(lines, root).collect()}
    return root, lines, written


def test_files_have_their_names_and_lines(laid_out):
    root, _, written = laid_out
    found = {os.path.relpath(os.path.join(base, name), root) for base, _, names in os.walk(root) for name in names}
    assert {f for f in found if not f.endswith(".crc")} == {path for path, _ in LINES} == set(written)
    with open(f"{root}/{LINES[1][0]}", encoding="utf-8") as file:
        assert file.read() == f"{LINES[1][1]}\n{LINES[1][1]}"


def test_only_the_asked_days_are_read(spark, laid_out):
    root, lines, _ = laid_out
    read = lake.read_lake_days(spark, root, "2024-03-11", "2024-03-12")
    assert sorted(map(tuple, read.collect())) == sorted(row for row in LINES if "day=11" in row[0] or "day=12" in row[0])
    assert all("day=11" in f or "day=12" in f for f in read.inputFiles())
    scanned = lake.lake_scan(read).orderBy("file_path").collect()
    assert scanned == lake.lake_scan(lines, ("2024-03-11", "2024-03-12")).orderBy("file_path").collect() and len(scanned) == 5
    assert lake.read_lake_days(spark, root, "2023-01-01", "2023-01-02").count() == 0


def test_differing_files_are_named(spark, laid_out):
    _, lines, _ = laid_out
    changed = lines.withColumn("line", F.when(F.col("file_path") == LINES[0][0], "x").otherwise(F.col("line"))).where("NOT file_path LIKE '%day=13%'")
    assert lake.differing_files(lines, lines).count() == 0
    assert {r.file_path for r in lake.differing_files(lines, changed.union(changed.where("line = 'x'"))).collect()} == {LINES[0][0], LINES[7][0]}
    assert {r.file_path for r in lake.differing_files(lines, lines.dropDuplicates()).collect()} == {LINES[1][0]}


def test_stored_lines(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scanned = jobs.lake_scan_dir(spark, root)
    stored = lake.lake_scan(spark.read.parquet(f"{root}/lake_lines.parquet"), ("2024-03-11", "2024-03-17"))
    assert scanned.count() > 0 and scanned.exceptAll(stored).count() == stored.exceptAll(scanned).count() == 0
