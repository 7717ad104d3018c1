"""Misplaced lines move home; everything else stays as it was."""

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from roadpulse.functions.paths import directory
from roadpulse.plans import lake_rehome
from roadpulse.plans.working_lake import WorkingLake

DAY = "year=2024/month=03/day={}/zone={}"


def _on_disk(root):
    """Every line with its directory, and the names of all files by directory."""
    lines, names = Counter(), {}
    for base, _, files in os.walk(root):
        where = os.path.relpath(base, root)
        for name in files:
            if name.startswith("part-"):
                names.setdefault(where, set()).add(name)
                with open(os.path.join(base, name), encoding="utf-8") as file:
                    lines.update((where, line.rstrip("\n")) for line in file)
    return lines, names


def _line(time, **zone):
    return json.dumps({"event_time": time} | zone, ensure_ascii=False)


def test_lines_move_home(spark):
    # Made-up lines: where they lie, and where they belong (None: there).
    cases = [
        (DAY.format("10", "A"), _line("2024-03-10T08:00:00", zone="A"), None),
        (DAY.format("10", "A"), _line("2024-03-10T08:00:00", zone="A"), None),
        (DAY.format("10", "A"), _line("2024-03-11T08:00:00+02:00", zone="A"), DAY.format("11", "A")),
        (DAY.format("10", "gare"), _line("2024-03-10T08:00:00", zone="Gare"), DAY.format("10", "Gare")),
        (DAY.format("10", "A"), _line("2024-03-10T08:00:00", zone="Centre/Vallée 1"), DAY.format("10", "Centre_Vallée_1")),
        (DAY.format("12", "A"), _line("2024-03-10T08:00:00"), DAY.format("10", "unknown")),
        (DAY.format("12", "A"), _line("2024-03-10T08:00:00", zone=None), lake_rehome.UNKNOWN),
        (DAY.format("12", "A"), _line("no time", zone="A"), lake_rehome.UNKNOWN),
        (DAY.format("13", "A"), '{"event_time": "2024-03-1', None),
        (lake_rehome.UNKNOWN, _line("2024-03-13T08:00:00", zone="A"), DAY.format("13", "A")),
        (DAY.format("14", "B"), "[]", None),
    ]
    lines = spark.createDataFrame([(f"{d}/batch_{i}.json", line) for i, (d, line, _) in enumerate(cases)], "file_path string, line string")
    lake = WorkingLake(spark, "test")
    lake.replace(lines.select(directory(F.col("file_path")).alias("dir"), "line"))
    before, files = _on_disk(lake.root)
    assert before == Counter((d, line) for d, line, _ in cases)
    report = {r.dir: r[1:] for r in lake_rehome.rehome(lake, lines).collect()}
    after, files_after = _on_disk(lake.root)
    assert after == Counter((home or d, line) for d, line, home in cases)
    untouched = DAY.format("14", "B")
    assert files_after[untouched] == files[untouched] and report[untouched] == (1, 1, 0, 0)
    assert report[DAY.format("10", "A")] == (4, 2, 0, 2) and report[DAY.format("12", "A")] == (3, 0, 0, 3) and report[DAY.format("13", "A")] == (1, 2, 1, 0)
    again = spark.createDataFrame([(f"{d}/x", line) for (d, line), n in after.items() for _ in range(n)], "file_path string, line string")
    assert all(r.moved_in == r.moved_out == 0 for r in lake_rehome.rehome(lake, again).collect())
    assert _on_disk(lake.root) == (after, files_after)


def test_stored_lines_are_kept(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.1/lake_lines.parquet")
    lake = WorkingLake(spark, "test")
    lake.replace(lines.select(directory(F.col("file_path")).alias("dir"), "line"))
    report = lake_rehome.rehome(lake, lines).collect()
    after, _ = _on_disk(lake.root)
    held = Counter()
    for (where, _), n in after.items():
        held[where] += n
    assert Counter({r.dir: r.lines_after for r in report if r.lines_after}) == held
    assert sorted(line for (_, line), n in after.items() for _ in range(n)) == sorted(r.line for r in lines.collect())
    assert all(r.lines_after == r.lines_before + r.moved_in - r.moved_out for r in report) and any(r.moved_in for r in report)
