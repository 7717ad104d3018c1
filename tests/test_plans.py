"""Metric runs that write tables: replace on rerun, nothing for an empty lake, refresh of touched dates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.operators import classify as C
from roadpulse.operators import metrics as M
from roadpulse.plans import date_index, metrics_run
from roadpulse.sources.lake import lake_scan

RUN = dt.datetime(2024, 4, 2, 12, 0, tzinfo=dt.timezone.utc)


def _rows(df, drop=("processing_time",)):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect()), key=repr)


def test_full_run_replaces_tables(spark, data_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "lake_lines.parquet"))
    out = str(tmp_path / "metrics")
    first = metrics_run.metrics_full_run(spark, lines, "lake", out, RUN).first()
    second = metrics_run.metrics_full_run(spark, lines, "lake", out, RUN).first()
    assert first.records_processed == second.records_processed == lake_scan(lines).count()
    zone = metrics_run.read_metric_table(spark, out, "zone_metrics")
    want = M.zone_metrics(M.traffic_cube(C.classify(lake_scan(lines))))
    assert _rows(zone) == _rows(want)
    assert spark.read.json(f"{out}/reports").count() == 1


def test_empty_lake_writes_nothing(spark, tmp_path):
    lines = spark.createDataFrame([], "file_path string, line string")
    out = str(tmp_path / "empty")
    report = metrics_run.metrics_full_run(spark, lines, "lake", out, RUN).first()
    assert report.records_processed == 0 and report.zones_count == 0
    assert not os.path.exists(out)


def test_refresh_recomputes_only_touched_dates(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(f"{folder}/lake_lines.parquet")
    files = spark.read.parquet(f"{folder}/lake_files.parquet")
    cutoff = dt.datetime(2024, 3, 18, tzinfo=dt.timezone.utc)
    new_files = files.filter(F.col("modified_at") > F.lit(cutoff).cast("timestamp")).select("file_path")
    out = str(tmp_path / "refresh")
    metrics_run.metrics_full_run(spark, lines.join(new_files, "file_path", "left_anti"), "lake", out, RUN)
    before = metrics_run.read_metric_table(spark, out, "zone_metrics").cache()
    before.count()
    refreshed = metrics_run.metrics_refresh(spark, lines, files, out, cutoff, RUN)
    full = M.zone_metrics(M.traffic_cube(C.classify(lake_scan(lines))))
    touched = {r.date for r in metrics_run.touched_dates(date_index.build(lines, files), cutoff).collect()}
    assert touched
    assert _rows(refreshed) == _rows(full.filter(F.col("date").isin(*touched)))
    after = metrics_run.read_metric_table(spark, out, "zone_metrics")
    untouched = ~F.col("date").isin(*touched) | F.col("date").isNull()
    assert _rows(after.filter(untouched)) == _rows(before.filter(untouched))
    again = metrics_run.metrics_refresh(spark, lines, files, out, cutoff, RUN)
    assert _rows(again) == _rows(refreshed)


def test_full_run_quarantines_in_the_same_pass(spark, data_dir, tmp_path):
    from roadpulse.operators.lakeops import corrupt_lake_lines
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "lake_lines.parquet"))
    out = str(tmp_path / "metrics")
    metrics_run.metrics_full_run(spark, lines, "lake", out, RUN)
    got = spark.read.parquet(f"{out}/quarantine")
    assert _rows(got) == _rows(corrupt_lake_lines(lines))
