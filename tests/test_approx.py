"""Sketch-based distinct counts: exact below 100, within 5 % above; percentiles within their rank bound."""

import os

from pyspark.sql import functions as F

from roadpulse.operators import analytics as A
from roadpulse.operators import classify as C
from roadpulse.sources.lake import lake_scan


def _close(got, exact):
    return got == exact if exact < 100 else abs(got - exact) <= 0.05 * exact


def test_sketch_counts_within_bounds(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "lake_lines.parquet"))
    derived = C.derive_time(lake_scan(lines))
    got = {(r.zone, r.date): r.sensors for r in A.approx_sensors_per_zone_day(derived).collect()}
    exact = {(r.zone, r.date): r.n for r in derived.groupBy("zone", "date")
             .agg(F.count_distinct("sensor_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(_close(got[k], exact[k]) for k in exact)
    report = A.approx_run_report(lake_scan(lines)).first()
    scan = lake_scan(lines)
    for col, value in (("zone", report.zones_count), ("road_id", report.roads_count),
                       ("sensor_id", report.sensors_count)):
        n = scan.select(col).distinct().count()
        assert _close(value, n)


def test_percentiles_within_rank_bound(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "lake_lines.parquet"))
    derived = C.derive_time(lake_scan(lines))
    got = {(r.road_id, r.date): (r.readings, r.p50_speed, r.p85_speed)
           for r in A.speed_percentiles(derived).collect()}
    speeds = {}
    valid = derived.filter(F.col("average_speed").isNotNull() & F.col("date").isNotNull())
    for r in valid.select("road_id", "date", "average_speed").collect():
        speeds.setdefault((r.road_id, r.date), []).append(r.average_speed)
    assert got.keys() == speeds.keys()
    for k, values in speeds.items():
        values.sort()
        n = len(values)
        readings, p50, p85 = got[k]
        assert readings == n
        for q, v in ((0.5, p50), (0.85, p85)):
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            assert any(lo <= i + 1 <= hi and values[i] == v for i in range(n))
