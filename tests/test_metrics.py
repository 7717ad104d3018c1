"""Daily metric tables against a row-at-a-time restatement, and their cross-table invariants."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadpulse.operators import classify as C
from roadpulse.operators import metrics as M
from roadpulse.sources.lake import lake_scan
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def cube(spark, tables):
    lines = spark.read.parquet(f"{tables}/lake_lines.parquet")
    return M.traffic_cube(C.classify(lake_scan(lines))).cache()


def test_zone_metrics_match_restatement(spark, tables, cube):
    t = pq.read_table(f"{tables}/lake_lines.parquet").to_pydict()
    want = brute.zone_metrics(zip(t["file_path"], t["line"]))
    got = {(r.zone, r.date): (r.avg_vehicle_count, r.avg_speed, r.avg_occupancy_rate, r.total_measurements,
                              r.total_vehicles, r.congestion_rate)
           for r in M.zone_metrics(cube).collect()}
    assert got == want


def test_tables_agree(spark, cube):
    t = F.current_timestamp()
    rows = M.metrics_consistency(M.zone_metrics(cube, t), M.road_metrics(cube, t),
                                 M.hourly_metrics(cube, t), M.congestion_hotspots(cube, t)).collect()
    assert rows and all(r.consistent for r in rows)


def test_hotspots_match_restatement(spark, tables, cube):
    t = pq.read_table(f"{tables}/lake_lines.parquet").to_pydict()
    want = brute.hotspots(zip(t["file_path"], t["line"]))
    got = {(r.zone, r.road_id, r.road_type, r.date): (r.congestion_events, r.avg_occupancy_during_congestion,
                                                     r.avg_speed_during_congestion, r.avg_vehicles_during_congestion,
                                                     r.severity_level)
           for r in M.congestion_hotspots(cube).collect()}
    assert got == want


def test_classified_readings_match_restatement(spark, tables):
    import collections
    t = pq.read_table(f"{tables}/lake_lines.parquet").to_pydict()
    want = collections.Counter(
        (r["zone"], r["road_id"], r["road_type"], r["vehicle_count"], r["average_speed"], r["occupancy_rate"],
         r["date"], r["level"]) for r in brute.readings(zip(t["file_path"], t["line"])))
    lines = spark.read.parquet(f"{tables}/lake_lines.parquet")
    cols = ["zone", "road_id", "road_type", "vehicle_count", "average_speed", "occupancy_rate", "date",
            "congestion_level"]
    got = collections.Counter(tuple(r) for r in C.classify(lake_scan(lines)).select(*cols).collect())
    assert got == want


def test_run_report_from_cube_matches_readings(spark, tables, cube):
    from roadpulse.plans.metrics_run import cube_report
    lines = spark.read.parquet(f"{tables}/lake_lines.parquet")
    a = M.run_report(lake_scan(lines), "in", "out", F.current_timestamp()).first()
    b = cube_report(cube, "in", "out", F.current_timestamp()).first()
    assert (a.records_processed, a.zones_count, a.roads_count) == (b.records_processed, b.zones_count, b.roads_count)


def test_zone_daily_trend_matches_previous_day(spark, cube):
    zone = M.zone_metrics(cube).cache()
    rows = {(r.zone, r.date): r for r in zone.filter(F.col("date").isNotNull()).collect()}
    got = {(r.zone, r.date): r for r in M.zone_daily_trend(zone).collect()}
    assert got.keys() == rows.keys()
    for (z, d), r in got.items():
        earlier = sorted(k[1] for k in rows if k[0] == z and k[1] < d)
        if not earlier:
            assert r.previous_date is None and r.measurements_change is None
            continue
        p = rows[(z, earlier[-1])]
        assert r.previous_date == p.date
        assert r.measurements_change == rows[(z, d)].total_measurements - p.total_measurements
        if rows[(z, d)].congestion_rate is not None and p.congestion_rate is not None:
            assert abs(r.congestion_rate_change - (rows[(z, d)].congestion_rate - p.congestion_rate)) < 0.006
