"""Incidents and forecasts against restatements in plain Python."""

import datetime as dt
import json
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from roadpulse.operators import classify as C
from roadpulse.operators import metrics as M
from roadpulse.operators import typical
from roadpulse.sources.lake import lake_scan


def r2(x):
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return C.classify(lake_scan(spark.read.parquet(f"{data_dir}/sf0.1/lake_lines.parquet"))).cache()


def weekend(date):
    return dt.date.fromisoformat(date).weekday() >= 5


@pytest.mark.parametrize("drop, min_days", [(50, 5), (20, 2)])
def test_incident_hours(readings, drop, min_days):
    speeds = defaultdict(list)
    for r in readings.where("road_id IS NOT NULL AND date IS NOT NULL AND average_speed IS NOT NULL").select("road_id", "date", "hour_of_day", "average_speed").collect():
        speeds[r.road_id, r.date, r.hour_of_day].append(Decimal(repr(r.average_speed)))
    speed = {k: r2(sum(v) / len(v)) for k, v in speeds.items()}
    groups = defaultdict(list)
    for (road, date, hour), s in speed.items():
        groups[road, hour, weekend(date)].append(s)
    expected = set()
    for (road, date, hour), s in speed.items():
        same = groups[road, hour, weekend(date)]
        usual = r2(statistics.median(same))
        if len(same) >= min_days and s * 100 < usual * (100 - drop):
            expected.add((road, date, hour, len(speeds[road, date, hour]), float(s), float(usual), float(r2(100 * (usual - s) / usual))))
    found = typical.incident_hours(M.traffic_cube(readings), drop, min_days).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_forecast_is_better_than_the_mean_and_knows_no_future(readings):
    cutoff = dt.date(2024, 3, 25)
    cube = M.traffic_cube(readings).cache()
    rows = typical.occupancy_forecast(cube, cutoff).collect()
    past = readings.where("date < '2024-03-25' AND zone IS NOT NULL AND occupancy_rate IS NOT NULL")
    means = {r.zone: r.m for r in past.groupBy("zone").agg(F.avg("occupancy_rate").alias("m")).collect()}
    assert len(rows) == 168 * len(means) == len({(r.zone, r.date, r.hour_of_day) for r in rows})
    known = [r for r in rows if r.actual_occupancy is not None]
    error = sum(abs(r.predicted_occupancy - r.actual_occupancy) for r in known)
    assert known and error <= 0.5 * sum(abs(means[r.zone] - r.actual_occupancy) for r in known)
    assert all(0 <= r.predicted_occupancy <= 100 for r in rows)
    alone = typical.occupancy_forecast(cube.where("date < '2024-03-25'"), cutoff).collect()
    predicted = lambda rs: {(r.zone, r.date, r.hour_of_day): r.predicted_occupancy for r in rs}
    assert predicted(alone) == pytest.approx(predicted(rows), abs=0.011)
