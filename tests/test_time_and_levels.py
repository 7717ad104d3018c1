"""Event-time parsing, congestion levels and report labels at their boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import congestion, timefmt

TIMES = [
    ("2024-03-01T08:15:00", dt.datetime(2024, 3, 1, 8, 15)),
    ("2024-03-01T08:15:00.123", dt.datetime(2024, 3, 1, 8, 15, 0, 123000)),
    ("2024-03-01 08", dt.datetime(2024, 3, 1, 8)),
    ("2024-03-01X08:15", dt.datetime(2024, 3, 1, 8, 15)),
    ("2024-03-01", dt.datetime(2024, 3, 1)),
    ("2024-03-01T08:15:00Z", dt.datetime(2024, 3, 1, 8, 15)),
    ("2024-03-01T23:30:00-05:00", dt.datetime(2024, 3, 2, 4, 30)),
    ("2024-03-01T01:00:00+02:00", dt.datetime(2024, 2, 29, 23, 0)),
    ("2024-02-30T10:00:00", None),
    ("2024-03-01T24:00:00", None),
    ("2024-3-1T08:00:00", None),
    ("2024-03-01T08:15:00.1", None),
    ("2024-03-01T08:15:00\n", None),
    ("2024-03-01Z", None),
    ("nope", None),
]


def test_event_instant(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIMES], "t string")
    got = [r.x for r in df.select(timefmt.event_instant(F.col("t")).alias("x")).collect()]
    assert got == [e for _, e in TIMES]


def test_written_clock_ignores_offset(spark):
    df = spark.createDataFrame([("2024-03-15T23:30:00-05:00",)], "t string")
    r = df.select(timefmt.written_clock(F.col("t")).alias("x")).first()
    assert r.x == dt.datetime(2024, 3, 15, 23, 30)


LEVELS = [
    ("autoroute", 50.0, 80.0, "LOW"), ("autoroute", 50.1, 80.0, "MEDIUM"), ("autoroute", 50.0, 79.9, "MEDIUM"),
    ("autoroute", 70.0, 60.0, "MEDIUM"), ("autoroute", 70.1, 60.0, "HIGH"), ("autoroute", 70.0, 59.9, "HIGH"),
    ("autoroute", 85.0, 40.0, "HIGH"), ("autoroute", 85.1, 130.0, "CRITICAL"), ("autoroute", 0.0, 39.9, "CRITICAL"),
    ("boulevard", 80.0, 20.0, "HIGH"), ("boulevard", 45.1, 50.0, "MEDIUM"), (None, 40.0, 20.0, "LOW"),
    ("Autoroute", 76.0, 100.0, "CRITICAL"), ("rue", 90.0, None, "CRITICAL"), ("rue", 10.0, None, None),
    ("rue", None, 5.0, "CRITICAL"), ("rue", None, None, None), ("avenue", 60.0, 15.0, "MEDIUM"),
]


def test_congestion_levels(spark):
    df = spark.createDataFrame(LEVELS, "rt string, o double, s double, want string")
    got = df.select(congestion.congestion_level(F.col("o"), F.col("s"), F.col("rt")).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


@pytest.mark.parametrize("hour,label", [(9, "Matin (7h-9h)"), (14, "Midi (12h-14h)"), (19, "Soir (17h-19h)"),
                                        (6, "Autre"), (10, "Autre"), (20, "Autre"), (None, "Autre")])
def test_time_period(spark, hour, label):
    df = spark.createDataFrame([(hour,)], "h int")
    assert df.select(congestion.time_period(F.col("h")).alias("p")).first().p == label


@pytest.mark.parametrize("occ,grade", [(70.0, "MODÉRÉE"), (70.01, "ÉLEVÉE"), (80.0, "ÉLEVÉE"), (80.01, "EXTRÊME"),
                                       (None, "MODÉRÉE")])
def test_severity(spark, occ, grade):
    df = spark.createDataFrame([(occ,)], "o double")
    assert df.select(congestion.severity_level(F.col("o")).alias("g")).first().g == grade


def test_reporting_zone_converts_only_offset_times(spark):
    df = spark.createDataFrame([("2024-03-01T08:15:00",), ("2024-03-01T08:15:00Z",), ("2024-03-01T23:30:00-05:00",)],
                               "t string")
    got = [r.x for r in df.select(timefmt.event_instant(F.col("t"), "Europe/Paris").alias("x")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 8, 15), dt.datetime(2024, 3, 1, 9, 15), dt.datetime(2024, 3, 2, 5, 30)]


def test_parts_of_a_time_need_no_pattern(spark):
    times = spark.createDataFrame([("2024-03-15:10",), ("2024-03-15T10+05:00",), ("2024-03-15T10:30:15.123Z",), ("2024-03-15-10:30-05:30",)], "t string")
    found = times.where("t is not null").select(timefmt.iso_valid(F.col("t")).alias("valid"), timefmt.event_instant(F.col("t")).cast("string").alias("at"))
    assert [tuple(r) for r in found.collect()] == [(True, "2024-03-15 10:00:00"), (True, "2024-03-15 05:00:00"), (True, "2024-03-15 10:30:15.123"), (True, "2024-03-15 16:00:00")]
    plan = times.select(timefmt.iso_valid(F.col("t")))._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "regexp_extract" not in plan
