"""Results do not depend on the session time zone, including around a daylight-saving change."""

import datetime as dt
import os

import pytest

from roadpulse import jobs

QUERIES = ["late_arrivals", "clock_skew_by_sensor", "derive_time", "write_audit", "sensor_daily_coverage",
           "out_of_service_readings"]


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None)
                         if isinstance(v, dt.datetime) and v.tzinfo else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", QUERIES)
def test_same_in_any_session_zone(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = _rows(getattr(jobs, name)(spark, folder))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = _rows(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert a == b
