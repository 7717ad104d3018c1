"""Metric tables and ingest reports against row-at-a-time Python restatements, over stored and odd tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from roadpulse import jobs
from tests import brute
from tests.test_strict_restatement import lake_reason, route, strict_reason


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def readings(tables):
    t = pq.read_table(f"{tables}/lake_lines.parquet").to_pydict()
    return list(brute.readings(zip(t["file_path"], t["line"])))


@pytest.fixture(scope="module")
def messages(tables):
    return pq.read_table(f"{tables}/sensor_messages.parquet").to_pylist()


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups.items()


def rate(part, whole):
    return brute.r2(Decimal(100 * part) / whole)


def congested(rows):
    return sum(r["level"] in ("HIGH", "CRITICAL") for r in rows)


def values(df, keys):
    """Rows by their first columns, without the run's clock readings."""
    rows = [tuple(v for v in r if not isinstance(v, dt.datetime)) for r in df.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_zone_summary(spark, tables, readings):
    filled = []
    for r in readings:
        r = {k: r[k] if r[k] is not None else default for k, default in {
            "zone": "Unknown", "road_id": "", "road_type": "rue", "vehicle_count": 0, "average_speed": 0.0, "occupancy_rate": 0.0}.items()}
        filled.append(r | {"level": brute.level(r["occupancy_rate"], r["average_speed"], r["road_type"])})
    column = lambda rows, name: [r[name] for r in rows]
    assert values(jobs.zone_summary(spark, tables), 1) == {
        k: (*(brute.mean(column(rows, c)) for c in ("vehicle_count", "average_speed", "occupancy_rate")), rate(congested(rows), len(rows)),
            sum(column(rows, "vehicle_count")), len(set(column(rows, "road_id")))) for k, rows in grouped(filled, "zone")}


def test_road_metrics(spark, tables, readings):
    assert values(jobs.road_metrics(spark, tables), 4) == {
        k: (brute.mean([r["average_speed"] for r in rows]), brute.mean([r["vehicle_count"] for r in rows]), len(rows), congested(rows), rate(congested(rows), len(rows)))
        for k, rows in grouped(readings, "road_id", "road_type", "zone", "date")}


def test_hourly_metrics(spark, tables, readings):
    periods = {h: name for first, name in ((7, "Matin (7h-9h)"), (12, "Midi (12h-14h)"), (17, "Soir (17h-19h)")) for h in range(first, first + 3)}
    assert values(jobs.hourly_metrics(spark, tables), 3) == {
        k: (*(brute.mean([r[c] for r in rows]) for c in ("vehicle_count", "average_speed", "occupancy_rate")), len(rows), periods.get(k[2], "Autre"))
        for k, rows in grouped(readings, "zone", "date", "hour")}


def test_ingest_quality(spark, tables, messages):
    valid = sum(strict_reason(m["value"]) is None for m in messages)
    assert [tuple(r) for r in jobs.ingest_quality(spark, tables).collect()] == [(len(messages), valid, len(messages) - valid, rate(valid, len(messages)))]


def test_write_audit(spark, tables, messages):
    received, written, places = Counter(), Counter(), defaultdict(set)
    for m in messages:
        arrived, way = m["arrival_time"], route(m["value"])
        day = (arrived.astimezone(dt.timezone.utc) if arrived.tzinfo else arrived).date().isoformat()
        received[day] += 1
        if way and way[0]:
            written[day] += 1
            places[day].add(way[1:])
    assert values(jobs.write_audit(spark, tables), 1) == {(d,): (n, written[d], n - written[d], len(places[d])) for d, n in received.items()}


def test_split_rejects(spark, tables, messages):
    want = {}
    for m in messages:
        reason, way = lake_reason(m["value"]), route(m["value"])
        if reason or not way[0]:
            want[m["msg_id"]] = (m["value"].decode("utf-8", "replace"), reason or "unroutable_zone")
    assert {r.msg_id: (r.original_data, r.error) for r in jobs.split_rejects(spark, tables).collect()} == want
