"""Strict judging of every stored topic record against a row-at-a-time Python restatement."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from roadpulse.operators import ingest as I
from tests import brute

ROAD_TYPES = {"autoroute", "boulevard", "avenue", "rue"}
INT_TEXT = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*")
DEC_TEXT = re.compile(r"[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*")


def decode(value):
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return brute.parse_line(text)


def count(v, bits):
    if isinstance(v, bool):
        n = int(v)
    elif isinstance(v, int):
        n = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        n = int(v)
    elif isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
    else:
        return None
    return n if -2 ** (bits - 1) <= n < 2 ** (bits - 1) else None


def measure(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DEC_TEXT.fullmatch(v):
        return float(v)
    return None


def strict_reason(value):
    obj = decode(value)
    if obj is None:
        return "malformed"
    s = {k: obj.get(k) if isinstance(obj.get(k), str) else None for k in ("sensor_id", "road_id", "road_type", "zone", "event_time")}
    if not s["sensor_id"]:
        return "sensor_id"
    if not s["road_id"]:
        return "road_id"
    if s["road_type"] not in ROAD_TYPES:
        return "road_type"
    if not s["zone"]:
        return "zone"
    vc = count(obj.get("vehicle_count"), 32)
    if vc is None or not 0 <= vc <= 500:
        return "vehicle_count"
    for name, hi in (("average_speed", 200), ("occupancy_rate", 100)):
        x = measure(obj.get(name))
        if x is None or math.isnan(x) or not 0 <= x <= hi:
            return name
    if brute.event_instant(s["event_time"]) is None:
        return "event_time"
    if count(obj.get("timestamp"), 64) is None:
        return "timestamp"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_reasons_match_restatement(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "sensor_messages.parquet")
    rows = pq.read_table(path, columns=["msg_id", "value"]).to_pylist()
    want = {r["msg_id"]: strict_reason(r["value"]) for r in rows}
    got = {r.msg_id: r.reject_reason for r in I.validate_strict(spark.read.parquet(path)).collect()}
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:10]


def lake_reason(value):
    obj = decode(value)
    if obj is None:
        return "malformed"
    if any(k not in obj for k in ("sensor_id", "road_id", "vehicle_count", "average_speed", "occupancy_rate",
                                  "event_time")):
        return "missing_field"
    for name, hi in (("vehicle_count", 1000), ("average_speed", 300), ("occupancy_rate", 100)):
        v = obj[name]
        if not isinstance(v, (int, float)) or not math.isfinite(float(v)) or not 0 <= float(v) <= hi:
            return name
    if not isinstance(obj["event_time"], str) or brute.event_instant(obj["event_time"]) is None:
        return "event_time"
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lake_reasons_match_restatement(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "sensor_messages.parquet")
    rows = pq.read_table(path, columns=["msg_id", "value"]).to_pylist()
    want = {r["msg_id"]: lake_reason(r["value"]) for r in rows}
    got = {r.msg_id: r.reject_reason for r in I.validate_lake(spark.read.parquet(path)).collect()}
    diff = {k: (got.get(k), want[k]) for k in want if got.get(k) != want[k]}
    assert not diff, list(diff.items())[:10]


def coerced(obj):
    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None
    lane = obj.get("lane")
    return (text("sensor_id"), text("road_id"), text("road_type"), text("zone"),
            "Voie_1" if lane is None else (lane if isinstance(lane, str) else None),
            count(obj.get("vehicle_count"), 32), measure(obj.get("average_speed")),
            measure(obj.get("occupancy_rate")), text("event_time"), count(obj.get("timestamp"), 64))


def _same(a, b):
    return all((x == y) or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
               for x, y in zip(a, b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coerced_fields_match_restatement(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "sensor_messages.parquet")
    rows = pq.read_table(path, columns=["msg_id", "value"]).to_pylist()
    want = {r["msg_id"]: coerced(obj) for r in rows if (obj := decode(r["value"])) is not None}
    got = {r.msg_id: tuple(r)[1:] for r in I.coerce_readings(spark.read.parquet(path)).collect()}
    assert set(got) == set(want)
    diff = {k: (got[k], want[k]) for k in want if not _same(got[k], want[k])}
    assert not diff, list(diff.items())[:5]


def route(value):
    obj = decode(value)
    if lake_reason(value) is not None:
        return None
    if "zone" not in obj:
        zone_dir = "unknown"
    elif not isinstance(obj["zone"], str):
        return (False, None, None, None, None)
    else:
        zone_dir = obj["zone"].replace("/", "_").replace(" ", "_")
    t = obj["event_time"]
    return (True, t[0:4], t[5:7], t[8:10], zone_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_partition_keys_match_restatement(spark, data_dir, folder):
    path = os.path.join(data_dir, folder, "sensor_messages.parquet")
    rows = pq.read_table(path, columns=["msg_id", "value"]).to_pylist()
    want = {r["msg_id"]: k for r in rows if (k := route(r["value"])) is not None}
    got = {r.msg_id: tuple(r)[1:] for r in I.partition_keys(spark.read.parquet(path)).collect()}
    assert got == want
