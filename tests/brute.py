"""Row-at-a-time Python restatement of lake scanning, timing, classification and daily zone
metrics, used only to cross-check the Spark jobs on small tables."""

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:.(\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d{3}(?:\d{3})?))?)?)?"
                 r"(Z|[+-]\d{2}:\d{2})?)?", re.S | re.A)
BOUNDS = {"autoroute": [(85, 40), (70, 60), (50, 80)], "boulevard": [(80, 20), (65, 30), (45, 40)]}
OTHER = [(75, 10), (60, 15), (40, 20)]


def parse_line(line):
    if not line.lstrip(" \t\r\n").startswith("{"):
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_str(v):
    return v if isinstance(v, str) else None


def as_count(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        v = int(v)
    return v if -2**31 <= v < 2**31 else None


def as_measure(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    v = float(v)
    return None if math.isnan(v) else v


def event_instant(s):
    if not isinstance(s, str):
        return None
    m = ISO.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, se, fr, off = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(se or 0),
                        int((fr or "0").ljust(6, "0")))
    except ValueError:
        return None
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        minutes = int(off[1:3]) * 60 + int(off[4:6])
        if minutes >= 24 * 60:
            return None
        t -= sign * dt.timedelta(minutes=minutes)
    return t


def level(o, s, rt):
    b = BOUNDS.get(rt, OTHER)
    co, cs = b[0]
    if (o is not None and o > co) or (s is not None and s < cs):
        return "CRITICAL"
    if o is None or s is None:
        return None
    for name, (bo, bs) in zip(("HIGH", "MEDIUM"), b[1:]):
        if o > bo or s < bs:
            return name
    return "LOW"


def readings(lines):
    for path, line in lines:
        if re.search(r"(^|/)_[^/]*/", path):
            continue
        obj = parse_line(line)
        if obj is None:
            continue
        inst = event_instant(obj.get("event_time"))
        r = {"zone": as_str(obj.get("zone")), "road_id": as_str(obj.get("road_id")),
             "road_type": as_str(obj.get("road_type")), "vehicle_count": as_count(obj.get("vehicle_count")),
             "average_speed": as_measure(obj.get("average_speed")),
             "occupancy_rate": as_measure(obj.get("occupancy_rate")),
             "date": inst.date().isoformat() if inst else None, "hour": inst.hour if inst else None}
        r["level"] = level(r["occupancy_rate"], r["average_speed"], r["road_type"])
        yield r


def r2(x):
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) if x is not None else None


def mean(values):
    vals = [Decimal(repr(v)) for v in values if v is not None]
    return r2(sum(vals) / len(vals)) if vals else None


def zone_metrics(lines):
    groups = {}
    for r in readings(lines):
        groups.setdefault((r["zone"], r["date"]), []).append(r)
    out = {}
    for k, rs in groups.items():
        vc = [r["vehicle_count"] for r in rs]
        cong = sum(1 for r in rs if r["level"] in ("HIGH", "CRITICAL"))
        total = [v for v in vc if v is not None]
        out[k] = (mean(vc), mean([r["average_speed"] for r in rs]), mean([r["occupancy_rate"] for r in rs]),
                  len(rs), sum(total) if total else None, r2(Decimal(100 * cong) / len(rs)))
    return out


def hotspots(lines):
    """(zone, road_id, road_type, date) -> (events, occupancy, speed, vehicles, severity) over congested readings."""
    groups = {}
    for r in readings(lines):
        if r["level"] in ("HIGH", "CRITICAL"):
            groups.setdefault((r["zone"], r["road_id"], r["road_type"], r["date"]), []).append(r)
    out = {}
    for k, rs in groups.items():
        occ = mean([r["occupancy_rate"] for r in rs])
        grade = "EXTRÊME" if occ is not None and occ > 80 else "ÉLEVÉE" if occ is not None and occ > 70 else "MODÉRÉE"
        out[k] = (len(rs), occ, mean([r["average_speed"] for r in rs]), mean([r["vehicle_count"] for r in rs]), grade)
    return out
