"""Ordered per-key runs (stuck sensors, congestion episodes) and offset gaps against brute force.

Bucket widths are set tiny so that runs cross many bucket boundaries. All rows are made up.
"""

import datetime as dt
import random


from roadpulse.operators import analytics as A

T0 = dt.datetime(2024, 3, 4, 0, 0, 0)


def _readings(seed=7, n=600):
    rnd = random.Random(seed)
    rows, mid = [], 0
    for sensor in ("S1", "S2", "S3"):
        t = T0
        value = (10, 50.0, 20.0)
        for _ in range(n // 3):
            t += dt.timedelta(seconds=rnd.choice([5, 30, 60, 600, 3600]))
            if rnd.random() < 0.15:
                value = (rnd.randint(0, 3), float(rnd.randint(0, 2)), 20.0)
            repeat = 2 if rnd.random() < 0.05 else 1  # same instant twice
            for _ in range(repeat):
                mid += 1
                rows.append((mid, sensor, t, *value))
    return rows


def _brute_stuck(rows, min_run):
    out = []
    by = {}
    for r in rows:
        by.setdefault(r[1], []).append(r)
    for s, rs in by.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        i = 0
        while i < len(rs):
            j = i
            while j + 1 < len(rs) and rs[j + 1][3:] == rs[i][3:]:
                j += 1
            if j - i + 1 >= min_run:
                out.append((s, rs[i][2], rs[j][2], j - i + 1, *rs[i][3:]))
            i = j + 1
    return sorted(out)


def test_stuck_runs_match_brute_force(spark):
    rows = _readings()
    df = spark.createDataFrame(rows, "msg_id long, sensor_id string, event_instant timestamp_ntz, "
                                     "vehicle_count int, average_speed double, occupancy_rate double")
    got = A.stuck_sensors(df, min_run=3, bucket_seconds=120).collect()
    assert sorted(tuple(r) for r in got) == _brute_stuck(rows, 3)


def _brute_episodes(rows, gap_s):
    steps = {}
    for mid, s, t, lvl, occ in rows:
        st = steps.setdefault((s, t), {"cong": False, "crit": False, "occ": None})
        st["cong"] |= lvl in ("HIGH", "CRITICAL")
        st["crit"] |= lvl == "CRITICAL"
        if occ is not None:
            st["occ"] = occ if st["occ"] is None else max(st["occ"], occ)
    out = []
    for s in sorted({k[0] for k in steps}):
        seq = sorted((k[1], v) for k, v in steps.items() if k[0] == s)
        cur, prev_t = None, None
        for t, v in seq:
            if v["cong"] and cur is not None and (t - prev_t).total_seconds() <= gap_s:
                cur["end"], cur["n"] = t, cur["n"] + 1
                cur["crit"] |= v["crit"]
                cur["occ"] = max(x for x in (cur["occ"], v["occ"]) if x is not None) if (cur["occ"], v["occ"]) != (None, None) else None
            elif v["cong"]:
                cur = {"start": t, "end": t, "n": 1, "crit": v["crit"], "occ": v["occ"]}
                out.append((s, cur))
            else:
                cur = None
            prev_t = t
    return sorted((s, c["start"], c["end"], c["n"], "CRITICAL" if c["crit"] else "HIGH", c["occ"]) for s, c in out)


def test_episodes_match_brute_force(spark):
    rnd = random.Random(3)
    rows, mid = [], 0
    for s in ("A", "B"):
        t = T0
        for _ in range(300):
            t += dt.timedelta(seconds=rnd.choice([60, 300, 900, 901, 2000]))
            for _ in range(rnd.choice([1, 1, 2])):
                mid += 1
                rows.append((mid, s, t, rnd.choice(["LOW", "MEDIUM", "HIGH", "CRITICAL", None]),
                             rnd.choice([None, 10.0, 70.5, 90.0])))
    df = spark.createDataFrame(rows, "msg_id long, sensor_id string, event_timestamp timestamp_ntz, "
                                     "congestion_level string, occupancy_rate double")
    got = A.congestion_episodes(df, gap_seconds=900, bucket_seconds=1800).collect()
    assert sorted(tuple(r) for r in got) == _brute_episodes(rows, 900)
