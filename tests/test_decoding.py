"""JSON decoding, coercion and both rule sets on hand-made records.

All payloads here are made up for the test, including the damaged ones.
"""

import datetime as dt

import pytest

from roadpulse.operators import ingest as I

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)

GOOD = ('{"sensor_id": "TS00001", "road_id": "A1", "road_type": "autoroute", "zone": "Nord", "lane": "Voie_2", '
        '"vehicle_count": 12, "average_speed": 80.5, "occupancy_rate": 30.0, '
        '"event_time": "2024-03-04T08:15:00.123456", "timestamp": 1709540100123}')


def replace(field, raw):
    import re
    return re.sub(rf'"{field}": [^,}}]*', f'"{field}": {raw}', GOOD)


def drop(field):
    import re
    return re.sub(rf', "{field}": [^,}}]*', "", GOOD).replace(f'"{field}": "TS00001", ', "")


CASES = [
    # (payload bytes, decoded, strict reason, lake reason)
    (GOOD.encode(), True, None, None),
    (GOOD[:-5].encode(), False, "malformed", "malformed"),
    ((GOOD + " trailing").encode(), False, "malformed", "malformed"),
    ((GOOD + "]").encode(), False, "malformed", "malformed"),
    ((GOOD + "}").encode(), False, "malformed", "malformed"),
    (("  " + GOOD + "\n").encode(), True, None, None),
    (GOOD.replace(", ", ",\n  ").encode(), True, None, None),
    (b"[1, 2]", False, "malformed", "malformed"),
    (b"null", False, "malformed", "malformed"),
    (b'{"sensor_id": "\xff"}', False, "malformed", "malformed"),
    (drop("sensor_id").encode(), True, "sensor_id", "missing_field"),
    (drop("lane").encode(), True, None, None),
    (drop("zone").encode(), True, "zone", None),
    (replace("zone", "null").encode(), True, "zone", None),
    (replace("road_type", '"chemin"').encode(), True, "road_type", None),
    (replace("road_type", '"Autoroute"').encode(), True, "road_type", None),
    (replace("vehicle_count", "501").encode(), True, "vehicle_count", None),
    (replace("vehicle_count", "1001").encode(), True, "vehicle_count", "vehicle_count"),
    (replace("vehicle_count", "-1").encode(), True, "vehicle_count", "vehicle_count"),
    (replace("vehicle_count", '"12"').encode(), True, None, "vehicle_count"),
    (replace("vehicle_count", "12.7").encode(), True, None, None),
    (replace("vehicle_count", "true").encode(), True, None, None),
    (replace("average_speed", "200.5").encode(), True, "average_speed", None),
    (replace("average_speed", "300.5").encode(), True, "average_speed", "average_speed"),
    (replace("average_speed", "NaN").encode(), True, "average_speed", "average_speed"),
    (replace("average_speed", "null").encode(), True, "average_speed", "average_speed"),
    (replace("occupancy_rate", "100.5").encode(), True, "occupancy_rate", "occupancy_rate"),
    (replace("event_time", '"nope"').encode(), True, "event_time", "event_time"),
    (replace("event_time", '"2024-02-30T10:00:00"').encode(), True, "event_time", "event_time"),
    (replace("event_time", '"2024-03-04T08:15:00Z"').encode(), True, None, None),
    (replace("event_time", '"2024-03-04 08"').encode(), True, None, None),
    (replace("event_time", '"2024-03-04"').encode(), True, None, None),
    (replace("event_time", "20240304").encode(), True, "event_time", "event_time"),
    (replace("sensor_id", '""').encode(), True, "sensor_id", None),
    (drop("timestamp").encode(), True, "timestamp", None),
    ((GOOD[:-1] + ', "vehicle_count": 600}').encode(), True, "vehicle_count", None),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, "t", 0, i, T0, None, bytearray(p)) for i, (p, *_rest) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "msg_id long, topic string, topic_partition int, topic_offset long, "
                                     "arrival_time timestamp, msg_key binary, value binary")
    strict = {r.msg_id: r for r in I.validate_strict(df).collect()}
    lake = {r.msg_id: r for r in I.validate_lake(df).collect()}
    decoded = {r.msg_id: r for r in I.decode_messages(df).collect()}
    coerced = {r.msg_id: r for r in I.coerce_readings(df).collect()}
    return strict, lake, decoded, coerced


@pytest.mark.parametrize("i", range(len(CASES)))
def test_verdicts(judged, i):
    strict, lake, decoded, _ = judged
    _, dec, s_reason, l_reason = CASES[i]
    assert decoded[i].decoded is dec
    assert strict[i].reject_reason == s_reason
    assert lake[i].reject_reason == l_reason
    assert strict[i].valid is (s_reason is None)


def test_coercions(judged):
    _, _, _, coerced = judged
    by_payload = {CASES[k][0]: v for k, v in coerced.items()}
    assert by_payload[replace("vehicle_count", '"12"').encode()].vehicle_count == 12
    assert by_payload[replace("vehicle_count", "12.7").encode()].vehicle_count == 12
    assert by_payload[replace("vehicle_count", "true").encode()].vehicle_count == 1
    assert by_payload[drop("lane").encode()].lane == "Voie_1"
    assert by_payload[replace("zone", "null").encode()].zone is None
    # a repeated key keeps its last value
    assert by_payload[(GOOD[:-1] + ', "vehicle_count": 600}').encode()].vehicle_count == 600
