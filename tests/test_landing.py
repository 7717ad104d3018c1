import datetime as dt
import json

from pyspark.sql import functions as F

from roadpulse.operators import ingest as I
from roadpulse.operators import metrics as M
from roadpulse.operators import classify as C
from roadpulse.operators import quality as Q
from roadpulse.sources.lake import lake_scan
from roadpulse.streaming import live

SCHEMA = "msg_id long, value binary, arrival_time timestamp, topic_partition int, topic_offset long"
# Made-up readings for these tests, some with repeated keys, NaN or line breaks.
BASE = '"sensor_id": "TS1", "road_id": "R", "road_type": "rue", "zone": "A", "vehicle_count": 3, "average_speed": 40, "occupancy_rate": 10, "event_time": "2024-03-10T08:00:00"'
VALUES = [f'{{{BASE}, "timestamp": 1}}', f'{{{BASE}, "zone": "B", "timestamp": NaN}}', f'{{{BASE},\r\n "diag": {{"a": 1, "a": [2]}}}}\n', f'{{{BASE}, "average_speed": 1e400, "timestamp": -9223372036854775808}}',
          f'{{{BASE}, "timestamp": -9223372036854775808}}']


def messages(spark):
    return spark.createDataFrame([(i, v.encode(), dt.datetime(2024, 3, 10), 0, i) for i, v in enumerate(VALUES)], SCHEMA)


def same(a, b):
    return repr(json.loads(a)) == repr(json.loads(b))


def test_every_routed_record_lands_as_sent(spark):
    landed = {r.msg_id: r for r in I.landed_records(messages(spark)).collect()}
    assert sorted(landed) == [0, 1, 2, 4]
    assert all("\n" not in r.payload and same(r.payload, VALUES[i]) for i, r in landed.items())


def test_stored_records_land_as_sent(spark, data_dir):
    sent = spark.read.parquet(f"{data_dir}/sf0.001/sensor_messages.parquet")
    routed = {r.msg_id for r in I.partition_keys(sent).where("routed").collect()}
    landed = I.landed_records(sent).join(sent.select("msg_id", F.col("value").cast("string").alias("sent")), "msg_id").collect()
    assert {r.msg_id for r in landed} == routed and all(same(r.payload, r.sent) for r in landed)


def test_numbers_beyond_their_range(spark):
    speeds = {r.msg_id: r.average_speed for r in I.coerce_readings(messages(spark)).collect()}
    assert speeds[3] is None and speeds[0] == 40
    skew = Q.clock_skew_by_sensor(messages(spark)).collect()
    assert skew[0].readings == 2 and skew[0].max_abs_skew_ms is None


def test_weeks_and_reporting_zones(spark, data_dir):
    readings = lake_scan(spark.read.parquet(f"{data_dir}/sf0.001/lake_lines.parquet")).cache()
    cube = M.traffic_cube(C.classify(readings)).cache()
    stamp = F.lit("2024-01-01").cast("timestamp")
    grains = M.zone_metrics_by_grain(cube, stamp)
    day = grains.where("grain = 'day'").drop("grain", "hour_of_day").select(M.ZONE_METRICS_COLUMNS)
    assert sorted(map(repr, day.collect())) == sorted(map(repr, M.zone_metrics(cube, stamp).collect()))
    local = M.zone_metrics_by_grain(M.traffic_cube(C.classify(readings, "America/Los_Angeles")), stamp)
    sums = local.groupBy("zone", "date").agg(*[F.sum(F.when(F.col("grain") == g, F.col("total_measurements"))).alias(g) for g in ("day", "hour")]).collect()
    assert sums and all(r.day == r.hour for r in sums)
    expected = {}
    for r in C.classify(readings).select("date", "road_id", "road_type", "zone").collect():
        monday = r.date and str((d := dt.date.fromisoformat(r.date)) - dt.timedelta(days=d.weekday()))
        expected[monday, r.road_id, r.road_type, r.zone] = expected.get((monday, r.road_id, r.road_type, r.zone), 0) + 1
    weeks = M.road_summary_by_week(cube, stamp).collect()
    assert {(r.week_start, r.road_id, r.road_type, r.zone): r.total_measurements for r in weeks} == expected


def test_landed_records_read_like_their_lines(spark, data_dir):
    """Live readings equal a scan of the landed lines, though each record's text is parsed once."""
    sent = spark.read.parquet(f"{data_dir}/sf0.001/sensor_messages.parquet").select(*messages(spark).columns)
    records = sent.unionByName(messages(spark).withColumn("msg_id", -1 - F.col("msg_id")))
    path = F.format_string("year=%s/month=%s/day=%s/zone=%s/stream", "year", "month", "day", "zone_dir")
    lines = I.landed_records(records).select("msg_id", path.alias("file_path"), F.col("payload").alias("line"))
    want, got = C.classify(lake_scan(lines, keep=["msg_id"])), live.landed_readings(records)
    assert got.dtypes == want.dtypes
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    plans = [df._jdf.queryExecution().optimizedPlan().toString().count("from_json(ArrayType") for df in (want, got)]
    assert plans == [2, 1]
