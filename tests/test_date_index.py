"""The date index finds readings in any directory, and an update equals building it anew."""

import datetime as dt
import os

from pyspark.sql import functions as F

from roadpulse.operators import classify as C
from roadpulse.plans import date_index, metrics_run
from roadpulse.sources.lake import lake_scan
from roadpulse.streaming.refresh import start_lake_refresh

# Made-up readings for these tests.
LINE = ('{{"sensor_id": "TS1", "road_id": "R1", "road_type": "rue", "zone": "A", "lane": "Voie_1", "vehicle_count": {}, '
        '"average_speed": 40, "occupancy_rate": 10, "event_time": "{}", "timestamp": 1}}')


def _path(day, name):
    return f"year=2024/month=03/day={day}/zone=A/{name}"


def _rows(df):
    return sorted((tuple(r) for r in df.drop("processing_time").collect()), key=repr)


def test_refresh_counts_readings_of_far_off_directories(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)
    rows = [(_path("20", "a"), LINE.format(1, "2024-03-20T08:00:00")), (_path("02", "b"), LINE.format(5, "2024-03-20T09:00:00")),
            (_path("02", "b"), LINE.format(7, "2024-03-02T09:00:00")), (_path("20", "c"), LINE.format(9, "2024-03-20T10:00:00"))]
    lines = spark.createDataFrame(rows, "file_path string, line string")
    files = spark.createDataFrame([(_path("20", "a"), 1, at(20)), (_path("02", "b"), 1, at(20)), (_path("20", "c"), 1, at(22))],
                                  "file_path string, size_bytes long, modified_at timestamp")
    got = metrics_run.metrics_refresh(spark, lines, files, str(tmp_path / "out"), at(21)).collect()
    assert [(r.date, r.total_measurements, r.total_vehicles) for r in got] == [("2024-03-20", 3, 15)]


def test_refresh_stream_finds_far_off_directories(spark, tmp_path):
    lake, out = tmp_path / "lake", str(tmp_path / "out")

    def land(day, name, *lines):
        path = lake / _path(day, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
        start_lake_refresh(spark, str(lake), out, str(tmp_path / "cp"), {"availableNow": True}).awaitTermination()

    land("02", "b.json", LINE.format(5, "2024-03-20T09:00:00"), LINE.format(7, "2024-03-02T09:00:00"))
    land("20", "a.json", LINE.format(1, "2024-03-20T08:00:00"))
    found = {str(r.date): r.total_vehicles for r in spark.read.parquet(f"{out}/zone_metrics").collect()}
    assert found == {"2024-03-20": 6, "2024-03-02": 7}


def test_update_equals_a_new_index_and_reads_changed_files_only(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines, files = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("lake_lines", "lake_files"))
    part = F.crc32("file_path") % 5
    # Earlier, a fifth of the files was missing, a fifth was shorter, and there was one that has left since.
    gone = spark.createDataFrame([(_path("02", "gone"), LINE.format(1, "2024-03-02T00:00:00"))], "file_path string, line string")
    old_lines = lines.filter((part > 1) | ((part == 1) & (F.crc32("line") % 2 == 0))).unionByName(gone)
    old_files = (files.filter(part > 0).withColumn("size_bytes", F.col("size_bytes") - (part == 1).cast("long"))
                 .unionByName(gone.select("file_path", F.lit(9).cast("long").alias("size_bytes"), F.current_timestamp().alias("modified_at"))))
    index = date_index.build(old_lines, old_files)
    now = date_index.update(index, lines, files)
    anew = date_index.build(lines, files)
    assert _rows(now.dates) == _rows(anew.dates)
    assert now.dates.agg(F.sum("readings")).first()[0] == C.derive_time(lake_scan(lines)).count()
    # Lines of unchanged files aren't read again: without them the update stays the same.
    unread = lines.filter(part <= 1)
    assert _rows(date_index.update(index, unread, files).dates) == _rows(anew.dates)
