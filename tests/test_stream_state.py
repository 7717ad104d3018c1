"""Live tables keep their state whole when a batch stops half way and runs again. All records are made up for the tests."""

import datetime as dt
import json
import shutil

from pyspark.sql import functions as F

from roadpulse.operators import ingest as I
from roadpulse.sources.topic import TOPIC_SCHEMA, file_topic
from roadpulse.streaming import live
from roadpulse.streaming.batches import merge_into_state, overwrite_partitions, read_state

NOW = {"availableNow": True}
SCHEMA = "key string, n long"


def add_up(rows):
    return rows.groupBy("part", "key").agg(F.sum("n").alias("n"))


def test_interrupted_merge_runs_again(spark, tmp_path):
    path = str(tmp_path / "state")
    batches = [[("a", "x", 1), (None, "y", 2)], [("a", "x", 10)], [("a", "x", 100), (None, "y", 5), ("b", "z", 7)]]
    frames = [spark.createDataFrame(rows, "part string, key string, n long") for rows in batches]
    for i, rows in enumerate(frames):
        merge_into_state(rows, path, SCHEMA, "part", i, add_up)
    whole = {(None, "y", 7), ("a", "x", 111), ("b", "z", 7)}
    read = lambda: {(r.part, r.key, r.n) for r in read_state(spark, path, SCHEMA, "part").collect()}
    assert read() == whole
    # The last batch stopped after it had removed one partition's slot and before it published the new one.
    newest = read_state(spark, path, SCHEMA, "part").filter("part = 'a'").first()
    shutil.rmtree(f"{path}/part=a/slot={newest.slot}")
    assert ("a", "x", 11) in read()
    for _ in range(2):
        merge_into_state(frames[2], path, SCHEMA, "part", 2, add_up)
        assert read() == whole


def record(i, zone, sensor="TS00001"):
    value = {"sensor_id": sensor, "road_id": "R1", "road_type": "rue", "zone": zone, "lane": "Voie_1", "vehicle_count": i,
             "average_speed": 30.0, "occupancy_rate": 20.0, "event_time": "2024-03-12T10:00:00", "timestamp": 1710237600000 + i}
    return i, "t", 0, i, dt.datetime(2024, 3, 12, 10, 0, i), None, bytearray(json.dumps(value).encode())


def arrive(spark, topic, records):
    spark.createDataFrame(records, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(topic)


def test_empty_zone_survives_later_batches(spark, tmp_path):
    topic, out, log = (str(tmp_path / name) for name in ("topic", "out", "log"))
    sent = [record(1, ""), record(2, "Nord"), record(3, "")]
    for batch in (sent[:2], sent[2:]):
        arrive(spark, topic, batch)
        live.start_dedupe(file_topic(spark, topic), out, log, NOW).awaitTermination()
    found = {(r.msg_id, r.zone_dir) for r in live.survivors(spark, out).collect()}
    want = {(r.msg_id, r.zone_dir) for r in I.dedupe_readings(spark.createDataFrame(sent, TOPIC_SCHEMA)).collect()}
    assert found == want and len(found) == 3


def test_unchanged_rows_keep_their_processing_time(spark, tmp_path):
    topic, out, log = (str(tmp_path / name) for name in ("topic", "out", "log"))
    times = []
    for batch in ([record(1, "Nord"), record(2, "Sud")], [record(3, "Nord")]):
        arrive(spark, topic, batch)
        live.start_metrics(file_topic(spark, topic), out, log, NOW).awaitTermination()
        rows = live.metric_table(spark, out, "zone_metrics", ["zone", "total_measurements", "processing_time"]).collect()
        times.append({r.zone: (r.total_measurements, r.processing_time) for r in rows})
    assert times[0]["Sud"] == times[1]["Sud"]
    assert times[1]["Nord"][0] == 2 and times[1]["Nord"][1] > times[0]["Nord"][1]


def test_a_replaced_partition_is_one_file(spark, tmp_path):
    path = tmp_path / "table"
    rows = spark.range(0, 80, 1, 8).select("id", (F.col("id") % 2).alias("part"))
    overwrite_partitions(rows, str(path), ["part"])
    assert [len(list((path / f"part={p}").glob("*.parquet"))) for p in (0, 1)] == [1, 1]
    assert spark.read.parquet(str(path)).count() == 80


def test_live_tables_fit_their_tasks_to_each_micro_batch(spark, tmp_path):
    topic, log, seen = str(tmp_path / "topic"), str(tmp_path / "log"), []
    arrive(spark, topic, [record(1, "Nord")])

    def partial(df):
        seen.append(df.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return live.last_seen_partial(df)

    live.start_partials(file_topic(spark, topic), str(tmp_path / "out"), log, partial, NOW).awaitTermination()
    assert seen == ["true"]


def test_write_audit_judges_each_record_once(spark):
    sent = spark.createDataFrame([record(1, "Nord"), record(2, None), record(3, "Nord"), record(4, "Sud")], TOPIC_SCHEMA)
    audit = live.write_audit_partial(sent)
    assert audit._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
    row = audit.first()
    assert (row.received, row.written, row.failed) == (4, 3, 1)
    assert sorted((r.zone_dir, r.rows) for r in row.rows_per_directory) == [("Nord", 2), ("Sud", 1)]
    empty = live.write_audit_partial(sent.limit(0)).first()
    assert (empty.received, empty.written, empty.failed, empty.rows_per_directory) == (0, 0, 0, [])
