"""Every checked record is published once, across a restart, and every trigger is remembered."""

import datetime as dt
import json

from pyspark.sql import functions as F

from roadpulse.streaming import progress, publishing

NOW = {"availableNow": True}
ARRIVED = dt.datetime(2024, 3, 10, 8, 0, 1, 250000)
# Made-up readings and deliberately broken records.
GOOD = {"sensor_id": "s\n1", "road_id": "r", "road_type": "rue", "zone": "Cité", "lane": "L2", "vehicle_count": 3, "average_speed": 40.5,
        "occupancy_rate": 7, "event_time": "2024-03-15T23:30:00-05:00", "timestamp": 1710563400}
VALUES = [json.dumps(GOOD).encode(), json.dumps(GOOD).encode(), json.dumps(GOOD | {"event_time": "2024-03-15"}).encode(),
          json.dumps(GOOD | {"road_type": "path"}).encode(), b'{"sensor_id": "\xff"', b"two\nlines", None]


def _records(spark, values, start=0):
    rows = [(start + i, "t", 0, start + i, ARRIVED, None, None if v is None else bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id bigint, topic string, topic_partition int, topic_offset bigint, arrival_time timestamp, msg_key binary, value binary")


def _publish(spark, root):
    records = spark.readStream.schema(_records(spark, []).schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/topic")
    query = publishing.start_outbox(records, f"{root}/outbox", f"{root}/cp/outbox", NOW)
    query.awaitTermination()
    publishing.start_text_sinks(spark, f"{root}/outbox", f"{root}/sinks", f"{root}/cp/sinks", NOW).awaitTermination()
    return query


def test_one_message_a_record_in_two_sinks_across_a_restart(spark, tmp_path):
    root = str(tmp_path)
    with progress.ProgressLog(spark, f"{root}/progress") as log:
        runs = []
        for at, values in ((0, VALUES[:3]), (3, VALUES[3:])):
            _records(spark, values, at).coalesce(1).write.mode("append").parquet(f"{root}/topic")
            runs.append(_publish(spark, root))
        log.finish(runs)
    sent = {r.msg_id: (r.target, json.loads(r.value)) for r in spark.read.parquet(f"{root}/outbox").collect()}
    assert [sent[i][0] for i in range(7)] == ["validated"] * 3 + ["errors"] * 4
    calendar = {"year": 2024, "month": 3, "day": 15}
    for i, hour in ((0, 23), (1, 23), (2, 0)):
        message = sent[i][1]
        assert dt.datetime.fromisoformat(message.pop("ingestion_time")).tzinfo
        assert message == json.loads(VALUES[i]) | calendar | {"hour": hour}
    assert [(sent[i][1]["error"], sent[i][1]["original_data"]) for i in range(3, 7)] == [
        ("road_type", VALUES[3].decode()), ("malformed", '{"sensor_id": "�"'), ("malformed", "two\nlines"), ("malformed", "")]
    assert all(len(sent[i][1]) == 3 and dt.datetime.fromisoformat(sent[i][1]["timestamp"]) == ARRIVED.replace(tzinfo=dt.timezone.utc) for i in range(3, 7))
    lines = lambda df: sorted((r.target, r.value) for r in df.select("target", "value").collect())
    assert lines(spark.read.text(f"{root}/sinks")) == lines(spark.read.parquet(f"{root}/outbox"))
    counters = {r.counter: r.total for r in progress.live_counters(spark, f"{root}/progress").where("query = 'checked_messages'").collect()}
    assert counters == {"checked.processed": 7, "checked.valid": 3}


def test_more_triggers_than_a_query_remembers(spark, tmp_path):
    root = str(tmp_path)
    spark.range(105).repartitionByRange(105, "id").write.parquet(f"{root}/in")
    with progress.ProgressLog(spark, f"{root}/progress") as log:
        rows = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        query = (rows.writeStream.format("noop").queryName("many").option("checkpointLocation", f"{root}/cp").trigger(**NOW).start())
        log.finish([query])
    assert len(query.recentProgress) <= 100
    got = progress.throughput(spark, f"{root}/progress").where("query = 'many'").agg(F.count_distinct("batch_id"), F.count("*"), F.sum("input_rows")).first()
    assert got[0] == got[1] >= 104 and got[2] == 105
