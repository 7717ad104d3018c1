"""Publishing every checked record onward: valid readings to one topic, errors with their reason to another.

Each record is judged once and its message kept in an outbox, a folder of complete Parquet files. The sinks follow
the outbox as a stream of their own, so they can stop, fail or be added later without a record being judged again.
Both steps have checkpoints: a restart skips no record. Text sinks get every message exactly once, Kafka topics at
least once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import jsonrec
from roadpulse.operators import ingest as I

VALIDATED, ERRORS = "validated", "errors"
OUTBOX_SCHEMA = "msg_id bigint, target string, value string"
_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _one_line(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def checked_messages(records: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """One message a record: msg_id, target ('validated' or 'errors') and value, a JSON object on one line.

    A validated message has the ten wire fields, ingestion_time and the written year, month, day and hour. An error
    has original_data, error and timestamp, all strings; a record without a value has an empty original_data.
    """
    now = F.current_timestamp() if ingestion_time is None else ingestion_time
    reading = _one_line(*jsonrec.WIRE_FIELDS, F.date_format(now, _ISO).alias("ingestion_time"), *I.calendar_columns())
    error = _one_line(F.coalesce(jsonrec.lossy_text(F.col("value")), F.lit("")).alias("original_data"),
                      F.col("reject_reason").alias("error"), F.date_format("arrival_time", _ISO).alias("timestamp"))
    return I.judge_strict(records).select("msg_id", F.when(F.col("valid"), VALIDATED).otherwise(ERRORS).alias("target"),
                                          F.when(F.col("valid"), reading).otherwise(error).alias("value"))


def start_outbox(records: DataFrame, outbox: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Judge the records and keep their messages; each trigger reports how many were processed and valid."""
    counted = checked_messages(records).observe(
        "checked", F.count(F.lit(1)).alias("processed"), F.count_if(F.col("target") == VALIDATED).alias("valid"))
    return (counted.writeStream.queryName("checked_messages").format("parquet").option("path", outbox)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def _outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.readStream.schema(OUTBOX_SCHEMA).parquet(outbox)


def start_text_sinks(spark: SparkSession, outbox: str, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send the outbox to two folders of text files, ``target=validated`` and ``target=errors``, one message a line."""
    return (_outbox(spark, outbox).select("value", "target").writeStream.format("text").partitionBy("target")
            .option("path", root).option("compression", "snappy").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def kafka_options(bootstrap_servers: str) -> dict[str, str]:
    """All replicas acknowledge a message, and messages are compressed."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": "all", "kafka.compression.type": "snappy"}


def start_kafka_topics(spark: SparkSession, outbox: str, bootstrap_servers: str, topics: dict[str, str], checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Send the outbox to the topics named for 'validated' and 'errors', without keys."""
    topic = F.when(F.col("target") == VALIDATED, topics[VALIDATED]).otherwise(topics[ERRORS])
    return (_outbox(spark, outbox).select(topic.alias("topic"), F.encode("value", "UTF-8").alias("value"))
            .writeStream.format("kafka").options(**kafka_options(bootstrap_servers)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
