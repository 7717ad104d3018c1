"""The topic as a stream.

In production the topic is Kafka; ``kafka_records`` maps Kafka's columns to
the topic-record shape every operator expects. Any other streaming source
with the same columns (for example files of stored records) works the same.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = ("msg_id bigint, topic string, topic_partition int, topic_offset bigint, "
                "arrival_time timestamp, msg_key binary, value binary")

STARTING_OFFSETS = "earliest"


def kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                max_records_per_trigger: int | None = None, starting_offsets: str = STARTING_OFFSETS) -> DataFrame:
    """Subscribe from the earliest offsets; each trigger reads all that has arrived, or at most the given number.

    ``starting_offsets`` can also be the text of ``offsets.topic_start_offsets``, to go on where a group stopped.

    Records that expire before they are read stop the stream instead of going missing unnoticed.
    """
    source = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets))
    if max_records_per_trigger is not None:
        source = source.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
    return kafka_records(source.load())


def kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows as topic records; msg_id packs partition and offset."""
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrival_time"), F.col("key").alias("msg_key"), "value")


def file_topic(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Stored topic records (Parquet files) read as a stream, a bounded number of files per trigger."""
    return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", str(files_per_trigger))
            .parquet(path))


def publish_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send each row's ``value`` (one-line JSON) to the topic without a key."""
    (values.select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", "all").option("kafka.compression.type", "snappy")
     .option("topic", topic).save())


def publish_text(values: DataFrame, path: str) -> None:
    """Write each row's ``value`` as one line of a text sink (the file form of a topic)."""
    values.select("value").write.mode("append").text(path)
