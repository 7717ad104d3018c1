"""Stored tables addressed by a root folder and a name (``<root>/<name>.parquet``)."""

from pyspark.sql import DataFrame, SparkSession

TOPIC_COLUMNS = ["msg_id", "topic", "topic_partition", "topic_offset", "arrival_time", "msg_key", "value"]


def spread(df: DataFrame) -> DataFrame:
    """Split an input that arrives in fewer partitions than the cluster has cores.

    A large table already scans in many splits and is returned unchanged; a
    single-file table is redistributed so per-row parsing uses every core.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without direct SparkContext access (remote clients) keep the scan as is
        return df
    return df.repartition(cores) if parts < cores else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def sensor_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_messages")


def lake_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_lines")


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_files")


def sensors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensors")


def offset_commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "offset_commits")
