"""Continuous metric refresh from the lake.

A file stream watches the lake. Each micro-batch holds the lines of newly
written files; their metric dates are the touched dates. An index kept beside
the metric tables tells which files hold readings of a date, in whichever
directory they lie. Touched dates are recomputed from exactly those files, and
only those date partitions of the four metric tables are replaced.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import classify as C
from roadpulse.operators import metrics as M
from roadpulse.sources.lake import lake_scan, read_lake_lines
from roadpulse.streaming.batches import adaptive, only_values, overwrite_partitions, write_batch_partition
from roadpulse.workspace import stage

_LAKE_STREAM_SCHEMA = "value string, year int, month int, day int, zone string"
INDEX = "_date_index"
_RELATIVE = r"(year=[^/]*/month=[^/]*/day=[^/]*/zone=[^/]*/[^/]*)$"
_TABLES = (("zone_metrics", M.zone_metrics), ("road_metrics", M.road_metrics),
           ("hourly_metrics", M.hourly_metrics), ("congestion_hotspots", M.congestion_hotspots))


def new_lake_lines(spark: SparkSession, lake_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of lake files as they appear, as (file_path relative to the root, line)."""
    reader = spark.readStream.schema(_LAKE_STREAM_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    df = reader.text(lake_root.rstrip("/"))
    rel = F.regexp_extract(F.input_file_name(), _RELATIVE, 1)
    return df.select(rel.alias("file_path"), F.col("value").alias("line"))


def index_batch(readings: DataFrame, index_path: str, batch_id: int) -> list:
    """Add a batch's files to the date index, and return the dates they hold.

    A row says how a date's readings lie in one directory: date, year, month, day, file_path.
    """
    found = readings.select("date", "year", "month", "day", "file_path").distinct()
    write_batch_partition(found, index_path, batch_id)
    # The dates touched by one micro-batch are few; listing them lets every read prune.
    return [r.date for r in read_index(readings.sparkSession, index_path).filter(F.col("batch_id") == batch_id).select("date").distinct().collect()]


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    return spark.read.schema("date string, year int, month int, day int, file_path string, batch_id bigint").parquet(index_path)


def refresh_dates(spark: SparkSession, lake_root: str, out: str, dates: list, reporting_zone: str = "UTC") -> None:
    """Recompute the given metric dates from the lake and replace their partitions of the four tables.

    The index names the day directories to read, and the files in them.
    """
    held = read_index(spark, f"{out.rstrip('/')}/{INDEX}").filter(only_values("date", dates))
    days = [f"{r.year:04d}-{r.month:02d}-{r.day:02d}" for r in held.select("year", "month", "day").distinct().collect()]
    lines = read_lake_lines(spark, lake_root, days=days).join(held.select("file_path").distinct(), "file_path", "left_semi")
    readings = C.classify(lake_scan(lines), reporting_zone).filter(only_values("date", dates))
    cube = stage(M.traffic_cube(readings), "lake_refresh")
    clock = F.current_timestamp()
    for name, build in _TABLES:
        overwrite_partitions(build(cube, clock), f"{out.rstrip('/')}/{name}", ["date"])


def start_lake_refresh(spark: SparkSession, lake_root: str, out: str, checkpoint: str,
                       trigger: dict | None = None, reporting_zone: str = "UTC",
                       files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the metric tables under ``out`` current as files land in the lake."""
    def batch(df: DataFrame, batch_id: int) -> None:
        dates = index_batch(C.derive_time(lake_scan(df), reporting_zone), f"{out.rstrip('/')}/{INDEX}", batch_id)
        if dates:
            refresh_dates(df.sparkSession, lake_root, out, dates, reporting_zone)
    trig = trigger or {"processingTime": "5 minutes"}
    return (new_lake_lines(spark, lake_root, files_per_trigger).writeStream.foreachBatch(adaptive(batch))
            .option("checkpointLocation", checkpoint).trigger(**trig).start())
