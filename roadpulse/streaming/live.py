"""Live tables maintained from the topic stream.

Late records of any delay must still correct their group, so no watermark is
used. State is kept as exact sums and counts (never rounded values) in
versions, so a replayed batch is not counted twice; the write audit keeps one
partition per batch id, which a replay overwrites.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import clock, jsonrec
from roadpulse.functions.numeric import pct
from roadpulse.operators import classify as C
from roadpulse.operators import ingest as I
from roadpulse.operators import metrics as M
from roadpulse.operators import quality as Q
from roadpulse.sources.lake import lake_scan
from roadpulse.streaming.batches import adaptive, merge_into_state, overwrite_partitions, read_state, write_batch_partition
from roadpulse.workspace import stage

_STATE_SCHEMA = ("zone string, road_id string, road_type string, hour_of_day int, n bigint, n_c bigint, tv bigint, "
                 + ", ".join(f"s_{k} decimal(38,6), c_{k} bigint, hs_{k} decimal(38,6), hc_{k} bigint" for k in "vso")
                 + ", changed_at timestamp")


def landed_readings(records: DataFrame, reporting_zone: str = "UTC") -> DataFrame:
    """Classified readings of the records the lake writer lands, as a scan of their lines gives them.

    A line is the record's own text, so the fields that the record was judged by are scanned, and no text is parsed twice.
    """
    parts = (F.lit("year="), "year", F.lit("/month="), "month", F.lit("/day="), "day", F.lit("/zone="), "zone_dir", F.lit("/stream"))
    landed = I.landed_records(records, keep=("_f",)).withColumn("file_path", F.concat(*parts))
    return C.classify(lake_scan(landed, keep=["msg_id"], parsed=True), reporting_zone)


def _trigger_clock() -> F.Column:
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def _start(df: DataFrame, fn, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    trig = trigger or {"processingTime": "30 seconds"}
    return df.writeStream.foreachBatch(adaptive(fn)).option("checkpointLocation", checkpoint).trigger(**trig).start()


# --- metrics -----------------------------------------------------------------

def start_metrics(records: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain zone, road, hourly and hotspot metric tables under ``out``.

    State is the traffic cube per date (``_state``), each row with the time of
    the trigger that last changed it. A batch merges its own cube into the dates
    it touches, then republishes the four tables for those dates.
    """
    state_path = f"{out}/_state"

    def merge(rows: DataFrame) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in rows.columns if c not in {*M.CUBE_KEYS, "changed_at"}]
        return rows.groupBy(*M.CUBE_KEYS).agg(*sums, F.max("changed_at").alias("changed_at"))

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = stage(M.traffic_cube(landed_readings(df)).withColumn("changed_at", _trigger_clock()), "live_metrics")
        dates = merge_into_state(fresh, state_path, _STATE_SCHEMA, "date", batch_id, merge)
        if not dates:
            return
        current = stage(read_state(df.sparkSession, state_path, _STATE_SCHEMA, "date", dates), "live_metrics")
        for name, build in (("zone_metrics", M.zone_metrics), ("road_metrics", M.road_metrics),
                            ("hourly_metrics", M.hourly_metrics), ("congestion_hotspots", M.congestion_hotspots)):
            overwrite_partitions(build(current, F.col("changed_at")), f"{out}/{name}", ["date"])
    return _start(records, batch, checkpoint, trigger)


def metric_table(spark: SparkSession, out: str, name: str, columns: list[str]) -> DataFrame:
    df = spark.read.parquet(f"{out}/{name}")
    return df.withColumn("date", F.col("date").cast("string")).select(*columns)


# --- alerts --------------------------------------------------------------------

def start_alerts(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append one alert per congested landed reading; the file sink makes each alert exactly-once."""
    alerts = C.congestion_alerts(landed_readings(records), F.current_timestamp(), keep=("msg_id",))
    trig = trigger or {"processingTime": "30 seconds"}
    return (alerts.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trig).start())


# --- deduplication ---------------------------------------------------------------

DEDUPE_KEY = ["year", "month", "day", "zone_dir", "sensor_key", "timestamp"]
SURVIVOR_SCHEMA = ("msg_id bigint, sensor_key string, timestamp bigint, vehicle_count int, arrival_time timestamp, "
                   "topic_partition int, topic_offset bigint, year string, month string, day string, zone_dir string")
# A directory's survivors grow with the topic, so as many tasks write them.
SURVIVOR_FILES = 8


def _dedupe_input(records: DataFrame) -> DataFrame:
    d = I.with_strict_fields(I.judge_lake(records)).filter(F.col("routed"))
    return d.select("msg_id", "year", "month", "day", "zone_dir",
                    F.regexp_replace(F.col("sensor_id"), "/", "_").alias("sensor_key"),
                    "timestamp", "vehicle_count", "arrival_time", "topic_partition", "topic_offset")


def start_dedupe(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert the latest-arriving record per (directory, sensor, timestamp), partitioned by directory.

    Each batch rewrites only the directories it touches, from their current
    survivors plus the batch's records; keyless records stay, one per msg_id.
    """
    order = ["arrival_time", "topic_partition", "topic_offset"]

    def merge(rows: DataFrame) -> DataFrame:
        kept = I.dedupe_keyed(rows, DEDUPE_KEY, order, ["msg_id", "vehicle_count", *order], unique="msg_id")
        return kept.withColumn("directory", _directory())

    def batch(df: DataFrame, batch_id: int) -> None:
        fresh = _dedupe_input(df).withColumn("directory", _directory()).persist()
        try:
            merge_into_state(fresh, path, SURVIVOR_SCHEMA, "directory", batch_id, merge,
                             spread=[F.pmod("msg_id", F.lit(SURVIVOR_FILES))])
        finally:
            fresh.unpersist()
    return _start(records, batch, checkpoint, trigger)


def _directory() -> F.Column:
    """The lake directory as one name, which is not empty even where the zone is."""
    return F.concat_ws("-", "year", "month", "day", "zone_dir")


def survivors(spark: SparkSession, path: str) -> DataFrame:
    return read_state(spark, path, SURVIVOR_SCHEMA, "directory").select("msg_id", *DEDUPE_KEY, "vehicle_count")


# --- partial-aggregate tables ----------------------------------------------------

def start_partials(records: DataFrame, path: str, checkpoint: str, partial, trigger: dict | None = None) -> StreamingQuery:
    """Store ``partial(batch)`` per batch id; readers merge the partials."""
    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(partial(df), path, batch_id)
    return _start(records, batch, checkpoint, trigger)


HOURLY_INGEST_SCHEMA = "window_start_utc timestamp_ntz, processed bigint, valid bigint"
LAST_SEEN_SCHEMA = "sensor_id string, readings bigint, last_event timestamp_ntz, last_arrival timestamp"
# Sensors are spread over this many state partitions (a batch rewrites only those it touches).
LAST_SEEN_BUCKETS = 64


def start_state(records: DataFrame, path: str, checkpoint: str, partial, schema: str, part_col: str,
                keys: list[str], merges: dict, trigger: dict | None = None) -> StreamingQuery:
    """Merge ``partial(batch)`` into keyed state once per batch (see ``merge_into_state``)."""
    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(part_col, *keys).agg(*[fn(c).alias(c) for c, fn in merges.items()])

    def batch(df: DataFrame, batch_id: int) -> None:
        merge_into_state(stage(partial(df), "live_state"), path, schema, part_col, batch_id, merge)
    return _start(records, batch, checkpoint, trigger)


def start_ingest_by_hour(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Processed and valid records per UTC arrival hour, kept up to date as the stream runs."""
    return start_state(records, path, checkpoint, ingest_by_hour_partial, HOURLY_INGEST_SCHEMA, "day",
                       ["window_start_utc"], {"processed": F.sum, "valid": F.sum}, trigger)


def start_last_seen(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sender of strictly valid readings: readings, last event and last arrival."""
    return start_state(records, path, checkpoint, last_seen_partial, LAST_SEEN_SCHEMA, "bucket", ["sensor_id"],
                       {"readings": F.sum, "last_event": F.max, "last_arrival": F.max}, trigger)


def ingest_by_hour_partial(df: DataFrame) -> DataFrame:
    j = I.judge_strict(df)
    hour = F.date_trunc("hour", clock.utc_wall_clock(F.col("arrival_time"))).cast("timestamp_ntz")
    g = j.groupBy(hour.alias("window_start_utc")).agg(F.count(F.lit(1)).alias("processed"),
                                                      F.count_if(F.col("valid")).alias("valid"))
    return g.withColumn("day", F.col("window_start_utc").cast("date").cast("string"))


def ingest_by_hour(spark: SparkSession, path: str) -> DataFrame:
    g = read_state(spark, path, HOURLY_INGEST_SCHEMA, "day")
    start = F.timestamp_micros(clock.ntz_micros(F.col("window_start_utc")))
    return g.select(start.alias("window_start"), "processed", "valid",
                    (F.col("processed") - F.col("valid")).alias("invalid"),
                    pct(F.col("valid"), F.col("processed")).alias("valid_percentage"))


def last_seen_partial(df: DataFrame) -> DataFrame:
    r = Q.strict_readings(df)
    g = r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"),
                                   F.max("event_instant").alias("last_event"),
                                   F.max("arrival_time").alias("last_arrival"))
    return g.withColumn("bucket", F.pmod(F.xxhash64("sensor_id"), F.lit(LAST_SEEN_BUCKETS)).cast("string"))


def last_seen(spark: SparkSession, path: str) -> DataFrame:
    return read_state(spark, path, LAST_SEEN_SCHEMA, "bucket").select(
        "sensor_id", "readings", "last_event", "last_arrival")


def write_audit_partial(df: DataFrame) -> DataFrame:
    """Per batch: received, written and failed records and rows per lake directory."""
    # Failed records form a group of their own, so one pass gives the totals too.
    groups = I.judge_lake(df).groupBy("routed", "year", "month", "day", "zone_dir").agg(F.count(F.lit(1)).alias("rows"))
    written = F.when(F.col("routed"), F.col("rows"))
    directory = F.when(F.col("routed"), F.struct("year", "month", "day", "zone_dir", "rows"))
    totals = groups.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("received"), F.coalesce(F.sum(written), F.lit(0)).alias("written"),
                        F.collect_list(directory).alias("rows_per_directory"))
    return totals.select("received", "written", (F.col("received") - F.col("written")).alias("failed"), "rows_per_directory")


# --- strict checking ---------------------------------------------------------------

def start_strict_check(records: DataFrame, valid_path: str, rejects_path: str, checkpoint_root: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Write enriched valid readings and strict rejects through exactly-once file sinks."""
    trig = trigger or {"processingTime": "30 seconds"}
    valid = I.enrich_calendar(records, F.current_timestamp())
    j = I.judge_strict(records).filter(~F.col("valid"))
    rej = j.select("msg_id", jsonrec.lossy_text(F.col("value")).alias("original_data"),
                   F.col("reject_reason").alias("error"), F.col("arrival_time").alias("timestamp"))
    q1 = (valid.writeStream.format("parquet").option("path", valid_path)
          .option("checkpointLocation", f"{checkpoint_root}/valid").trigger(**trig).start())
    q2 = (rej.writeStream.format("parquet").option("path", rejects_path)
          .option("checkpointLocation", f"{checkpoint_root}/rejects").trigger(**trig).start())
    return [q1, q2]


def strict_counters(spark: SparkSession, valid_path: str, rejects_path: str) -> DataFrame:
    """processed, valid, invalid and valid_percentage from what the strict stream wrote."""
    v = spark.read.parquet(valid_path).agg(F.count(F.lit(1)).alias("valid"))
    r = spark.read.parquet(rejects_path).agg(F.count(F.lit(1)).alias("invalid"))
    both = v.withColumn("_one", F.lit(1)).join(r.withColumn("_one", F.lit(1)), "_one")
    return both.select((F.col("valid") + F.col("invalid")).alias("processed"), "valid", "invalid",
                       pct(F.col("valid"), F.col("valid") + F.col("invalid")).alias("valid_percentage"))
