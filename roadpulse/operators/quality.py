"""Ingest and data-quality reports over topic records and lake readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse.functions import clock, coerce, jsonrec, timefmt
from roadpulse.functions.numeric import exact_mean, pct, r2
from roadpulse.functions.plan import materialize
from roadpulse.operators import ingest as I
from roadpulse.workspace import stage


def ingest_quality(messages: DataFrame) -> DataFrame:
    """Processed, valid and invalid records under the strict rules, with the valid percentage."""
    j = I.judge_strict(messages)
    agg = j.agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("valid")).alias("valid"))
    return agg.select("processed", "valid", (F.col("processed") - F.col("valid")).alias("invalid"),
                      pct(F.col("valid"), F.col("processed")).alias("valid_percentage"))


def ingest_throughput(messages: DataFrame) -> DataFrame:
    """Records per second between first and last arrival, per topic partition and overall (NULL partition)."""
    g = (messages.rollup("topic_partition")
         .agg(F.count(F.lit(1)).alias("messages"), F.min("arrival_time").alias("first_arrival"),
              F.max("arrival_time").alias("last_arrival"), F.grouping("topic_partition").alias("_g")))
    el_us = clock.instant_micros(F.col("last_arrival")) - clock.instant_micros(F.col("first_arrival"))
    rate = F.try_divide((F.col("messages") * 1_000_000).cast("decimal(20,0)"), el_us.cast("decimal(20,0)"))
    return g.select(F.when(F.col("_g") == 0, F.col("topic_partition")).alias("topic_partition"),
                    "messages", "first_arrival", "last_arrival",
                    clock.seconds_between(clock.instant_micros(F.col("last_arrival")),
                                          clock.instant_micros(F.col("first_arrival"))).alias("elapsed_seconds"),
                    F.when(el_us == 0, F.lit(0.0)).otherwise(r2(rate)).alias("throughput"))


def judge_both(messages: DataFrame) -> DataFrame:
    """Records judged by both rule sets from a single decode."""
    j = materialize(I.with_lake_inputs(materialize(I.judge_strict(messages))))
    return materialize(j, I.lake_reason().alias("lake_reason")).withColumn("lake_valid", F.col("lake_reason").isNull())


def reject_reason_counts(messages: DataFrame) -> DataFrame:
    """Rejected records per rule set and first failed rule, with their share of all records."""
    j = judge_both(messages)
    both = j.select(F.explode(F.array(
        F.struct(F.lit("strict").alias("validator"), F.col("reject_reason").alias("reject_reason")),
        F.struct(F.lit("lake").alias("validator"), F.col("lake_reason").alias("reject_reason")))).alias("r"))
    g = both.groupBy(F.col("r.validator").alias("validator"), F.col("r.reject_reason").alias("reject_reason")) \
        .agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy("validator"))
    return (g.withColumn("share", pct(F.col("records"), total)).filter(F.col("reject_reason").isNotNull())
            .select("validator", "reject_reason", "records", "share"))


def validator_disagreement(messages: DataFrame) -> DataFrame:
    j = judge_both(messages).filter(F.col("valid") != F.col("lake_valid"))
    return j.select("msg_id", F.col("valid").alias("strict_valid"), "lake_valid",
                    F.col("reject_reason").alias("strict_reason"), "lake_reason")


def measure_quality_by_date(derived: DataFrame) -> DataFrame:
    """Daily counts of missing identifiers and measures, unknown road types and out-of-strict-range values."""
    known = F.coalesce(F.col("road_type").isin(*I.ROAD_TYPES), F.lit(False))
    beyond = F.coalesce((F.col("vehicle_count") > I.STRICT_LIMITS["vehicle_count"][1])
                        | (F.col("average_speed") > I.STRICT_LIMITS["average_speed"][1]), F.lit(False))
    return derived.groupBy("date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("sensor_id").isNull() | (F.col("sensor_id") == "")).alias("missing_sensor"),
        F.count_if(F.col("vehicle_count").isNull()).alias("null_vehicle_count"),
        F.count_if(F.col("average_speed").isNull()).alias("null_average_speed"),
        F.count_if(F.col("occupancy_rate").isNull()).alias("null_occupancy_rate"),
        F.count_if(~known).alias("unknown_road_type"),
        F.count_if(F.col("zone").isNull()).alias("missing_zone"),
        F.count_if(beyond).alias("beyond_strict"))


def late_arrivals(messages: DataFrame, late_seconds: int = 300) -> DataFrame:
    """Per UTC event date: records, late and early arrivals, worst lateness and the late share."""
    j = I.judge_lake(messages).filter(F.col("lake_valid"))
    inst = timefmt.event_instant_of("_et", "UTC")
    j = j.withColumn("_inst", inst).filter(F.col("_inst").isNotNull())
    late_us = clock.instant_micros(F.col("arrival_time")) - clock.ntz_micros(F.col("_inst"))
    j = j.select(timefmt.metric_date(F.col("_inst")).alias("date"), late_us.alias("_late_us"))
    g = j.groupBy("date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_late_us") > late_seconds * 1_000_000).alias("late_records"),
        F.count_if(F.col("_late_us") < 0).alias("early_records"),
        F.max("_late_us").alias("_max_us"))
    return g.select("date", "records", "late_records", "early_records",
                    (F.col("_max_us").cast("decimal(20,0)") / F.lit(1_000_000)).cast("double").alias("max_lateness_seconds"),
                    pct(F.col("late_records"), F.col("records")).alias("late_share"))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Values sent byte-identically by two or more records.

    A first pass shuffles only 64-bit hashes of the values; the values
    themselves are shuffled only for records whose hash repeats, and the exact
    grouping by value then drops hash collisions.
    """
    hashed = messages.withColumn("_h", F.xxhash64("value"))
    repeated = hashed.groupBy("_h").count().filter(F.col("count") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    g = candidates.groupBy("_h", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("arrival_time", "msg_id")).alias("_first"),
        F.min("arrival_time").alias("first_arrival"), F.max("arrival_time").alias("last_arrival"),
        F.collect_set("topic_partition").alias("_parts"))
    return g.filter(F.col("copies") >= 2).select(
        F.col("_first.msg_id").alias("first_msg_id"), "copies", "first_arrival", "last_arrival",
        F.size("_parts").cast("long").alias("partitions"))


def strict_readings(messages: DataFrame) -> DataFrame:
    """Strictly valid readings with their UTC event instant (``event_instant``) and arrival time."""
    j = I.judge_strict(messages).filter(F.col("valid"))
    readings = materialize(j.select("msg_id", "topic_partition", "topic_offset", "arrival_time", *jsonrec.WIRE_FIELDS))
    return materialize(readings.withColumn("event_instant", timefmt.event_instant_of("event_time", "UTC")))


def clock_skew_by_sensor(messages: DataFrame, skew_ms: int = 10_000) -> DataFrame:
    """Per sensor: mean and worst gap between its epoch-ms timestamp and its event time.

    A worst gap beyond the range of bigint is NULL.
    """
    r = strict_readings(messages)
    inst_ms = F.floor(clock.ntz_micros(F.col("event_instant")) / 1000).cast("long")
    r = r.select("sensor_id", (F.col("timestamp").cast("decimal(20,0)") - inst_ms).alias("skew")).filter(F.col("skew").isNotNull())
    return r.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), exact_mean(F.col("skew"), integral=True).alias("mean_skew_ms"),
        F.max(F.abs("skew")).try_cast("bigint").alias("max_abs_skew_ms"),
        F.count_if(F.abs("skew") > skew_ms).alias("skewed_readings"))


def sender_counts(messages: DataFrame) -> DataFrame:
    """Records per sender id (exact JSON string), with NULL for records without one."""
    d = I.decode(messages)
    return d.groupBy(coerce.as_string(F.col("_f")["sensor_id"]).alias("sensor_id")) \
        .agg(F.count(F.lit(1)).alias("records"))


def with_total(counts: DataFrame) -> DataFrame:
    """Add ``_total``, the sum of all counts; they are written once, so the messages are decoded once."""
    counts = stage(counts, "sender_counts")
    return counts.withColumn("_total", F.lit(counts.agg(F.sum("records")).first()[0]).cast("long"))


def chatty_sensors(messages: DataFrame, share_pct: float = 2.0) -> DataFrame:
    """Senders whose records exceed ``share_pct`` percent of all topic records."""
    g = with_total(sender_counts(messages))
    return (g.filter(F.col("sensor_id").isNotNull() & (F.col("records") * 100 > F.col("_total") * share_pct))
            .select("sensor_id", "records", pct(F.col("records"), F.col("_total")).alias("pct")))


def heavy_hitter_sensors(messages: DataFrame, support: float = 0.01) -> DataFrame:
    """Senders producing at least ``support`` of all topic records.

    Counts are exact: per-sender partial aggregation shrinks each input split to
    one row per sender before the shuffle, so the cost is one scan.
    """
    g = with_total(sender_counts(messages))
    return (g.filter(F.col("sensor_id").isNotNull() & (F.col("records") >= F.col("_total") * support))
            .select("sensor_id", "records"))


def write_audit(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day: records received, landed and failed, and lake directories touched."""
    d = I.judge_lake(messages)
    d = d.select(clock.utc_date(F.col("arrival_time")).alias("arrival_date"), "routed",
                 "year", "month", "day", "zone_dir")
    # Two-level aggregation: per (day, directory) first, so counting directories needs no distinct.
    per_dir = d.groupBy("arrival_date", "year", "month", "day", "zone_dir").agg(
        F.count(F.lit(1)).alias("_received"), F.count_if(F.col("routed")).alias("_written"))
    g = per_dir.groupBy("arrival_date").agg(
        F.sum("_received").alias("received"), F.sum("_written").alias("written"),
        F.count_if(F.col("_written") > 0).alias("directories"))
    return g.select("arrival_date", "received", "written", (F.col("received") - F.col("written")).alias("failed"),
                    "directories")
