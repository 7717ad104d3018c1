"""Traffic analytics over classified lake readings and strictly valid topic readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse.functions import clock, congestion
from roadpulse.functions.numeric import mean_of, pct
from roadpulse.operators import runs
from roadpulse.workspace import stage


def _mean(k: str) -> F.Column:
    return mean_of(F.sum(f"s_{k}").cast("decimal(28,6)"), F.sum(f"c_{k}"))


def hourly_profile(cube: DataFrame) -> DataFrame:
    """Typical day per zone: hourly means and congestion, weekdays and weekends apart."""
    c = cube.filter(F.col("date").isNotNull())
    dow = F.dayofweek(F.col("date").cast("date"))
    kind = F.when(dow.isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return c.groupBy("zone", kind.alias("day_kind"), "hour_of_day").agg(
        F.sum("n").alias("readings"), F.count_distinct("date").alias("days"),
        _mean("s").alias("avg_speed"), _mean("o").alias("avg_occupancy_rate"),
        pct(F.sum("n_c"), F.sum("n")).alias("congestion_rate"))


def period_comparison(cube: DataFrame) -> DataFrame:
    """Per zone, date and time-of-day period: readings, mean speed, vehicles and congestion rate."""
    return cube.groupBy("zone", "date", congestion.time_period(F.col("hour_of_day")).alias("time_period")).agg(
        F.sum("n").alias("readings"), _mean("s").alias("avg_speed"), F.sum("tv").alias("total_vehicles"),
        pct(F.sum("n_c"), F.sum("n")).alias("congestion_rate"))


def road_type_level_matrix(classified: DataFrame) -> DataFrame:
    """Readings of each road type and congestion level, and their share of all; written once, then summed."""
    g = stage(classified.groupBy("road_type", "congestion_level").agg(F.count(F.lit(1)).alias("readings")), "road_type_levels")
    return g.withColumn("share", pct(F.col("readings"), F.lit(g.agg(F.sum("readings")).first()[0]).cast("long")))


def speed_percentiles(derived: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 85th percentile speed per road and day (values drawn from the data)."""
    d = derived.filter(F.col("average_speed").isNotNull() & F.col("date").isNotNull())
    g = d.groupBy("road_id", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("average_speed", [0.5, 0.85], accuracy).alias("_p"))
    return g.select("road_id", "date", "readings", F.col("_p")[0].alias("p50_speed"),
                    F.col("_p")[1].alias("p85_speed"))


def _sketch_distinct(c: str, lg_k: int = 14) -> F.Column:
    """Distinct count from an HLL sketch (exact coupon list for small counts).

    Values get a one-character prefix because the sketch skips empty strings,
    while '' is a value of its own here; NULL stays NULL and is not counted.
    """
    value = F.concat(F.lit("v"), F.col(c))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0))


def approx_sensors_per_zone_day(derived: DataFrame) -> DataFrame:
    return derived.groupBy("zone", "date").agg(F.count(F.lit(1)).alias("readings"),
                                               _sketch_distinct("sensor_id").alias("sensors"))


def approx_run_report(scan: DataFrame) -> DataFrame:
    """Run report with sketch-based distinct counts of zones, roads and sensors (NULL counted once)."""
    def with_null(c):
        return (_sketch_distinct(c) + F.max(F.col(c).isNull().cast("int"))).cast("long")
    agg = scan.agg(F.count(F.lit(1)).alias("records_processed"), with_null("zone").alias("zones_count"),
                   with_null("road_id").alias("roads_count"), with_null("sensor_id").alias("sensors_count"))
    return agg.select("records_processed", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                             for c in ("zones_count", "roads_count", "sensors_count")])


def lane_share(derived: DataFrame) -> DataFrame:
    """Daily split of each road's counted vehicles across its lanes."""
    d = derived.filter(F.col("vehicle_count").isNotNull())
    g = d.groupBy("road_id", "date", "lane").agg(F.sum(F.col("vehicle_count").cast("long")).alias("vehicles"),
                                                 F.count(F.lit(1)).alias("readings"))
    total = F.sum("vehicles").over(Window.partitionBy("road_id", "date"))
    return g.withColumn("share", pct(F.col("vehicles"), total))


def zone_peak_hour(derived: DataFrame) -> DataFrame:
    """Per zone and day, the hour with the most vehicles (earliest on ties)."""
    d = derived.filter(F.col("vehicle_count").isNotNull() & F.col("date").isNotNull()
                       & F.col("hour_of_day").isNotNull())
    h = d.groupBy("zone", "date", "hour_of_day").agg(F.sum(F.col("vehicle_count").cast("long")).alias("_v"))
    g = h.groupBy("zone", "date").agg(F.max(F.struct(F.col("_v"), (-F.col("hour_of_day")).alias("_nh"))).alias("_pk"),
                                      F.sum("_v").alias("day_vehicles"))
    return g.select("zone", "date", (-F.col("_pk._nh")).cast("int").alias("peak_hour"),
                    F.col("_pk._v").alias("peak_vehicles"), "day_vehicles")


def congestion_episodes(classified: DataFrame, gap_seconds: int = 900,
                        bucket_seconds: int = runs.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Maximal runs of congested instants per sensor with no gap longer than ``gap_seconds``."""
    d = classified.filter(F.col("event_timestamp").isNotNull() & F.col("sensor_id").isNotNull())
    lvl = F.col("congestion_level")
    steps = d.groupBy("sensor_id", "event_timestamp").agg(
        F.max(congestion.is_congested(lvl).cast("int")).alias("_cong"),
        F.max((lvl == "CRITICAL").cast("int")).alias("_crit"),
        F.max("occupancy_rate").alias("_occ"))
    steps = stage(steps.withColumn("_tb", F.lit(0)), "congestion_episodes")
    s = stage(runs.with_previous(steps, "sensor_id", "event_timestamp", "_tb", ["_cong"], bucket_seconds),
              "congestion_episodes")
    prev = F.col("_prev")
    gap_us = clock.ntz_micros(F.col("event_timestamp")) - clock.ntz_micros(prev["t"])
    continues = prev.isNotNull() & (prev["_cong"] == 1) & (gap_us <= gap_seconds * 1_000_000)
    member = F.col("_cong") == 1
    s = runs.with_run_start(s, "sensor_id", "event_timestamp", "_tb", member & ~continues)
    e = s.filter(member).groupBy("sensor_id", F.col("_run.t").alias("start_time")).agg(
        F.max("event_timestamp").alias("end_time"), F.count(F.lit(1)).alias("instants"),
        F.max("_crit").alias("_crit"), F.max("_occ").alias("max_occupancy"))
    return e.select("sensor_id", "start_time", "end_time", "instants",
                    F.when(F.col("_crit") == 1, F.lit("CRITICAL")).otherwise(F.lit("HIGH")).alias("peak_level"),
                    "max_occupancy")


def stuck_sensors(readings: DataFrame, min_run: int = 20,
                  bucket_seconds: int = runs.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Runs of at least ``min_run`` consecutive readings repeating exactly the same measures."""
    measures = ["vehicle_count", "average_speed", "occupancy_rate"]
    r = readings.filter(F.col("event_instant").isNotNull()).select("sensor_id", "msg_id", "event_instant", *measures)
    r = stage(r, "stuck_sensors")
    r = stage(runs.with_previous(r, "sensor_id", "event_instant", "msg_id", measures, bucket_seconds),
              "stuck_sensors")
    prev = F.col("_prev")
    same = prev.isNotNull()
    for m in measures:
        same = same & prev[m].eqNullSafe(F.col(m))
    r = runs.with_run_start(r, "sensor_id", "event_instant", "msg_id", ~same)
    g = r.groupBy("sensor_id", F.col("_run.t").alias("start_time"), F.col("_run.tb").alias("_start_msg")).agg(
        F.max("event_instant").alias("end_time"), F.count(F.lit(1)).alias("readings"),
        *[F.first(m).alias(m) for m in measures])
    return g.filter(F.col("readings") >= min_run).select("sensor_id", "start_time", "end_time", "readings", *measures)
