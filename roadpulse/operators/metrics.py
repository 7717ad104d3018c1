"""Metric tables over classified readings.

All four daily tables (zone, road, hourly, hotspots) and the run report are
rolled up from one fine-grained aggregate, the *traffic cube*: exact sums and
counts per (zone, road_id, road_type, date, hour_of_day). The lake is scanned
once per run, the cube is small (keys, not readings), and every mean is
computed from exact decimal sums, so rolling up never averages averages.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse.functions import congestion
from roadpulse.functions.numeric import exact, exact_mean, mean_of, pct, r2

CUBE_KEYS = ["zone", "road_id", "road_type", "date", "hour_of_day"]
_MEASURES = {"v": "vehicle_count", "s": "average_speed", "o": "occupancy_rate"}

ZONE_METRICS_COLUMNS = ["zone", "date", "avg_vehicle_count", "avg_speed", "avg_occupancy_rate",
                        "total_measurements", "total_vehicles", "congestion_rate", "processing_time"]
ROAD_METRICS_COLUMNS = ["road_id", "road_type", "zone", "date", "avg_speed", "avg_vehicle_count",
                        "total_measurements", "congestion_count", "congestion_percentage", "processing_time"]
HOURLY_METRICS_COLUMNS = ["zone", "date", "hour_of_day", "avg_vehicle_count", "avg_speed", "avg_occupancy_rate",
                          "total_measurements", "time_period", "processing_time"]
HOTSPOT_COLUMNS = ["zone", "road_id", "road_type", "date", "congestion_events", "avg_occupancy_during_congestion",
                   "avg_speed_during_congestion", "avg_vehicles_during_congestion", "severity_level",
                   "processing_time"]


# The daily tables take the latest processing time of the cube rows behind each row.
def _clock(processing_time: Column | None) -> Column:
    return F.current_timestamp() if processing_time is None else processing_time


def traffic_cube(classified: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """Exact partial sums per (zone, road_id, road_type, date, hour_of_day).

    n: rows; n_c: congested rows; tv: sum of vehicle_count (long);
    s_x / c_x: exact sum / count of each measure over all rows, and
    hs_x / hc_x over congested rows only.
    """
    return classified.groupBy(*CUBE_KEYS, *extra_keys).agg(*_cube_aggregates())


@functools.cache
def _cube_aggregates() -> tuple:
    cong = congestion.is_congested(F.col("congestion_level"))
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(cong.cast("long")).alias("n_c"),
            F.sum(F.col("vehicle_count").cast("long")).alias("tv")]
    for k, c in _MEASURES.items():
        aggs += [F.sum(exact(F.col(c))).alias(f"s_{k}"), F.count(c).alias(f"c_{k}"),
                 F.sum(F.when(cong, exact(F.col(c)))).alias(f"hs_{k}"),
                 F.count(F.when(cong, F.col(c))).alias(f"hc_{k}")]
    return tuple(aggs)


def _sum(c: str) -> Column:
    return F.sum(c)


@functools.cache
def _mean(k: str, prefix: str = "") -> Column:
    return mean_of(F.sum(f"{prefix}s_{k}").cast("decimal(28,6)"), F.sum(f"{prefix}c_{k}"))


def zone_metrics(cube: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Daily means, totals and congestion rate per zone."""
    return (cube.groupBy("zone", "date").agg(
        F.max(_clock(processing_time)).alias("processing_time"),
        _mean("v").alias("avg_vehicle_count"), _mean("s").alias("avg_speed"),
        _mean("o").alias("avg_occupancy_rate"), _sum("n").alias("total_measurements"),
        _sum("tv").alias("total_vehicles"), pct(F.sum("n_c"), F.sum("n")).alias("congestion_rate"))
        .select(*ZONE_METRICS_COLUMNS))


def zone_metrics_by_grain(cube: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Zone metrics per day (hour_of_day NULL) and per hour, told apart by ``grain``."""
    keys = ("zone", "date", "hour_of_day")
    return (cube.groupingSets([[F.col(k) for k in keys[:2]], [F.col(k) for k in keys]], *keys).agg(
        F.when(F.grouping("hour_of_day") == 1, F.lit("day")).otherwise(F.lit("hour")).alias("grain"),
        _mean("v").alias("avg_vehicle_count"), _mean("s").alias("avg_speed"),
        _mean("o").alias("avg_occupancy_rate"), _sum("n").alias("total_measurements"),
        _sum("tv").alias("total_vehicles"), pct(F.sum("n_c"), F.sum("n")).alias("congestion_rate"))
        .withColumn("processing_time", _clock(processing_time))
        .select("grain", "zone", "date", "hour_of_day", *ZONE_METRICS_COLUMNS[2:]))


def road_metrics(cube: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Daily means, congested count and percentage per road."""
    return (cube.groupBy("road_id", "road_type", "zone", "date").agg(
        F.max(_clock(processing_time)).alias("processing_time"),
        _mean("s").alias("avg_speed"), _mean("v").alias("avg_vehicle_count"),
        _sum("n").alias("total_measurements"), _sum("n_c").alias("congestion_count"),
        pct(F.sum("n_c"), F.sum("n")).alias("congestion_percentage"))
        .select(*ROAD_METRICS_COLUMNS))


def hourly_metrics(cube: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Hourly means per zone and date, labelled with the time-of-day period."""
    return (cube.groupBy("zone", "date", "hour_of_day").agg(
        F.max(_clock(processing_time)).alias("processing_time"),
        _mean("v").alias("avg_vehicle_count"), _mean("s").alias("avg_speed"),
        _mean("o").alias("avg_occupancy_rate"), _sum("n").alias("total_measurements"))
        .withColumn("time_period", congestion.time_period(F.col("hour_of_day")))
        .select(*HOURLY_METRICS_COLUMNS))


def congestion_hotspots(cube: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Daily means over congested readings per road, graded by the rounded mean occupancy."""
    return (cube.filter(F.col("n_c") > 0).groupBy("zone", "road_id", "road_type", "date").agg(
        F.max(_clock(processing_time)).alias("processing_time"),
        _sum("n_c").alias("congestion_events"),
        _mean("o", "h").alias("avg_occupancy_during_congestion"),
        _mean("s", "h").alias("avg_speed_during_congestion"),
        _mean("v", "h").alias("avg_vehicles_during_congestion"))
        .withColumn("severity_level", congestion.severity_level(F.col("avg_occupancy_during_congestion")))
        .select(*HOTSPOT_COLUMNS))


def road_summary(cube: DataFrame, processing_time: Column | None = None, period: tuple[str, ...] = ()) -> DataFrame:
    """Record per road, and per value of the period columns if any; the congested percentage is 0 without readings."""
    return (cube.groupBy(*period, "road_id", "road_type", "zone").agg(
        _mean("s").alias("avg_speed"), _mean("v").alias("avg_vehicle_count"),
        F.coalesce(pct(F.sum("n_c"), F.sum("n")), F.lit(0.0)).alias("congestion_percentage"),
        _sum("n").alias("total_measurements"))
        .withColumn("processing_time", _clock(processing_time))
        .select(*period, "road_id", "road_type", "zone", "avg_speed", "avg_vehicle_count", "congestion_percentage",
                "total_measurements", "processing_time"))


def road_summary_by_week(cube: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Road summary per week, named by its Monday; readings without a date have a NULL week."""
    monday = F.date_sub(F.next_day(F.col("date").cast("date"), "Mon"), 7).cast("string")
    return road_summary(cube.withColumn("week_start", monday), processing_time, ("week_start",))


# Defaults applied before classifying in the zone summary.
SUMMARY_DEFAULTS = {"vehicle_count": 0, "average_speed": 0.0, "occupancy_rate": 0.0,
                    "road_type": "rue", "road_id": "", "zone": "Unknown"}


def zone_summary(derived: DataFrame, processing_time: Column | None = None) -> DataFrame:
    """Whole-period summary per zone with missing values defaulted before classifying."""
    d = derived.fillna(SUMMARY_DEFAULTS)
    d = d.withColumn("_cong", congestion.is_congested(congestion.congestion_level(
        F.col("occupancy_rate"), F.col("average_speed"), F.col("road_type"))))
    t = _clock(processing_time)
    return (d.groupBy("zone").agg(
        exact_mean(F.col("vehicle_count")).alias("avg_vehicle_count"),
        exact_mean(F.col("average_speed")).alias("avg_speed"),
        exact_mean(F.col("occupancy_rate")).alias("avg_occupancy_rate"),
        pct(F.sum(F.col("_cong").cast("long")), F.count(F.lit(1))).alias("congestion_rate"),
        F.sum(F.col("vehicle_count").cast("long")).alias("total_vehicles"),
        F.count_distinct("road_id").alias("road_count"))
        .select("zone", "avg_vehicle_count", "avg_speed", "avg_occupancy_rate", "congestion_rate",
                "total_vehicles", "road_count", t.alias("timestamp"), t.alias("processing_time")))


def distinct_with_null(c: str) -> Column:
    """Exact distinct count where NULL counts as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def run_report(readings: DataFrame, input_path: str, output_path: str,
               processing_time: Column | None = None, tables: int = 4) -> DataFrame:
    """One row: readings processed, distinct zones and roads (NULL counted once), tables generated."""
    agg = readings.agg(F.count(F.lit(1)).alias("records_processed"),
                       F.coalesce(distinct_with_null("zone"), F.lit(0)).alias("zones_count"),
                       F.coalesce(distinct_with_null("road_id"), F.lit(0)).alias("roads_count"))
    return agg.select(_clock(processing_time).alias("processing_time"), F.lit(input_path).alias("input_path"),
                      F.lit(output_path).alias("output_path"), "records_processed",
                      F.col("zones_count").cast("long").alias("zones_count"),
                      F.col("roads_count").cast("long").alias("roads_count"),
                      F.lit(tables).cast("int").alias("metrics_generated"))


def zone_preview(zone_metrics_df: DataFrame, n: int = 5) -> DataFrame:
    """First n zone metric rows by date, then zone, NULLs first."""
    return zone_metrics_df.orderBy(F.col("date").asc_nulls_first(), F.col("zone").asc_nulls_first()).limit(n)


def extreme_hotspots(hotspots: DataFrame, n: int = 5) -> DataFrame:
    """The n EXTRÊME hotspots with the highest mean occupancy."""
    return (hotspots.filter(F.col("severity_level") == congestion.SEVERITY_EXTREME)
            .orderBy(F.col("avg_occupancy_during_congestion").desc_nulls_last(),
                     *[F.col(c).asc_nulls_first() for c in ("zone", "road_id", "road_type", "date")])
            .limit(n))


def metrics_consistency(zone: DataFrame, road: DataFrame, hourly: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Per date, the reading and congested totals of the four tables and whether they agree.

    The tables are stacked (no joins): each contributes its own columns and
    zeros elsewhere, then one aggregation per date adds them up.
    """
    cols = ["zone_total", "road_total", "hourly_total", "road_congested", "hotspot_events"]

    def part(df, **given):
        return df.select("date", *[F.col(given[c]).cast("long").alias(c) if c in given else F.lit(0).cast("long").alias(c)
                                   for c in cols])
    stacked = (part(zone, zone_total="total_measurements")
               .unionByName(part(road, road_total="total_measurements", road_congested="congestion_count"))
               .unionByName(part(hourly, hourly_total="total_measurements"))
               .unionByName(part(hotspots, hotspot_events="congestion_events")))
    g = stacked.groupBy("date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
    ok = ((F.col("zone_total") == F.col("road_total")) & (F.col("road_total") == F.col("hourly_total"))
          & (F.col("road_congested") == F.col("hotspot_events")))
    return g.withColumn("consistent", ok)


def daily_road_ranking(road: DataFrame, k: int = 3) -> DataFrame:
    """Top k roads per date by congestion percentage."""
    w = Window.partitionBy("date").orderBy(
        F.col("congestion_percentage").desc_nulls_last(), F.col("total_measurements").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ("road_id", "road_type", "zone")])
    return (road.filter(F.col("date").isNotNull()).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int"), "road_id", "road_type", "zone",
                    "congestion_percentage", "total_measurements"))


def recurring_hotspots(hotspots: DataFrame, min_days: int = 3) -> DataFrame:
    """Roads that are hotspots on at least min_days dates, with severity counts."""
    g = (hotspots.filter(F.col("date").isNotNull()).groupBy("road_id", "road_type", "zone").agg(
        F.count_distinct("date").alias("hotspot_days"),
        F.count_distinct(F.when(F.col("severity_level") == congestion.SEVERITY_EXTREME, F.col("date"))).alias("extreme_days"),
        F.count_distinct(F.when(F.col("severity_level") == congestion.SEVERITY_HIGH, F.col("date"))).alias("high_days"),
        F.sum("congestion_events").alias("events"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    return g.filter(F.col("hotspot_days") >= min_days)


def zone_daily_trend(zone_metrics_df: DataFrame) -> DataFrame:
    """Day-over-day change per zone: readings, vehicles and congestion rate against the zone's previous date.

    Runs on the daily zone table (one row per zone and date), so the window per
    zone holds at most one row per day.
    """
    d = zone_metrics_df.filter(F.col("date").isNotNull())
    w = Window.partitionBy("zone").orderBy("date")
    prev = F.lag(F.struct("date", "total_measurements", "total_vehicles", "congestion_rate")).over(w)
    d = d.withColumn("_prev", prev)
    return d.select(
        "zone", "date", "total_measurements", "total_vehicles", "congestion_rate",
        F.col("_prev.date").alias("previous_date"),
        (F.col("total_measurements") - F.col("_prev.total_measurements")).alias("measurements_change"),
        (F.col("total_vehicles") - F.col("_prev.total_vehicles")).alias("vehicles_change"),
        r2(F.col("congestion_rate") - F.col("_prev.congestion_rate")).alias("congestion_rate_change"))
