"""Readings: event time, congestion level, congested readings and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import congestion, timefmt
from roadpulse.functions.numeric import r2
from roadpulse.functions.plan import materialize


def derive_time(readings: DataFrame, reporting_zone: str = "UTC") -> DataFrame:
    """Add event_timestamp (timestamp_ntz in the reporting zone), date ('yyyy-MM-dd') and hour_of_day."""
    ts = timefmt.event_instant_of("event_time", reporting_zone)
    df = materialize(readings.withColumn("event_timestamp", ts))
    return (df.withColumn("date", timefmt.metric_date(F.col("event_timestamp")))
              .withColumn("hour_of_day", timefmt.metric_hour(F.col("event_timestamp"))))


def congestion_level(derived: DataFrame, thresholds: dict | None = None, default: dict | None = None) -> DataFrame:
    if thresholds is None and default is None:
        level = congestion.default_level_of("occupancy_rate", "average_speed", "road_type")
    else:
        level = congestion.congestion_level(F.col("occupancy_rate"), F.col("average_speed"), F.col("road_type"),
                                            thresholds, default)
    return derived.withColumn("congestion_level", level)


def classify(readings: DataFrame, reporting_zone: str = "UTC") -> DataFrame:
    """derive_time followed by congestion_level."""
    return congestion_level(derive_time(readings, reporting_zone))


def congested_readings(classified: DataFrame) -> DataFrame:
    return classified.filter(congestion.is_congested(F.col("congestion_level")))


def congestion_alerts(classified: DataFrame, alert_time: Column | None = None, keep: tuple = ()) -> DataFrame:
    """One alert record per congested reading, measures rounded to 2 decimals."""
    t = F.current_timestamp() if alert_time is None else alert_time
    return congested_readings(classified).select(
        *keep, "zone", "road_id", "congestion_level",
        r2(F.col("occupancy_rate")).alias("current_occupancy"),
        r2(F.col("average_speed")).alias("avg_speed"),
        "vehicle_count", F.col("event_timestamp").alias("timestamp"), t.alias("alert_time"),
    )
