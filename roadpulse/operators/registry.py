"""Checks of strictly valid readings against the sensor registry.

Sensor ids match the registry exactly (no trimming or case folding). The
registry has one row per installed sensor; every join below first reduces the
readings to one row per sensor (or per sensor and day) so the join input is
small whatever the volume of readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import clock, timefmt
from roadpulse.functions.numeric import pct
from roadpulse.workspace import stage


def sensor_last_seen(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Every registered sensor with its valid reading count, last event and last arrival."""
    per = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"),
                                            F.max("event_instant").alias("last_event"),
                                            F.max("arrival_time").alias("last_arrival"))
    return (sensors.select("sensor_id").join(per, "sensor_id", "left")
            .select("sensor_id", F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
                    "last_event", "last_arrival"))


def unregistered_senders(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    per = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"),
                                            F.min("event_instant").alias("first_event"),
                                            F.max("event_instant").alias("last_event"))
    return per.join(sensors.select("sensor_id"), "sensor_id", "left_anti")


REGISTRY_FIELDS = ["road_id", "road_type", "zone", "lane"]


def registry_mismatch(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Reported road, road type, zone or lane that differ from the registry, with reading counts."""
    per = readings.groupBy("sensor_id", *REGISTRY_FIELDS).agg(F.count(F.lit(1)).alias("readings"))
    reg = sensors.select("sensor_id", *[F.col(c).alias(f"reg_{c}") for c in REGISTRY_FIELDS])
    j = per.join(reg, "sensor_id")
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("reported"),
                                         F.col(f"reg_{c}").alias("registered")) for c in REGISTRY_FIELDS]))
    e = j.select("sensor_id", "readings", pairs.alias("p")).select("sensor_id", "readings", "p.*")
    e = e.filter(~F.coalesce(F.col("reported") == F.col("registered"), F.lit(False)))
    return e.groupBy("sensor_id", "field", "reported", "registered").agg(F.sum("readings").alias("readings"))


def out_of_service_readings(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings sent before installation or at/after retirement, per registered sensor."""
    reg = sensors.select("sensor_id", clock.instant_micros(F.col("installed_at")).alias("_inst_us"),
                         clock.instant_micros(F.col("retired_at")).alias("_ret_us"))
    r = readings.filter(F.col("event_instant").isNotNull()).select(
        "sensor_id", "event_instant", clock.ntz_micros(F.col("event_instant")).alias("_us"))
    j = r.join(reg, "sensor_id")
    before = F.col("_us") < F.col("_inst_us")
    after = F.coalesce(F.col("_us") >= F.col("_ret_us"), F.lit(False))
    j = j.filter(before | after)
    return j.groupBy("sensor_id").agg(F.count_if(before).alias("before_install"),
                                      F.count_if(after).alias("after_retire"),
                                      F.min("event_instant").alias("first_outside"),
                                      F.max("event_instant").alias("last_outside"))


def silent_sensors(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """(sensor, day) pairs where a sensor was in service all day yet sent no valid reading.

    Days are the UTC event dates seen in the readings. A sensor's candidate
    days are those of them within its service period.
    """
    readings = stage(readings.filter(F.col("event_instant").isNotNull()).select("sensor_id", "event_instant"),
                     "silent_sensors")
    days = (readings.filter(F.col("event_instant").isNotNull())
            .select(F.col("event_instant").cast("date").alias("date")).distinct())
    seen_days = days.agg(F.collect_set("date").alias("_days"))
    inst_us = clock.instant_micros(F.col("installed_at"))
    ret_us = clock.instant_micros(F.col("retired_at"))
    # First day starting at or after installation; last day ending at or before retirement.
    first_day = F.date_from_unix_date(F.ceil(inst_us / clock.DAY_US).cast("int"))
    last_day = F.date_from_unix_date((F.floor(ret_us / clock.DAY_US) - 1).cast("int"))
    reg = sensors.select("sensor_id", first_day.alias("_first"), last_day.alias("_last"), ret_us.alias("_ret_us"))
    # One row with the distinct days; the calendar of valid event times bounds its size.
    reg = reg.withColumn("_one", F.lit(1)).join(F.broadcast(seen_days.withColumn("_one", F.lit(1))), "_one")
    served = F.filter("_days", lambda d: (d >= F.col("_first")) & (F.col("_last").isNull() | (d <= F.col("_last"))))
    cand = reg.select("sensor_id", F.explode(served).alias("date"))
    end_us = (F.unix_date(F.col("date")).cast("long") + 1) * clock.DAY_US
    cand = cand.join(reg.select("sensor_id", "_ret_us"), "sensor_id") \
        .filter(F.col("_ret_us").isNull() | (F.col("_ret_us") > end_us))
    seen = readings.filter(F.col("event_instant").isNotNull()).select(
        "sensor_id", F.col("event_instant").cast("date").alias("date")).distinct()
    out = cand.join(seen, ["sensor_id", "date"], "left_anti")
    return out.select("sensor_id", F.col("date").cast("string").alias("date"))


def speed_limit_excess(sensors: DataFrame, derived: DataFrame) -> DataFrame:
    """Daily share of lake readings above the registered speed limit, per registered road."""
    reg = sensors.select("sensor_id", F.col("road_id").alias("_road"), "speed_limit")
    d = (derived.filter(F.col("date").isNotNull() & F.col("average_speed").isNotNull())
         .select("sensor_id", "date", "average_speed").join(reg, "sensor_id")
         .filter(F.col("speed_limit").isNotNull()))
    over = F.col("average_speed") > F.col("speed_limit")
    g = d.groupBy(F.col("_road").alias("road_id"), "date").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(over).alias("over_limit"),
        F.max("average_speed").alias("max_speed"))
    return g.select("road_id", "date", "readings", "over_limit",
                    pct(F.col("over_limit"), F.col("readings")).alias("over_share"), "max_speed")


def sensor_daily_coverage(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC event day: valid readings, hours covered, first and last event."""
    r = readings.filter(F.col("event_instant").isNotNull())
    g = r.groupBy("sensor_id", timefmt.metric_date(F.col("event_instant")).alias("date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.size(F.collect_set(F.hour("event_instant"))).alias("hours_covered"),
        F.min("event_instant").alias("first_event"), F.max("event_instant").alias("last_event"))
    return g.select("sensor_id", "date", "readings", F.col("hours_covered").cast("int"), "first_event", "last_event")
