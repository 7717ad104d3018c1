"""What is usual at a time of day, from the traffic cube: likely incidents, and a forecast of occupancy."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.numeric import mean_of, pct, r2


def is_weekend(date: Column) -> Column:
    return F.weekday(date.cast("date")) >= 5


def incident_hours(cube: DataFrame, drop: int = 50, min_days: int = 5) -> DataFrame:
    """Hours in which a road was more than ``drop`` percent slower than usual.

    A road's usual speed in an hour is the median over all weekdays, or all weekend days, if at least
    ``min_days`` of them have one. Speeds are compared in whole hundredths, so nothing is lost to rounding.
    """
    hourly = cube.filter(F.col("road_id").isNotNull() & F.col("date").isNotNull()).groupBy("road_id", "date", "hour_of_day").agg(
        F.sum("c_s").alias("readings"), mean_of(F.sum("s_s"), F.sum("c_s")).alias("speed")).filter(F.col("speed").isNotNull())
    hourly = hourly.withColumn("weekend", is_weekend(F.col("date"))).withColumn("cents", F.round(F.col("speed") * 100).cast("long"))
    usual = hourly.groupBy("road_id", "hour_of_day", "weekend").agg(F.round(F.median("cents")).cast("long").alias("usual"), F.count("*").alias("days"))
    slow = hourly.join(usual.filter(F.col("days") >= min_days), ["road_id", "hour_of_day", "weekend"]).filter(
        F.col("cents") * 100 < F.col("usual") * (100 - drop))
    return slow.select("road_id", "date", "hour_of_day", "readings", "speed", r2(F.col("usual").cast("decimal(20,0)") / 100).alias("usual_speed"),
                       pct(F.col("usual") - F.col("cents"), F.col("usual")).alias("drop_percentage"))


#: How many readings of a finer group weigh as much as the coarser one that it refines.
PRIOR_READINGS = 5


def occupancy_forecast(cube: DataFrame, cutoff: dt.date, days: int = 7) -> DataFrame:
    """Each zone's occupancy in every hour of the ``days`` from ``cutoff`` on: as predicted, and as measured.

    The prediction adds up what is usual in an hour of weekdays or weekends, how the zone differs from that, and how it
    differs in that hour. Differences seen in few readings count less. Only readings dated before the cutoff are used.
    """
    known = cube.filter(F.col("zone").isNotNull() & F.col("date").isNotNull())
    start = F.lit(cutoff).cast("date")
    past = known.filter(F.col("date").cast("date") < start).groupBy("zone", is_weekend(F.col("date")).alias("weekend"), "hour_of_day").agg(
        F.sum("s_o").cast("double").alias("total"), F.sum("c_o").alias("n")).filter(F.col("n") > 0)
    overall = past.agg((F.sum("total") / F.sum("n")).alias("mean"))
    shrunk = lambda rest: rest / (F.sum("n") + PRIOR_READINGS)
    hours = past.join(F.broadcast(overall)).groupBy("weekend", "hour_of_day").agg(
        (F.first("mean") + shrunk(F.sum(F.col("total") - F.col("n") * F.col("mean")))).alias("usual"))
    # An hour without any past reading is taken as the average hour.
    week = cube.sparkSession.range(1).select(F.explode(F.sequence(start, F.date_add(start, days - 1))).alias("day")).select(
        F.date_format("day", "yyyy-MM-dd").alias("date"), is_weekend(F.col("day")).alias("weekend"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    left = F.col("total") - F.col("n") * F.col("usual")
    zones = past.join(hours, ["weekend", "hour_of_day"]).groupBy("zone").agg(shrunk(F.sum(left)).alias("zone_differs"))
    cells = past.join(hours, ["weekend", "hour_of_day"]).join(zones, "zone").select(
        "zone", "weekend", "hour_of_day", ((left - F.col("n") * F.col("zone_differs")) / (F.col("n") + PRIOR_READINGS)).alias("cell_differs"))
    measured = known.groupBy("zone", "date", "hour_of_day").agg(mean_of(F.sum("s_o"), F.sum("c_o")).alias("actual_occupancy"))
    # Both sides are small: a row per zone, and one per hour of the forecast.
    wanted = zones.join(F.broadcast(week.join(F.broadcast(overall)).join(hours, ["weekend", "hour_of_day"], "left")))
    predicted = F.coalesce("usual", "mean") + F.col("zone_differs") + F.coalesce("cell_differs", F.lit(0))
    return (wanted.join(cells, ["zone", "weekend", "hour_of_day"], "left").join(measured, ["zone", "date", "hour_of_day"], "left")
            .select("zone", "date", "hour_of_day", "actual_occupancy", F.round(F.greatest(F.lit(0.0), F.least(F.lit(100.0), predicted)), 2).alias("predicted_occupancy")))
