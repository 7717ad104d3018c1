"""Metric runs: rebuild all metric tables from the lake, or refresh only touched dates.

A full run scans the lake once. Readings are classified and reduced to the
traffic cube (exact sums and counts per zone, road, date and hour), which is
written once and rolled up into the four daily tables and the run report.

A refresh finds the event dates that received lake files after a cutoff,
recomputes exactly those dates from the whole lake (so a row of any lateness is
counted) and overwrites only those date partitions of the four tables.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import classify as C
from roadpulse.operators import metrics as M
from roadpulse.plans import date_index
from roadpulse.plans.date_index import DateIndex
from roadpulse.sources.lake import lake_scan, scan_with_quarantine
from roadpulse.workspace import new_run_dir, stage

METRIC_TABLES = ("zone_metrics", "road_metrics", "hourly_metrics", "congestion_hotspots")

_BUILDERS = {
    "zone_metrics": (M.zone_metrics, M.ZONE_METRICS_COLUMNS),
    "road_metrics": (M.road_metrics, M.ROAD_METRICS_COLUMNS),
    "hourly_metrics": (M.hourly_metrics, M.HOURLY_METRICS_COLUMNS),
    "congestion_hotspots": (M.congestion_hotspots, M.HOTSPOT_COLUMNS),
}


def _clock_literal(run_time: dt.datetime | None) -> Column:
    t = run_time or dt.datetime.now(dt.timezone.utc)
    return F.lit(t).cast("timestamp")


def _write_cube(spark: SparkSession, classified: DataFrame, job: str, extra_keys: tuple = ()) -> DataFrame:
    """Aggregate readings to the cube, store it once under the shared root and read it back."""
    path = f"{new_run_dir(spark, job)}/cube"
    M.traffic_cube(classified, extra_keys).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def cube_report(cube: DataFrame, input_path: str, output_path: str, clock: Column) -> DataFrame:
    """Run report from the cube: its keys keep every zone and road value, NULL included."""
    agg = cube.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("records_processed"),
                   F.coalesce(M.distinct_with_null("zone"), F.lit(0)).cast("long").alias("zones_count"),
                   F.coalesce(M.distinct_with_null("road_id"), F.lit(0)).cast("long").alias("roads_count"))
    return agg.select(clock.alias("processing_time"), F.lit(input_path).alias("input_path"),
                      F.lit(output_path).alias("output_path"), "records_processed", "zones_count", "roads_count",
                      F.lit(len(METRIC_TABLES)).cast("int").alias("metrics_generated"))


def metrics_full_run(spark: SparkSession, lines: DataFrame, input_path: str, output_path: str,
                     run_time: dt.datetime | None = None, reporting_zone: str = "UTC") -> DataFrame:
    """Rebuild the four metric tables and the run report; returns the report.

    Tables are replaced as a whole (a rerun never appends copies). Lines that
    are not JSON objects are written to ``<output>/quarantine``. An empty lake
    writes nothing and reports 0 readings.
    """
    out = output_path.rstrip("/")
    clock = _clock_literal(run_time)
    # One pass over the lake: readings and not-object lines aggregate together; the quarantined
    # lines are the cube rows keyed by _bad_file/_bad_line (n = how often each is stored).
    scanned = C.classify(scan_with_quarantine(lines), reporting_zone)
    both = _write_cube(spark, scanned, "metrics_full_run", ("_bad_file", "_bad_line"))
    cube = both.filter(F.col("_bad_file").isNull()).drop("_bad_file", "_bad_line")
    bad = both.filter(F.col("_bad_file").isNotNull()).select(
        F.col("_bad_file").alias("file_path"), F.col("_bad_line").alias("line"), F.col("n").alias("copies"))
    report_row = cube_report(cube, input_path, output_path, clock).first()
    report = spark.createDataFrame([report_row], _REPORT_SCHEMA)
    if report_row["records_processed"] == 0:
        if not bad.isEmpty():
            bad.write.mode("overwrite").parquet(f"{out}/quarantine")
        return report
    writes = [lambda: bad.write.mode("overwrite").parquet(f"{out}/quarantine"),
              lambda: report.write.mode("overwrite").json(f"{out}/reports")]
    writes += [_table_writer(build(cube, clock), f"{out}/{name}") for name, (build, _) in _BUILDERS.items()]
    _run_together(writes)
    return report


_REPORT_SCHEMA = ("processing_time timestamp, input_path string, output_path string, records_processed bigint, "
                  "zones_count bigint, roads_count bigint, metrics_generated int")


def _table_writer(table: DataFrame, path: str, dynamic: bool = False):
    """A write of one metric table: one file per date partition, replacing the table (or its dates)."""
    def write() -> None:
        w = (table.repartition("date").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic" if dynamic else "static"))
        w.partitionBy("date").parquet(path)
    return write


def _run_together(writes) -> None:
    """Run independent writes as concurrent Spark jobs; the tables are small and share one cube."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(w) for w in writes]:
            f.result()


def read_metric_table(spark: SparkSession, output_path: str, name: str) -> DataFrame:
    """A metric table written by a run, with its columns in order and ``date`` kept as text."""
    cols = _BUILDERS[name][1]
    path = f"{output_path.rstrip('/')}/{name}"
    df = spark.read.option("basePath", path).parquet(path)
    # Partition discovery would type 'yyyy-MM-dd' as a date; the tables keep it as text.
    return df.withColumn("date", F.col("date").cast("string")).select(*cols)


def touched_dates(index: DateIndex, cutoff: dt.datetime) -> DataFrame:
    """Distinct metric dates of readings stored in files written after ``cutoff``; readings without a date touch none."""
    new = (F.col("modified_at") > F.lit(cutoff).cast("timestamp")) & F.col("date").isNotNull()
    return index.dates.filter(new).select("date").distinct()


def metrics_refresh(spark: SparkSession, lines: DataFrame, files: DataFrame, output_path: str,
                    cutoff: dt.datetime, run_time: dt.datetime | None = None,
                    reporting_zone: str = "UTC", input_path: str = "lake_lines", index: DateIndex | None = None) -> DataFrame:
    """Recompute and overwrite the touched dates of the four tables; returns the refreshed zone rows.

    ``index`` is the lake's current date index; without one it is built from all lines. Only files that
    hold readings of touched dates are parsed again, in whichever directory they lie.

    Only partitions of touched dates are replaced (dynamic partition
    overwrite); every other date keeps its rows. Re-running with the same
    cutoff rewrites the same rows.
    """
    out = output_path.rstrip("/")
    clock = _clock_literal(run_time)
    index = index or date_index.build(lines, files, reporting_zone)
    dates = stage(touched_dates(index, cutoff), "metrics_refresh")
    readings = C.classify(lake_scan(date_index.lines_of_dates(lines, index, dates)), reporting_zone).join(dates, "date", "left_semi")
    cube = _write_cube(spark, readings, "metrics_refresh")
    _run_together([_table_writer(build(cube, clock), f"{out}/{name}", dynamic=True)
                   for name, (build, _) in _BUILDERS.items()])
    zone = read_metric_table(spark, out, "zone_metrics")
    road = read_metric_table(spark, out, "road_metrics")
    totals = zone.agg(F.coalesce(F.sum("total_measurements"), F.lit(0)).cast("long").alias("records_processed"),
                      F.coalesce(M.distinct_with_null("zone"), F.lit(0)).cast("long").alias("zones_count"))
    roads = road.agg(F.coalesce(M.distinct_with_null("road_id"), F.lit(0)).cast("long").alias("roads_count"))
    # Both sides are single-row global aggregates.
    report = totals.withColumn("_one", F.lit(1)).join(roads.withColumn("_one", F.lit(1)), "_one").select(
        clock.alias("processing_time"), F.lit(input_path).alias("input_path"), F.lit(out).alias("output_path"),
        "records_processed", "zones_count", "roads_count", F.lit(len(METRIC_TABLES)).cast("int").alias("metrics_generated"))
    report.write.mode("overwrite").json(f"{out}/reports")
    return zone.join(dates, "date", "left_semi").select(*M.ZONE_METRICS_COLUMNS)
