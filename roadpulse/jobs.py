"""Runnable jobs: each takes a SparkSession and the folder holding the stored tables.

These wire sources to operators; all logic lives in ``roadpulse.operators``,
``roadpulse.plans`` and ``roadpulse.streaming``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import analytics as A
from roadpulse.operators import classify as C
from roadpulse.operators import ingest as I
from roadpulse.operators import lakeops as K
from roadpulse.operators import metrics as M
from roadpulse.operators import offsets as O
from roadpulse.operators import quality as Q
from roadpulse.operators import registry as R
from roadpulse.operators import typical as Y
from roadpulse.functions.paths import directory
from roadpulse.plans import date_index, lake_maintenance, metrics_run
from roadpulse.plans import lake_rehome as lake_moves
from roadpulse.plans.working_lake import WorkingLake
from roadpulse.sources import lake as L
from roadpulse.sources import tables as T
from roadpulse.sources.topic import publish_text
from roadpulse.workspace import new_run_dir, stage


# --- topic records -------------------------------------------------------

def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record: whether it decodes as one UTF-8 JSON object, and its text."""
    return I.decode_messages(T.sensor_messages(spark, root))


def coerce_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded records projected onto the ten wire fields with the strict coercions."""
    return I.coerce_readings(T.sensor_messages(spark, root))


def validate_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record judged by the strict rule set, with the first failed rule."""
    return I.validate_strict(T.sensor_messages(spark, root))


def validate_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record judged by the lake writer's lenient rule set, with the first failed rule."""
    return I.validate_lake(T.sensor_messages(spark, root))


def enrich_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Strictly valid readings with ingestion time and the written year, month, day and hour."""
    return I.enrich_calendar(T.sensor_messages(spark, root))


def partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lake directory (year, month, day, zone) of every lake-valid record."""
    return I.partition_keys(T.sensor_messages(spark, root))


def split_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot land, as reject records with original data, error and arrival time."""
    return I.split_rejects(T.sensor_messages(spark, root))


def dedupe_readings(spark: SparkSession, root: str) -> DataFrame:
    """One routed record per lake directory, sensor and sensor timestamp; the latest arrival wins."""
    return I.dedupe_readings(T.sensor_messages(spark, root))


def wire_publish(spark: SparkSession, root: str) -> DataFrame:
    """Encode strictly valid readings as wire messages and publish them to a text sink."""
    out = new_run_dir(spark, "wire_publish")
    I.wire_publish(T.sensor_messages(spark, root)).write.parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    publish_text(messages, f"{out}/topic")
    return messages


# --- lake readings and metrics ----------------------------------------

def lake_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings from the stored lake lines, with directory keys from the path."""
    return L.lake_scan(T.lake_lines(spark, root))


def derive_time(spark: SparkSession, root: str) -> DataFrame:
    """Lake readings with event instant, metric date and hour of day (UTC reporting zone)."""
    return C.derive_time(L.lake_scan(T.lake_lines(spark, root)))


def classified(spark: SparkSession, root: str) -> DataFrame:
    """Lake readings with event time and congestion level."""
    return C.classify(L.lake_scan(T.lake_lines(spark, root)))


def congestion_level(spark: SparkSession, root: str) -> DataFrame:
    """Lake readings classified LOW, MEDIUM, HIGH or CRITICAL."""
    return classified(spark, root)


def congested_readings(spark: SparkSession, root: str) -> DataFrame:
    """Lake readings whose level is HIGH or CRITICAL."""
    return C.congested_readings(classified(spark, root))


def congestion_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert record per congested lake reading."""
    return C.congestion_alerts(classified(spark, root))


def _cube(spark: SparkSession, root: str) -> DataFrame:
    return M.traffic_cube(classified(spark, root))


def zone_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily means, totals and congestion rate per zone."""
    return M.zone_metrics(_cube(spark, root))


def road_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Daily means, congested count and percentage per road."""
    return M.road_metrics(_cube(spark, root))


def hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means per zone and date, labelled with the time-of-day period."""
    return M.hourly_metrics(_cube(spark, root))


def congestion_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Daily congested-reading means per road, graded by severity."""
    return M.congestion_hotspots(_cube(spark, root))


def road_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period summary per road."""
    return M.road_summary(_cube(spark, root))


def road_summary_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Weekly summary per road."""
    return M.road_summary_by_week(_cube(spark, root))


def zone_metrics_by_reporting_zone(spark: SparkSession, root: str, reporting_zone: str = "America/Los_Angeles") -> DataFrame:
    """Zone metrics per day and hour, with dates and hours in a reporting time zone."""
    readings = L.lake_scan(T.lake_lines(spark, root))
    return M.zone_metrics_by_grain(M.traffic_cube(C.classify(readings, reporting_zone)))


def zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period summary per zone, missing values defaulted before classifying."""
    return M.zone_summary(derive_time(spark, root))


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings, distinct zones and roads: counted from the traffic cube, whose keys keep every value."""
    return metrics_run.cube_report(_cube(spark, root), f"{root.rstrip('/')}/lake_lines.parquet", "",
                                   F.current_timestamp())


def zone_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first zone metric rows by date, then zone."""
    return M.zone_preview(zone_metrics(spark, root))


def extreme_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """The EXTRÊME hotspots with the highest mean occupancy."""
    return M.extreme_hotspots(congestion_hotspots(spark, root))


def metrics_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per date, whether the four metric tables agree on reading and congested totals."""
    cube = stage(_cube(spark, root), "metrics_consistency")
    t = F.current_timestamp()
    return M.metrics_consistency(M.zone_metrics(cube, t), M.road_metrics(cube, t),
                                 M.hourly_metrics(cube, t), M.congestion_hotspots(cube, t))


def daily_road_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Top roads per day by congestion percentage."""
    return M.daily_road_ranking(road_metrics(spark, root))


def zone_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each zone's readings, vehicles and congestion rate."""
    return M.zone_daily_trend(zone_metrics(spark, root))


def recurring_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Roads that are hotspots on many days, with severity counts."""
    return M.recurring_hotspots(congestion_hotspots(spark, root))


# --- ingest quality and topic reports --------------------------------------

def ingest_quality(spark: SparkSession, root: str) -> DataFrame:
    """Processed, valid and invalid records under the strict rules."""
    return Q.ingest_quality(T.sensor_messages(spark, root))


def ingest_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records per second between first and last arrival, per partition and overall."""
    return Q.ingest_throughput(T.sensor_messages(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per rule set and first failed rule, with their share."""
    return Q.reject_reason_counts(T.sensor_messages(spark, root))


def validator_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Records the strict and lenient rule sets judge differently."""
    return Q.validator_disagreement(T.sensor_messages(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: how late lake-valid records arrive, and how many arrive early."""
    return Q.late_arrivals(T.sensor_messages(spark, root))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Values sent byte-identically by two or more records."""
    return Q.duplicate_payloads(T.sensor_messages(spark, root))


def clock_skew_by_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: gap between its epoch-ms timestamp and its event time."""
    return Q.clock_skew_by_sensor(T.sensor_messages(spark, root))


def chatty_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Senders with an outsized share of all topic records."""
    return Q.chatty_sensors(T.sensor_messages(spark, root))


def heavy_hitter_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Senders producing at least 1 percent of all topic records."""
    return Q.heavy_hitter_sensors(T.sensor_messages(spark, root))


def write_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: records received, landed and failed, and directories touched."""
    return Q.write_audit(T.sensor_messages(spark, root))


def measure_quality_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of missing identifiers and measures, unknown road types, out-of-range values."""
    return Q.measure_quality_by_date(derive_time(spark, root))


# --- offsets and commits ---------------------------------------------------

def resume_from_commits(spark: SparkSession, root: str) -> DataFrame:
    """Records the lake-lander group must still read after a stop."""
    return O.resume_from_commits(T.sensor_messages(spark, root), T.offset_commits(spark, root))


def topic_start_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The lake-lander group's positions as starting offsets for a topic reader."""
    return O.topic_start_offsets(T.sensor_messages(spark, root), T.offset_commits(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Each group's position, partition end and records left to read."""
    return O.consumer_lag(T.sensor_messages(spark, root), T.offset_commits(spark, root))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets inside each partition's stored range."""
    return O.offset_gaps(T.sensor_messages(spark, root))


def commit_rewinds(spark: SparkSession, root: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return O.commit_rewinds(T.offset_commits(spark, root))


# --- lake housekeeping -----------------------------------------------------

def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per lake directory: files, empty files, bytes and latest write."""
    return K.lake_inventory(T.lake_files(spark, root))


def lake_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines stored two or more times in one directory."""
    return K.lake_duplicate_lines(T.lake_lines(spark, root))


def corrupt_lake_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine report of lines that are not JSON objects."""
    return K.corrupt_lake_lines(T.lake_lines(spark, root))


def date_directory_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose metric date differs from their day directory."""
    return K.date_directory_mismatch(derive_time(spark, root))


def zone_directory_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose payload zone does not lead to their zone directory."""
    return K.zone_directory_mismatch(lake_scan(spark, root))


def compaction_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Directories crowded with small files."""
    return K.compaction_candidates(T.lake_files(spark, root))


def late_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Files written more than an hour after the end of their day directory."""
    return K.late_lake_files(T.lake_files(spark, root), T.lake_lines(spark, root))


def lake_listing_check(spark: SparkSession, root: str) -> DataFrame:
    """Every file's listed size against the bytes of its stored lines."""
    return K.lake_listing_check(T.lake_files(spark, root), T.lake_lines(spark, root))


def lake_topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per directory: records the topic routed there against readings the lake holds."""
    routed = I.partition_keys(T.sensor_messages(spark, root)).filter(F.col("routed"))
    return K.lake_topic_reconciliation(routed, lake_scan(spark, root))


# --- registry checks -------------------------------------------------------

def _valid(spark: SparkSession, root: str) -> DataFrame:
    return Q.strict_readings(T.sensor_messages(spark, root))


def sensor_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Every registered sensor's valid reading count, last event and last arrival."""
    return R.sensor_last_seen(T.sensors(spark, root), _valid(spark, root))


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensor days in service without a valid reading."""
    return R.silent_sensors(T.sensors(spark, root), _valid(spark, root))


def unregistered_senders(spark: SparkSession, root: str) -> DataFrame:
    """Sender ids of valid readings missing from the registry."""
    return R.unregistered_senders(T.sensors(spark, root), _valid(spark, root))


def registry_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reported road, road type, zone or lane that differ from the registry."""
    return R.registry_mismatch(T.sensors(spark, root), _valid(spark, root))


def out_of_service_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings sent before installation or after retirement."""
    return R.out_of_service_readings(T.sensors(spark, root), _valid(spark, root))


def speed_limit_excess(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of lake readings above the registered speed limit, per road."""
    return R.speed_limit_excess(T.sensors(spark, root), derive_time(spark, root))


def sensor_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day: valid readings and hours covered."""
    return R.sensor_daily_coverage(_valid(spark, root))


def stuck_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least 20 consecutive readings repeating the same measures."""
    return A.stuck_sensors(_valid(spark, root))


# --- analytics ---------------------------------------------------------------

def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical day per zone, weekdays and weekends apart."""
    return A.hourly_profile(_cube(spark, root))


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, date and time-of-day period: readings, speed, vehicles and congestion rate."""
    return A.period_comparison(_cube(spark, root))


def road_type_level_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Readings per road type and congestion level."""
    return A.road_type_level_matrix(classified(spark, root))


def speed_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 85th-percentile speed per road and day."""
    return A.speed_percentiles(derive_time(spark, root))


def approx_sensors_per_zone_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based count of distinct sensors per zone and day."""
    return A.approx_sensors_per_zone_day(derive_time(spark, root))


def approx_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Run report with sketch-based distinct zones, roads and sensors."""
    return A.approx_run_report(lake_scan(spark, root))


def lane_share(spark: SparkSession, root: str) -> DataFrame:
    """Daily split of each road's vehicles across its lanes."""
    return A.lane_share(derive_time(spark, root))


def zone_peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and day, the hour with the most vehicles."""
    return A.zone_peak_hour(derive_time(spark, root))


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of congested instants per sensor with no gap over 15 minutes."""
    return A.congestion_episodes(classified(spark, root))


def incident_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a road was at most half as fast as usual at that time."""
    return Y.incident_hours(stage(_cube(spark, root), "incident_hours"))


FORECAST_CUTOFF = dt.date(2024, 3, 25)


def occupancy_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's hourly occupancy in the week from the cutoff on, predicted from earlier readings, next to what was measured."""
    return Y.occupancy_forecast(stage(_cube(spark, root), "occupancy_forecast"), FORECAST_CUTOFF)


# --- metric runs that write tables ----------------------------------------

def metrics_full_run(spark: SparkSession, root: str) -> DataFrame:
    """Full run over the stored lake lines into a fresh output folder under the shared root."""
    out = f"{new_run_dir(spark, 'metrics_output')}"
    lines_path = f"{root.rstrip('/')}/lake_lines.parquet"
    return metrics_run.metrics_full_run(spark, T.lake_lines(spark, root), lines_path, out)


REFRESH_CUTOFF = "2024-03-18T00:00:00+00:00"


def metrics_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the tables as of the cutoff, then refresh the dates touched by files written after it."""
    cutoff = dt.datetime.fromisoformat(REFRESH_CUTOFF)
    out = new_run_dir(spark, "metrics_output")
    lines, files = T.lake_lines(spark, root), T.lake_files(spark, root)
    new_files = files.filter(F.col("modified_at") > F.lit(cutoff).cast("timestamp")).select("file_path")
    before = lines.join(new_files, "file_path", "left_anti")
    metrics_run.metrics_full_run(spark, before, "lake_lines", out)
    index = date_index.build(before, files.join(new_files, "file_path", "left_anti"))
    return metrics_run.metrics_refresh(spark, lines, files, out, cutoff, input_path=f"{root.rstrip('/')}/lake_lines.parquet",
                                       index=date_index.update(index, lines, files))


def lake_date_index(spark: SparkSession, root: str) -> DataFrame:
    """The lake files that hold each metric date's readings, with their number."""
    return date_index.build(T.lake_lines(spark, root), T.lake_files(spark, root)).dates


# --- lake maintenance ------------------------------------------------------

def lake_dedupe_merge(spark: SparkSession, root: str) -> DataFrame:
    """Lay the stored lines out as a lake and merge it: one line per sensor and sensor timestamp stays in each directory."""
    lines, files = T.lake_lines(spark, root), T.lake_files(spark, root)
    decoded = stage(L.decode_lines(lines).select("file_path", "line", "_is_object"), "lake_dedupe_merge")
    stage(decoded.filter("not _is_object").select("file_path", "line"), "lake_dedupe_merge")
    objects = decoded.filter("_is_object").select("file_path", "line")
    lake = WorkingLake(spark, "lake_dedupe_merge")
    lake.lay_out(objects)
    survivors = stage(lake_maintenance.lake_dedupe_merge(objects, files), "lake_dedupe_merge")
    lake_maintenance.merge_lake(lake, objects, survivors)
    return survivors


def lake_scan_dir(spark: SparkSession, root: str, first: str = "2024-03-11", last: str = "2024-03-17") -> DataFrame:
    """Lay the stored lines out as a lake folder and scan the directories of some days, checked against the stored lines."""
    work, lines = new_run_dir(spark, "lake_scan_dir"), T.lake_lines(spark, root)
    stage(L.write_lake_files(lines, f"{work}/lake"), "lake_scan_dir")
    read = L.read_lake_days(spark, f"{work}/lake", first, last)
    wrong = L.differing_files(read, L.lines_of_days(lines, first, last)).take(5)
    if wrong:
        raise ValueError(f"lake files differ from the stored lines: {[r.file_path for r in wrong]}")
    stage(L.quarantine(read), "lake_scan_dir")
    return L.lake_scan(read)


def lake_rehome(spark: SparkSession, root: str) -> DataFrame:
    """Lay the stored lines out as a lake and move misplaced ones to the directory their payload leads to."""
    lines = T.lake_lines(spark, root)
    lake = WorkingLake(spark, "lake_rehome")
    lake.replace(lines.select(directory(F.col("file_path")).alias("dir"), "line"))
    return lake_moves.rehome(lake, lines)


def lake_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Lay the stored lines out as a lake and replace its many small files by few; returns the report per directory."""
    lines, lake = T.lake_lines(spark, root), WorkingLake(spark, "lake_compaction")
    lake.lay_out(lines)
    return stage(lake_maintenance.compact_lake(lake, lines, T.lake_files(spark, root)), "lake_compaction")


def lake_catchup_from_commits(spark: SparkSession, root: str) -> DataFrame:
    """Land the lake-lander group's backlog in a fresh lake and record its new positions."""
    work = new_run_dir(spark, "lake_catchup")
    commits = T.offset_commits(spark, root)
    backlog = lake_maintenance.backlog_for(T.sensor_messages(spark, root), commits, "lake-lander")
    return lake_maintenance.catch_up(spark, backlog, f"{work}/lake", f"{work}/ledger", commits,
                                     f"{work}/commits", "lake-lander", f"{work}/cp")
