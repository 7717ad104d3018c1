"""Physical plans stay in the JVM: no Python evaluation anywhere in the report jobs."""

import os
import re

import pytest

from roadpulse import jobs
from roadpulse.operators import ingest, quality
from roadpulse.sources.topic import TOPIC_SCHEMA

JOBS = ["zone_metrics", "road_metrics", "hourly_metrics", "congestion_hotspots", "validate_strict",
        "validate_lake", "dedupe_readings", "late_arrivals", "lake_scan", "registry_mismatch",
        "speed_percentiles", "approx_run_report", "reject_reason_counts", "offset_gaps"]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.ingest_throughput(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic_partition:int,arrival_time:timestamp>" in plan


def test_shares_of_all_readings_need_no_window(spark, data_dir):
    df = jobs.road_type_level_matrix(spark, os.path.join(data_dir, "sf0.001"))
    assert "Window" not in df._jdf.queryExecution().executedPlan().toString()
    assert abs(sum(r.share for r in df.collect()) - 100) < 1


@pytest.mark.parametrize("judge", [ingest.judge_strict, ingest.enrich_calendar, ingest.judge_lake, ingest.landing_split,
                                   quality.strict_readings, quality.judge_both])
def test_judging_records_is_compiled(spark, capsys, judge):
    """The JVM interprets generated methods of more than 8,000 bytes."""
    judge(spark.createDataFrame([(1, "t", 0, 1, None, None, b"{}")], TOPIC_SCHEMA)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
