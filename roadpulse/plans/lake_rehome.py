"""Moving lake lines to the directory that their payload leads to, so that pruned reads find them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.paths import directory
from roadpulse.operators import ingest as I
from roadpulse.plans.working_lake import WorkingLake
from roadpulse.sources.lake import decode_lines
from roadpulse.workspace import stage

#: Where readings lie that name no day or no zone.
UNKNOWN = "_error/unknown_date"


def with_home(lines: DataFrame) -> DataFrame:
    """Lines (file_path, line) with ``dir``, where they lie, and ``home``, where they belong.

    Only the event time and the zone decide; a line that isn't a JSON object is at home where it lies.
    """
    timed = I.with_lake_inputs(decode_lines(lines)).withColumn(
        "lake_reason", F.when(~F.coalesce(F.col("_et").isNotNull() & F.col("_et_ok"), F.lit(False)), F.lit("event_time")))
    routed = I.with_route(timed.drop("year", "month", "day", "zone_dir"))
    leads_to = F.format_string("year=%s/month=%s/day=%s/zone=%s", "year", "month", "day", "zone_dir")
    here = directory(F.col("file_path"))
    return routed.select(here.alias("dir"), F.when(~F.col("_is_object"), here).when(F.col("routed"), leads_to).otherwise(F.lit(UNKNOWN)).alias("home"), "line")


def rehome_report(placed: DataFrame) -> DataFrame:
    """Per directory that holds a line before or after: lines_before, lines_after, moved_in and moved_out."""
    counts = placed.groupBy("dir", "home").agg(F.count(F.lit(1)).alias("n"))
    n, moved = F.col("n"), F.when(F.col("dir") != F.col("home"), F.col("n")).otherwise(0)
    names = ["lines_before", "lines_after", "moved_in", "moved_out"]
    side = lambda where, *values: F.struct(F.col(where).alias("dir"), *(F.lit(v).cast("long").alias(name) for v, name in zip(values, names)))
    return counts.select(F.inline(F.array(side("dir", n, 0, 0, moved), side("home", 0, n, moved, 0)))).groupBy("dir").agg(*(F.sum(name).alias(name) for name in names))


def rehome(lake: WorkingLake, lines: DataFrame) -> DataFrame:
    """Move the lake's misplaced lines home; returns the report per directory.

    Only directories that gain or lose lines are written anew. Their new content is stored completely before
    the old files are replaced.
    """
    placed = stage(with_home(lines), "lake_rehome")
    report = stage(rehome_report(placed), "lake_rehome")
    changed = report.filter((F.col("moved_in") > 0) | (F.col("moved_out") > 0))
    content = placed.select(F.col("home").alias("dir"), "line").join(changed.select("dir"), "dir", "left_semi")
    emptied = [r.dir for r in changed.filter(F.col("lines_after") == 0).collect()]
    lake.replace(stage(content, "lake_rehome"), emptied)
    return report
