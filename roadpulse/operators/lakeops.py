"""Lake housekeeping reports over the file listing and the stored lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import clock
from roadpulse.functions.numeric import r2
from roadpulse.functions.paths import directory, path_part, zone_directory
from roadpulse.sources.lake import quarantine


def lake_inventory(files: DataFrame) -> DataFrame:
    """Per directory: files, empty files, bytes and latest write."""
    d = files.withColumn("dir", directory(F.col("file_path")))
    g = d.groupBy("dir").agg(
        F.first("file_path").alias("_any"),
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("size_bytes") == 0).alias("empty_files"),
        F.sum("size_bytes").alias("bytes"), F.max("modified_at").alias("last_modified"))
    p = F.col("_any")
    return g.select("dir", path_part(p, "year").try_cast("int").alias("year"),
                    path_part(p, "month").try_cast("int").alias("month"),
                    path_part(p, "day").try_cast("int").alias("day"),
                    path_part(p, "zone").alias("zone_dir"),
                    "files", "empty_files", "bytes", "last_modified")


def lake_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines stored two or more times in the same directory.

    Candidates are found on (directory, 64-bit hash of the line) so that only
    lines whose hash repeats are shuffled with their text.
    """
    d = lines.withColumn("dir", directory(F.col("file_path"))).withColumn("_h", F.xxhash64("line"))
    repeated = d.groupBy("dir", "_h").count().filter(F.col("count") >= 2).select("dir", "_h")
    d = d.join(repeated, ["dir", "_h"], "left_semi")
    per_file = d.groupBy("dir", "line", "file_path").agg(F.count(F.lit(1)).alias("_n"))
    g = per_file.groupBy("dir", "line").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"),
        F.min("file_path").alias("first_file"), F.max("file_path").alias("last_file"))
    return g.filter(F.col("copies") >= 2)


def corrupt_lake_lines(lines: DataFrame) -> DataFrame:
    """Quarantine report: lines that are not one JSON object, with how often each is stored."""
    return quarantine(lines).groupBy("file_path", "line").agg(F.count(F.lit(1)).alias("copies"))


def date_directory_mismatch(derived: DataFrame) -> DataFrame:
    """Readings whose metric date differs from (or is missing for) their day directory."""
    have = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    dir_date = F.when(have, F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day")))
    d = derived.select(dir_date.alias("dir_date"), "date")
    d = d.filter(F.col("date").isNull() | ~F.col("date").eqNullSafe(F.col("dir_date")))
    return d.groupBy("dir_date", "date").agg(F.count(F.lit(1)).alias("readings"))


def zone_directory_mismatch(scan: DataFrame) -> DataFrame:
    """Readings whose payload zone does not lead to their zone directory."""
    expected = F.when(F.col("zone").isNull(), F.lit("unknown")).otherwise(zone_directory(F.col("zone")))
    d = scan.filter(~expected.eqNullSafe(F.col("zone_dir")))
    return d.groupBy("zone_dir", "zone").agg(F.count(F.lit(1)).alias("readings"))


def compaction_candidates(files: DataFrame, small_bytes: int = 1_048_576, min_files: int = 10) -> DataFrame:
    """Directories holding at least ``min_files`` files smaller than ``small_bytes``."""
    g = files.groupBy(directory(F.col("file_path")).alias("dir")).agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("size_bytes") < small_bytes).alias("small_files"),
        F.sum("size_bytes").alias("bytes"))
    mean = r2(F.try_divide(F.col("bytes").cast("decimal(20,0)"), F.col("files").cast("decimal(20,0)")))
    return (g.filter(F.col("small_files") >= min_files)
            .select("dir", "files", "small_files", "bytes", mean.alias("mean_file_bytes")))


def _dir_date(path):
    y, m, d = (path_part(path, k) for k in ("year", "month", "day"))
    return F.format_string("%s-%s-%s", y, m, d).try_cast("date")


def late_lake_files(files: DataFrame, lines: DataFrame, grace_seconds: int = 3600) -> DataFrame:
    """Files written more than ``grace_seconds`` after the UTC end of their day directory."""
    dd = _dir_date(F.col("file_path"))
    f = files.withColumn("_dd", dd).filter(F.col("_dd").isNotNull())
    end_us = (F.unix_date(F.col("_dd")).cast("long") + 1) * clock.DAY_US
    delay_us = clock.instant_micros(F.col("modified_at")) - end_us
    late = f.filter(delay_us > grace_seconds * 1_000_000).select(
        "file_path", F.col("_dd").cast("string").alias("dir_date"), "modified_at",
        r2(delay_us.cast("decimal(20,0)") / F.lit(3_600_000_000)).alias("delay_hours"))
    counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return (late.join(counts, "file_path", "left")
            .select("file_path", "dir_date", "modified_at", "delay_hours",
                    F.coalesce(F.col("lines"), F.lit(0)).alias("lines")))


def lake_listing_check(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every file's listed size against the bytes of its stored lines (joined by newlines)."""
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum(F.octet_length("line")).alias("_b"))
    listed = files.select("file_path", "size_bytes", F.lit(True).alias("listed"))
    j = listed.join(per_file, "file_path", "full")
    n = F.coalesce(F.col("lines"), F.lit(0))
    line_bytes = F.when(n > 0, F.col("_b") + n - 1).otherwise(F.lit(0)).cast("long")
    is_listed = F.coalesce(F.col("listed"), F.lit(False))
    return j.select("file_path", is_listed.alias("listed"), "size_bytes", n.alias("lines"),
                    line_bytes.alias("line_bytes"),
                    (is_listed & F.coalesce(F.col("size_bytes") == line_bytes, F.lit(False))).alias("consistent"))


def lake_topic_reconciliation(routed: DataFrame, scan: DataFrame) -> DataFrame:
    """Per lake directory: records the topic routed there against the readings the lake holds."""
    keys = ["year", "month", "day", "zone_dir"]
    topic = routed.groupBy(*keys).agg(F.count(F.lit(1)).alias("topic_records"))
    def padded(c, width):
        return F.when(F.col(c).isNotNull(), F.format_string(f"%0{width}d", F.col(c))).alias(c)
    lake = scan.select(padded("year", 4), padded("month", 2), padded("day", 2), "zone_dir")
    lake = lake.groupBy(*keys).agg(F.count(F.lit(1)).alias("lake_readings"))
    cond = None
    for k in keys:
        c = topic[k].eqNullSafe(lake[k])
        cond = c if cond is None else cond & c
    j = topic.join(lake, cond, "full")
    out = j.select(*[F.coalesce(topic[k], lake[k]).alias(k) for k in keys],
                   F.coalesce(F.col("topic_records"), F.lit(0)).alias("topic_records"),
                   F.coalesce(F.col("lake_readings"), F.lit(0)).alias("lake_readings"))
    return out.withColumn("difference", F.col("lake_readings") - F.col("topic_records"))
