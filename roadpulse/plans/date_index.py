"""An index from each metric date to the lake files that hold its readings.

Readings can lie in any directory: late, stored under a wrong day, or written by an older writer. With the index, a
refresh reads the files of the dates it recomputes and no others. Bringing it up to date reads only files that are
new or were rewritten.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators import classify as C
from roadpulse.sources.lake import lake_scan
from roadpulse.workspace import stage

_LISTING = ["file_path", "size_bytes", "modified_at"]


@dataclass
class DateIndex:
    """``dates``: date (NULL for readings without one), file_path, readings, modified_at; ``files``: the listing it covers."""

    dates: DataFrame
    files: DataFrame


def files_by_date(lines: DataFrame, files: DataFrame, reporting_zone: str = "UTC") -> DataFrame:
    """The number of readings of each metric date in each file; modified_at is NULL for files that aren't listed."""
    counted = C.derive_time(lake_scan(lines), reporting_zone).groupBy("date", "file_path").agg(F.count(F.lit(1)).alias("readings"))
    return counted.join(files.select("file_path", "modified_at"), "file_path", "left").select("date", "file_path", "readings", "modified_at")


def build(lines: DataFrame, files: DataFrame, reporting_zone: str = "UTC") -> DateIndex:
    return DateIndex(stage(files_by_date(lines, files, reporting_zone), "date_index"), stage(files.select(_LISTING), "date_index"))


def update(index: DateIndex, lines: DataFrame, files: DataFrame, reporting_zone: str = "UTC") -> DateIndex:
    """The index of the lake as it is now.

    Files whose listed size and time are unchanged keep their entries. Files that left the lake lose theirs, and all
    others, unlisted ones included, are read.
    """
    unchanged = stage(files.select(_LISTING).join(index.files, _LISTING, "left_semi").select("file_path"), "date_index")
    fresh = files_by_date(lines.join(unchanged, "file_path", "left_anti"), files, reporting_zone)
    return DateIndex(stage(index.dates.join(unchanged, "file_path", "left_semi").select(*index.dates.columns).unionByName(fresh), "date_index"),
                     stage(files.select(_LISTING), "date_index"))


def lines_of_dates(lines: DataFrame, index: DateIndex, dates: DataFrame) -> DataFrame:
    """All lines of the files that hold readings of the given dates (no NULL), wherever they lie."""
    return lines.join(index.dates.join(dates, "date", "left_semi").select("file_path").distinct(), "file_path", "left_semi")
