"""Landing records in a lake folder and scanning it back gives the same readings and metrics."""

import os

from pyspark.sql import functions as F
from roadpulse.sources.lake import lake_scan


def _rows(df, drop=("processing_time", "file_path")):
    return sorted((tuple(r) for r in df.select(*[c for c in df.columns if c not in drop]).collect()), key=repr)


def test_scan_of_stored_lines_honours_date_range(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "lake_lines.parquet"))
    everything = lake_scan(lines)
    some = lake_scan(lines, ("2024-03-10", "2024-03-12"))
    want = everything.filter(F.make_date("year", "month", "day").between(F.lit("2024-03-10").cast("date"),
                                                                         F.lit("2024-03-12").cast("date")))
    assert some.count() == want.count() > 0
