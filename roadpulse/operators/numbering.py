"""Consecutive numbers for the rows of a table, without bringing them all into one task."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_rows(df: DataFrame, path: str, name: str) -> DataFrame:
    """Number rows from 0 in the column ``name``; written to ``path``, so that the numbers stay.

    The order is that of the tasks and of the rows in them. Each task counts its own rows; the counts of
    all tasks are put one after the other.
    """
    spark = df.sparkSession
    df.withColumn("_at", F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path).withColumn("_task", F.shiftright("_at", 33))
    counts = sorted((r["_task"], r["n"]) for r in written.groupBy("_task").agg(F.count(F.lit(1)).alias("n")).collect())
    ends = itertools.accumulate(n for _, n in counts)
    starts = spark.createDataFrame([(task, end - n) for (task, n), end in zip(counts, ends)], "_task long, _start long")
    place = F.col("_at") - F.shiftleft("_task", 33)
    return written.join(F.broadcast(starts), "_task").withColumn(name, F.col("_start") + place).drop("_task", "_at", "_start")
