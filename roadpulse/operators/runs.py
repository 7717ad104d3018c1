"""Ordered runs per key without funnelling a key through one task.

A hot key (one sensor sending a tenth of all records) must not be sorted in a
single task. Rows are ordered inside (key, time bucket) partitions; the link
from each bucket to the previous non-empty bucket of the same key comes from a
per-bucket summary, which is small (one row per key and bucket).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadpulse.functions import clock

DEFAULT_BUCKET_SECONDS = 3600


def with_previous(df: DataFrame, key: str, ts: str, tiebreak: str, carry: list[str],
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_prev``: struct(ts, tiebreak, *carry) of the previous row of the same key in (ts, tiebreak) order."""
    b = F.floor(clock.ntz_micros(F.col(ts)) / (bucket_seconds * 1_000_000))
    df = df.withColumn("_bkt", b)
    row = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("tb"), *[F.col(c) for c in carry])
    w = Window.partitionBy(key, "_bkt").orderBy(ts, tiebreak)
    df = df.withColumn("_prev_in", F.lag(row).over(w))
    last = df.groupBy(key, "_bkt").agg(F.max(row).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bkt")
    last = last.withColumn("_prev_bucket", F.lag("_last").over(wb)).select(key, "_bkt", "_prev_bucket")
    df = df.join(last, [key, "_bkt"], "left")
    return df.withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))) \
        .drop("_prev_in", "_prev_bucket")


def with_run_start(df: DataFrame, key: str, ts: str, tiebreak: str, is_start: Column) -> DataFrame:
    """Add ``_run``: struct(ts, tiebreak) of the latest row at or before each row where ``is_start`` holds."""
    start = F.when(is_start, F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("tb")))
    df = df.withColumn("_start", start)
    w = Window.partitionBy(key, "_bkt").orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_run_in", F.max("_start").over(w))
    per_bucket = df.groupBy(key, "_bkt").agg(F.max("_start").alias("_bstart"))
    wb = Window.partitionBy(key).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_carry", F.max("_bstart").over(wb)).select(key, "_bkt", "_carry")
    df = df.join(per_bucket, [key, "_bkt"], "left")
    return df.withColumn("_run", F.coalesce(F.col("_run_in"), F.col("_carry"))).drop("_start", "_run_in", "_carry")
