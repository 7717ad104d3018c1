"""A lasting record of what each trigger of a stream did.

A running query only remembers its latest triggers. ``ProgressLog`` listens to all of them and appends each one,
with the counters that the query observes, to a table.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

PROGRESS_SCHEMA = ("query_id string, run_id string, query string, batch_id bigint, started_at timestamp, input_rows bigint, "
                   "processed_rows_per_second double, counters map<string,bigint>")


class ProgressLog(StreamingQueryListener):
    """Appends every trigger of the session's streams to the Parquet folder ``path`` while it is in use::

        with ProgressLog(spark, path) as log:
            query = start_landing(...)
            ...
            log.finish([query])

    Triggers are written in groups of ``rows``, and whatever is left when a query ends.
    """

    def __init__(self, spark: SparkSession, path: str, rows: int = 20):
        self.spark, self.path, self.rows = spark, path, rows
        self._waiting: list[tuple] = []
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)
        self._write()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        counters = {f"{name}.{field}": int(value) for name, row in p.observedMetrics.items()
                    for field, value in row.asDict().items() if isinstance(value, int)}
        rate = p.processedRowsPerSecond
        self._waiting.append((str(p.id), str(p.runId), p.name or str(p.id), p.batchId, p.timestamp, p.numInputRows,
                              rate if rate == rate else 0.0, counters))
        if len(self._waiting) >= self.rows:
            self._write()

    def onQueryTerminated(self, event) -> None:
        self._write()
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def _write(self) -> None:
        rows, self._waiting = self._waiting, []
        if rows:
            table = self.spark.createDataFrame(rows, PROGRESS_SCHEMA.replace("started_at timestamp", "started_at string"))
            table.withColumn("started_at", F.col("started_at").cast("timestamp")).coalesce(1).write.mode("append").parquet(self.path)

    def finish(self, queries: Iterable[StreamingQuery], seconds: float = 60) -> None:
        """Wait until the queries have ended and all their triggers are stored."""
        runs = set()
        for query in queries:
            query.awaitTermination()
            runs.add(str(query.runId))
        with self._changed:
            if not self._changed.wait_for(lambda: runs <= self._ended, seconds):
                raise TimeoutError("the end of a stream was not reported")


def throughput(spark: SparkSession, path: str) -> DataFrame:
    """(query, batch_id, input_rows, processed_rows_per_second) of every stored trigger."""
    return (spark.read.schema(PROGRESS_SCHEMA).parquet(path)
            .select("query", "batch_id", "input_rows", "processed_rows_per_second"))


def live_counters(spark: SparkSession, path: str) -> DataFrame:
    """Per query and counter, the sum over all its triggers; a trigger repeated after a restart counts once."""
    once = spark.read.schema(PROGRESS_SCHEMA).parquet(path).groupBy("query_id", "query", "batch_id").agg(F.max_by("counters", "started_at").alias("counters"))
    return once.select("query", F.explode("counters").alias("counter", "n")).groupBy("query", "counter").agg(F.sum("n").alias("total"))
