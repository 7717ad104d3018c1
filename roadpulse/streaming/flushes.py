"""Landing the topic in flushes: a buffer that is emptied by size or by clock, whichever comes first.

Records are judged as they arrive and wait in a buffer. Every full ``size`` of them makes a flush; fewer are flushed
once ``interval`` has passed since the last flush, or at a stop. What doesn't fill a flush waits for the next trigger.

One ledger holds everything: flushed records with their flush, the records still waiting, and the position reached.
Each trigger writes one directory of it in a single step and never writes it again, so a stop at any point neither
loses nor repeats a record. The lake is written from the ledger by an exactly-once file sink.
"""

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators import ingest as I
from roadpulse.operators.numbering import number_rows
from roadpulse.sources.lake import LAKE_PARTITIONS
from roadpulse.workspace import new_run_dir, stage

_RECORD = ("msg_id bigint, routed boolean, year string, month string, day string, zone_dir string, payload string, original_data string, "
           "error string, arrival_time timestamp, topic_partition int, topic_offset bigint")
#: state rows carry the last flush and its time; waiting records have no flush.
LEDGER = f"{_RECORD}, state boolean, flush bigint, flushed_at timestamp, batch_id bigint, stop boolean"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(ledger)


def flushed(spark: SparkSession, ledger: str) -> DataFrame:
    """Every flushed record: msg_id, landed, flush and flushed_at."""
    rows = read_ledger(spark, ledger).filter(F.col("flush").isNotNull() & ~F.col("state"))
    return rows.select("msg_id", F.col("routed").alias("landed"), "flush", "flushed_at")


def rejects(spark: SparkSession, ledger: str) -> DataFrame:
    """The reject store: flushed records that can't land, with original data, error and arrival time."""
    rows = read_ledger(spark, ledger).filter(F.col("flush").isNotNull() & ~F.col("routed"))
    return rows.select("msg_id", "original_data", "error", F.col("arrival_time").alias("timestamp"))


def _after(spark: SparkSession, ledger: str, batch_id: int) -> tuple[int, dt.datetime, DataFrame] | None:
    """The last flush, its time and the records still waiting after a trigger; None if it wrote nothing."""
    try:
        rows = read_ledger(spark, ledger).filter(F.col("batch_id") == batch_id)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None
    states = {r.stop: r for r in rows.filter("state").collect()}
    if not states:
        return None
    last = states.get(True, states[False])  # a stop leaves nothing waiting
    return last.flush, last.flushed_at, rows.filter(F.col("flush").isNull() & ~F.lit(last.stop))


def _write(spark: SparkSession, ledger: str, batch_id: int, stop: bool, records: DataFrame, flush: int, at: dt.datetime) -> None:
    state = spark.createDataFrame([(True, flush, at)], "state boolean, flush bigint, flushed_at timestamp")
    (records.withColumn("state", F.lit(False)).unionByName(state, allowMissingColumns=True)
     .withColumn("batch_id", F.lit(batch_id)).withColumn("stop", F.lit(stop))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "stop").parquet(ledger))


def flush_batch(batch: DataFrame, batch_id: int, ledger: str, size: int, interval: dt.timedelta, started: dt.datetime) -> None:
    """Flush what is due after a trigger's records (judged by ``ingest.landing_split``) have joined the buffer."""
    spark = batch.sparkSession
    if _after(spark, ledger, batch_id) is not None:
        return  # written before an interruption
    flush, last, waiting = _after(spark, ledger, batch_id - 1) or (0, started, batch.limit(0))
    columns = batch.columns
    # Stored first: ordering reads the records twice, and judging them is the costly part.
    pending = stage(batch, "landing_flushes").unionByName(waiting.select(*columns))
    ordered = pending.repartitionByRange("topic_offset", "topic_partition").sortWithinPartitions("topic_offset", "topic_partition")
    numbered = number_rows(ordered, f"{new_run_dir(spark, 'landing_flushes')}/buffer", "place")
    held = numbered.count()
    now = max(dt.datetime.now(dt.timezone.utc), last.astimezone(dt.timezone.utc))
    due = held // size * size
    if due == 0 and now - last.astimezone(dt.timezone.utc) >= interval:
        due = held
    number = F.when(F.col("place") < due, F.floor(F.col("place") / size) + flush + 1)
    records = numbered.select(*columns, number.alias("flush"), F.when(number.isNotNull(), F.lit(now)).alias("flushed_at"))
    _write(spark, ledger, batch_id, False, records, flush - (-due // size), now if due else last)


def start_flushes(records: DataFrame, ledger: str, checkpoint: str, size: int = 100, interval: dt.timedelta = dt.timedelta(seconds=30),
                  trigger: dict | None = None) -> StreamingQuery:
    """Buffer and flush topic records.

    Without a trigger the query runs until it is stopped and looks at the clock every second, also while
    no record arrives.
    """
    judged = I.landing_split(records)
    if trigger is None:
        ticks = records.sparkSession.readStream.format("rate").load().select(F.lit(None).cast("bigint").alias("msg_id"))
        judged = judged.unionByName(ticks, allowMissingColumns=True)
    started = dt.datetime.now(dt.timezone.utc)
    flush = lambda batch, batch_id: flush_batch(batch.filter(F.col("msg_id").isNotNull()), batch_id, ledger, size, interval, started)
    return (judged.writeStream.foreachBatch(flush).option("checkpointLocation", checkpoint)
            .trigger(**trigger or {"processingTime": "1 second"}).start())


def flush_rest(spark: SparkSession, ledger: str) -> None:
    """After a stop: flush the records that still wait. The query may be started again later."""
    last_batch = read_ledger(spark, ledger).agg(F.max("batch_id")).first()[0]
    found = None if last_batch is None else _after(spark, ledger, last_batch)
    if found is None or found[2].isEmpty():
        return
    flush, last, waiting = found
    now = max(dt.datetime.now(dt.timezone.utc), last.astimezone(dt.timezone.utc))
    records = waiting.drop("state", "flush", "flushed_at", "batch_id", "stop").withColumns({"flush": F.lit(flush + 1).cast("long"), "flushed_at": F.lit(now)})
    _write(spark, ledger, last_batch, True, records, flush + 1, now)


def start_lake(spark: SparkSession, ledger: str, lake_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write flushed records that can land to the lake, each once."""
    rows = spark.readStream.schema(LEDGER).parquet(ledger).filter(F.col("flush").isNotNull() & F.col("routed"))
    lines = rows.select(F.col("payload").alias("value"), "year", "month", "day", F.col("zone_dir").alias("zone"))
    return (lines.writeStream.format("text").partitionBy(*LAKE_PARTITIONS).option("path", lake_root)
            .option("checkpointLocation", checkpoint).trigger(**trigger or {"processingTime": "30 seconds"}).start())
