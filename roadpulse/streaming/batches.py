"""Idempotent micro-batch writes.

``foreachBatch`` may run a batch again after a failure. Tables written here
either keep one partition per batch id (replaced on a rerun) or keep state in
versions: a batch never overwrites the state it read, so stopping at any point
leaves the last complete version in place and a rerun repeats the same merge.
"""

import functools
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def adaptive(batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function whose own queries fit their tasks to the rows they hold.

    Spark switches this off in a stream's session for the sake of its stateful operators, so every shuffle of a
    micro-batch would start as many tasks as the session has shuffle partitions, nearly all of them empty.
    """
    @functools.wraps(batch)
    def run(df: DataFrame, batch_id: int) -> None:
        conf = df.sparkSession.conf
        before = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "true")
        try:
            batch(df, batch_id)
        finally:
            conf.set("spark.sql.adaptive.enabled", before)
    return run


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                          group_by: list[str] | None = None) -> None:
    """Store a batch's rows in partition batch_id (under ``group_by`` partitions first, if given)."""
    cols = list(group_by or []) + ["batch_id"]
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).format(fmt).save(path))


def only_values(col: str, values: list) -> Column:
    """A filter keeping rows whose ``col`` is one of ``values`` (NULL included when listed).

    On a partition column this prunes the scan to those partitions.
    """
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], spread: list[Column] | None = None) -> None:
    """Replace exactly the partitions present in df.

    The rows of a partition are brought together first, so that it becomes one file and not one for each task that
    held some of them. Where partitions grow with the input, ``spread`` deals each one to several tasks.
    """
    (df.repartition(*partition_cols, *(spread or [])).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_state(spark: SparkSession, path: str, schema: str, part_col: str, values: list | None = None,
               before: int | None = None) -> DataFrame:
    """The newest version of each state partition; no rows before anything was written.

    ``values`` limits the partitions read; ``before`` leaves out versions of that batch and later ones.
    """
    full = f"{schema}, last_batch bigint, {part_col} string, slot int"
    try:
        state = spark.read.schema(full).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)
    if values is not None:
        state = state.filter(only_values(part_col, values))
    if before is not None:
        state = state.filter(F.col("last_batch") < before)
    newest = state.groupBy(F.col(part_col).alias("_part")).agg(F.max("last_batch").alias("_newest"))
    current = F.col(part_col).eqNullSafe(F.col("_part")) & (F.col("last_batch") == F.col("_newest"))
    return state.join(newest, current, "left_semi")


def merge_into_state(fresh: DataFrame, path: str, schema: str, part_col: str, batch_id: int,
                     merge: Callable[[DataFrame], DataFrame], spread: list[Column] | None = None) -> list:
    """Merge a batch's rows into the state once; returns the partitions it touched.

    ``merge`` turns old and fresh rows together (columns of ``schema`` and ``part_col``) into the new state.
    Each partition has two slots. A batch reads the newest version that earlier batches left and writes the
    other slot, so at most two versions are stored and the one that was read stays whole. ``spread`` is as in
    ``overwrite_partitions``.
    """
    spark = fresh.sparkSession
    # The partitions of one micro-batch are few; listing them lets the reads prune to them.
    parts = [r[0] for r in fresh.select(part_col).distinct().collect()]
    if not parts:
        return parts
    old = read_state(spark, path, schema, part_col, parts, before=batch_id)
    free = old.select(F.col(part_col).alias("_part"), (1 - F.col("slot")).alias("slot")).distinct()
    merged = merge(old.drop("last_batch", "slot").unionByName(fresh))
    placed = merged.join(free, F.col(part_col).eqNullSafe(F.col("_part")), "left").drop("_part")
    overwrite_partitions(placed.withColumn("slot", F.coalesce("slot", F.lit(0)))
                         .withColumn("last_batch", F.lit(batch_id).cast("long")), path, [part_col, "slot"], spread)
    return parts
