"""Where jobs keep intermediate tables and checkpoints.

Jobs write only below the shared folder the cluster names in
``spark.checkpoint.dir`` (every executor must see it), each run in a fresh
sub-folder, so concurrent or repeated runs never collide.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/roadpulse/{job}/{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write df once as Parquet under the shared root and read it back.

    Used where a plan would otherwise evaluate an expensive input (JSON
    parsing, classification) in several branches; the written table also cuts
    the lineage, so a lost executor does not re-run the parsing.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/staged"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
