"""A lake folder whose files a run may replace, because it wrote them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.lake import LAKE_PARTITIONS, write_lake_files
from roadpulse.workspace import new_run_dir, stage

LAKE_DIR = r"^year=([^/]*)/month=([^/]*)/day=([^/]*)/zone=([^/]*)$"


class WorkingLake:
    """A lake folder that this run lays out, so it may replace and remove what it wrote there.

    ``replace`` needs the new lines as a complete stored table: if it is interrupted, calling it again ends the work.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root = spark, f"{new_run_dir(spark, job)}/lake"

    def lay_out(self, lines: DataFrame) -> None:
        """Write lines (file_path, line) as files of exactly these names."""
        stage(write_lake_files(lines, self.root), "working_lake")

    def replace(self, lines: DataFrame, emptied: list[str] = ()) -> None:
        """Put lines (dir, line) in place of everything their directories held; ``emptied`` directories go.

        Old files stay until all new ones are complete. Each partition of lines gives one file a directory.
        """
        parts = [F.regexp_extract("dir", LAKE_DIR, i + 1).alias(c) for i, c in enumerate(LAKE_PARTITIONS)]
        usual = F.col("dir").rlike(LAKE_DIR)
        (lines.filter(usual).select(F.col("line").alias("value"), *parts).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*LAKE_PARTITIONS).text(self.root))
        # All but a few directories are named by day and zone.
        for row in lines.filter(~usual).select("dir").distinct().collect():
            lines.filter(F.col("dir") == row.dir).select(F.col("line").alias("value")).write.mode("overwrite").text(f"{self.root}/{row.dir}")
        for name in emptied:
            self._remove(name)

    def _remove(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
