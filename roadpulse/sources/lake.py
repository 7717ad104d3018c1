"""The JSON-lines lake: ``year=YYYY/month=MM/day=DD/zone=Z/batch_<ms>.json``.

``lake_scan`` turns (file_path, line) rows into typed readings; it is fed either
by a stored listing of lines or by ``read_lake_lines`` over a lake directory, in
which case the date range is applied to partition columns and prunes whole
directories at planning time.
"""

import datetime as dt
import functools
import itertools
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import coerce, jsonrec
from roadpulse.functions.paths import path_part, under_hidden_directory
from roadpulse.functions.plan import materialize

LAKE_PARTITIONS = ["year", "month", "day", "zone"]


def _dir_date():
    return F.format_string("%04d-%02d-%02d", F.col("year"), F.col("month"), F.col("day")).try_cast("date")


def _lake_path():
    """The path below the lake's root of the file that a row was read from; Spark reports it as part of a URL."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"(year=[^/]*/month=[^/]*/day=[^/]*/zone=[^/]*/[^/]*)$", 1)


def read_lake_lines(spark: SparkSession, root: str, date_range: tuple[str, str] | None = None,
                    days: list[str] | None = None) -> DataFrame:
    """Lines of a lake directory as (file_path relative to root, line).

    Partition discovery supplies year, month, day and zone, so a date range or a list of
    days (of directories) is a partition filter. Directories starting with '_' are never listed.
    """
    root = root.rstrip("/")
    # Without a schema of our own, folders that a stream writes are read by its log of complete files.
    df = spark.read.option("basePath", root).text(root)
    if "year" not in df.columns:  # nothing has landed yet
        return spark.createDataFrame([], "file_path string, line string")
    df = df.withColumns({c: F.col(c).try_cast("int") for c in ("year", "month", "day")})
    if date_range is not None:
        lo, hi = date_range
        df = df.filter(_dir_date().between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    if days is not None:
        df = df.filter(F.format_string("%04d-%02d-%02d", "year", "month", "day").isin(days))
    return df.select(_lake_path().alias("file_path"), F.col("value").alias("line"))


def read_lake_days(spark: SparkSession, root: str, first: str, last: str) -> DataFrame:
    """Lines of the lake files that lie in the directories of the days from first to last, as (file_path, line).

    No other directory is listed. A line ends at a line feed only.
    """
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = [(start + dt.timedelta(n)).strftime("year=%Y/month=%m/day=%d") for n in range((end - start).days + 1)]
    try:
        df = spark.read.option("lineSep", "\n").text(f"{root.rstrip('/')}/{{{','.join(days)}}}/zone=*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "file_path string, line string")
    return df.select(_lake_path().alias("file_path"), F.col("value").alias("line"))


def lines_of_days(lines: DataFrame, first: str, last: str) -> DataFrame:
    """Stored lines whose file lies in a directory of the days from first to last."""
    day = F.regexp_extract("file_path", r"^year=(\d{4}/month=\d{2}/day=\d{2})/zone=[^/]*/[^/]*$", 1)
    return lines.where(F.regexp_replace(day, "/[a-z]+=", "-").between(first, last))


def write_lake_files(lines: DataFrame, root: str) -> DataFrame:
    """Write lines (file_path, line) as files of exactly these names below root; returns file_path and lines written.

    A file's lines are joined by line feeds, in any order. The work is done when the result is read. Each file is
    written by one task under a name of its own and then moved into place, so a repeated task does no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = _file_system(root)
        rows = ((path, line) for batch in batches for path, line in zip(batch["file_path"].to_pylist(), batch["line"].to_pylist()))
        for path, group in itertools.groupby(rows, key=lambda row: row[0]):
            folder, name = f"{base}/{path}".rsplit("/", 1)
            target.create_dir(folder, recursive=True)
            draft, n = f"{folder}/.{name}.{uuid.uuid4().hex}", 0
            with target.open_output_stream(draft, compression=None) as out:
                for _, line in group:
                    out.write(("\n" if n else "").encode() + line.encode())
                    n += 1
            target.move(draft, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file_path": [path], "lines": pa.array([n], pa.int64())})

    by_file = lines.select("file_path", "line").repartition("file_path").sortWithinPartitions("file_path")
    return by_file.mapInArrow(write, "file_path string, lines long")


def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    local = root.removeprefix("file:")
    if local.startswith("/"):
        return fs.LocalFileSystem(), "/" + local.strip("/")
    return fs.FileSystem.from_uri(root.rstrip("/"))


def differing_files(lines: DataFrame, others: DataFrame) -> DataFrame:
    """Paths of the files that don't hold the same lines, equally often, in both tables of (file_path, line)."""
    def summed(df: DataFrame, name: str) -> DataFrame:
        marks = [F.sum(F.xxhash64(F.lit(seed), "line").cast("decimal(38,0)")) for seed in (1, 2)]
        return df.groupBy("file_path").agg(F.struct(F.count("*").alias("n"), marks[0].alias("a"), marks[1].alias("b")).alias(name))
    both = summed(lines, "left").join(summed(others, "right"), "file_path", "full")
    return both.where(~F.col("left").eqNullSafe(F.col("right"))).select("file_path")


def decode_lines(lines: DataFrame) -> DataFrame:
    return jsonrec.with_decoded(lines, "line").withColumnRenamed("decoded", "_is_object")


def lake_scan(lines: DataFrame, date_range: tuple[str, str] | None = None, keep: list[str] | None = None,
              parsed: bool = False) -> DataFrame:
    """Typed readings from lake lines; lines under '_' directories or not JSON objects are left out.

    Columns: file_path, year, month, day, zone_dir and the ten wire fields read
    from the payload (never from the path).

    Records that are about to land have been taken apart already. With ``parsed`` they are scanned as they are, with
    their directory (year, month, day, zone_dir) and wire fields (``_f``): neither path nor line is parsed again.
    """
    keep = list(keep or [])
    if parsed:
        df = lines.withColumns({c: F.col(c).try_cast("int") for c in ("year", "month", "day")})
    else:
        df = lines.filter(~under_hidden_directory(F.col("file_path")))
        df = df.select(*keep, "file_path", "line", *_path_columns())
    if date_range is not None:
        lo, hi = date_range
        df = df.filter(_dir_date().between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    if not parsed:
        df = decode_lines(df).filter(F.col("_is_object"))
    return materialize(df.select(*keep, "file_path", "year", "month", "day", "zone_dir", *_lake_field_columns()))


@functools.cache
def _path_columns() -> tuple:
    p = F.col("file_path")
    return (path_part(p, "year").try_cast("int").alias("year"), path_part(p, "month").try_cast("int").alias("month"),
            path_part(p, "day").try_cast("int").alias("day"), path_part(p, "zone").alias("zone_dir"))


@functools.cache
def _lake_field_columns() -> tuple:
    return tuple(coerce.lake_fields(F.col("_f")))


def scan_with_quarantine(lines: DataFrame) -> DataFrame:
    """lake_scan and the quarantine in one pass over the lines.

    Lines that are JSON objects outside '_' folders become typed readings
    (``_bad_file`` and ``_bad_line`` NULL); lines that are not objects, in any
    folder, keep their path and text in ``_bad_file`` and ``_bad_line`` with
    every reading column NULL.
    """
    hidden = under_hidden_directory(F.col("file_path"))
    df = lines.select("file_path", "line", hidden.alias("_hidden"), *_path_columns())
    df = decode_lines(df).filter(~(F.col("_is_object") & F.col("_hidden")))
    bad = ~F.col("_is_object")
    return materialize(df.select("file_path", "year", "month", "day", "zone_dir", *_lake_field_columns(),
                                 F.when(bad, F.col("file_path")).alias("_bad_file"),
                                 F.when(bad, F.col("line")).alias("_bad_line")))


def quarantine(lines: DataFrame) -> DataFrame:
    """Lake lines that are not exactly one JSON object (directories starting with '_' included)."""
    return decode_lines(lines).filter(~F.col("_is_object")).select("file_path", "line")


def list_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """The lake's file listing (file_path relative to root, size_bytes, modified_at), without reading contents.

    Only the file metadata columns of the binaryFile source are selected, so
    no file body is read. Folders starting with '_' are not listed.
    """
    root = root.rstrip("/")
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    rel = F.regexp_extract(F.col("path"), r"(year=[^/]*/month=[^/]*/day=[^/]*/zone=[^/]*/[^/]*)$", 1)
    return df.select(rel.alias("file_path"), F.col("length").alias("size_bytes"),
                     F.col("modificationTime").alias("modified_at"))


def write_lake(landed: DataFrame, root: str) -> None:
    """Append landed records (year, month, day, zone_dir, payload) as JSON lines under year=/month=/day=/zone=.

    Records are clustered by directory first, so each task writes one file per
    directory it holds instead of scattering small files.
    """
    (landed.select(F.col("payload").alias("value"), "year", "month", "day", F.col("zone_dir").alias("zone"))
     .repartition(*LAKE_PARTITIONS)
     .write.mode("append").partitionBy(*LAKE_PARTITIONS).text(root.rstrip("/")))
