"""Plan-shaping helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, *added: Column) -> DataFrame:
    """Turn every column of df, and the ``added`` ones, into an output of a one-row generator.

    Predicate pushdown substitutes a projection's expressions into filters
    placed above it, so a filter on a derived flag would re-evaluate the whole
    derivation (JSON parsing, variant access, time regexes) once per
    reference. Generator outputs are plain attributes and are computed once.
    The generator runs inside the same stage: no shuffle, no extra scan.

    Spark generates one method for each generator's ``added`` columns. The JVM never
    compiles a method of over 8,000 bytes, and interprets it for every row, so
    long derivations are added in several steps.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns, *added))))
