"""Ranges of code points inside texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, put: Callable[[Column], Column]) -> Column:
    """Put other text in place of each span (start, end exclusive; in order of start).

    Overlapping spans are replaced as one, by what the first of them stands for.
    """
    def extend(state: Column, span: Column) -> Column:
        part = F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), put(span))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], part)).otherwise(state["out"]).alias("out"))

    def close(state: Column) -> Column:
        return F.array_join(F.concat(state["out"], F.array(F.substring(text, state["at"] + 1, F.length(text)))), "")

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, nothing, extend, close)).otherwise(text)
