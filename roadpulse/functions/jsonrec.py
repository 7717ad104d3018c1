"""Decoding JSON records without leaving the JVM.

A record decodes when its text is valid UTF-8 and, apart from surrounding white
space, exactly one JSON object with nothing after it. NaN, Infinity and
-Infinity are accepted as numbers, and a repeated key keeps its last value.

Spark's JSON reader stops at the end of the first value, so trailing text is
detected by parsing the text twice in a wrapper: as the only element of an
array (rejects anything after the object except a closing bracket) and as the
value of an object (rejects a trailing bracket). Only a bare object passes both.
"""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_FIELDS = [
    "sensor_id", "road_id", "road_type", "zone", "lane",
    "vehicle_count", "average_speed", "occupancy_rate", "event_time", "timestamp",
]

STRING_FIELDS = ["sensor_id", "road_id", "road_type", "zone", "lane", "event_time"]

# Each wire field kept as a variant, so its JSON type stays visible; a missing
# key is a NULL field, a JSON null is a variant null.
_FIELDS_AS_VARIANT = ", ".join(f"{f}: variant" for f in WIRE_FIELDS)
_ARRAY_OF_FIELDS = f"array<struct<{_FIELDS_AS_VARIANT}>>"
_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _looks_like_object(text: Column) -> Column:
    return text.rlike(r"^[ \t\r\n]*\{")


_WRAPPER_CHECK = "unused_field int, _corrupt string"
_WRAPPER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt"}


def _closes_cleanly(text: Column) -> Column:
    """The text parses as the value of an object key; no field is materialised, only syntax is checked.

    The array wrapper can only be fooled by a ']' following the object, so
    texts without any ']' skip this second parse.
    """
    wrapped = F.concat(F.lit('{"k":'), text, F.lit("}"))
    check = F.from_json(wrapped, _WRAPPER_CHECK, _WRAPPER_OPTIONS)["_corrupt"].isNull()
    return F.when(text.contains("]"), check).otherwise(F.lit(True))


def fields_array(text: Column) -> Column:
    """The text parsed as a one-element array of wire-field structs (see ``decoded_from``)."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), _ARRAY_OF_FIELDS, _JSON_OPTIONS)


def decoded_from(text: Column, arr: Column, closes: Column) -> Column:
    """True when ``text`` is exactly one JSON object, given its parsed wrappers."""
    ok = (
        text.isNotNull()
        & _looks_like_object(text)
        & F.coalesce(F.size(arr) == 1, F.lit(False))
        & closes
    )
    return F.coalesce(ok, F.lit(False))


def with_decoded(df, text_col: str):
    """Add ``decoded`` and ``_f`` (wire fields as variants, NULL unless decoded) to df.

    The two parses are produced by a one-row generator, which makes them plain
    columns of its output. Without it, the optimizer would substitute the parse
    expression into every later reference (predicate pushdown inlines project
    aliases), re-parsing the text once per field referenced.
    """
    parsed, after = _decode_columns(text_col)
    df = df.select("*", parsed)
    return df.select(*[c for c in df.columns if c != "_p"], *after)


@functools.cache
def _decode_columns(text_col: str) -> tuple:
    text = F.col(text_col)
    arr = fields_array(text)
    parsed = F.explode(F.array(F.struct(arr.alias("arr"), _closes_cleanly(text).alias("closes")))).alias("_p")
    decoded = decoded_from(text, F.col("_p.arr"), F.col("_p.closes"))
    first = F.when(decoded, F.col("_p.arr").getItem(0))
    return parsed, (decoded.alias("decoded"), first.alias("_f"))


def text_of_binary(value: Column) -> tuple[Column, Column]:
    """(is_utf8, text) for a binary payload; text is NULL when the bytes are not UTF-8."""
    raw = value.cast("string")
    valid = F.coalesce(F.is_valid_utf8(raw), F.lit(False))
    return valid, F.when(valid, raw)


def lossy_text(value: Column) -> Column:
    """A binary payload as text with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
