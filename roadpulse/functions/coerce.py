"""Typed field extraction from variant-valued wire fields.

Two readers share these helpers:

* the strict consumer's coercions (``strict_fields``): strings stay strings,
  counts accept integers, truncated fractions, booleans and digit strings,
  measures accept numbers, booleans and decimal strings;
* the lake scan (``lake_fields``): only values of the right JSON type are kept,
  fractions of a count are truncated, NaN measures read as NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.jsonrec import STRING_FIELDS

# Lane given to readings that do not name one.
DEFAULT_LANE = "Voie_1"

_INT_TEXT = r"^[ \t\n\r\f\u000b]*[+-]?[0-9]+[ \t\n\r\f\u000b]*$"
_DECIMAL_TEXT = r"^[ \t\n\r\f\u000b]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\u000b]*$"


def json_type(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")


def as_string(v: Column) -> Column:
    """JSON strings exactly; any other type NULL."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def strict_integer(v: Column, spark_type: str) -> Column:
    t = json_type(v)
    text = F.variant_get(v, "$", "string")
    return (
        F.when(is_number(t), F.try_variant_get(v, "$", spark_type))
        .when(t == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast(spark_type))
        .when((t == "STRING") & text.rlike(_INT_TEXT), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast(spark_type))
    )


def _finite(x: Column) -> Column:
    """NULL for numbers beyond the range of doubles; NaN stays."""
    return F.when(F.abs(x) != float("inf"), x)


def strict_measure(v: Column) -> Column:
    t = json_type(v)
    text = F.variant_get(v, "$", "string")
    return (
        F.when(is_number(t), _finite(F.try_variant_get(v, "$", "double")))
        .when(t == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((t == "STRING") & text.rlike(_DECIMAL_TEXT), _finite(F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("double")))
    )


def strict_fields(fields: Column) -> list[Column]:
    """The ten wire fields as the strict consumer coerces them; a missing lane is Voie_1."""
    out = [as_string(fields[f]).alias(f) for f in STRING_FIELDS if f not in ("lane", "event_time")]
    return out + [
        F.when(fields["lane"].isNull() | F.is_variant_null(fields["lane"]), F.lit(DEFAULT_LANE))
        .otherwise(as_string(fields["lane"])).alias("lane"),
        strict_integer(fields["vehicle_count"], "int").alias("vehicle_count"),
        strict_measure(fields["average_speed"]).alias("average_speed"),
        strict_measure(fields["occupancy_rate"]).alias("occupancy_rate"),
        as_string(fields["event_time"]).alias("event_time"),
        strict_integer(fields["timestamp"], "bigint").alias("timestamp"),
    ]


def lake_count(v: Column) -> Column:
    t = json_type(v)
    return F.when(is_number(t), F.try_variant_get(v, "$", "int"))


def lake_measure(v: Column) -> Column:
    t = json_type(v)
    d = F.try_variant_get(v, "$", "double")
    return F.when(is_number(t) & ~F.isnan(d), d)


def lake_integer(v: Column) -> Column:
    return F.when(json_type(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def lake_fields(fields: Column) -> list[Column]:
    """The ten wire fields as the lake scan reads them, in wire order."""
    return [
        as_string(fields["sensor_id"]).alias("sensor_id"),
        as_string(fields["road_id"]).alias("road_id"),
        as_string(fields["road_type"]).alias("road_type"),
        as_string(fields["zone"]).alias("zone"),
        as_string(fields["lane"]).alias("lane"),
        lake_count(fields["vehicle_count"]).alias("vehicle_count"),
        lake_measure(fields["average_speed"]).alias("average_speed"),
        lake_measure(fields["occupancy_rate"]).alias("occupancy_rate"),
        as_string(fields["event_time"]).alias("event_time"),
        lake_integer(fields["timestamp"]).alias("timestamp"),
    ]
