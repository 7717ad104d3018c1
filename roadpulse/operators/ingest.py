"""Topic records: decoding, coercion, the two rule sets, routing and rejects.

Input is a topic-shaped DataFrame with at least ``msg_id``, ``value`` (binary),
``arrival_time``, ``topic_partition`` and ``topic_offset``. Each function works
the same on a batch or a streaming DataFrame.

* The strict rule set is the quality gate of the ingest checker.
* The lenient rule set decides what the lake writer lands, and therefore what
  reaches the metrics.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import coerce, jsonrec, timefmt
from roadpulse.functions.paths import zone_directory
from roadpulse.functions.plan import materialize

ROAD_TYPES = ("autoroute", "boulevard", "avenue", "rue")

# Inclusive ranges of the strict rule set.
STRICT_LIMITS = {"vehicle_count": (0, 500), "average_speed": (0, 200), "occupancy_rate": (0, 100)}
# Inclusive ranges of the lenient (lake) rule set.
LAKE_LIMITS = {"vehicle_count": (0, 1000), "average_speed": (0, 300), "occupancy_rate": (0, 100)}
# Keys the lenient rule set requires to be present (a JSON null counts as present).
LAKE_REQUIRED = ("sensor_id", "road_id", "vehicle_count", "average_speed", "occupancy_rate", "event_time")

UNROUTABLE = "unroutable_zone"


def decode(messages: DataFrame) -> DataFrame:
    """Add ``_text`` (UTF-8 value or NULL), ``decoded`` and ``_f`` (wire fields as variants)."""
    _, text = jsonrec.text_of_binary(F.col("value"))
    return jsonrec.with_decoded(messages.withColumn("_text", text), "_text")


def decode_messages(messages: DataFrame) -> DataFrame:
    """msg_id, decoded, doc (the value as text when it decodes)."""
    d = decode(messages)
    return d.select("msg_id", "decoded", F.when(F.col("decoded"), F.col("_text")).alias("doc"))


# Column builders below are cached: an expression built from column names can be
# used by any DataFrame, and building large expression trees is not free.
@functools.cache
def _strict_field_columns() -> tuple:
    return tuple(coerce.strict_fields(F.col("_f")))


def _freeze(limits: dict) -> tuple:
    return tuple(sorted((k, tuple(v)) for k, v in limits.items()))


def with_strict_fields(decoded: DataFrame) -> DataFrame:
    """Add the ten strictly coerced wire fields (NULL for records that do not decode)."""
    return decoded.select("*", *_strict_field_columns())


def coerce_readings(messages: DataFrame) -> DataFrame:
    d = with_strict_fields(decode(messages)).filter(F.col("decoded"))
    return d.select("msg_id", *jsonrec.WIRE_FIELDS)


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def strict_reason(limits: dict | None = None) -> Column:
    """First failed strict rule over decoded + strictly coerced columns; NULL when valid."""
    return _strict_reason(_freeze(STRICT_LIMITS if limits is None else limits))


@functools.cache
def _strict_reason(frozen: tuple) -> Column:
    lim = dict(frozen)
    vc, sp, oc = F.col("vehicle_count"), F.col("average_speed"), F.col("occupancy_rate")
    return (
        F.when(~F.col("decoded"), F.lit("malformed"))
        .when(_empty(F.col("sensor_id")), F.lit("sensor_id"))
        .when(_empty(F.col("road_id")), F.lit("road_id"))
        .when(~F.coalesce(F.col("road_type").isin(*ROAD_TYPES), F.lit(False)), F.lit("road_type"))
        .when(_empty(F.col("zone")), F.lit("zone"))
        .when(vc.isNull() | ~vc.between(*lim["vehicle_count"]), F.lit("vehicle_count"))
        .when(sp.isNull() | F.isnan(sp) | ~sp.between(*lim["average_speed"]), F.lit("average_speed"))
        .when(oc.isNull() | F.isnan(oc) | ~oc.between(*lim["occupancy_rate"]), F.lit("occupancy_rate"))
        .when(~timefmt.iso_valid_of("event_time"), F.lit("event_time"))
        .when(F.col("timestamp").isNull(), F.lit("timestamp"))
    )


def judge_strict(messages: DataFrame, limits: dict | None = None) -> DataFrame:
    """Decoded, strictly coerced records with ``reject_reason`` and ``valid``."""
    fields = _strict_field_columns()
    d = materialize(materialize(decode(messages), *fields[:7]), *fields[7:])
    d = materialize(d, strict_reason(limits).alias("reject_reason"))
    return d.withColumn("valid", F.col("reject_reason").isNull())


def validate_strict(messages: DataFrame) -> DataFrame:
    return judge_strict(messages).select("msg_id", "valid", "reject_reason")


_LAKE_MEASURES = ("vehicle_count", "average_speed", "occupancy_rate")


@functools.cache
def _lake_input_columns() -> tuple:
    f = F.col("_f")
    cols = [coerce.as_string(f["event_time"]).alias("_et")]
    for m in _LAKE_MEASURES:
        cols += [coerce.json_type(f[m]).alias(f"_t_{m}"), F.try_variant_get(f[m], "$", "double").alias(f"_x_{m}")]
    return tuple(cols)


def with_lake_inputs(decoded: DataFrame) -> DataFrame:
    """Extract once what the lenient rules inspect: JSON types, numeric values, the event-time text."""
    d = decoded.select("*", *_lake_input_columns())
    return d.withColumn("_et_ok", timefmt.iso_valid_of("_et"))


def _lake_measure_fails(m: str, lo, hi) -> Column:
    t, x = F.col(f"_t_{m}"), F.col(f"_x_{m}")
    typed = coerce.is_number(t) | (t == "BOOLEAN")
    finite = ~F.isnan(x) & (F.abs(x) != float("inf"))
    return ~F.coalesce(typed & finite & x.between(lo, hi), F.lit(False))


def lake_reason(limits: dict | None = None) -> Column:
    """First failed lenient rule over the columns added by ``with_lake_inputs``; NULL when valid."""
    return _lake_reason(_freeze(LAKE_LIMITS if limits is None else limits))


@functools.cache
def _lake_reason(frozen: tuple) -> Column:
    lim = dict(frozen)
    f = F.col("_f")
    missing = None
    for k in LAKE_REQUIRED:
        m = f[k].isNull()
        missing = m if missing is None else (missing | m)
    reason = F.when(~F.col("decoded"), F.lit("malformed")).when(missing, F.lit("missing_field"))
    for m in _LAKE_MEASURES:
        reason = reason.when(_lake_measure_fails(m, *lim[m]), F.lit(m))
    return reason.when(~F.coalesce(F.col("_et").isNotNull() & F.col("_et_ok"), F.lit(False)), F.lit("event_time"))


def with_route(df: DataFrame) -> DataFrame:
    """Add lake routing (``routed``, ``year``, ``month``, ``day``, ``zone_dir``) to lake-judged rows.

    The date comes from the event time as written, offset ignored; a missing
    zone key goes to ``unknown``; a null or non-string zone cannot be routed.
    """
    return df.select("*", *_route_columns())


@functools.cache
def _route_columns() -> tuple:
    f = F.col("_f")
    parts = timefmt.written_parts_of("_et")
    zone_v = f["zone"]
    zone_s = coerce.as_string(zone_v)
    zone_dir = F.when(zone_v.isNull(), F.lit("unknown")).otherwise(zone_directory(zone_s))
    valid = F.col("lake_reason").isNull()
    routed = valid & zone_dir.isNotNull()
    return (routed.alias("routed"), F.when(routed, parts["year"]).alias("year"),
            F.when(routed, parts["month"]).alias("month"), F.when(routed, parts["day"]).alias("day"),
            F.when(routed, zone_dir).alias("zone_dir"))


def judge_lake(messages: DataFrame, limits: dict | None = None) -> DataFrame:
    """Decoded records with ``lake_reason``, ``lake_valid`` and routing columns."""
    d = materialize(with_lake_inputs(decode(messages)))
    d = materialize(d, lake_reason(limits).alias("lake_reason")).withColumn("lake_valid", F.col("lake_reason").isNull())
    return materialize(with_route(d))


def validate_lake(messages: DataFrame) -> DataFrame:
    d = judge_lake(messages)
    return d.select("msg_id", F.col("lake_valid").alias("valid"), F.col("lake_reason").alias("reject_reason"))


def partition_keys(messages: DataFrame) -> DataFrame:
    d = judge_lake(messages).filter(F.col("lake_valid"))
    return d.select("msg_id", "routed", "year", "month", "day", "zone_dir")


def reject_error() -> Column:
    return F.coalesce(F.col("lake_reason"), F.when(~F.col("routed"), F.lit(UNROUTABLE)))


def split_rejects(messages: DataFrame) -> DataFrame:
    """Records that cannot land, wrapped as {original_data, error, timestamp}."""
    d = judge_lake(messages).filter(~F.col("routed"))
    return d.select("msg_id", jsonrec.lossy_text(F.col("value")).alias("original_data"),
                    reject_error().alias("error"), F.col("arrival_time").alias("timestamp"))


def landing_split(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Every record with ``routed``, lake directory keys, ``payload`` (one-line JSON) and reject fields.

    The payload is the record's own text on one line: JSON has no raw line break inside a string, so each one
    can become a space. Repeated keys and numbers stay as they were sent. ``keep`` names further columns of the
    judged records, such as the wire fields ``_f``.
    """
    d = judge_lake(messages)
    return d.select(
        "msg_id", "routed", "year", "month", "day", "zone_dir",
        F.when(F.col("routed"), F.trim(F.replace(F.replace("_text", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")))).alias("payload"),
        F.when(~F.col("routed"), jsonrec.lossy_text(F.col("value"))).alias("original_data"),
        reject_error().alias("error"),
        "arrival_time", "topic_partition", "topic_offset", *keep,
    )


def landed_records(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Records the lake writer lands: msg_id, directory keys and the one-line JSON payload (``keep``: see ``landing_split``)."""
    d = landing_split(messages, keep).filter(F.col("routed"))
    return d.select("msg_id", "year", "month", "day", "zone_dir", "payload", *keep)


def calendar_columns() -> list[Column]:
    """Year, month, day and hour of ``event_time`` as written; a date alone gives hour 0."""
    p = timefmt.written_parts_of("event_time")
    return [*(p[name].cast("int").alias(name) for name in ("year", "month", "day")),
            F.when(p["hour"] == "", F.lit(0)).otherwise(p["hour"].cast("int")).alias("hour")]


def enrich_calendar(messages: DataFrame, ingestion_time: Column | None = None) -> DataFrame:
    """Strictly valid readings plus ingestion time and the written year, month, day and hour."""
    d = judge_strict(messages).filter(F.col("valid"))
    ts = F.current_timestamp() if ingestion_time is None else ingestion_time
    return d.select("msg_id", *jsonrec.WIRE_FIELDS, ts.alias("ingestion_time"), *calendar_columns())


def wire_publish(messages: DataFrame) -> DataFrame:
    """Strictly valid readings encoded as single-line JSON wire messages (NULLs written as null)."""
    d = judge_strict(messages).filter(F.col("valid"))
    value = F.to_json(F.struct(*[F.col(c) for c in jsonrec.WIRE_FIELDS]), {"ignoreNullFields": "false"})
    return d.select("msg_id", value.alias("value"))


def dedupe_keyed(df: DataFrame, key: list[str], order: list[str], keep: list[str],
                 unique: str | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple; rows with a NULL key column all survive.

    With ``unique`` (a column unique per row) everything runs as one
    aggregation: a keyless row gets its own group through that column. The
    partial stage already drops superseded rows inside each input split
    before the shuffle.
    """
    null_key = None
    for k in key:
        c = F.col(k).isNull()
        null_key = c if null_key is None else (null_key | c)
    fields = order + [c for c in keep if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_w")
    if unique is not None:
        solo = F.when(null_key, F.col(unique)).alias("_solo")
        return (df.groupBy(*key, solo).agg(best)
                .select(*key, *[F.col("_w")[c].alias(c) for c in keep]))
    winners = (df.filter(~null_key).groupBy(*key).agg(best)
               .select(*key, *[F.col("_w")[c].alias(c) for c in keep]))
    passthrough = df.filter(null_key).select(*key, *keep)
    return winners.unionByName(passthrough)


def dedupe_readings(messages: DataFrame) -> DataFrame:
    """One routed record per lake directory, sensor and sensor timestamp; the latest arrival wins."""
    d = with_strict_fields(judge_lake(messages)).filter(F.col("routed"))
    d = d.select("msg_id", "year", "month", "day", "zone_dir",
                 F.regexp_replace(F.col("sensor_id"), "/", "_").alias("sensor_key"),
                 "timestamp", "vehicle_count", "arrival_time", "topic_partition", "topic_offset")
    out = dedupe_keyed(d, ["year", "month", "day", "zone_dir", "sensor_key", "timestamp"],
                       ["arrival_time", "topic_partition", "topic_offset"], ["msg_id", "vehicle_count"],
                       unique="msg_id")
    return out.select("msg_id", "year", "month", "day", "zone_dir", "sensor_key", "timestamp", "vehicle_count")
