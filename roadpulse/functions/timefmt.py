"""ISO-8601 event times.

Accepted shape: ``YYYY-MM-DD``, optionally followed by any one character and
``HH``, then optionally ``:MM``, ``:SS`` and ``.fff`` or ``.ffffff`` in turn, then
optionally ``Z`` or ``+HH:MM`` / ``-HH:MM``. Impossible dates or clock values
are rejected by Spark's own ``try_cast``.

Two readings of a time are used:

* the clock time as written (offset ignored), which decides lake directories
  and calendar fields;
* the event instant, converted to a reporting time zone when the text names an
  offset, which decides metric dates and hours.

Nothing here depends on the session time zone.
"""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = (
    r"(?s)^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:.([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{3}(?:[0-9]{3})?))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _offset_text(c: Column) -> Column:
    """The trailing Z or +HH:MM / -HH:MM of a well-shaped time, '' when absent.

    Once the shape holds, a Z at the end or a sign six places before it can only belong to an offset, if an hour
    precedes it. No pattern is needed, which matters as every part of a time asks for the offset.
    """
    numeric = (F.length(c) >= 19) & F.substring(c, -6, 1).isin("+", "-")
    return F.when(c.endswith("Z"), F.lit("Z")).when(numeric, F.substring(c, -6, 6)).otherwise(F.lit(""))


def written_parts(c: Column) -> dict[str, Column]:
    """Parts of a well-shaped written time; empty strings for absent parts.

    Every part sits at a fixed position of the text without its offset, so plain
    substrings suffice.
    """
    off = _offset_text(c)
    core = _without_offset(c)
    return {
        "year": core.substr(1, 4), "month": core.substr(6, 2), "day": core.substr(9, 2),
        "hour": core.substr(12, 2), "minute": core.substr(15, 2), "second": core.substr(18, 2),
        "fraction": core.substr(21, 6), "offset": off,
    }


def _without_offset(c: Column) -> Column:
    return c.substr(F.lit(1), F.length(c) - F.length(_offset_text(c)))


def written_clock(c: Column) -> Column:
    """The time as written, offset ignored, as timestamp_ntz; NULL if not a valid ISO time."""
    core = _without_offset(c)
    clock = core.substr(12, 15)
    absent = F.lit("00:00:00").substr(F.length(clock) + 1, F.lit(8))
    text = F.concat(core.substr(1, 10), F.lit("T"), clock, absent)
    return F.when(c.rlike(ISO_SHAPE), text.try_cast("timestamp_ntz"))


def _offset_minutes(off: Column) -> Column:
    """Signed offset in minutes; 0 for Z; NULL for no offset."""
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hh = F.substring(off, 2, 2).try_cast("int")
    mm = F.substring(off, 5, 2).try_cast("int")
    return (
        F.when(off == "", F.lit(None).cast("int"))
        .when(off == "Z", F.lit(0))
        .otherwise(sign * (hh * 60 + mm))
    )


def _offset_ok(off: Column) -> Column:
    hh = F.substring(off, 2, 2).try_cast("int")
    mm = F.substring(off, 5, 2).try_cast("int")
    return (off == "") | (off == "Z") | (hh * 60 + mm < 24 * 60)


def iso_valid(c: Column) -> Column:
    """True when c is an ISO-8601 time of the accepted shape naming a possible instant."""
    return F.coalesce(written_clock(c).isNotNull() & _offset_ok(_offset_text(c)), F.lit(False))


def event_instant(c: Column, reporting_zone: str = "UTC") -> Column:
    """Event time as timestamp_ntz in the reporting zone.

    Text without an offset keeps its written clock time; text with ``Z`` or an
    offset is converted to the reporting zone.
    """
    offset, local = _offset_text(c), written_clock(c)
    utc = F.timestamp_add("MINUTE", -_offset_minutes(offset), local)
    if reporting_zone.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        converted = utc
    else:
        converted = F.convert_timezone(F.lit("UTC"), F.lit(reporting_zone), utc)
    return F.when(_offset_ok(offset), F.when(offset == "", local).otherwise(converted))


def metric_date(ts: Column) -> Column:
    """'yyyy-MM-dd' of a timestamp_ntz, independent of the session time zone."""
    return ts.cast("date").cast("string")


def metric_hour(ts: Column) -> Column:
    return F.hour(ts)


# Cached builders for a named column: the expressions are reused by every DataFrame.
@functools.cache
def written_parts_of(name: str) -> dict[str, Column]:
    return written_parts(F.col(name))


@functools.cache
def iso_valid_of(name: str) -> Column:
    return iso_valid(F.col(name))


@functools.cache
def event_instant_of(name: str, reporting_zone: str = "UTC") -> Column:
    return event_instant(F.col(name), reporting_zone)
