"""Session-independent instant arithmetic.

Event instants are timestamp_ntz holding UTC wall-clock time; topic and file
times are timestamps (instants). Converting through epoch microseconds keeps
every result independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a UTC wall-clock timestamp_ntz.

    Built from the value's own fields (date, hour, minute, second), which
    Spark reads from a timestamp_ntz without any time-zone conversion.
    """
    day_us = F.unix_date(ts_ntz.cast("date")).cast("long") * DAY_US
    clock_us = (F.hour(ts_ntz) * 3600 + F.minute(ts_ntz) * 60).cast("long") * 1_000_000
    second_us = (F.extract(F.lit("SECOND"), ts_ntz) * 1_000_000).cast("long")
    return day_us + clock_us + second_us


def instant_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp (instant)."""
    return F.unix_micros(ts)


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock timestamp_ntz."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """'yyyy-MM-dd' of an instant in UTC."""
    return utc_wall_clock(ts).cast("date").cast("string")


def seconds_between(later_us: Column, earlier_us: Column) -> Column:
    """(later - earlier) in seconds with microseconds, as a double."""
    return ((later_us - earlier_us).cast("decimal(20,0)") / F.lit(1_000_000)).cast("double")
