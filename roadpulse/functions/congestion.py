"""Congestion classification and report labels.

A level applies when occupancy is strictly above its first bound or speed is
strictly below its second; levels are tested from CRITICAL down, and a reading
that meets none is LOW. With one measure missing, the reading is CRITICAL when
the known measure meets the CRITICAL bound, otherwise its level is unknown
(NULL), which never counts as congested.
"""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level bounds per road type: (occupancy above, speed below) for CRITICAL, HIGH, MEDIUM.
THRESHOLDS = {
    "autoroute": {"CRITICAL": (85, 40), "HIGH": (70, 60), "MEDIUM": (50, 80)},
    "boulevard": {"CRITICAL": (80, 20), "HIGH": (65, 30), "MEDIUM": (45, 40)},
}
# Bounds for every other road type, NULL and other spellings included.
DEFAULT_THRESHOLDS = {"CRITICAL": (75, 10), "HIGH": (60, 15), "MEDIUM": (40, 20)}

LEVEL_ORDER = ("CRITICAL", "HIGH", "MEDIUM")
CONGESTED_LEVELS = ("HIGH", "CRITICAL")

# Time-of-day periods: label and inclusive hour range.
TIME_PERIODS = [
    ("Matin (7h-9h)", 7, 9),
    ("Midi (12h-14h)", 12, 14),
    ("Soir (17h-19h)", 17, 19),
]
OTHER_PERIOD = "Autre"

# Hotspot severity grades from the rounded mean occupancy.
SEVERITY_EXTREME = "EXTRÊME"
SEVERITY_HIGH = "ÉLEVÉE"
SEVERITY_MODERATE = "MODÉRÉE"


def _levels_for(bounds: dict, occ: Column, speed: Column) -> Column:
    crit_o, crit_s = bounds["CRITICAL"]
    known = occ.isNotNull() & speed.isNotNull()
    expr = F.when((occ > crit_o) | (speed < crit_s), F.lit("CRITICAL"))
    expr = expr.when(~known, F.lit(None).cast("string"))
    for level in LEVEL_ORDER[1:]:
        o, s = bounds[level]
        expr = expr.when((occ > o) | (speed < s), F.lit(level))
    return expr.otherwise(F.lit("LOW"))


def congestion_level(occupancy: Column, speed: Column, road_type: Column,
                     thresholds: dict | None = None, default: dict | None = None) -> Column:
    """Four-level congestion class as a native CASE expression."""
    thresholds = THRESHOLDS if thresholds is None else thresholds
    default = DEFAULT_THRESHOLDS if default is None else default
    expr = None
    for rtype, bounds in thresholds.items():
        branch = _levels_for(bounds, occupancy, speed)
        expr = F.when(road_type == rtype, branch) if expr is None else expr.when(road_type == rtype, branch)
    fallback = _levels_for(default, occupancy, speed)
    return fallback if expr is None else expr.otherwise(fallback)


@functools.cache
def default_level_of(occupancy: str, speed: str, road_type: str) -> Column:
    """congestion_level with the default bounds over named columns (built once, reused)."""
    return congestion_level(F.col(occupancy), F.col(speed), F.col(road_type))


def is_congested(level: Column) -> Column:
    """HIGH or CRITICAL; NULL level counts as not congested."""
    return F.coalesce(level.isin(*CONGESTED_LEVELS), F.lit(False))


def time_period(hour: Column) -> Column:
    expr = None
    for label, lo, hi in TIME_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_PERIOD))


def severity_level(rounded_occupancy: Column) -> Column:
    return (
        F.when(rounded_occupancy > 80, F.lit(SEVERITY_EXTREME))
        .when(rounded_occupancy > 70, F.lit(SEVERITY_HIGH))
        .otherwise(F.lit(SEVERITY_MODERATE))
    )
